"""Registry of runnable jobs.

A job is a function `(spark, data_dir) -> DataFrame`. Jobs that write tables take a third
argument, `out_dir`, which defaults to a new folder under the cluster's shared folder.
"""

import importlib
import pkgutil
from collections.abc import Callable

_JOB_PACKAGES = ("plans", "quality", "maintenance", "streaming", "analytics", "models")
_JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function under its own name for `python -m civiclake run`."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"civiclake.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))

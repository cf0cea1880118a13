"""Reference definitions of each job's output, written in plain DuckDB SQL over the raw tables.

The queries live in the `sql` folder next to the job code. They favour clarity over performance and
share no logic with the Spark code, so tests can compare the two implementations.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load `<name>.sql`, recursively inlining each `${other}` reference as a subquery."""
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", query
    )

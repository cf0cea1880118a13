"""Memoization of Column expressions for reuse across query plans."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder by SparkContext and (hashable) arguments.

    Every step of a Column expression costs several round trips to the JVM, which adds up when a
    stream builds the same wide projection for each micro-batch.
    """

    @lru_cache(maxsize=1024)
    def build_cached(_context: SparkContext, *args):
        return build(*args)

    @wraps(build)
    def wrapper(*args):
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper

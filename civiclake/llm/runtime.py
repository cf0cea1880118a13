"""Cluster runtime helpers: memory-bounded Arrow UDFs and materialised intermediate results."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import civiclake
from civiclake.sources.files import NO_SUCCESS_MARKER, Folder
from civiclake.workspace import new_folder

SLICE_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `slice_bytes` to bound memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies `func` to slices of texts, with nulls replaced by ''."""
    ship_package()
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield func(texts[row_slice].fill_null("")).cast(arrow_type)
        release_memory()

    return F.arrow_udf(apply, result_type)


def release_memory() -> None:
    """Return memory freed by a task to the operating system.

    Python workers are reused across tasks, and their allocators retain freed pages. Without this,
    each idle worker on an executor would hold on to much of its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def ship_package() -> None:
    """Make this package importable on all executors, including those added later."""
    _ship_package(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    package_dir = Path(civiclake.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, new_folder(spark, "library"))
    folder.write_bytes("civiclake-tasks.zip", buffer.getvalue())
    context.addPyFile(f"{folder.uri}/civiclake-tasks.zip")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately. Otherwise every shuffled copy of the corpus
    would stay on disk until JVM garbage collection happens to run.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    # These tables hold hashes and free text, which do not benefit from dictionary encoding.
    writer = df.write.options(**NO_SUCCESS_MARKER).option(
        "parquet.enable.dictionary", False
    )
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_and_count(
    df: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialise a DataFrame and count its rows, or only those matching `condition` if given."""
    observation = Observation()
    row_count = F.count_if(F.lit(True) if condition is None else condition).alias(
        "rows"
    )
    return (
        materialise(df.observe(observation, row_count), label),
        observation.get["rows"],
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)

"""File discovery in landing folders: resolving source file names and detecting new files.

A large file may arrive in parts that each repeat the header. The parts can have any name and depth
within one folder, such as `file=surveys.csv.parts`, which must appear atomically. That folder
represents the file `surveys.csv`, so a file's identity never depends on how it was split.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.caching import built_once
from civiclake.operators.frames import union_all
from civiclake.session import default_setting
from civiclake.sources.feeds import SOURCE_FILE
from civiclake.sources.files import Folder

LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_PATH_EXPR = "_metadata.file_path AS path"

_PARTS_FOLDER_PATTERN = r"\A(.*/file=([^/]*)\.parts)/"
_TAKEN, _ARRIVED, _KNOWN = range(3)
_MAX_SCAN_PARTITIONS_SETTING = "spark.sql.files.maxPartitionNum"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveredFile:
    """A file or parts folder at `location`. `paths` are URL-encoded; an empty file has none."""

    name: str
    location: str
    paths: tuple[str, ...]


def parts_folder_value(name: Column) -> Column:
    """Encode a file name as the `file=` value of a parts folder. It needs no escaping in a path."""
    encoded = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    return F.concat(F.translate(encoded, "%", "~"), F.lit(".parts"))


@built_once
def source_file_name() -> Column:
    """Extract the delivered file name from Spark's URL-encoded `path` of a file or part."""
    basename = F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    multipart_name = F.translate(
        F.regexp_extract("path", _PARTS_FOLDER_PATTERN, 2), "~", "%"
    )
    return F.url_decode(
        F.when(F.col("path").rlike(_PARTS_FOLDER_PATTERN), multipart_name).otherwise(
            basename
        )
    )


def new_files(
    listed: DataFrame, scanned: DataFrame, seen: DataFrame
) -> Iterator[DeliveredFile]:
    """Yield `scanned` files whose name is not in `seen`, keeping the first location per name.

    A zero-byte file produces no row in any Spark source but still reserves its name, so it is
    detected from the paths that the stream has `listed`.
    """
    spark = scanned.sparkSession
    paths_by_state = {_TAKEN: listed, _ARRIVED: scanned}
    paths = union_all(
        df.selectExpr("path", f"{n} AS state") for n, df in paths_by_state.items()
    )
    new_files_df = (
        paths.select(source_file_name().alias("name"), "state", _location(), "path")
        .unionByName(
            seen.selectExpr(f"{SOURCE_FILE} AS name", f"{_KNOWN} AS state"), True
        )
        .groupBy("name")
        .agg(
            F.max("state").alias("state"),
            F.min("location").alias("location"),
            F.expr(
                f"collect_list(IF(state = {_ARRIVED}, struct(location, path), NULL)) AS all"
            ),
        )
        .filter(f"state < {_KNOWN}")
        .selectExpr("name", "location", "filter(all, f -> f.location = location).path")
    )
    # No files are opened here, so the task count need not scale with their number or size.
    with default_setting(
        spark, _MAX_SCAN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
    ):
        for name, location, file_paths in new_files_df.toLocalIterator():
            yield DeliveredFile(name, unquote(location), tuple(sorted(file_paths)))


@built_once
def _location() -> Column:
    """Return the normalized path of a file or its parts folder.

    Listings and scans format an empty host name differently.
    """
    path = F.regexp_replace("path", r"\A(\w+:)///", "$1/")
    return F.regexp_replace(path, f"{_PARTS_FOLDER_PATTERN}.*", "$1").alias("location")


def warn_of_hidden_files(folder: Folder) -> None:
    for name in folder.names("[_.]*.csv") + folder.names("*/[_.]*.csv"):
        log.warning(
            "Not loading %s in %s: Spark hides names that begin so", name, folder.path
        )

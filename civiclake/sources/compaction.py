"""Compaction of the small files produced by frequent appends."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.frames import quoted, create_small_df
from civiclake.operators.joins import lookup
from civiclake.sources.tables import Table, Version, is_external_folder

TARGET_FILE_BYTES = 128 * 2**20
APPENDS_PER_COMPACTION = 20


@dataclass(frozen=True)
class FileCount:
    files: int
    bytes: int

    @classmethod
    def total(cls, counts: Iterable["FileCount"]) -> "FileCount":
        counts = list(counts)
        return cls(
            sum(count.files for count in counts), sum(count.bytes for count in counts)
        )

    def files_needed(self, target_bytes: int) -> int:
        return math.ceil(self.bytes / target_bytes)


def count_files(table: Table) -> dict[str | None, FileCount]:
    """Return the count and total size of the data files written by the table, per partition."""
    version = table.version()
    stats = _files_by_folder(table, version)
    return {
        partition: FileCount.total(
            stats[folder] for folder in folders if folder in stats
        )
        for partition, folders in version.folders_by_partition().items()
    }


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str | None]:
    """Compact each partition's small files to the target size, and return the affected partitions.

    Folders whose files are already large are skipped, so the cost scales with the appends since
    the last compaction rather than the table size. All compacted files are written by one job and
    committed atomically, so an interrupted run leaves the table unchanged.
    """
    version = table.version()
    stats = _files_by_folder(table, version)
    compacted = _compacted_folders(version)

    def has_small_files(folder: str) -> bool:
        count = stats[folder]
        is_fragmented = folder not in compacted and count.files > count.files_needed(
            target_bytes
        )
        return is_fragmented or count.bytes < target_bytes / 2

    file_counts, to_compact = {}, []
    for partition, folders in version.folders_by_partition().items():
        candidates = [
            folder for folder in folders if folder in stats and has_small_files(folder)
        ]
        count = FileCount.total(stats[folder] for folder in candidates)
        if count.files > count.files_needed(target_bytes) and not compacted.issuperset(
            candidates
        ):
            file_counts[partition] = count.files_needed(target_bytes)
            to_compact += candidates
    if to_compact:
        staged = table.write(
            _repartition_by_file_count(table, to_compact, file_counts), rebalance=False
        )
        active_folders = {*version.folders, *staged.folders}.difference(to_compact)
        table.swap_folders(to_compact, staged, settled=sorted(active_folders))
    return list(file_counts)


def compact_if_due(table: Table, appends: int = APPENDS_PER_COMPACTION) -> Table:
    """Compact a table if any partition has at least `appends` appends since the last compaction."""
    version = table.version()
    compacted = _compacted_folders(version)
    pending = [
        set(folders) - compacted for folders in version.folders_by_partition().values()
    ]
    if any(len(folders) >= appends for folders in pending):
        compact(table)
    return table


def row_position_salt() -> Column:
    """Return a salt that evenly distributes the rows of a Parquet scan, including duplicates.

    It is derived from the file path and row index, so it is deterministic across task retries.
    """
    return F.hash("_metadata.file_path", "_metadata.row_index")


def _compacted_folders(version: Version) -> set[str]:
    """Return the folders that the last compaction wrote or did not need to rewrite."""
    return set(version.progress.get("settled", ()))


def _files_by_folder(table: Table, version: Version) -> dict[str, FileCount]:
    """Count the files and bytes in each non-external folder, using a distributed file listing."""
    paths = [
        table.locate(folder)
        for folder in version.folders
        if not is_external_folder(folder)
    ]
    if not paths:
        return {}
    listing = table.spark.read.load(
        paths, format="binaryFile", recursiveFileLookup=True
    )
    folder = F.regexp_extract("path", r".*/(data/_write=.*)/", 1)
    totals = listing.groupBy(folder).agg(F.count("*"), F.sum("length"))
    return {name: FileCount(*counts) for name, *counts in totals.collect()}


def _repartition_by_file_count(
    table: Table, folders: Sequence[str], file_counts: Mapping[str | None, int]
) -> DataFrame:
    """Repartition the folders' rows so that each table partition gets one task per output file."""
    task_ranges = create_small_df(
        table.spark,
        zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        ),
        "_partition string, _files int, _first_task int",
    )
    df = table.read_folders(table.version().schema, folders)
    partition_col = table.spec.partition_by
    partition = F.col(partition_col) if partition_col else F.lit(None).cast("string")
    salted_df = df.select(
        "*", partition.alias("_partition"), row_position_salt().alias("_lot")
    )
    return (
        lookup(salted_df, task_ranges, ["_partition"])
        .repartitionById(
            sum(file_counts.values()), F.expr("_first_task + pmod(_lot, _files)")
        )
        .selectExpr(*map(quoted, df.columns))
    )

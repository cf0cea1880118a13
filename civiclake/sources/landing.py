"""Replay archived deliveries into landing folders in their original arrival order.

The archive is the table `landing_lines`, with one row per line of every delivered CSV file.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.joins import lookup
from civiclake.sources.arrivals import parts_folder_value
from civiclake.sources.files import Folder
from civiclake.workspace import materialize_and_measure

FILE_KEY = ("source_name", "delivery_no", "file_name")
LINES_PER_PART = 500_000

# Characters that would hide a folder from Spark, allow path traversal, or parse as a glob or URI.
_UNSAFE_CHARS_PATTERN = re.compile(r"\A[._]|[^A-Za-z0-9._-]")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/landing_lines.parquet")


def first_line() -> Column:
    """Return an aggregate for the header's `line_no` and `line_text` (null for an empty file)."""
    return F.expr(
        "min(struct(line_no, line_text)) FILTER (WHERE line_text IS NOT NULL)"
    )


def safe_name(name: str) -> str:
    """Percent-encode the characters of a source name that are unsafe in a folder name."""
    return _UNSAFE_CHARS_PATTERN.sub(
        lambda match: "".join(f"%{b:02X}" for b in match[0].encode()), name
    )


def _staging_path(source: str, delivery_no: int) -> str:
    return f"held/delivery={source.encode().hex().upper()}_{delivery_no}"


def _landing_path(source: str, delivery_no: int) -> str:
    return f"landing/{safe_name(source)}/delivery-{delivery_no:010d}"


class LandingReplay:
    """Stages an archive as CSV files and moves them to landing folders one delivery at a time.

    Each file is written as a folder of part files, so a large file is split across tasks. Each
    delivery lands atomically with a single rename.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        root_path: str,
        expected_sources: Iterable[str] = (),
        lines_per_part: int = LINES_PER_PART,
    ):
        """Stage all files. `expected_sources` get a landing folder even if they have no files."""
        self._root = Folder(lines_df.sparkSession, root_path)
        self.landing = f"{self._root.path}/landing"
        self.deliveries: dict[str, set[int]] = {
            source: set() for source in expected_sources
        }
        files_df, summary = materialize_and_measure(
            lines_df.groupBy(*FILE_KEY).agg(
                first_line().alias("header"),
                (F.count("*") / lines_per_part).alias("size"),
            ),
            "landing-files",
            F.expr("""struct(count(*) AS files, ceil(sum(size)) AS full_parts,
                collect_set(struct(source_name, delivery_no)) AS deliveries)"""),
        )
        file_count, full_parts, deliveries = summary
        if file_count:
            # Combine small parts into fewer tasks, but keep enough tasks to use every core.
            cores = lines_df.sparkSession.sparkContext.defaultParallelism
            self._write(
                lines_df, files_df, tasks=max(min(file_count, cores), full_parts)
            )
        for source, delivery_no in deliveries:
            self.deliveries.setdefault(source, set()).add(delivery_no)
        for source in self.deliveries:
            self._root.make_folder(f"landing/{safe_name(source)}")

    def source_folder(self, source: str) -> str:
        return f"{self.landing}/{safe_name(source)}"

    def deliver(self, *sources: str) -> Iterator[int]:
        """Land each delivery of `sources` (all by default) in order and yield its number."""
        sources = sources or tuple(self.deliveries)
        for delivery_no in sorted(
            {n for source in sources for n in self.deliveries[source]}
        ):
            for source in sources:
                if delivery_no in self.deliveries[source]:
                    self._root.move(
                        _staging_path(source, delivery_no),
                        _landing_path(source, delivery_no),
                    )
            yield delivery_no

    def deliver_in_turn(self, source: str) -> Iterator[int]:
        """Like `deliver`, but the caller must fully load each delivery before requesting the next.

        A stream lists its whole folder on every load, so loaded deliveries are moved back to
        staging. Each file is then listed a fixed number of times, however many deliveries follow.
        The latest delivery stays because a stream looks up its last batch's files on restart.
        """
        previous = None
        for delivery_no in self.deliver(source):
            yield delivery_no
            if previous is not None:
                self._root.move(
                    _landing_path(source, previous), _staging_path(source, previous)
                )
            previous = delivery_no

    def _write(self, lines_df: DataFrame, files_df: DataFrame, tasks: int) -> None:
        records_df = (
            lookup(lines_df.filter("line_text IS NOT NULL"), files_df, FILE_KEY)
            .filter("line_no > header.line_no")
            .selectExpr(
                *FILE_KEY, "pmod(xxhash64(line_no), ceil(size))", "line_no", "line_text"
            )
        )
        headers_df = files_df.selectExpr(
            *FILE_KEY,
            "explode(sequence(0, ceil(size) - 1)) AS part",
            "header.line_no",
            "coalesce(header.line_text, '') AS line_text",
        )
        partition_columns = ("delivery", "file", "part")
        (
            headers_df.union(records_df)
            .withColumn(
                "delivery", F.concat_ws("_", F.hex("source_name"), "delivery_no")
            )
            .withColumn("file", parts_folder_value(F.col("file_name")))
            .repartition(tasks, *partition_columns)
            .sortWithinPartitions(*partition_columns, "line_no")
            .select(*partition_columns, "line_text")
            .write.partitionBy(*partition_columns)
            .option("maxRecordsPerFile", 0)
            .text(f"{self._root.path}/held", compression="none")
        )

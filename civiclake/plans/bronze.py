"""The bronze layer: ingestion of CSV deliveries into append-only raw tables.

Bronze keeps every record as delivered, including duplicates and records without an ID, so that all
downstream tables can be rebuilt from it. Each file name is loaded once. Fields are matched by
header name, and new columns are added through schema evolution. A value that does not match its
column type is set to null and kept as rescued data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import job
from civiclake.operators.frames import union_all
from civiclake.operators.joins import lookup
from civiclake.plans.lakehouse import BRONZE, Lakehouse
from civiclake.session import run_concurrently
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    FEEDS,
    INDICATORS,
    MEASUREMENTS,
    SOURCE_FILE,
    SURVEYS,
    Feed,
)
from civiclake.sources.landing import LandingReplay, read_archive
from civiclake.streaming.ingest import CsvSource, ingest, published_files
from civiclake.workspace import new_folder


@dataclass(frozen=True)
class LandingZone:
    """Locations of incoming CSV files and their schemas, each with one subfolder per feed."""

    folder: str
    schema_folder: str
    infer_types: bool = True

    def source(self, feed: Feed) -> CsvSource:
        schema_location = f"{self.schema_folder}/{feed.name}"
        return CsvSource(
            f"{self.folder}/{feed.name}",
            schema_location,
            feed.columns,
            self.infer_types,
        )


def refresh_bronze(lake: Lakehouse, landing: LandingZone) -> None:
    """Append the new files of all five feeds to their raw tables."""
    run_concurrently(
        lake.spark,
        lambda feed: ingest(landing.source(feed), lake.table(BRONZE, feed)),
        FEEDS,
    )


def load_archive(
    lake: Lakehouse,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    *,
    infer_types: bool = True,
) -> Lakehouse:
    """Replay the archived files of the given feeds, ingesting each delivery as one load.

    Files whose names have already been loaded are skipped without being restored.
    """
    spark = lake.spark
    feed_names = [feed.name for feed in feeds]
    archive_df = read_archive(spark, data_dir).filter(
        F.col("source_name").isin(feed_names)
    )
    loaded_feeds = [feed for feed in feeds if lake.table(BRONZE, feed).has_batch(0)]
    if loaded_feeds:
        loaded_files = union_all(
            published_files(lake.table(BRONZE, feed)).select(
                F.lit(feed.name).alias("source_name"),
                F.col(SOURCE_FILE).alias("file_name"),
            )
            for feed in loaded_feeds
        )
        archive_df = lookup(archive_df, loaded_files, loaded_files.columns, "anti")
    replay = LandingReplay(archive_df, new_folder(spark, "replay"), feed_names)
    landing = LandingZone(replay.landing, lake.schema_folder, infer_types)

    def load_feed(feed: Feed) -> None:
        source = landing.source(feed)
        table = lake.table(BRONZE, feed)
        for delivery_no in replay.deliver_in_turn(feed.name):
            ingest(source, table, delivery_no)
        if not table.exists():
            ingest(source, table)

    run_concurrently(spark, load_feed, feeds)
    return lake


def _load_bronze_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    """Load a feed's archive and return its expected columns and the source file name.

    The stored table also keeps any extra columns added by the source.
    """
    df = (
        load_archive(Lakehouse(spark, out_dir), data_dir, [feed])
        .table(BRONZE, feed)
        .read()
    )
    return df.select(*feed.columns, SOURCE_FILE)


@job
def bronze_public_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archived entity files into their raw table, one delivery at a time.

    Strings are stored unchanged, so phone numbers keep their leading zeros and plus signs.
    """
    return _load_bronze_table(spark, data_dir, out_dir, ENTITIES)


@job
def bronze_performance_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archived indicator files into their raw table, one delivery at a time.

    The baseline stays a string because it contains values such as 'TBD'; silver parses it.
    """
    return _load_bronze_table(spark, data_dir, out_dir, INDICATORS)


@job
def bronze_performance_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archived measurement files into their raw table, one delivery at a time.

    The reported variance stays a string because it contains values such as '5%'; silver parses it.
    """
    return _load_bronze_table(spark, data_dir, out_dir, MEASUREMENTS)


@job
def bronze_beneficiary_satisfaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archived survey files into their raw table, one delivery at a time.

    Out-of-range scores and all spellings of the recommendation are stored unchanged.
    """
    return _load_bronze_table(spark, data_dir, out_dir, SURVEYS)


@job
def bronze_training_programs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the archived course files into their raw table, one delivery at a time.

    The duration stays a string because it contains values such as 'n/a'; silver parses it.
    """
    return _load_bronze_table(spark, data_dir, out_dir, COURSES)

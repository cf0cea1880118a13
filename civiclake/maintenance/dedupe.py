"""Deduplication of resent and superseded records. Silver keeps both, so these jobs are opt-in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import job
from civiclake.operators.versions import latest_per_key
from civiclake.plans.cleaning import LINEAGE_COLUMNS
from civiclake.plans.dataset import Dataset
from civiclake.sources.feeds import INGEST_TS, MEASUREMENTS, SURVEYS, Feed


def distinct_records(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows on all source columns, matching null to null and NaN to NaN.

    Adds each record's earliest ingest timestamp and its number of copies.
    """
    return raw_df.groupBy(*feed.columns).agg(
        F.min(INGEST_TS).alias("first_ingest_ts"), F.count("*").alias("copies")
    )


@job
def dedupe_resent_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate surveys that were repeated or resent unchanged, keeping corrections.

    Raw values are compared exactly. `copies` shows how much resending inflates the raw counts.
    """
    return distinct_records(SURVEYS, Dataset(spark, data_dir).identified(SURVEYS))


@job
def dedupe_latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest loaded row per measurement, so corrections replace earlier reports.

    Uses the same tie-breaking as the dimensions. `rows_seen` counts the input rows per key.
    """
    clean_df = Dataset(spark, data_dir).clean(MEASUREMENTS)
    latest_df = latest_per_key(
        clean_df, [MEASUREMENTS.key], LINEAGE_COLUMNS, rows_seen=F.count("*")
    )
    return latest_df.drop(*LINEAGE_COLUMNS)

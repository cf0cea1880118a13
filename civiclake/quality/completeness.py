"""Completeness checks: weekly load volume per feed, and dimension coverage of the fact tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.dates import week_start
from civiclake.jobs import job
from civiclake.operators.frames import union_all
from civiclake.operators.joins import lookup
from civiclake.plans.cleaning import LOADED_AT
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, table_name
from civiclake.plans.star import FACT_DIMENSIONS
from civiclake.sources.feeds import EVENT_FEEDS, INGEST_TS, Feed
from civiclake.workspace import materialize

BASELINE_WEEKS = 8
ANOMALY_THRESHOLD_FACTOR = 2


@job
def dq_load_volume(spark: SparkSession, data_dir: str, *, as_of: str = "") -> DataFrame:
    """Compare each event feed's row count per load week with the median of the previous 8 weeks.

    Row-level rules cannot detect a source that stops delivering or delivers everything twice. A
    week is `missing` if it has no rows, `low` below half the median and `high` above twice the
    median. Every feed is checked up to the latest load of any feed, or `as_of` if that is later.
    """
    data = Dataset(spark, data_dir)
    loads = union_all(
        data.raw(feed).select(
            F.lit(feed.name).alias("source_table"),
            week_start(F.to_date(INGEST_TS)).alias("week"),
        )
        for feed in EVENT_FEEDS
    )
    feed_window = Window.partitionBy("source_table")
    next_week = F.lead("week").over(feed_window.orderBy("week"))
    counts = materialize(loads.groupBy("source_table", "week").count(), "weekly-loads")
    as_of_week = week_start(F.lit(as_of or None).cast("date"))
    last_week = counts.agg(F.greatest(F.max("week"), as_of_week)).scalar()
    weeks = (
        counts.withColumn(
            "silent_until", F.coalesce(F.date_sub(next_week, 7), last_week)
        )
        .withColumn(
            "week_start",
            F.expr("explode(sequence(week, silent_until, INTERVAL 7 DAYS))"),
        )
        .selectExpr(
            "source_table", "week_start", "IF(week_start = week, count, 0) AS row_count"
        )
    )
    baseline_window = feed_window.orderBy("week_start").rowsBetween(-BASELINE_WEEKS, -1)
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * ANOMALY_THRESHOLD_FACTOR < baseline, "low")
        .when(row_count > baseline * ANOMALY_THRESHOLD_FACTOR, "high")
        .otherwise("normal")
    )
    weeks = weeks.withColumn(
        "usual_rows", F.percentile(row_count, 0.5).over(baseline_window)
    )
    return weeks.withColumn("status", status)


@job
def dq_dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact rows match a dimension row, per fact table, dimension and month.

    `early_rows` counts early-arriving facts, which match now but were loaded before their dimension
    row. If enriched on arrival, as in a stream, they lack dimension attributes until restated.
    """
    data = Dataset(spark, data_dir)

    def join_dimension(feed: Feed, master: Feed) -> DataFrame:
        dim_keys = (
            data.clean(master)
            .groupBy(master.key)
            .agg(F.min(LOADED_AT).alias("known_since"))
        )
        return lookup(data.clean(feed), dim_keys, [master.key]).select(
            F.lit(table_name(GOLD, feed)).alias("fact_table"),
            F.lit(table_name(GOLD, master)).alias("dimension_table"),
            "yyyymm",
            F.isnotnull(master.key).alias("has_key"),
            (F.col(LOADED_AT) < F.col("known_since")).alias("is_early"),
        )

    is_matched = F.isnotnull("is_early")
    joins = [(feed, master) for feed in EVENT_FEEDS for master in FACT_DIMENSIONS[feed]]
    return (
        union_all(join_dimension(*join) for join in joins)
        .groupBy("fact_table", "dimension_table", "yyyymm")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("has_key")).alias("null_keys"),
            F.count_if(F.col("has_key") & ~is_matched).alias("unknown_keys"),
            F.count_if("is_early").alias("early_rows"),
            F.avg(is_matched.cast("int")).alias("matched_share"),
        )
    )

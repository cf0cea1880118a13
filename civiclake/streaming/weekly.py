"""Incrementally maintained weekly aggregates.

Each batch is reduced to sums and counts and merged into the stored totals. Weeks are never
finalized, so late rows are not dropped and the results do not depend on batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import week_start
from civiclake.jobs import job
from civiclake.operators.frames import distinct_periods, present, sum_by
from civiclake.plans.cleaning import clean_column
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, MONITORING, Lakehouse
from civiclake.sources.feeds import EVENT_FEEDS, INGEST_TS, OVERALL_SCORE, SURVEYS, Feed
from civiclake.sources.tables import Table
from civiclake.streaming.raw_rows import Subscription, consume
from civiclake.streaming.runner import append_batch

LATE_AFTER_DAYS = 30
ALERT_THRESHOLD_PERCENT = 5

_SURVEY_KEYS = ("survey_id", "entity_id", "survey_date")


@job
def stream_weekly_satisfaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain weekly mean satisfaction per entity, excluding surveys loaded over 30 days late.

    A week's mean is therefore stable a month after the week ends. Late surveys are still counted
    and are written to a separate table.
    """
    lake = Lakehouse(spark, out_dir)
    weeks = lake.side_table(
        GOLD,
        "weekly_satisfaction",
        "Surveys and their mean score per entity and week.",
        partition_by="year",
        hidden=["year", "scores", "score_sum"],
    )
    late = lake.side_table(
        MONITORING, "late_surveys", "Surveys that came too late.", sparse=True
    )
    subscription = Subscription(
        SURVEYS, dated_surveys, (*_SURVEY_KEYS, OVERALL_SCORE, INGEST_TS)
    )
    handler = partial(add_weekly_satisfaction, weeks, late)
    return consume(Dataset(spark, data_dir), [subscription], weeks, handler).read()


def dated_surveys(raw: DataFrame) -> DataFrame:
    """Return surveys that have an id, entity and date, with a cleaned score and `is_late` flag."""
    return raw.filter(present(*_SURVEY_KEYS)).select(
        *_SURVEY_KEYS,
        INGEST_TS,
        clean_column(SURVEYS, OVERALL_SCORE).alias("score"),
        (F.datediff(F.to_date(INGEST_TS), "survey_date") > LATE_AFTER_DAYS).alias(
            "is_late"
        ),
    )


def add_weekly_satisfaction(
    weeks: Table, late: Table, surveys: DataFrame, batch_id: int
) -> None:
    """Merge `dated_surveys` into the weekly aggregates, rewriting only affected year partitions."""
    append_batch(late, surveys.filter("is_late").drop("is_late"), batch_id)
    if weeks.has_batch(batch_id):
        return
    week = week_start("survey_date")
    metrics_df = surveys.withColumn("week_start", week).selectExpr(
        "entity_id",
        "week_start",
        "string(year(week_start)) AS year",
        "bigint(NOT is_late) AS surveys",
        "bigint(is_late) AS late_surveys",
        "bigint(NOT is_late AND score IS NOT NULL) AS scores",
        "IF(is_late, NULL, score) AS score_sum",
    )
    years = distinct_periods(metrics_df, "year")
    if weeks.exists():
        metrics_df = metrics_df.unionByName(
            weeks.read_partitions(years).drop("mean_satisfaction")
        )
    merged_df = sum_by(metrics_df, ["entity_id", "week_start", "year"])
    mean_score = F.try_divide("score_sum", "scores")
    weeks.replace_partitions(
        merged_df.withColumn("mean_satisfaction", mean_score), years, batch_id=batch_id
    )


@job
def stream_quality_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rows with a null id or date per event feed and ingestion week; alert above 5 percent.

    A few such rows are expected. An `alert` indicates a broken upstream export.
    """
    table = Lakehouse(spark, out_dir).side_table(
        MONITORING,
        "weekly_quality",
        "Rule failures per event feed and week of loading.",
    )
    subscriptions = [
        Subscription(feed, partial(row_faults, feed), (feed.key, feed.date, INGEST_TS))
        for feed in EVENT_FEEDS
    ]
    return consume(
        Dataset(spark, data_dir), subscriptions, table, partial(add_faults, table)
    ).read()


def row_faults(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return per-row 0/1 indicators for null ids and dates, to be summed by ingestion week."""
    return raw.withColumn("week_start", week_start(F.to_date(INGEST_TS))).selectExpr(
        f"'{feed.name}' AS source_table",
        "week_start",
        "1L AS row_count",
        f"bigint({feed.key} IS NULL) AS null_ids",
        f"bigint({feed.date} IS NULL) AS null_dates",
        f"bigint({feed.key} IS NULL OR {feed.date} IS NULL) AS failed_rows",
    )


def add_faults(table: Table, faults: DataFrame, batch_id: int) -> None:
    """Merge a batch of `row_faults` into the stored counts and recompute each week's alert."""
    if not table.has_batch(batch_id):
        combined_df = table.read_or_empty(faults).drop("alert").unionByName(faults)
        exceeds_threshold = F.expr(
            f"100 * failed_rows > {ALERT_THRESHOLD_PERCENT} * row_count"
        )
        counts_df = sum_by(combined_df, ["source_table", "week_start"]).withColumn(
            "alert", exceeds_threshold
        )
        table.replace(counts_df, batch_id=batch_id)

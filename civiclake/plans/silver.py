"""Build the cleaned silver tables and record their quality rule counts.

Silver has one row per raw row with a non-null key, so the two layers can be reconciled. Strings
are trimmed, ids are left unchanged, and unparseable numbers become null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from civiclake.jobs import job
from civiclake.operators.expectations import ObservedExpectations
from civiclake.plans.cleaning import standardise
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import SILVER, Lakehouse
from civiclake.session import run_concurrently
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    INDICATORS,
    MEASUREMENTS,
    SURVEYS,
    Feed,
)
from civiclake.sources.tables import StagedWrite


def write_silver(
    lake: Lakehouse, raw_dfs: Mapping[Feed, DataFrame]
) -> dict[Feed, StagedWrite]:
    """Clean and stage the raw rows and record their rule counts, in a single pass per feed.

    The caller publishes the staged writes. Counts are stored first, so they cover every published
    row.
    """

    def stage_feed(feed: Feed) -> tuple[StagedWrite, DataFrame]:
        observed = ObservedExpectations(
            standardise(feed, raw_dfs[feed]), lake.rules_of(feed)
        )
        return lake.table(SILVER, feed).write(observed.rows), observed.counts()

    results = dict(zip(raw_dfs, run_concurrently(lake.spark, stage_feed, raw_dfs)))
    if results:
        lake.record_rule_counts(
            {feed: counts_df for feed, (_, counts_df) in results.items()}
        )
    return {feed: staged for feed, (staged, _) in results.items()}


def _rebuild_silver_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse(spark, out_dir)
    in_place = lake.root == dataset.lake.root and dataset.bronze_table(feed)
    built_from = lake.ingredients(SILVER, feed) if in_place else None
    staged_writes = write_silver(lake, {feed: dataset.raw(feed)})
    return (
        lake.table(SILVER, feed)
        .replace(staged_writes[feed], built_from=built_from)
        .read()
    )


@job
def silver_public_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all versions of entities with a non-null id, trimming string columns.

    Email addresses are also lowercased. Phone numbers are left unchanged.
    """
    return _rebuild_silver_table(spark, data_dir, out_dir, ENTITIES)


@job
def silver_performance_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all versions of indicators with a non-null id, casting targets and baselines to double.

    `entity_id` is renamed to `owner_entity_id` to distinguish it from the reporting entity.
    """
    return _rebuild_silver_table(spark, data_dir, out_dir, INDICATORS)


@job
def silver_performance_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cleaned measurements with a recomputed variance and an on-target flag.

    Reported variances are sometimes wrong, so they are only a fallback for when the actual value or
    target is null, or the target is zero. Measurements with a null date are counted and kept.
    """
    return _rebuild_silver_table(spark, data_dir, out_dir, MEASUREMENTS)


@job
def silver_beneficiary_satisfaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cleaned surveys, with scores clamped to 0..10 and the recommendation as a boolean.

    Unrecognised yes/no answers become null. Surveys with a null date are counted and kept.
    """
    return _rebuild_silver_table(spark, data_dir, out_dir, SURVEYS)


@job
def silver_training_programs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cleaned courses with their duration in days, completion rate and total cost.

    The duration includes the start and end dates. The rate is null for a course with no
    participants. Courses with a null start date are counted and kept.
    """
    return _rebuild_silver_table(spark, data_dir, out_dir, COURSES)

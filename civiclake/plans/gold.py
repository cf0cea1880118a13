"""Jobs that build individual gold tables, reusing stored silver tables that are up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civiclake.jobs import job
from civiclake.plans import star
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, Lakehouse
from civiclake.session import run_concurrently
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    INDICATORS,
    MASTER_FEEDS,
    MEASUREMENTS,
    SURVEYS,
    Feed,
)


def store_dimensions(
    dataset: Dataset, lake: Lakehouse, feeds: Sequence[Feed] = MASTER_FEEDS
) -> None:
    """Overwrite the dimension tables. Storing them gives Spark accurate sizes for join planning."""
    run_concurrently(
        lake.spark,
        lambda feed: lake.table(GOLD, feed).replace(dataset.dimension(feed)),
        feeds,
    )


def _rebuild_gold_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    """Rebuild a gold table. For a fact table, also rebuild its dimensions for consistency."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse(spark, out_dir)
    if feed in MASTER_FEEDS:
        gold_df = star.dimension(feed, dataset.clean(feed))
    else:
        store_dimensions(dataset, lake, star.FACT_DIMENSIONS[feed])
        gold_df = star.fact(feed, dataset.clean(feed), lake.dimension)
    return lake.table(GOLD, feed).replace(lake.laid_out(feed, gold_df)).read()


@job
def dim_public_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the entity dimension with the latest cleaned version of each entity.

    Versions are ranked by load time, then file name, then column values, all descending, so the
    result does not depend on row order.
    """
    return _rebuild_gold_table(spark, data_dir, out_dir, ENTITIES)


@job
def dim_performance_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the indicator dimension with the latest cleaned version of each indicator.

    Ties are broken as in `dim_public_entities`. One row per id prevents fan-out in the fact join.
    """
    return _rebuild_gold_table(spark, data_dir, out_dir, INDICATORS)


@job
def fact_performance_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all cleaned measurements, enriched with indicator and reporting entity attributes.

    This lets reports filter and group without a join. Attributes hold their current values and are
    null for a null or unmatched key; no rows are dropped or duplicated.
    """
    return _rebuild_gold_table(spark, data_dir, out_dir, MEASUREMENTS)


@job
def fact_beneficiary_satisfaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all cleaned surveys, enriched with the attributes of the rated entity.

    Attributes are current regardless of the survey date, and null for a null or unmatched key.
    """
    return _rebuild_gold_table(spark, data_dir, out_dir, SURVEYS)


@job
def fact_training_programs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all cleaned courses, enriched with the attributes of the entity whose staff attend.

    Attributes are current regardless of the course dates, and null for a null or unmatched key.
    """
    return _rebuild_gold_table(spark, data_dir, out_dir, COURSES)

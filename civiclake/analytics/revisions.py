"""Measurement corrections and target revisions, which current-state tables do not show."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.dates import timestamp_literal
from civiclake.functions.numbers import finite_or_null
from civiclake.jobs import job
from civiclake.operators.versions import latest_per_key
from civiclake.plans.cleaning import LINEAGE_COLUMNS, LOADED_AT
from civiclake.plans.dataset import Dataset
from civiclake.sources.feeds import INDICATORS, MEASUREMENTS, SOURCE_FILE

TARGET_YEAR = 2024


@job
def kpi_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected measurements, and those whose on-target flag flipped, per entity and year.

    A measurement is corrected if its actual value or target differs between its first and last
    loads, after deduplicating within each load. Corrections that mostly move measurements from off
    target to on target warrant an audit.
    """
    version = F.struct(
        *LINEAGE_COLUMNS,
        "actual_value",
        "target_value",
        "entity_id",
        "year",
        "on_target_flag",
    )
    first_load_key = F.struct(
        timestamp_literal("1970") - F.col(LOADED_AT), version.alias("report")
    )
    is_corrected = F.expr(f"""first.{LOADED_AT} < last.{LOADED_AT} AND NOT (
            first.actual_value <=> last.actual_value AND first.target_value <=> last.target_value
        )""")
    was_on_target = F.col("first.on_target_flag")
    is_on_target = F.col("last.on_target_flag")
    days_to_correct = F.datediff(
        F.to_date(f"last.{LOADED_AT}"), F.to_date(f"first.{LOADED_AT}")
    )
    return (
        Dataset(spark, data_dir)
        .clean(MEASUREMENTS)
        .groupBy(MEASUREMENTS.key)
        .agg(
            F.max(first_load_key)["report"].alias("first"), F.max(version).alias("last")
        )
        .groupBy("last.entity_id", "last.year")
        .agg(
            F.count("*").alias("measurements"),
            F.count_if(is_corrected).alias("corrected"),
            F.count_if(is_corrected & ~was_on_target & is_on_target).alias(
                "turned_met"
            ),
            F.count_if(is_corrected & was_on_target & ~is_on_target).alias(
                "turned_missed"
            ),
            F.avg(F.when(is_corrected, days_to_correct)).alias("mean_days_to_correct"),
        )
    )


@job
def indicator_target_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every load that set, raised, lowered or removed an existing indicator's 2024 target.

    `in_hindsight` flags revisions loaded after the end of 2024. Non-finite targets are treated as
    null.
    """
    versions = Dataset(spark, data_dir).clean(INDICATORS)
    per_load = latest_per_key(versions, [INDICATORS.key, LOADED_AT], [SOURCE_FILE])
    target = finite_or_null(f"target_value_{TARGET_YEAR}")
    load_window = Window.partitionBy(INDICATORS.key).orderBy(LOADED_AT)
    old_target = F.col("old_target")
    new_target = F.col("new_target")
    revision = (
        F.when(old_target.isNull(), "set")
        .when(new_target.isNull(), "removed")
        .when(new_target > old_target, "raised")
        .otherwise("lowered")
    )
    return (
        per_load.select(
            INDICATORS.key,
            F.col(LOADED_AT).alias("revised_at"),
            "owner_entity_id",
            F.lag(target).over(load_window).alias("old_target"),
            target.alias("new_target"),
            F.row_number().over(load_window).alias("load_no"),
        )
        .filter((F.col("load_no") > 1) & ~old_target.eqNullSafe(new_target))
        .withColumns(
            {"revision": revision, "in_hindsight": F.year("revised_at") > TARGET_YEAR}
        )
        .drop("load_no")
    )

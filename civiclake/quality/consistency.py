"""Consistency checks for conflicts that remain after cleaning and must be fixed at the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import job
from civiclake.operators.frames import union_all
from civiclake.operators.joins import lookup
from civiclake.plans.cleaning import LINEAGE_COLUMNS, LOADED_AT
from civiclake.plans.dataset import Dataset
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    INDICATORS,
    MASTER_FEEDS,
    MEASUREMENTS,
    SURVEYS,
    Feed,
)

# The cleaned columns that reports group by.
LABEL_COLUMNS = {
    ENTITIES: ("sector", "entity_category", "entity_status", "region"),
    INDICATORS: ("indicator_category", "measurement_frequency", "vision_2030_program"),
    MEASUREMENTS: ("status", "data_source"),
    SURVEYS: ("beneficiary_type", "service_category", "response_channel"),
    COURSES: (
        "training_type",
        "delivery_method",
        "training_category",
        "training_status",
    ),
}


@job
def dq_conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension rows chosen by a tie-breaker, with their conflicting columns.

    These are the ids whose latest load contains multiple versions that differ after cleaning.
    """
    data = Dataset(spark, data_dir)

    def find_conflicts(feed: Feed) -> DataFrame:
        versions = data.clean(feed)
        latest_loads = versions.groupBy(feed.key).agg(F.max(LOADED_AT).alias(LOADED_AT))
        conflict_exprs = ", ".join(
            f"IF(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
            for name in sorted(set(versions.columns) - {feed.key, *LINEAGE_COLUMNS})
        )
        return (
            lookup(versions, latest_loads, [feed.key, LOADED_AT], "semi")
            .groupBy(
                F.lit(feed.name).alias("source_table"),
                F.col(feed.key).alias("record_id"),
            )
            .agg(
                F.max(LOADED_AT).alias("loaded_at"),
                F.count("*").alias("tied_rows"),
                F.expr(f"concat_ws(',', {conflict_exprs}) AS disputed_columns"),
            )
            .filter("disputed_columns <> ''")
        )

    return union_all(map(find_conflicts, MASTER_FEEDS))


@job
def dq_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List label variants that split a report's groups, each with its most frequent spelling.

    Cleaning only trims plain spaces. Variants differ in case, tabs or non-breaking spaces.
    """
    data = Dataset(spark, data_dir)
    group_keys = ["source_table", "column_name"]
    normalized_label = F.lower(F.trim(F.regexp_replace("label", r"[\s\p{Z}]+", " ")))
    labels = (
        union_all(
            data.clean(feed)
            .withColumn("source_table", F.lit(feed.name))
            .unpivot("source_table", columns, "column_name", "label")
            for feed, columns in LABEL_COLUMNS.items()
        )
        .filter("label IS NOT NULL")
        .groupBy(*group_keys, "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn("loose", normalized_label)
    )
    modes = labels.groupBy(*group_keys, "loose").agg(
        F.expr("min_by(label, struct(-row_count, label)) AS usual_label"),
        F.max("row_count").alias("usual_rows"),
    )
    return (
        lookup(labels, modes, [*group_keys, "loose"])
        .filter("label <> usual_label")
        .drop("loose")
    )

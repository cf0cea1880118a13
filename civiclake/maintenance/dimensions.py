"""Slowly changing dimensions: upserts, version history and point-in-time lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.jobs import job
from civiclake.maintenance.increments import yearly_batches
from civiclake.operators.frames import present, union_all
from civiclake.operators.joins import lookup_as_of
from civiclake.operators.versions import latest_per_key, validity_intervals
from civiclake.plans.cleaning import LINEAGE_COLUMNS, LOADED_AT
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, Lakehouse
from civiclake.sources.feeds import (
    ENTITIES,
    EVENT_FEEDS,
    INDICATORS,
    OVERALL_SCORE,
    SOURCE_FILE,
    SURVEYS,
)
from civiclake.sources.tables import Table

TRACKED_ATTRIBUTES = ("sector", "entity_category", "entity_status", "region")


def upsert_dimension(
    table: Table, updates_df: DataFrame, key: str, **aggs: Column
) -> DataFrame:
    """Return the stored dimension merged with a batch of cleaned versions.

    The table retains each row's lineage, so existing and incoming rows are ranked as in a full
    rebuild, and a late-arriving older version never overwrites a newer one. `aggs` aggregate
    columns present on both sides, for example by summing counts.
    """
    combined_df = table.read_or_empty(updates_df).unionByName(updates_df)
    return latest_per_key(combined_df, [key], LINEAGE_COLUMNS, **aggs)


@job
def upsert_indicator_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each year's indicator versions into a stored dimension instead of rebuilding it.

    The first year is replayed at the end to simulate a resent batch; the replay is a no-op.
    """
    table = Lakehouse(spark, out_dir).side_table(
        GOLD,
        "merged_indicators",
        "Indicator dimension, kept by merging.",
        hidden=[SOURCE_FILE],
    )
    versions_df = Dataset(spark, data_dir).clean(INDICATORS)
    versions_df = versions_df.withColumn("first_ingest_ts", F.col(LOADED_AT))
    batches = yearly_batches(versions_df, LOADED_AT)
    for batch in [*batches, batches[0]]:
        table.replace(
            upsert_dimension(
                table, batch, INDICATORS.key, first_ingest_ts=F.min("first_ingest_ts")
            )
        )
    return table.read()


@job
def entity_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each entity's sector, category, status and region.

    The dimension keeps only current values. Here, each load that changes a tracked attribute starts
    a version that is valid until the next one, so an entity's intervals have no gaps or overlaps.
    """
    versions_df = Dataset(spark, data_dir).clean(ENTITIES)
    per_load_df = latest_per_key(versions_df, ["entity_id", LOADED_AT], [SOURCE_FILE])
    history_df = validity_intervals(
        per_load_df, ["entity_id"], LOADED_AT, TRACKED_ATTRIBUTES
    )
    table = Lakehouse(spark, out_dir).side_table(
        GOLD, "entity_history", "Validity periods of the entities' main attributes."
    )
    return table.replace(history_df).read()


@job
def dim_entities_with_placeholders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the entity dimension with an empty placeholder row for each id found only in facts.

    Reporting tools can then inner join facts to the dimension without dropping rows that have an
    id. `fact_rows` counts the measurements, surveys and courses that reference each id.
    """
    data = Dataset(spark, data_dir)
    refs_df = union_all(
        data.clean(feed).select("entity_id", LOADED_AT) for feed in EVENT_FEEDS
    )
    ref_counts_df = (
        refs_df.filter(present("entity_id"))
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("fact_rows"), F.min(LOADED_AT).alias("first_referenced")
        )
    )
    entities_df = data.dimension(ENTITIES).withColumn("is_placeholder", F.lit(False))
    members_df = entities_df.join(ref_counts_df, "entity_id", "full")
    members_df = members_df.fillna({"is_placeholder": True, "fact_rows": 0})
    table = Lakehouse(spark, out_dir).side_table(
        GOLD,
        "dim_entities_with_placeholders",
        "Every entity id that is known or referred to.",
    )
    return table.replace(members_df).read()


@job
def point_in_time_survey_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each survey to its entity's attributes as of the end of the survey date.

    Surveys that predate the entity's first version use that version and are marked as backdated.
    """
    data = Dataset(spark, data_dir)
    attributes = ("sector", "region", "entity_status")
    per_load_df = latest_per_key(
        data.clean(ENTITIES), ["entity_id", LOADED_AT], [SOURCE_FILE]
    )
    version = F.struct(F.col(LOADED_AT).alias("version_ts"), *attributes)
    per_day_df = per_load_df.groupBy(
        "entity_id", F.to_date(LOADED_AT).alias("survey_date")
    ).agg(F.min(version).alias("first_of_day"), F.max(version).alias("last_of_day"))
    surveys_df = data.clean(SURVEYS).selectExpr(
        "survey_id", "entity_id", "survey_date", f"{OVERALL_SCORE} AS score"
    )
    in_effect = F.to_date("last_of_day.version_ts") <= F.col("survey_date")
    matched_version = F.when(in_effect, F.col("last_of_day")).otherwise(
        F.col("first_of_day")
    )
    match_kind = (
        F.when(in_effect, "in_force").when(~in_effect, "backdated").otherwise("none")
    )
    return lookup_as_of(
        surveys_df, per_day_df, ["entity_id"], "survey_date", backdate=True
    ).select(
        *surveys_df.columns,
        *[matched_version[name].alias(name) for name in (*attributes, "version_ts")],
        match_kind.alias("match_kind"),
    )

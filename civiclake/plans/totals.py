"""Compute control totals and row counts from the stored tables to validate a refresh."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.dates import timestamp_literal
from civiclake.functions.numbers import finite_or_null
from civiclake.operators.frames import create_small_df, union_all
from civiclake.operators.joins import lookup
from civiclake.plans.cleaning import LOADED_AT
from civiclake.plans.lakehouse import GOLD, LAYERS, Lakehouse, table_name
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    EVENT_FEEDS,
    FEEDS,
    INDICATORS,
    MEASUREMENTS,
    OVERALL_SCORE,
    SURVEYS,
    Feed,
)

# The measure summed as each feed's control total across layers.
_CONTROL_MEASURES = {
    INDICATORS: "target_value_2024",
    MEASUREMENTS: "actual_value",
    SURVEYS: OVERALL_SCORE,
    COURSES: "cost_per_participant",
}


def row_counts(
    dfs: Mapping[tuple, DataFrame], key_schema: str, *agg_exprs: Column
) -> DataFrame:
    """Return the key and `row_count` of each DataFrame, including empty ones, in a single shuffle.

    `key_schema` is the DDL schema of the keys in `dfs`. `agg_exprs` are additional aggregates over
    columns shared by all DataFrames.
    """
    combined_df = union_all(
        df.selectExpr(f"{index} AS number", *(df.columns if agg_exprs else ()))
        for index, df in enumerate(dfs.values())
    )
    totals_df = combined_df.groupBy("number").agg(
        F.count("*").alias("row_count"), *agg_exprs
    )
    indexed_keys = [(index, *key) for index, key in enumerate(dfs)]
    keys_df = create_small_df(
        totals_df.sparkSession, indexed_keys, f"number int, {key_schema}"
    )
    return (
        keys_df.join(totals_df, "number", "left").drop("number").fillna(0, "row_count")
    )


def control_totals(lake: Lakehouse) -> DataFrame:
    """Return each model table's row count, distinct keys, measure sum and orphaned fact count."""
    entity_ids_df = (
        lake.table(GOLD, ENTITIES).read().selectExpr("entity_id", "true AS known")
    )

    def read_control_columns(layer: str, feed: Feed) -> DataFrame:
        measure = (
            finite_or_null(_CONTROL_MEASURES[feed])
            if feed in _CONTROL_MEASURES
            else F.lit(None)
        )
        df = lake.table(layer, feed).read()
        is_orphan = F.lit(False)
        if layer == GOLD and feed in EVENT_FEEDS:
            df = lookup(df, entity_ids_df, ["entity_id"])
            is_orphan = F.isnull("known")
        return df.select(feed.key, measure, is_orphan).toDF("key", "measure", "orphan")

    totals_df = row_counts(
        {
            (layer, table_name(layer, f)): read_control_columns(layer, f)
            for layer in LAYERS
            for f in FEEDS
        },
        "layer string, table_name string",
        F.count_distinct("key").alias("key_count"),
        F.sum("measure").alias("measure_sum"),
        F.count_if("orphan").alias("orphan_rows"),
    )
    is_fact = F.col("table_name").startswith("fact_")
    return totals_df.fillna(0, "key_count").withColumn(
        "orphan_rows", F.when(is_fact, F.zeroifnull("orphan_rows"))
    )


def fact_growth(
    lake: Lakehouse, last_load_times: Mapping[Feed, str | None]
) -> DataFrame:
    """Count all rows and those loaded after `last_load_times`, by fact table, sector and month."""

    def read_flagged_facts(feed: Feed) -> DataFrame:
        table = lake.table(GOLD, feed)
        is_old = F.col(LOADED_AT) <= timestamp_literal(last_load_times[feed])
        return table.read(hidden=True).select(
            F.lit(table.name).alias("fact_table"),
            "sector",
            "yyyymm",
            is_old.alias("is_old"),
        )

    return (
        union_all(map(read_flagged_facts, EVENT_FEEDS))
        .groupBy("fact_table", "sector", "yyyymm")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(is_old IS NOT TRUE) AS new_rows"),
        )
    )

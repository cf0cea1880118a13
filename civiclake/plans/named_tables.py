"""Reconcile row counts across layers in plain SQL, using only catalog table names."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import timestamp_literal
from civiclake.jobs import job
from civiclake.plans.cleaning import COLUMN_RENAMES
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import BRONZE, LAYERS, Lakehouse, table_name
from civiclake.plans.refresh import refresh
from civiclake.session import run_concurrently
from civiclake.sources.feeds import FEEDS, INGEST_TS, Feed
from civiclake.workspace import materialize


def reconciliation_sql(prefix: str = "") -> str:
    """Build SQL that counts rows by source, layer and sector in the `<prefix><layer>` databases."""

    def build_select(layer: str, feed: Feed) -> str:
        entity_col = (
            "entity_id"
            if layer == BRONZE
            else COLUMN_RENAMES[feed].get("entity_id", "entity_id")
        )
        table = f"{prefix}{layer}.{table_name(layer, feed)}"
        return f"SELECT '{feed.name}', '{layer}', {entity_col} FROM {table}"

    return f"""
        WITH all_rows (source_table, layer, entity_id) AS (
            {" UNION ALL ".join(build_select(layer, feed) for layer in LAYERS for feed in FEEDS)}
        ), per_entity AS (
            SELECT source_table, entity_id, count_if(layer = 'bronze') AS bronze,
                count_if(layer = 'silver') AS silver, count_if(layer = 'gold') AS gold
            FROM all_rows GROUP BY ALL
        )
        SELECT source_table, sector,
            sum(bronze) AS bronze_rows, sum(silver) AS silver_rows, sum(gold) AS gold_rows
        FROM per_entity LEFT JOIN {prefix}gold.dim_public_entities USING (entity_id)
        GROUP BY ALL"""


@job
def sql_over_named_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    first_loads_before: str = "2025-01-01",
    prefix: str = "",
) -> DataFrame:
    """Publish the older loads to the catalog, then the rest, reconciling the layers after each.

    Catalog registration happens once, before any table exists, and the same query runs after both
    phases. If `prefix` is empty, a unique database prefix is generated for the run.
    """
    prefix = prefix or f"lake_{uuid.uuid4().hex}_"
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse(spark).register_in_catalog(prefix)
    before_cutoff = F.col(INGEST_TS) < timestamp_literal(first_loads_before)

    def run_phase(phase: str, load_filter: Column) -> DataFrame:
        raw_dfs = {feed: dataset.raw(feed).filter(load_filter) for feed in FEEDS}
        run_concurrently(
            spark, lambda feed: lake.table(BRONZE, feed).append(raw_dfs[feed]), FEEDS
        )
        refresh(lake)
        counts_df = spark.sql(reconciliation_sql(prefix)).select(
            F.lit(phase).alias("phase"), "*"
        )
        return materialize(counts_df, "reconciliation")

    return run_phase("first", before_cutoff).unionByName(
        run_phase("refreshed", ~before_cutoff)
    )

"""Write fact tables with one shuffle of the fact rows, regardless of the number of dimensions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.blocks import BLOCK_COLUMN, Blocks
from civiclake.operators.joins import Lookup, lookup
from civiclake.plans import star
from civiclake.plans.cleaning import recompute_derived_columns
from civiclake.plans.lakehouse import GOLD, MONTH_AND_BUCKET, Lakehouse
from civiclake.sources.feeds import ENTITIES, Feed
from civiclake.sources.tables import StagedWrite

ROWS_PER_FILE = 250_000


def write_fact(
    lake: Lakehouse,
    feed: Feed,
    cleaned_df: DataFrame,
    get_dimension: Callable[[Feed], DataFrame],
) -> StagedWrite:
    """Join cleaned rows to their dimensions and stage the write for the caller to publish."""

    def enrich(df: DataFrame, join_fn: Lookup) -> DataFrame:
        df = recompute_derived_columns(feed, df.drop(MONTH_AND_BUCKET))
        return lake.laid_out(feed, star.fact(feed, df, get_dimension, join_fn))

    return write_joined(lake, feed, lake.laid_out(feed, cleaned_df), enrich)


def write_joined(
    lake: Lakehouse,
    feed: Feed,
    df: DataFrame,
    enrich: Callable[[DataFrame, Lookup], DataFrame],
) -> StagedWrite:
    """Stage the fact rows that `enrich` builds from the stored `df` using the supplied lookup.

    Regular joins would shuffle increasingly wide rows once per dimension and again by month. To
    avoid this, large inputs are shuffled directly to the task that writes their output file.

    Each task writes all months of a year for its entities. An entity or indicator has few facts per
    month, so one task per month would need about as many dimension row copies as there are facts.
    """
    table = lake.table(GOLD, feed)
    if df.count() <= ROWS_PER_FILE:
        return table.write(enrich(df, lookup))
    partition_col = table.spec.partition_by
    blocks = Blocks(
        df, ENTITIES.key, [feed.key], ROWS_PER_FILE, within=_strip_month(partition_col)
    )
    fact_df = enrich(blocks.rows, blocks.lookup).drop(BLOCK_COLUMN)
    return table.write(
        fact_df.sortWithinPartitions(partition_col, ENTITIES.key), rebalance=False
    )


def _strip_month(partition_col: str) -> Column:
    """Remove the month from a partition value: '2024-03' -> '2024', '2024-03 7' -> '2024 7'."""
    return F.overlay(partition_col, F.lit(""), 5, 3)

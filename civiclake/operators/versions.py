"""Deduplication and change history for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values.

    The remaining columns break ties from left to right (null lowest, NaN highest), so the result
    does not depend on input order. `aggs` are additional aggregates over all rows of the key; each
    replaces any input column of the same name. Using an aggregate instead of a window shuffles only
    one candidate per key and task. The result can be merged with newer rows by applying this
    function again.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order, *aggs)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *tiebreakers)).alias("_winner"),
        *[agg.alias(name) for name, agg in aggs.items()],
    )
    cols = [name for name in df.columns if name not in aggs]
    return latest_df.select(
        *[name if name in keys else f"_winner.{name}" for name in cols], *aggs
    )


def validity_intervals(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history: one row per interval in which a key's `tracked_cols` are unchanged.

    `snapshots` must have one row per key and time, so the number of loads bounds each window.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    values = F.struct(*tracked_cols)
    flagged_df = snapshots.withColumn(
        "_same", F.lag(values).over(window).eqNullSafe(values)
    )
    return (
        flagged_df.filter("NOT _same")
        .select(
            *keys,
            F.row_number().over(window).alias("version_no"),
            *tracked_cols,
            F.col(time_col).alias("valid_from"),
            F.lead(time_col).over(window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )

"""Incremental appends that skip loads already in the target table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.dates import timestamp_literal
from civiclake.operators.frames import distinct_periods, union_all
from civiclake.sources.tables import Table


def yearly_batches(df: DataFrame, load_ts_col: str) -> list[DataFrame]:
    """Split rows into one batch per load year, in order. Empty input gives one empty batch."""
    load_ts = F.col(load_ts_col)
    batches = [
        df.filter(
            (load_ts >= timestamp_literal(f"{year:04d}"))
            & (load_ts < timestamp_literal(f"{year + 1:04d}"))
        )
        for year in distinct_periods(df, F.year(load_ts))
    ]
    return batches or [df]


def append_new_loads(
    table: Table, inputs: Mapping[str, DataFrame], load_ts_col: str
) -> Table:
    """Append the rows of each named input that were loaded after its high-water mark.

    Each input's latest load timestamp is committed with the rows, which makes this idempotent.
    Inputs must expose each load atomically, as raw tables do.
    """
    watermarks = table.version().progress.get("loaded_through", {})
    new_dfs = {
        name: (
            df.filter(F.col(load_ts_col) > timestamp_literal(watermarks[name]))
            if name in watermarks
            else df
        )
        for name, df in inputs.items()
    }
    max_ts_df = union_all(
        df.select(F.lit(name).alias("input"), F.max(load_ts_col).alias("time"))
        for name, df in new_dfs.items()
    )
    new_watermarks = {
        name: max_ts.isoformat() for name, max_ts in max_ts_df.collect() if max_ts
    }
    if new_watermarks or not table.exists():
        table.append(
            union_all(new_dfs.values()), loaded_through={**watermarks, **new_watermarks}
        )
    return table

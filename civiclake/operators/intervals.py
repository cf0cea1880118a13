"""Operators on date intervals, inclusive at both ends.

Rows are aggregated to one per key and day before any window function, so the size of a window
partition is bounded by the date range, even for a skewed key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.dates import inclusive_days
from civiclake.operators.joins import lookup


def filter_streaks(
    df: DataFrame, keys: Sequence[str], date_col: str, max_gap: int, min_rows: int = 1
) -> DataFrame:
    """Keep rows in streaks of at least `min_rows`, adding the streak's first day as `run_start`.

    A streak is a maximal sequence of a key's rows with consecutive dates at most `max_gap` days
    apart (gaps and islands).
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    continues_streak = F.datediff(date_col, F.lag(date_col).over(window)) <= max_gap
    streak_days = (
        df.groupBy(*keys, date_col)
        .count()
        .withColumn(
            "run_start", F.when(continues_streak, None).otherwise(F.col(date_col))
        )
        .withColumn("run_start", F.max("run_start").over(window))
        .withColumn(
            "count", F.sum("count").over(Window.partitionBy(*keys, "run_start"))
        )
        .filter(F.col("count") >= min_rows)
        .drop("count")
    )
    return lookup(df, streak_days, [*keys, date_col], "inner")


def split_by_month(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Split each interval into one row per month, with `month_start` and the `days` covered."""
    months = F.expr(
        f"sequence(trunc({start}, 'month'), trunc({end}, 'month'), INTERVAL 1 MONTH)"
    )
    days = inclusive_days(
        F.greatest(start, "month_start"), F.least(end, F.last_day("month_start"))
    )
    return intervals.withColumn("month_start", F.explode(months)).withColumn(
        "days", days
    )


def concurrent_totals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, **amounts: Column
) -> DataFrame:
    """Sum `amounts` over each key's active intervals at every interval boundary.

    Each total is valid from `day` for `days` days. `days` is null once the last interval has ended.
    """
    boundaries = F.expr(f"map(1L, {start}, -1L, date_add({end}, 1))")
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals.select("*", F.explode(boundaries).alias("sign", "day"))
        .groupBy(*keys, "day")
        .agg(
            *[
                F.sum(F.col("sign") * amount).alias(name)
                for name, amount in amounts.items()
            ]
        )
        .withColumns({name: F.sum(name).over(window) for name in amounts})
        .withColumn("days", F.datediff(F.lead("day").over(window), "day"))
    )

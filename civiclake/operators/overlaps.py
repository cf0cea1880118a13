"""Date interval overlap detection without a pairwise self-join.

Two techniques keep the cost linear for a key with many intervals. First, intervals with the same
dates are grouped into one *period*, so the date range bounds the number of periods per key. Second,
two periods overlap if and only if both cover the later start date, so only start dates need to be
aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.dates import inclusive_days
from civiclake.operators.joins import lookup
from civiclake.operators.ranking import top_per_group
from civiclake.workspace import materialize

_PERIOD_COLUMNS = ("key", "start", "end")


def find_overlaps(
    df: DataFrame, key: str, item: str, start: str, end: str
) -> DataFrame:
    """Find the distinct intervals that overlap an interval of another item with the same key.

    Adds the number of overlapping items (`other_items`), the smallest of them (`least_other_item`)
    and the `longest_overlap` in days. Both ends are inclusive; an item may have several intervals.
    """
    df = df.select(key, item, start, end).toDF("key", "item", "start", "end").distinct()
    stats = _overlap_stats(
        _start_days_covered(materialize(_aggregate_periods(df), "periods"))
    )
    # The stats are computed for a period's first item. Its other items also overlap that item.
    first_item = F.nullif("first", "item")
    return (
        lookup(df, stats.filter("other_items > 0"), _PERIOD_COLUMNS, "inner")
        .select(
            *df.columns,
            "other_items",
            F.least(first_item, "least_other"),
            "longest_overlap"
        )
        .toDF(
            key, item, start, end, "other_items", "least_other_item", "longest_overlap"
        )
    )


def _aggregate_periods(intervals: DataFrame) -> DataFrame:
    """Return each period's two smallest items (`first`, `second`) and item counts (`arrivals`).

    `arrivals` groups the items by the latest end date of their earlier intervals (`reached`), so
    that an item with several overlapping intervals is counted only for the first one.
    """
    preceding_window = (
        Window.partitionBy("key", "item")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    item_counts = (
        intervals.withColumn("reached", F.max("end").over(preceding_window))
        .groupBy(*_PERIOD_COLUMNS, "reached")
        .count()
        .groupBy(*_PERIOD_COLUMNS)
        .agg(F.collect_list(F.struct("reached", "count")).alias("arrivals"))
    )
    smallest_items = (
        top_per_group(intervals, _PERIOD_COLUMNS, ["item"], places=2)
        .groupBy(*_PERIOD_COLUMNS)
        .agg(
            F.min("item").alias("first"),
            F.expr("max(item) FILTER (WHERE place = 2) AS second"),
        )
    )
    return smallest_items.join(item_counts, list(_PERIOD_COLUMNS))


def _count_items_unseen_since(counts_col: str, date_col: str) -> Column:
    """Count the items in `counts_col` with no earlier interval ending on or after `date_col`."""
    unseen = F.filter(
        counts_col, lambda x: x.reached.isNull() | (x.reached < F.col(date_col))
    )
    return F.aggregate(unseen["count"], F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _start_days_covered(periods: DataFrame) -> DataFrame:
    """Expand each period to one row per covered `day` on which any period of its key starts.

    `present` counts the period's own items, excluding those with an earlier interval covering the
    day. `newcomers` counts the items that start on the day and have not yet overlapped the period.
    """
    start_dates = periods.groupBy("key").agg(
        F.sort_array(F.collect_set("start")).alias("days")
    )
    candidate_days = F.slice(
        "days",
        F.array_position("days", F.col("start")).cast("int"),
        inclusive_days("start", "end"),
    )
    start_counts = (
        periods.select("key", F.col("start").alias("day"), F.inline("arrivals"))
        .filter("reached IS NULL OR reached < day")
        .repartition("key", "day")
        .groupBy("key", "day", "reached")
        .agg(F.sum("count").alias("count"))
        .groupBy("key", "day")
        .agg(F.collect_list(F.struct("reached", "count")).alias("starting"))
    )
    return (
        lookup(periods, start_dates, ["key"])
        .select(*periods.columns, F.explode(candidate_days).alias("day"))
        .filter("day <= end")
        .repartition("key", "day")
        .join(start_counts, ["key", "day"], "left")
        .withColumn("present", _count_items_unseen_since("arrivals", "day"))
        .withColumn(
            "newcomers", F.zeroifnull(_count_items_unseen_since("starting", "start"))
        )
        .drop("arrivals", "starting")
    )


def _overlap_stats(period_days: DataFrame) -> DataFrame:
    """Compute `other_items`, `least_other` and `longest_overlap` for each period's first item."""
    window = Window.partitionBy("key", "day")
    first, second = F.col("first"), F.col("second")
    daily_stats = {
        "least": F.min(first).over(window),
        "farthest": F.max(F.struct("end", first)).over(window),
        "present": F.sum("present").over(window),
    }
    is_min_item = first == F.col("least")
    has_max_end = first == F.col("farthest.first")
    runner_up_stats = {
        "next_least": F.min(F.when(is_min_item, second).otherwise(first)).over(window),
        "next_end": F.max(F.when(~has_max_end | second.isNotNull(), F.col("end"))).over(
            window
        ),
    }
    max_other_end = F.when(has_max_end, F.col("next_end")).otherwise(
        F.col("farthest.end")
    )
    min_other_item = F.when(is_min_item, F.col("next_least")).otherwise(F.col("least"))
    return (
        period_days.withColumns(daily_stats)
        .filter("present > 1")
        .withColumns(runner_up_stats)
        .groupBy(*_PERIOD_COLUMNS, first)
        .agg(
            F.expr("sum(IF(day = start, present - 1, newcomers)) AS other_items"),
            F.min(min_other_item).alias("least_other"),
            F.max(inclusive_days("day", F.least("end", max_other_end))).alias(
                "longest_overlap"
            ),
        )
    )

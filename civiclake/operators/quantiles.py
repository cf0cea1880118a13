"""Exact quantiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.joins import lookup
from civiclake.workspace import materialize, materialize_and_measure

MAX_VALUES_PER_TASK = 1_000_000

# Each iteration splits the search range into this many buckets of roughly equal frequency. The
# sketch's rank error is an eighth of a bucket, well within the one-bucket margin on either side.
_SLICES = 256
_SKETCH_ACCURACY = 8 * _SLICES


def with_running_count(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts required by `histogram_percentile`.

    `histogram` has one row per group and value, with the frequency in `count`. The values must come
    from a small range, such as days. Rows with a null value are kept but not counted.
    """
    window = Window.partitionBy(*keys)
    count_sum = F.sum(F.when(F.isnotnull(value_col), F.col("count")))
    return histogram.withColumns(
        {
            "_at_or_below": count_sum.over(window.orderBy(value_col)),
            "_all": count_sum.over(window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative frequency reaches `percent`."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE 100 * _at_or_below >= {percent} * _all)"
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, limit: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Return the `count` of non-null values and their exact `median` for each group.

    Spark's built-in median collects a group's distinct values in one task. For groups with more
    than `limit` values, quantile sketches first narrow the bounds around the median, by a factor of
    about 50 per iteration. Clamping the values to those bounds preserves the median and leaves at
    most `limit` distinct values between them.
    """
    df = df.select(*keys, F.col(value_col).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    large_groups = df.groupBy(*keys).count().filter(F.col("count") > limit)
    if not large_groups.isEmpty():
        bounds = _median_bounds(df, large_groups, keys, limit)
        # `least` and `greatest` skip nulls, so groups without bounds are unchanged.
        df = lookup(df, bounds.select(*keys, "low", "high"), keys).withColumn(
            "value", F.greatest("low", F.least("high", "value"))
        )
    return df.groupBy(*keys).agg(
        F.count("*").alias("count"), F.median("value").alias("median")
    )


def with_median_and_spread(
    df: DataFrame, keys: Sequence[str], value_col: str, limit: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Add the `count`, `median` and `spread` (median absolute deviation) of each row's group.

    The values must not be null. One scan finds the groups with more than `limit` rows, and a second
    scan with a single shuffle handles all other groups. Only large groups are scanned repeatedly.
    """
    large_keys = df.groupBy(*keys).count().filter(F.col("count") > limit).drop("count")
    large_groups, n_large_groups = materialize_and_measure(
        large_keys, "large-groups", F.count("*")
    )
    window = Window.partitionBy(*keys)
    abs_deviation = F.abs(F.col(value_col) - F.col("median"))
    small_groups_df = (
        (lookup(df, large_groups, keys, "anti") if n_large_groups else df)
        .withColumns(
            {
                "count": F.count("*").over(window),
                "median": F.median(value_col).over(window),
            }
        )
        .withColumn("spread", F.median(abs_deviation).over(window))
    )
    if not n_large_groups:
        return small_groups_df
    df = materialize(lookup(df, large_groups, keys, "semi"), "rows-of-large-groups")
    medians = materialize(exact_median(df, keys, value_col, limit), "medians")
    deviations = lookup(df, medians, keys).withColumn("distance", abs_deviation)
    mad_df = exact_median(deviations, keys, "distance", limit).selectExpr(
        *keys, "median AS spread"
    )
    return small_groups_df.unionByName(lookup(df, lookup(medians, mad_df, keys), keys))


def _median_bounds(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Find `low` and `high` enclosing each group's two middle values and at most `limit` others."""
    bounds = groups.selectExpr(*keys, "double(NULL) AS low", "double(NULL) AS high")
    in_bounds = "(value <= low OR value >= high) IS NOT TRUE"
    grid = ", ".join(f"{bucket / _SLICES}D" for bucket in range(_SLICES + 1))
    splits = f"percentile_approx(IF({in_bounds}, value, NULL), array({grid}), {_SKETCH_ACCURACY})"
    # A value's bucket is its rank among the in-bounds values, scaled to the quantile grid.
    first_bucket = f"floor(try_divide(count / 2 - below, within) * {_SLICES}) - 1"
    last_bucket = f"ceil(try_divide(count / 2 + 1 - below, within) * {_SLICES}) + 1"
    exceeds_limit = True
    while exceeds_limit:
        narrowed_bounds = (
            lookup(df, bounds.select(*keys, "low", "high"), keys, "inner")
            .groupBy(*keys, "low", "high")
            .agg(
                F.count("*").alias("count"),
                F.expr("count_if(value <= low) AS below"),
                F.expr(f"count_if({in_bounds}) AS within"),
                F.expr(f"{splits} AS cuts"),
            )
            .selectExpr("*", f"{first_bucket} AS first", f"{last_bucket} AS last")
            .selectExpr(
                *keys,
                "within",
                f"IF(first >= 0, cuts[int(least(first, {_SLICES}))], low) AS low",
                f"IF(last <= {_SLICES}, cuts[int(greatest(last, 0))], high) AS high",
            )
        )
        bounds, exceeds_limit = materialize_and_measure(
            narrowed_bounds, "median-brackets", F.count_if(F.col("within") > limit)
        )
    return bounds

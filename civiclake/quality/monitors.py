"""Dataset-level checks: referential integrity, late-arriving data, drift and column profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.dates import month_label
from civiclake.functions.text import folded
from civiclake.jobs import job
from civiclake.operators.frames import present, quoted, create_small_df, union_all
from civiclake.operators.joins import lookup
from civiclake.operators.quantiles import histogram_percentile, with_running_count
from civiclake.plans.cleaning import SCORE_SCALE
from civiclake.plans.dataset import Dataset
from civiclake.sources.feeds import (
    ENTITIES,
    EVENT_FEEDS,
    FEEDS,
    INDICATORS,
    INGEST_TS,
    MASTER_FEEDS,
    MEASUREMENTS,
    OVERALL_SCORE,
    SURVEYS,
    Feed,
)

# Pairs of (referencing feed, referenced master feed).
FOREIGN_KEY_REFERENCES = (
    (INDICATORS, ENTITIES),
    *[(feed, ENTITIES) for feed in EVENT_FEEDS],
    (MEASUREMENTS, INDICATORS),
)

LATE_AFTER_DAYS = 30
COMPLETENESS_THRESHOLD_PERCENT = 95

# A HyperLogLog sketch of 2^15 registers has a standard error of about 0.6 percent.
_SKETCH_BITS = 15
# Each input split produces one sketch per column. Merging is spread across this many buckets.
_SKETCH_MERGE_BUCKETS = 256


@job
def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys, with their row count, share of rows and a suggested match.

    Joins compare ids exactly, so padding or lower case is enough to orphan a row. The suggestion
    is the smallest master id that matches when padding and case are ignored.
    """
    data = Dataset(spark, data_dir)
    raw_dfs = {feed: data.identified(feed) for feed in FEEDS}

    def select_keys(feed: Feed, master: Feed) -> DataFrame:
        return raw_dfs[feed].selectExpr(
            f"'{feed.name}' AS source_table",
            f"'{master.key}' AS column_name",
            f"{master.key} AS key_value",
        )

    dim_keys = union_all(select_keys(feed, feed) for feed in MASTER_FEEDS).drop(
        "source_table"
    )
    fk_counts = (
        union_all(select_keys(feed, master) for feed, master in FOREIGN_KEY_REFERENCES)
        .groupBy("source_table", "column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
    )
    totals = fk_counts.groupBy("source_table", "column_name").agg(
        F.sum("row_count").alias("total")
    )
    suggestions = dim_keys.groupBy(
        "column_name", folded("key_value").alias("loose")
    ).agg(F.min("key_value").alias("suggested_key"))
    orphans = lookup(
        fk_counts, dim_keys.distinct(), ["column_name", "key_value"], "anti"
    )
    orphans = lookup(orphans, totals, ["source_table", "column_name"])
    orphans = orphans.withColumn("loose", folded("key_value"))
    return lookup(orphans, suggestions, ["column_name", "loose"]).selectExpr(
        "source_table",
        "column_name",
        "key_value",
        "row_count",
        "row_count / total AS row_share",
        "suggested_key",
    )


@job
def dq_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's arrival lag, and the date by which 95 percent of its rows were loaded.

    Lag is the time from a row's business date to its load date; over 30 days is late. Earlier
    months' `complete_on` indicates how long to wait before closing a reporting month.
    """
    data = Dataset(spark, data_dir)
    group_keys = ("source_table", "yyyymm")
    arrivals = union_all(
        data.identified(feed)
        .filter(present(feed.date))
        .select(
            F.lit(feed.name).alias("source_table"),
            month_label(feed.date).alias("yyyymm"),
            F.to_date(INGEST_TS).alias("load_date"),
            F.datediff(F.to_date(INGEST_TS), feed.date).alias("lag"),
        )
        for feed in EVENT_FEEDS
    )
    daily_stats = arrivals.groupBy(*group_keys, "load_date").agg(
        F.count("*").alias("count"),
        F.count_if(F.col("lag") > LATE_AFTER_DAYS).alias("late"),
        F.sum("lag").alias("lag_sum"),
        F.max("lag").alias("lag_max"),
    )
    return (
        with_running_count(daily_stats, group_keys, "load_date")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum("late").alias("late_rows"),
            (F.sum("lag_sum") / F.sum("count")).alias("mean_lag_days"),
            F.max("lag_max").alias("max_lag_days"),
            histogram_percentile("load_date", COMPLETENESS_THRESHOLD_PERCENT).alias(
                "complete_on"
            ),
        )
    )


@job
def dq_score_drift(
    spark: SparkSession, data_dir: str, *, baseline_year: int = 2023
) -> DataFrame:
    """Measure score drift from the baseline year for each channel and subsequent month.

    The metric is the population stability index (PSI) over integer score bins 0 to 10. Each bin
    count is smoothed by adding 0.5, so that an empty bin does not make the index infinite.
    """
    bins = range(int(SCORE_SCALE[0]), int(SCORE_SCALE[1]) + 1)
    bin_shares = [
        F.expr(f"(count_if(bin = {score}) + 0.5D) / (count(*) + {len(bins) / 2}D)")
        for score in bins
    ]
    distributions = (
        Dataset(spark, data_dir)
        .clean(SURVEYS)
        .filter(
            present("response_channel", OVERALL_SCORE)
            & (F.col("year") >= baseline_year)
        )
        .select(
            "response_channel",
            F.when(F.col("year") > baseline_year, F.col("yyyymm")).alias("yyyymm"),
            F.floor(OVERALL_SCORE).alias("bin"),
        )
        .groupBy("response_channel", "yyyymm")
        .agg(F.count("*").alias("surveys"), F.array(*bin_shares).alias("shares"))
    )
    baseline_stats = F.when(F.isnull("yyyymm"), F.struct("surveys", "shares"))
    psi_terms = F.zip_with(
        "shares", "baseline.shares", lambda p, q: (p - q) * F.ln(p / q)
    )
    return (
        distributions.withColumn(
            "baseline",
            F.max(baseline_stats).over(Window.partitionBy("response_channel")),
        )
        .filter(present("yyyymm", "baseline"))
        .select(
            "response_channel",
            "yyyymm",
            "surveys",
            F.col("baseline.surveys").alias("baseline_surveys"),
            F.aggregate(psi_terms, F.lit(0.0), lambda total, term: total + term).alias(
                "drift"
            ),
        )
    )


@job
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, padded values, max length and approximate distinct count.

    Use it to explore a feed before writing cleaning rules. Only the distinct count is approximate.
    """
    data = Dataset(spark, data_dir)
    return union_all(
        profile(data.raw(feed)).select(F.lit(feed.name).alias("source_table"), "*")
        for feed in FEEDS
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute one row of statistics per column, in a single pass that shuffles only sketches."""

    def build_stack_args(index: int, name: str, type_name: str) -> str:
        value = quoted(name)
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        hash_expr = f"IF({value} IS NULL, NULL, xxhash64({value}))"
        if type_name != "string":
            return f"{index}, {hash_expr}, boolean(NULL), int(NULL)"
        return f"{index}, {hash_expr}, trim({value}) <> {value}, length({value})"

    columns = [(index, *column) for index, column in enumerate(df.dtypes)]
    args_sql = ", ".join(build_stack_args(*column) for column in columns)
    column_stats = (
        df.withColumn("lane", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .selectExpr(
            "lane",
            f"stack({len(columns)}, {args_sql}) AS (number, hash, padded, length)",
        )
        .groupBy("number", "lane")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("hash")).alias("null_count"),
            F.count_if("padded").alias("padded_count"),
            F.max("length").alias("max_length"),
            F.hll_sketch_agg("hash", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy("number")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "padded_count")
            ],
            F.max("max_length").alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    schema_df = create_small_df(
        df.sparkSession, columns, "number int, column_name string, type string"
    )
    return (
        schema_df.join(column_stats, "number", "left")
        .fillna(0, ["row_count", "null_count", "padded_count", "distinct_estimate"])
        .withColumn(
            "padded_count", F.when(F.col("type") == "string", F.col("padded_count"))
        )
        .drop("number", "type")
    )

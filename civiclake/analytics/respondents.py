"""Survey respondent reports: cohort retention, distinct counts and frequent respondents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.analytics.performance import with_sector
from civiclake.functions.dates import month_label, month_number, month_start
from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, Lakehouse
from civiclake.sources.feeds import OVERALL_SCORE, SURVEYS
from civiclake.workspace import materialize_and_measure

# A theta sketch of 2^14 hashes takes at most 128 KiB and has a standard error of 0.8 percent.
# Unlike HyperLogLog's, its estimate depends only on the set of values, not on their order.
_SKETCH_BITS = 14

# Each scan task produces a frequent-items sketch, and a single task has to merge them all.
_MAX_SKETCHING_TASKS = 10_000


@job
def satisfaction_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and satisfaction for respondent cohorts, defined by first survey month.

    For each `cohort` and `months_since` offset, returns the share of the cohort that answered a
    survey at any entity, and the mean score of those surveys.
    """
    respondent_months = (
        Dataset(spark, data_dir)
        .clean(SURVEYS)
        .filter(present("beneficiary_id", "survey_date"))
        .groupBy("beneficiary_id", month_number("survey_date").alias("month_no"))
        .agg(
            F.count(OVERALL_SCORE).alias("scores"),
            F.sum(OVERALL_SCORE).alias("score_sum"),
        )
        .withColumn(
            "first_month", F.min("month_no").over(Window.partitionBy("beneficiary_id"))
        )
    )
    # All respondents are active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("first_month"))
    return (
        respondent_months.groupBy("first_month", "month_no")
        .agg(
            F.count("*").alias("active"),
            F.try_divide(F.sum("score_sum"), F.sum("scores")).alias(
                "mean_satisfaction"
            ),
        )
        .select(
            month_label(month_start(F.col("first_month"))).alias("cohort"),
            F.expr("month_no - first_month AS months_since"),
            "active",
            cohort_size.alias("cohort_size"),
            (F.col("active") / cohort_size).alias("return_share"),
            "mean_satisfaction",
        )
    )


@job
def approx_beneficiary_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct respondents per sector for each month and its trailing 12 months.

    Stores one sketch per sector and month, the only input `rolling_distinct_respondents` needs.
    """
    data = Dataset(spark, data_dir)
    responses = data.identified(SURVEYS).filter(
        present("beneficiary_id", "survey_date")
    )
    sketches = (
        with_sector(responses, data)
        .groupBy("sector", F.trunc("survey_date", "month").alias("month"))
        .agg(
            F.count("*").alias("surveys"),
            F.theta_sketch_agg("beneficiary_id", _SKETCH_BITS).alias("respondents"),
        )
    )
    table = Lakehouse(spark, out_dir).side_table(
        GOLD, "respondent_sketches", "A sketch of the respondents per sector and month."
    )
    return rolling_distinct_respondents(table.replace(sketches).read())


def rolling_distinct_respondents(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and rolling 12-month distinct respondents per sector-month with a sketch."""
    same_month_filter = "FILTER (WHERE months_on = 0)"
    return (
        sketches.withColumn("months_on", F.expr("explode(sequence(0, 11))"))
        .groupBy(
            "sector", month_label(F.add_months("month", "months_on")).alias("yyyymm")
        )
        .agg(
            F.expr(f"max(surveys) {same_month_filter} AS surveys"),
            F.expr(
                f"max(theta_sketch_estimate(respondents)) {same_month_filter} AS month_reach"
            ),
            F.theta_sketch_estimate(
                F.theta_union_agg("respondents", _SKETCH_BITS)
            ).alias("year_reach"),
        )
        .filter(present("surveys"))
    )


@job
def approx_frequent_respondents(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Find respondent ids with an implausibly high share of responses, such as service desk logins.

    A fixed-size frequent-items sketch finds candidates with no false negatives. Only candidates
    are then counted individually, so the long tail of infrequent ids is never shuffled.
    """
    ids = Dataset(spark, data_dir).identified(SURVEYS).select("beneficiary_id").dropna()
    # The sketch holds at most 2 / min_share ids, regardless of the number of surveys.
    sketch = ids.coalesce(_MAX_SKETCHING_TASKS).freqItems(
        ["beneficiary_id"], min_share / 2
    )
    candidates = F.broadcast(
        sketch.toDF("ids").select(F.explode("ids").alias("candidate"))
    )
    counts, total = materialize_and_measure(
        ids.join(candidates, F.expr("beneficiary_id = candidate"), "left")
        .groupBy(F.col("candidate").alias("beneficiary_id"))
        .agg(F.count("*").alias("estimated_surveys")),
        "candidate-counts",
        F.zeroifnull(F.sum("estimated_surveys")),
    )
    is_frequent = present("beneficiary_id") & (
        F.col("estimated_surveys") >= min_share * total
    )
    return counts.filter(is_frequent).withColumn(
        "total_surveys", F.lit(total).cast("bigint")
    )

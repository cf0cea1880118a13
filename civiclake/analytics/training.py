"""Staff training analytics: course costs, scheduling overlaps and changes in satisfaction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.analytics.satisfaction import daily_scores
from civiclake.functions.dates import month_label
from civiclake.functions.numbers import is_finite, rate
from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.operators.intervals import concurrent_totals, split_by_month
from civiclake.operators.joins import lookup
from civiclake.operators.overlaps import find_overlaps
from civiclake.plans.dataset import Dataset
from civiclake.sources.feeds import COURSES

# Trimmed, lowercased values that mean no instructor is assigned.
PLACEHOLDER_INSTRUCTORS = ("", "tbd")
COMPARISON_DAYS = 60

_DATE_RANGE_COLUMNS = ("start_date", "end_date")


def _courses_with_valid_dates(dataset: Dataset) -> DataFrame:
    """Return the cleaned courses whose start and end dates are non-null and in order."""
    return dataset.clean(COURSES).filter("end_date >= start_date")


@job
def training_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up courses, completions and cost by year, category and delivery method.

    `depth` is the number of grouping columns that apply to a row (0 for the grand total).
    """
    group_cols = ["year", "training_category", "delivery_method"]
    participants = F.sum("participants")
    completed = F.sum("completed")
    cost = F.sum("total_training_cost")
    return (
        Dataset(spark, data_dir)
        .clean(COURSES)
        .filter(present("completion_rate") & is_finite("total_training_cost"))
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("courses"),
            participants.alias("participants"),
            completed.alias("completed"),
            cost.alias("total_cost"),
            rate(completed, participants).alias("completion_rate"),
            rate(cost, completed).alias("cost_per_completion"),
        )
        .selectExpr("depth", "* EXCEPT (depth)")
    )


@job
def training_cost_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each course's cost by day and sum it per entity and month.

    The fact table assigns a course to its start month, but budgeting needs the cost accrued over
    the months in which it runs.
    """
    courses_df = _courses_with_valid_dates(Dataset(spark, data_dir))
    courses_df = courses_df.filter(
        present("entity_id") & is_finite("total_training_cost")
    )
    return (
        split_by_month(courses_df, *_DATE_RANGE_COLUMNS)
        .groupBy("entity_id", month_label("month_start").alias("yyyymm"))
        .agg(
            F.count("*").alias("courses"),
            F.sum("days").alias("course_days"),
            F.expr("sum(total_training_cost * (days / training_days)) AS accrued_cost"),
        )
    )


@job
def training_instructor_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose dates overlap another course with the same instructor.

    An overlap indicates a double booking or a data error. Names are matched case-insensitively and
    placeholders such as 'TBD' are excluded. Overlaps between versions of one course are ignored.
    """
    bookings_df = (
        _courses_with_valid_dates(Dataset(spark, data_dir))
        .withColumn("instructor", F.lower("instructor_name"))
        .filter(~F.col("instructor").isin(*PLACEHOLDER_INSTRUCTORS))
    )
    return find_overlaps(
        bookings_df, "instructor", "training_id", *_DATE_RANGE_COLUMNS
    ).selectExpr(
        "training_id",
        "instructor",
        *_DATE_RANGE_COLUMNS,
        "other_items AS clashing_courses",
        "least_other_item AS first_clash_id",
        "longest_overlap AS longest_overlap_days",
    )


@job
def training_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest date on which each entity had the most staff in training.

    `busy_days` counts the days with at least one active course. Redelivered courses are
    deduplicated.
    """
    courses_df = (
        _courses_with_valid_dates(Dataset(spark, data_dir))
        .filter(present("entity_id") & (F.col("participants") > 0))
        .select(
            "training_id",
            "entity_id",
            *_DATE_RANGE_COLUMNS,
            F.col("participants").cast("bigint"),
        )
        .distinct()
    )
    concurrent_df = concurrent_totals(
        courses_df,
        ["entity_id"],
        *_DATE_RANGE_COLUMNS,
        staff=F.col("participants"),
        courses=F.lit(1),
    )
    return (
        concurrent_df.groupBy("entity_id")
        .agg(
            F.expr("min_by(struct(staff, day, courses), struct(-staff, day)) AS peak"),
            F.expr("sum(days) FILTER (WHERE courses > 0) AS busy_days"),
        )
        .selectExpr(
            "entity_id",
            "peak.staff AS peak_participants",
            "peak.day AS peak_date",
            "peak.courses AS peak_courses",
            "busy_days",
        )
    )


@job
def training_satisfaction_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an entity's satisfaction in the 60 days before and after each completed course.

    To avoid a range join between courses and surveys, both periods are computed as window sums over
    each entity's daily totals, then looked up by the course's start and end dates.
    """
    dataset = Dataset(spark, data_dir)
    courses_df = (
        _courses_with_valid_dates(dataset)
        .filter(present("entity_id") & (F.lower("training_status") == "completed"))
        .select("training_id", "entity_id", *_DATE_RANGE_COLUMNS)
        .distinct()
    )
    daily_df = daily_scores(dataset).withColumnRenamed("survey_date", "day")

    def aggregate_period(
        prefix: str, anchor_col: str, start_offset: int, end_offset: int
    ) -> DataFrame:
        anchors_df = courses_df.selectExpr(
            "entity_id", f"{anchor_col} AS day", "true AS asked"
        ).distinct()
        window = (
            Window.partitionBy("entity_id")
            .orderBy(F.unix_date("day"))
            .rangeBetween(start_offset, end_offset)
        )
        return (
            daily_df.unionByName(anchors_df, allowMissingColumns=True)
            .withColumns(
                {name: F.sum(name).over(window) for name in ("surveys", "score_sum")}
            )
            .filter("asked")
            .selectExpr(
                "entity_id",
                f"day AS {anchor_col}",
                f"coalesce(surveys, 0) AS {prefix}_surveys",
                f"score_sum / surveys AS {prefix}_mean",
            )
        )

    before_df = aggregate_period("before", "start_date", -COMPARISON_DAYS, -1)
    after_df = aggregate_period("after", "end_date", 1, COMPARISON_DAYS)
    joined_df = lookup(courses_df, before_df, ["entity_id", "start_date"])
    return lookup(joined_df, after_df, ["entity_id", "end_date"])

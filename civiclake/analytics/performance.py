"""Performance against targets by entity, sector and programme.

Measurements are pre-aggregated by key before dimension joins to reduce shuffle volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import finite_or_null, is_finite, share_true
from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.operators.joins import lookup
from civiclake.operators.quantiles import exact_median
from civiclake.operators.ranking import top_per_group
from civiclake.operators.versions import latest_per_key
from civiclake.plans.cleaning import LOADED_AT
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, Lakehouse
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    INDICATORS,
    MEASUREMENTS,
    OVERALL_SCORE,
    SURVEYS,
)
from civiclake.workspace import materialize

MIN_EVALUATED_FOR_RANKING = 10
LEADERBOARD_SIZE = 5


def with_sector(df: DataFrame, data: Dataset) -> DataFrame:
    """Add the current sector of each row's entity, or null if the entity is unknown."""
    return lookup(
        df, data.dimension(ENTITIES).select("entity_id", "sector"), ["entity_id"]
    )


def _target_counts() -> list[Column]:
    """Return aggregates counting total, evaluated and on-target measurements."""
    return [
        F.count("*").alias("measurements"),
        F.count("on_target_flag").alias("judged"),
        F.count_if("on_target_flag").alias("met"),
    ]


def _on_target_share() -> Column:
    return F.try_divide(F.sum("met"), F.sum("judged")).alias("on_target_share")


@job
def kpi_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a monthly rollup of indicator results by entity, by sector and overall.

    `level` distinguishes subtotals from groups with an unknown sector or entity. `judged` counts
    measurements with both an actual value and a target, and is the denominator of `on_target_share`.
    """
    data = Dataset(spark, data_dir)
    variance = finite_or_null("variance_pct_calc")
    per_entity = (
        data.clean(MEASUREMENTS)
        .groupBy("yyyymm", "entity_id")
        .agg(
            *_target_counts(),
            F.sum(variance).alias("variance_sum"),
            F.count(variance).alias("variances"),
        )
    )
    group_cols = ["yyyymm", "sector", "entity_id"]
    level = F.expr(
        "elt(1 + grouping(sector) + grouping(entity_id), 'entity', 'sector', 'all')"
    )
    rollup = (
        with_sector(per_entity, data)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            F.sum("measurements").alias("measurements"),
            F.sum("judged").alias("judged"),
            _on_target_share(),
            F.try_divide(F.sum("variance_sum"), F.sum("variances")).alias(
                "mean_variance_pct"
            ),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )
    table = Lakehouse(spark, out_dir).side_table(
        GOLD,
        "kpi_rollup",
        "Monthly indicator results by entity, by sector and overall.",
    )
    return table.replace(rollup).read()


@job
def entity_monthly_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a monthly scorecard of indicator, satisfaction and training metrics per entity.

    The three feeds are unioned and aggregated once to avoid two outer joins.
    """
    data = Dataset(spark, data_dir)
    keys = ("entity_id", "yyyymm")
    measurements = data.clean(MEASUREMENTS).select(
        *keys, "measurement_id", "on_target_flag"
    )
    surveys = data.clean(SURVEYS).select(
        *keys, "survey_id", OVERALL_SCORE, "would_recommend_flag"
    )
    has_rate = present("completion_rate")
    courses = data.clean(COURSES).select(
        *keys,
        "training_id",
        F.when(has_rate, F.col("completed")).alias("completed"),
        F.when(has_rate, F.col("participants")).alias("participants"),
        finite_or_null("total_training_cost").alias("cost"),
    )
    metrics = (
        measurements.unionByName(surveys, allowMissingColumns=True)
        .unionByName(courses, allowMissingColumns=True)
        .filter(present(*keys))
        .groupBy(*keys)
        .agg(
            F.count("measurement_id").alias("measurements"),
            share_true("on_target_flag").alias("on_target_share"),
            F.count("survey_id").alias("surveys"),
            F.avg(OVERALL_SCORE).alias("mean_satisfaction"),
            share_true("would_recommend_flag").alias("recommend_share"),
            F.count("training_id").alias("courses"),
            F.try_divide(F.sum("completed"), F.sum("participants")).alias(
                "completion_rate"
            ),
            F.sum("cost").alias("training_cost"),
        )
    )
    scorecard = with_sector(metrics, data).select(
        *keys, "sector", *metrics.columns[len(keys) :]
    )
    table = Lakehouse(spark, out_dir).side_table(
        GOLD,
        "entity_monthly_scorecard",
        "Indicator, survey and course results per entity.",
    )
    return table.replace(scorecard).read()


@job
def kpi_sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five entities per sector and year by on-target share.

    An entity needs at least ten measurements evaluated against a target in the year to qualify.
    """
    data = Dataset(spark, data_dir)
    keys = ["sector", "year"]
    entity_stats = (
        data.clean(MEASUREMENTS)
        .filter(present("year"))
        .groupBy("entity_id", "year")
        .agg(
            F.count("on_target_flag").alias("judged"),
            share_true("on_target_flag").alias("on_target_share"),
        )
        .filter(F.col("judged") >= MIN_EVALUATED_FOR_RANKING)
    )
    entities = data.dimension(ENTITIES).select("entity_id", "entity_name_en", "sector")
    eligible = lookup(
        entity_stats, entities.filter(present("sector")), ["entity_id"], "inner"
    )
    order_by = [F.desc("on_target_share"), F.desc("judged"), "entity_id"]
    group_sizes = eligible.groupBy(*keys).agg(F.count("*").alias("competitors"))
    return lookup(
        top_per_group(eligible, keys, order_by, LEADERBOARD_SIZE), group_sizes, keys
    ).select(
        *keys,
        "place",
        "entity_id",
        "entity_name_en",
        "judged",
        "on_target_share",
        "competitors",
    )


@job
def kpi_owner_reporter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results by the sector that owns an indicator and the sector that reports on it."""
    data = Dataset(spark, data_dir)
    sectors = data.dimension(ENTITIES).select("entity_id", "sector")
    owners = lookup(
        data.dimension(INDICATORS).select("indicator_id", "owner_entity_id"),
        sectors.toDF("owner_entity_id", "owner_sector"),
        ["owner_entity_id"],
    )
    series = (
        data.clean(MEASUREMENTS)
        .groupBy("indicator_id", "entity_id")
        .agg(*_target_counts())
    )
    series = lookup(series, owners, ["indicator_id"])
    return (
        lookup(series, sectors.toDF("entity_id", "reporter_sector"), ["entity_id"])
        .groupBy("owner_sector", "reporter_sector")
        .agg(
            F.sum("measurements").alias("measurements"),
            F.count_distinct("indicator_id").alias("indicators"),
            F.expr(
                "sum(IF(entity_id = owner_entity_id, measurements, 0)) AS self_reported"
            ),
            _on_target_share(),
        )
    )


@job
def kpi_program_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report indicator progress from the 2023 baseline to the 2024 target, per programme.

    Uses the owner's latest 2024 measurement of each indicator. A progress of 1 equals the target.
    """
    data = Dataset(spark, data_dir)
    group_cols = ["vision_2030_program"]
    join_keys = ["indicator_id", "owner_entity_id"]
    measurements = (
        data.clean_of_year(MEASUREMENTS, 2024)
        .filter(is_finite("actual_value") & present("entity_id"))
        .withColumnRenamed("entity_id", "owner_entity_id")
        .select(*join_keys, "measurement_date", LOADED_AT, "actual_value")
    )
    latest_values = latest_per_key(
        measurements, join_keys, ["measurement_date", LOADED_AT]
    )
    baseline = finite_or_null("baseline_value_2023")
    target = finite_or_null("target_value_2024")
    progress = lookup(data.dimension(INDICATORS), latest_values, join_keys).select(
        *group_cols,
        F.try_divide(F.col("actual_value") - baseline, target - baseline).alias(
            "progress"
        ),
    )
    progress = materialize(progress, "progress")
    counts = progress.groupBy(*group_cols).agg(
        F.count("*").alias("indicators"),
        F.count("progress").alias("scored"),
        F.count_if(F.col("progress") >= 1).alias("reached"),
    )
    medians = exact_median(progress, group_cols, "progress")
    return lookup(
        counts, medians.selectExpr(*group_cols, "median AS median_progress"), group_cols
    )


@job
def approx_variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the variance per indicator category and year.

    Each estimate is an observed value with a rank error of at most 0.1 percent of the group size.
    """
    data = Dataset(spark, data_dir)
    variances = (
        data.clean(MEASUREMENTS)
        .select("indicator_id", "year", "variance_pct_calc")
        .filter(is_finite("variance_pct_calc"))
    )
    categories = data.dimension(INDICATORS).select("indicator_id", "indicator_category")
    return (
        lookup(variances, categories, ["indicator_id"])
        .groupBy("indicator_category", "year")
        .agg(
            F.count("*").alias("measurements"),
            F.percentile_approx(
                "variance_pct_calc", [0.05, 0.5, 0.95], accuracy=1000
            ).alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )

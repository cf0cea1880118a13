"""Satisfaction survey reports: segments, trends, score correlations and mix adjustment."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.analytics.performance import with_sector
from civiclake.functions.numbers import wilson_interval
from civiclake.functions.text import extract_terms
from civiclake.jobs import job
from civiclake.operators.cubes import cube_with_distinct_count
from civiclake.operators.fitting import additive_effects, least_squares, rake
from civiclake.operators.frames import present
from civiclake.operators.joins import lookup
from civiclake.operators.ranking import top_per_group
from civiclake.plans.dataset import Dataset
from civiclake.sources.feeds import (
    ASPECT_SCORES,
    ASPECTS,
    ENTITIES,
    OVERALL_SCORE,
    SCORES,
    SURVEYS,
)
from civiclake.workspace import materialize

ROLLING_DAYS = 90
MIN_PAIRS_TO_CORRELATE = 3
MIN_SURVEYS_TO_FIT = 50

MAX_DISSATISFIED_SCORE = 4
MIN_TERM_LETTERS = 4
MIN_COMPLAINTS_PER_TERM = 3
TOP_N_COMPLAINT_TERMS = 10

FIT_ITERATIONS = 10
SHRINKAGE_SURVEYS = 5


def daily_scores(data: Dataset) -> DataFrame:
    """Return the count of scored `surveys` and their `score_sum` per entity and `survey_date`."""
    return (
        data.clean(SURVEYS)
        .filter(present("entity_id", "survey_date", OVERALL_SCORE))
        .groupBy("entity_id", "survey_date")
        .agg(F.count("*").alias("surveys"), F.sum(OVERALL_SCORE).alias("score_sum"))
    )


@job
def satisfaction_rolling_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's mean score over the trailing 90 calendar days, for each survey date.

    Surveys are weighted equally, which smooths out low-volume days and campaign peaks.
    """
    rolling_window = (
        Window.partitionBy("entity_id")
        .orderBy(F.unix_date("survey_date"))
        .rangeBetween(1 - ROLLING_DAYS, 0)
    )
    rolling_count = F.sum("surveys").over(rolling_window)
    return daily_scores(Dataset(spark, data_dir)).select(
        "entity_id",
        "survey_date",
        F.col("surveys").alias("day_surveys"),
        rolling_count.alias("rolling_surveys"),
        (F.sum("score_sum").over(rolling_window) / rolling_count).alias("rolling_mean"),
    )


@job
def satisfaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of survey metrics over region, service, channel and year.

    `rolled_up` is a bitmask of the aggregated dimensions: region 8, service 4, channel 2, year 1.
    """
    data = Dataset(spark, data_dir)
    dimensions = ["region", "service_category", "response_channel", "year"]
    regions = data.dimension(ENTITIES).select("entity_id", "region")
    cube = cube_with_distinct_count(
        lookup(data.clean(SURVEYS), regions, ["entity_id"]),
        dimensions,
        "beneficiary_id",
        surveys=F.count("*"),
        scores=F.count(OVERALL_SCORE),
        score_sum=F.sum(OVERALL_SCORE),
        answers=F.count("would_recommend_flag"),
        yes=F.count_if("would_recommend_flag"),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "surveys",
        F.col("members").alias("beneficiaries"),
        F.try_divide("score_sum", "scores").alias("mean_satisfaction"),
        F.try_divide("yes", "answers").alias("recommend_share"),
    )


@job
def recommend_share_vs_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's recommendation share with the rest of its sector, per year.

    Small samples are noisy, so `verdict` is `above` or `below` only if the peer share lies outside
    the entity's 95 percent Wilson interval. It is null if the entity has no peers.
    """
    data = Dataset(spark, data_dir)
    peer_keys = ["sector", "year"]
    response_counts = (
        data.clean(SURVEYS)
        .filter(present("year", "would_recommend_flag"))
        .groupBy("entity_id", "year")
        .agg(
            F.count("*").alias("answers"),
            F.count_if("would_recommend_flag").alias("yes"),
        )
    )
    entity_totals = with_sector(response_counts, data).filter(present("sector"))
    sector_totals = entity_totals.groupBy(*peer_keys).agg(
        F.sum("answers").alias("all_answers"), F.sum("yes").alias("all_yes")
    )
    lower_bound, upper_bound = wilson_interval(F.col("yes"), F.col("answers"))
    peer_share = F.expr("try_divide(all_yes - yes, all_answers - answers)")
    comparison = (
        F.when(lower_bound > peer_share, "above")
        .when(upper_bound < peer_share, "below")
        .when(peer_share.isNotNull(), "alike")
    )
    return lookup(entity_totals, sector_totals, peer_keys).select(
        "entity_id",
        "year",
        "sector",
        "answers",
        F.expr("yes / answers AS recommend_share"),
        lower_bound.alias("share_low"),
        upper_bound.alias("share_high"),
        peer_share.alias("peer_share"),
        comparison.alias("verdict"),
    )


@job
def satisfaction_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the six scores per service, using surveys with both scores.

    Highly correlated scores probably measure the same thing. The Pearson correlation is null for
    fewer than three surveys or a constant score.
    """
    pairs = list(combinations(sorted(SCORES), 2))
    # Adding 0 times the other score propagates nulls, so both are null if either is.
    stack_args = ", ".join(
        f"{a} + 0 * {b}, {b} + 0 * {a}, {i}" for i, (a, b) in enumerate(pairs)
    )
    is_defined = (
        f"count(a) >= {MIN_PAIRS_TO_CORRELATE} AND min(a) < max(a) AND min(b) < max(b)"
    )
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    score_a_names, score_b_names = (F.lit(list(names)) for names in zip(*pairs))
    return (
        Dataset(spark, data_dir)
        .clean(SURVEYS)
        .selectExpr(
            "service_category", f"stack({len(pairs)}, {stack_args}) AS (a, b, pair)"
        )
        .groupBy("service_category", "pair")
        .agg(
            F.count("a").alias("pairs"),
            F.expr(f"IF({is_defined}, {pearson}, NULL) AS correlation"),
        )
        .select(
            "service_category",
            F.get(score_a_names, "pair").alias("score_a"),
            F.get(score_b_names, "pair").alias("score_b"),
            "pairs",
            "correlation",
        )
    )


@job
def satisfaction_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the overall score on the five aspect scores, per service with 50 or more surveys.

    Each coefficient is the change in overall satisfaction per extra point on that aspect, showing
    where improvements have the most impact. All estimates are null if there is no unique solution.
    """
    surveys = (
        Dataset(spark, data_dir)
        .clean(SURVEYS)
        .filter(present("service_category", *SCORES))
    )
    return (
        least_squares(surveys, ["service_category"], OVERALL_SCORE, ASPECT_SCORES)
        .filter(F.col("count") >= MIN_SURVEYS_TO_FIT)
        .withColumnsRenamed({"count": "surveys", **dict(zip(ASPECT_SCORES, ASPECTS))})
    )


@job
def satisfaction_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten comment terms per service by their share of surveys scoring 4 or less.

    A term has at least four letters, counts once per comment, and must occur in at least three
    low-scoring surveys. The ranking highlights the main sources of dissatisfaction.
    """
    term_stats = (
        Dataset(spark, data_dir)
        .clean(SURVEYS)
        .filter(present("service_category", "additional_comments", OVERALL_SCORE))
        .withColumn(
            "term", F.explode(extract_terms("additional_comments", MIN_TERM_LETTERS))
        )
        .groupBy("service_category", "term")
        .agg(
            F.count("*").alias("surveys"),
            F.count_if(F.col(OVERALL_SCORE) <= MAX_DISSATISFIED_SCORE).alias(
                "low_surveys"
            ),
        )
        .filter(F.col("low_surveys") >= MIN_COMPLAINTS_PER_TERM)
        .withColumn("low_share", F.col("low_surveys") / F.col("surveys"))
    )
    order_by = [F.desc("low_share"), F.desc("low_surveys"), "term"]
    return top_per_group(
        term_stats, ["service_category"], order_by, TOP_N_COMPLAINT_TERMS
    ).select("service_category", "place", "term", "surveys", "low_surveys", "low_share")


@job
def satisfaction_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's mean score adjusted for service mix and respondent bias.

    A score is modelled as the overall mean plus service, respondent and entity effects.
    """
    factors = ("service_category", "beneficiary_id", "entity_id")
    cells = (
        Dataset(spark, data_dir)
        .clean(SURVEYS)
        .filter(present(*factors, OVERALL_SCORE))
        .groupBy(*factors)
        .agg(F.count("*").alias("count"), F.sum(OVERALL_SCORE).alias("score_sum"))
    )
    mean_score = F.try_divide(F.sum("score_sum"), F.sum("count"))
    cells = materialize(cells, "score-cells")
    overall_mean = F.lit(cells.agg(mean_score).first()[0]).cast("double")
    cells = cells.withColumn(
        "deviation", F.col("score_sum") - F.col("count") * overall_mean
    )
    effects = additive_effects(cells, factors, SHRINKAGE_SURVEYS, FIT_ITERATIONS)[
        "entity_id"
    ]
    entity_stats = cells.groupBy("entity_id").agg(
        F.sum("count").alias("surveys"), mean_score.alias("raw_mean")
    )
    return lookup(entity_stats, effects, ["entity_id"]).select(
        *entity_stats.columns,
        (overall_mean + F.col("entity_id_effect")).alias("adjusted_mean"),
    )


@job
def survey_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake each year's surveys to the all-year marginals of respondent type, service and channel."""
    attributes = ["beneficiary_type", "service_category", "response_channel"]
    cells = (
        Dataset(spark, data_dir)
        .clean(SURVEYS)
        .filter(present("year", *attributes))
        .groupBy("year", *[F.lower(name).alias(name) for name in attributes])
        .count()
    )
    return rake(cells, "year", attributes, FIT_ITERATIONS).withColumnRenamed(
        "count", "surveys"
    )

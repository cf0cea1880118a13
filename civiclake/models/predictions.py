"""Models that train on rows before a cutoff date and score rows on or after it."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.analytics.series import SERIES_KEYS, series_window, latest_monthly_values
from civiclake.functions.numbers import clamp, finite_or_null
from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import Lakehouse
from civiclake.sources.feeds import COURSES, SCORES, SURVEYS
from civiclake.workspace import materialize

_NUM_HASH_FEATURES = 256
_REG_PARAM = 0.001
_MAX_ITERATIONS = 20
# Probability or rate to predict when there is no training data.
_FALLBACK_SCORE = 0.5


def fit_and_score(
    df: DataFrame,
    estimator: Estimator,
    model_dir: str,
    numeric_features: Mapping[str, Column],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit on the rows that have a `label` and are not `held_out`, then score the held-out rows.

    The fitted pipeline is saved to a new folder in `model_dir` and reloaded to compute each row's
    `estimate` in [0, 1]. Each numeric feature gets a missing-value indicator. Categorical features
    are hashed to avoid collecting their distinct values.
    """
    features = {}
    for name, value in numeric_features.items():
        features[f"{name}_value"] = F.coalesce(value.cast("double"), F.lit(0.0))
        features[f"{name}_missing"] = value.isNull()
    df = df.withColumns(features)
    train_df = df.filter("NOT held_out AND label IS NOT NULL")
    holdout_df = df.filter("held_out")
    if train_df.isEmpty():
        return holdout_df.withColumn("estimate", F.lit(_FALLBACK_SCORE))

    stages, input_cols = [], list(features)
    if categorical_cols:
        hasher = FeatureHasher(numFeatures=_NUM_HASH_FEATURES, outputCol="categories")
        stages = [hasher.setInputCols(list(categorical_cols))]
        input_cols = [*input_cols, "categories"]
    stages += [VectorAssembler(inputCols=input_cols, outputCol="features"), estimator]
    path = f"{model_dir}/{uuid.uuid4().hex}"
    Pipeline(stages=stages).fit(train_df).save(path)

    scored_df = PipelineModel.load(path).transform(holdout_df)
    if "probability" in scored_df.columns:
        return scored_df.withColumn(
            "estimate", vector_to_array(F.col("probability"))[1]
        )
    return scored_df.withColumn("estimate", clamp(F.col("prediction"), 0.0, 1.0))


def _classifier() -> Estimator:
    return LogisticRegression(regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=1e-4)


def _model_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{Lakehouse(spark, out_dir).root}/models/{name}"


@job
def recommend_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: str = "2025-01-01",
) -> DataFrame:
    """Predict from a survey's six scores whether the respondent would recommend the service.

    Surveys with a missing or unparseable answer are scored too.
    """
    surveys_df = Dataset(spark, data_dir).clean(SURVEYS).filter(present("survey_date"))
    surveys_df = surveys_df.withColumns(
        {
            "label": F.col("would_recommend_flag").cast("double"),
            "held_out": F.col("survey_date") >= score_from,
        }
    )
    score_features = {name: F.col(name) for name in SCORES}
    model_dir = _model_dir(spark, out_dir, "recommend")
    scored_df = fit_and_score(surveys_df, _classifier(), model_dir, score_features)
    return scored_df.selectExpr(
        "survey_id", "survey_date", "would_recommend_flag", "estimate AS probability"
    )


@job
def kpi_miss_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: str = "2025-01-01",
) -> DataFrame:
    """Predict whether a KPI series will miss its new target, given that target and its history.

    Trains a logistic regression on the points before `score_from`. Returns each later point that
    has a predecessor, with its predicted `risk` and whether it actually `missed`.
    """
    actual = F.col("actual_value")
    target = F.col("target_value")
    window = series_window()
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = window.rowsBetween(-3, -1)
    history_features = {
        "miss_share": F.avg((actual < target).cast("int")).over(history_window),
        "mean_lead": F.avg(_scaled_margin(actual, target)).over(history_window),
        "recent_lead": F.avg(_scaled_margin(actual, target)).over(recent_window),
        "last_lead": F.lag(_scaled_margin(actual, target)).over(window),
        "last_value_lead": _scaled_margin(F.lag(actual).over(window), target),
    }
    features_df = (
        latest_monthly_values(Dataset(spark, data_dir), "actual_value", "target_value")
        .withColumns(history_features)
        .filter(present("miss_share"))
        .withColumn("label", (actual < target).cast("double"))
        .withColumn("held_out", F.col("measurement_date") >= score_from)
    )
    scored_df = fit_and_score(
        materialize(features_df, "series-history"),
        _classifier(),
        _model_dir(spark, out_dir, "miss_risk"),
        {name: F.col(name) for name in history_features},
    )
    return scored_df.selectExpr(
        *SERIES_KEYS, "measurement_date", "label = 1 AS missed", "estimate AS risk"
    )


def _scaled_margin(value: Column, target: Column) -> Column:
    """Scale the relative margin over `target` to [-1, 1]; a 20% margin maps to nearly 1."""
    relative_margin = F.try_divide(value - target, F.abs(target))
    return F.coalesce(F.tanh(10 * relative_margin), F.signum(value - target))


@job
def training_completion_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score_from: str = "2025-01-01",
) -> DataFrame:
    """Predict a completed course's completion rate from features known at planning time.

    Trains a linear regression on the type, size and cost of courses that started before
    `score_from`. Returns each later course with its actual and predicted rate.
    """
    categorical_cols = ("training_type", "delivery_method", "training_category")
    numeric_cols = (
        "duration_hours",
        "training_days",
        "participants",
        "cost_per_participant",
    )
    courses_df = (
        Dataset(spark, data_dir)
        .clean(COURSES)
        .filter(
            "lower(training_status) = 'completed' AND completion_rate BETWEEN 0 AND 1"
        )
        .filter(present("start_date"))
        .withColumns(
            {
                name: F.regexp_replace(F.lower(name), r"(?U)\s", "")
                for name in categorical_cols
            }
        )
        .withColumn("label", F.col("completion_rate"))
        .withColumn("held_out", F.col("start_date") >= score_from)
    )
    scored_df = fit_and_score(
        courses_df,
        LinearRegression(regParam=_REG_PARAM, solver="normal"),
        _model_dir(spark, out_dir, "completion"),
        {name: F.log1p(F.abs(finite_or_null(name))) for name in numeric_cols},
        categorical_cols,
    )
    return scored_df.selectExpr(
        "training_id", "start_date", "completion_rate", "estimate AS predicted_rate"
    )

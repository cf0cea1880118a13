"""Measurement data quality: reconciliation, outliers, verification lag and audit sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import is_finite
from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.operators.quantiles import (
    histogram_percentile,
    with_median_and_spread,
    with_running_count,
)
from civiclake.operators.ranking import random_positions
from civiclake.plans.dataset import Dataset
from civiclake.sources.feeds import MEASUREMENTS

VARIANCE_TOLERANCE_POINTS = 0.5

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_TO_Z = 0.6745
OUTLIER_Z_THRESHOLD = 3.5
MIN_ROWS_FOR_OUTLIERS = 8

_ID_COLUMNS = ("measurement_id", "indicator_id", "entity_id", "measurement_date")


def _with_computed_variance(data: Dataset) -> DataFrame:
    """Return measurements whose `variance_pct_calc` has finite inputs and a nonzero target."""
    has_finite_inputs = is_finite("actual_value") & is_finite("target_value")
    return data.clean(MEASUREMENTS).filter(
        has_finite_inputs & (F.col("target_value") != 0)
    )


@job
def kpi_variance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List measurements whose supplied and computed variances differ by over 0.5 percentage points.

    Such a `gap` indicates a different formula or a data entry error at the source. `opposite_sign`
    flags the most severe case, where one variance is above target and the other below.
    """
    return (
        _with_computed_variance(Dataset(spark, data_dir))
        .selectExpr(
            *_ID_COLUMNS,
            "variance_percentage AS supplied_pct",
            "variance_pct_calc AS computed_pct",
            "variance_percentage - variance_pct_calc AS gap",
            "sign(variance_percentage) * sign(variance_pct_calc) < 0 AS opposite_sign",
        )
        .filter((F.abs("gap") > VARIANCE_TOLERANCE_POINTS) & is_finite("supplied_pct"))
    )


@job
def kpi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag variances far from their indicator's median as likely data entry errors.

    The modified z-score uses the median absolute deviation (MAD), which is robust to outliers.
    """
    variances = _with_computed_variance(Dataset(spark, data_dir)).filter(
        present("indicator_id")
    )
    variances = variances.selectExpr(*_ID_COLUMNS, "variance_pct_calc AS variance_pct")
    deviation = F.col("variance_pct") - F.col("median_pct")
    return (
        with_median_and_spread(variances, ["indicator_id"], "variance_pct")
        .filter(F.col("count") >= MIN_ROWS_FOR_OUTLIERS)
        .selectExpr(*variances.columns, "median AS median_pct", "spread")
        .withColumn("robust_z", F.try_divide(MAD_TO_Z * deviation, "spread"))
        .filter(F.abs("robust_z") > OUTLIER_Z_THRESHOLD)
    )


@job
def kpi_verification_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measurement verification coverage and lag by data source and year.

    Verifications dated before their measurement are counted but excluded from the lag statistics.
    """
    group_cols = ["data_source", "year"]
    histogram = (
        Dataset(spark, data_dir)
        .clean(MEASUREMENTS)
        .filter(present("measurement_date"))
        .groupBy(
            *group_cols, F.datediff("verified_date", "measurement_date").alias("lag")
        )
        .count()
        .withColumn("days", F.expr("IF(lag >= 0, lag, NULL)"))
    )
    return (
        with_running_count(histogram, group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("measurements"),
            F.expr("sum(IF(lag IS NULL, count, 0)) AS unverified"),
            F.expr("sum(IF(lag < 0, count, 0)) AS predated"),
            F.expr(
                "try_divide(sum(days * count), sum(IF(lag >= 0, count, 0))) AS mean_days"
            ),
            histogram_percentile("days", 50).alias("p50_days"),
            histogram_percentile("days", 90).alias("p90_days"),
        )
    )


@job
def audit_sample_measurements(
    spark: SparkSession, data_dir: str, *, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a sample of measurement ids for manual audit, stratified by entity and year.

    Each stratum contributes 1 / `one_in` of its ids, rounded up. The sample is deterministic for
    the same ids and `seed`. `weight` scales findings to the stratum.
    """
    stratum_cols = ["entity_id", "year"]
    ids = (
        Dataset(spark, data_dir)
        .clean(MEASUREMENTS)
        .filter(present(*stratum_cols))
        .select(*stratum_cols, "measurement_id")
        .distinct()
    )
    return (
        random_positions(ids, stratum_cols, seed)
        .withColumn("draws", F.ceil(F.col("group_size") / one_in))
        .filter("position <= draws")
        .selectExpr(
            *stratum_cols,
            "int(position) AS draw_no",
            "measurement_id",
            "group_size AS stratum_size",
            "group_size / draws AS weight",
        )
    )

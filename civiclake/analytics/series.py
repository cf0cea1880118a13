"""Indicator time series. A series holds one entity's measurements of one indicator.

Measurements are first reduced to one point per series and month, so window partition size is
bounded by the number of months, regardless of reporting frequency.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from civiclake.functions.dates import month_label, month_number, month_start
from civiclake.functions.numbers import is_finite
from civiclake.jobs import job
from civiclake.operators.frames import present
from civiclake.operators.joins import lookup
from civiclake.operators.versions import latest_per_key
from civiclake.plans.cleaning import LOADED_AT
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import GOLD, Lakehouse
from civiclake.sources.feeds import INDICATORS, MEASUREMENTS

SERIES_KEYS = ("indicator_id", "entity_id")

# Reporting period length in months for each frequency.
PERIOD_MONTHS = {"monthly": 1, "quarterly": 3, "semi-annual": 6, "annual": 12}

MIN_STREAK_POINTS = 3
MIN_TREND_POINTS = 6
SNAPSHOT_VALID_MONTHS = 12


def filter_valid_measurements(measurements: DataFrame, *value_cols: str) -> DataFrame:
    """Keep measurements with a non-null id, series keys and date, and finite `value_cols`."""
    is_valid = present(MEASUREMENTS.key, *SERIES_KEYS, "measurement_date")
    for name in value_cols:
        is_valid &= is_finite(name)
    return measurements.filter(is_valid)


def latest_monthly_values(data: Dataset, *value_cols: str) -> DataFrame:
    """Return the latest valid `value_cols` per series and `month_no`, breaking ties by last load."""
    measurements = filter_valid_measurements(
        data.clean(MEASUREMENTS), *value_cols
    ).select(
        *SERIES_KEYS,
        month_number("measurement_date").alias("month_no"),
        "measurement_date",
        LOADED_AT,
        *value_cols,
    )
    points = latest_per_key(
        measurements, [*SERIES_KEYS, "month_no"], ["measurement_date", LOADED_AT]
    )
    return points.drop(LOADED_AT)


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("month_no")


@job
def kpi_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly point with the series' previous point and the same month a year earlier.

    `months_since` is the gap to the previous point and can be any length. `year_ago_value`, which
    controls for seasonality, is null unless that exact month has a point.
    """
    window = series_window()
    value = F.col("actual_value")
    previous = F.lag(value).over(window)
    return latest_monthly_values(Dataset(spark, data_dir), "actual_value").select(
        *SERIES_KEYS,
        month_label("measurement_date").alias("yyyymm"),
        value,
        previous.alias("previous_value"),
        (F.col("month_no") - F.lag("month_no").over(window)).alias("months_since"),
        (F.try_divide(value - previous, F.abs(previous)) * 100).alias("change_pct"),
        F.first(value).over(window.rangeBetween(-12, -12)).alias("year_ago_value"),
    )


@job
def kpi_off_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more points below target to identify sustained underperformance.

    Missing months do not end a streak. A streak is `ongoing` if it includes the series' last point.
    """
    points = latest_monthly_values(
        Dataset(spark, data_dir), "actual_value", "target_value"
    )
    window = series_window()
    is_on_target = F.col("actual_value") >= F.col("target_value")
    return (
        points.withColumn("met_so_far", F.count_if(is_on_target).over(window))
        .withColumn("is_last", F.lead("month_no").over(window).isNull())
        .filter(~is_on_target)
        .groupBy(*SERIES_KEYS, "met_so_far")
        .agg(
            F.min("measurement_date").alias("first_date"),
            F.max("measurement_date").alias("last_date"),
            F.count("*").alias("points"),
            F.expr("sum(target_value - actual_value) AS total_shortfall"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("points") >= MIN_STREAK_POINTS)
        .drop("met_so_far")
    )


@job
def kpi_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing reporting periods between each series' first and last measurement.

    The indicator's current frequency divides each calendar year into periods. Series with an
    unknown indicator or frequency are excluded because they have no known reporting schedule.
    """
    data = Dataset(spark, data_dir)
    period_map = F.map_from_arrays(
        F.lit(list(PERIOD_MONTHS)), F.lit(list(PERIOD_MONTHS.values()))
    )
    frequencies = data.dimension(INDICATORS).select(
        "indicator_id",
        F.try_element_at(period_map, F.lower("measurement_frequency")).alias(
            "period_months"
        ),
    )
    measurements = lookup(
        filter_valid_measurements(data.clean(MEASUREMENTS)).select(
            *SERIES_KEYS, "measurement_date"
        ),
        frequencies.filter(present("period_months")),
        ["indicator_id"],
        "inner",
    )
    month = month_number("measurement_date")
    step = F.col("period_months")
    missing_periods = F.sequence(
        F.col("month_no") + step, F.col("next_reported") - step, step
    )
    return (
        measurements.groupBy(
            *SERIES_KEYS, step, (month - F.pmod(month, step)).alias("month_no")
        )
        .agg(F.max("measurement_date").alias("last_reported"))
        .withColumn("next_reported", F.lead("month_no").over(series_window()))
        .filter("next_reported > month_no + period_months")
        .withColumn("missing", F.explode(missing_periods))
        .select(
            *SERIES_KEYS,
            month_start(F.col("missing")).alias("period_start"),
            step,
            "last_reported",
        )
    )


@job
def kpi_monthly_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a monthly snapshot of every series, forward-filling values less than a year old.

    This makes monthly, quarterly and annual series comparable in any month. The snapshot ends at
    the latest month reported by any series.
    """
    data = Dataset(spark, data_dir)
    measurements = filter_valid_measurements(data.clean(MEASUREMENTS), "actual_value")
    last_month = measurements.select(month_number(F.max("measurement_date"))).scalar()
    valid_until = F.least(
        F.lead("month_no").over(series_window()) - 1,
        F.col("month_no") + (SNAPSHOT_VALID_MONTHS - 1),
        F.col("last_month"),
    )
    snapshot = (
        latest_monthly_values(data, "actual_value")
        .withColumn("last_month", last_month)
        .withColumn("valid_until", valid_until)
        .withColumn(
            "age_months", F.expr("explode(sequence(0, valid_until - month_no))")
        )
        .select(
            *SERIES_KEYS,
            month_label(F.add_months("measurement_date", "age_months")).alias("yyyymm"),
            "actual_value",
            F.col("measurement_date").alias("measured_on"),
            "age_months",
        )
    )
    table = Lakehouse(spark, out_dir).side_table(
        GOLD,
        "kpi_monthly_snapshot",
        "The last known value of every series, month by month.",
    )
    return table.replace(snapshot).read()


@job
def kpi_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series with six or more points and extrapolate it by a year.

    Missing months count as elapsed time. `fitted_last` is the fitted value for the last reported
    month, and `forecast` is the projected value 12 months later if the trend continues.
    """
    return (
        latest_monthly_values(Dataset(spark, data_dir), "actual_value")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("points"),
            month_label(F.max("measurement_date")).alias("last_month"),
            F.avg("actual_value").alias("mean"),
            F.regr_slope("actual_value", "month_no").alias("slope"),
            (F.max("month_no") - F.avg("month_no")).alias("months_past_mean"),
        )
        .filter(F.col("points") >= MIN_TREND_POINTS)
        .selectExpr(
            *SERIES_KEYS,
            "points",
            "last_month",
            "mean + slope * months_past_mean AS fitted_last",
            "mean + slope * (months_past_mean + 12) AS forecast",
        )
    )

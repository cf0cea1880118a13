"""Small-file compaction of a raw table built from daily appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import month_label
from civiclake.jobs import job
from civiclake.operators.frames import create_small_df
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import BRONZE, Lakehouse
from civiclake.sources.compaction import compact, count_files, row_position_salt
from civiclake.sources.feeds import INGEST_TS, SURVEYS

_DAYS_PER_MONTH = 31


@job
def compact_small_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows_per_file: int = 500_000,
) -> DataFrame:
    """Write raw surveys partitioned by load month, simulating daily appends, then compact them.

    Returns each month's row count after compaction and its file counts before and after.
    """
    table = Lakehouse(spark, out_dir).side_table(
        BRONZE,
        "surveys_by_load_month",
        "Raw surveys by load month.",
        partition_by="load_month",
    )
    daily_df = _repartition_by_load_day(
        Dataset(spark, data_dir).raw(SURVEYS), rows_per_file
    )
    daily_df = daily_df.withColumn("load_month", month_label(F.to_date(INGEST_TS)))
    stats_before = count_files(table.replace(table.write(daily_df, rebalance=False)))
    compact(table)
    stats_after = count_files(table)
    file_counts_df = create_small_df(
        spark,
        [
            (month, stats_before[month].files, stats_after[month].files)
            for month in stats_before
        ],
        "load_month string, files_before bigint, files_after bigint",
    )
    # Track each month's load days in a bitmask to avoid a second distinct count.
    day_bitmask = F.bit_or(F.expr(f"shiftleft(1L, day({INGEST_TS}))"))
    return (
        table.read()
        .groupBy("load_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("survey_id").alias("survey_count"),
            F.bit_count(day_bitmask).alias("load_days"),
        )
        .join(file_counts_df, "load_month")
    )


def _repartition_by_load_day(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Put each load day of a month in its own partition, salting large days across several."""
    day = F.to_date(INGEST_TS)
    tasks_per_day = dict(
        df.groupBy(day).agg(F.ceil(F.count("*") / rows_per_file)).collect()
    )
    large_days = {
        load_day: count for load_day, count in tasks_per_day.items() if count > 1
    }
    salt = F.lit(0)
    if large_days:
        salt_buckets = F.map_from_arrays(
            F.lit(list(large_days)), F.lit(list(large_days.values()))
        )
        salt = F.zeroifnull(
            F.pmod(row_position_salt(), F.try_element_at(salt_buckets, day))
        )
    partition_id = salt * _DAYS_PER_MONTH + F.day(day) - 1
    return df.repartitionById(
        _DAYS_PER_MONTH * max(tasks_per_day.values(), default=1), partition_id
    )

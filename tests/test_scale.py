"""Tests that query plans scale to large and skewed datasets."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from civiclake.analytics.assurance import kpi_outliers
from civiclake.analytics.satisfaction import satisfaction_rolling_90d
from civiclake.maintenance.compaction import compact_small_files
from civiclake.operators.joins import lookup
from civiclake.operators.quantiles import with_median_and_spread
from civiclake.operators.versions import latest_per_key
from civiclake.plans.dataset import Dataset
from civiclake.plans.gold import fact_training_programs
from civiclake.sources.feeds import MEASUREMENTS, SURVEYS
from civiclake.workspace import shared_folder
from tests import made_up
from tests.support import assert_same_rows, executed_plan, recorded_plans, settings

# Makes a few megabytes behave like a table that is too large to broadcast.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, hot_key):
    ids_df = spark.range(0, 300_000, 1, 16)
    df = ids_df.selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key", "xxhash64(id) AS value"
    )
    dimension_df = latest_per_key(
        ids_df.selectExpr("id % 5000 AS key", "id"), ["key"], ["id"]
    )
    joined_df = lookup(df, dimension_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    agg_df = joined_df.groupBy("key").agg(
        F.collect_set("task").alias("tasks"), F.max("value")
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in executed_plan(agg_df)
        assert max(len(row.tasks) for row in agg_df.collect()) >= 8


def test_cleaning_avoids_shuffles_and_python_udfs(spark, folder_of):
    plan = executed_plan(Dataset(spark, folder_of("awkward")).clean(SURVEYS))
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(survey_id)]" in plan


def test_report_prunes_unused_columns(spark, folder_of):
    plan = executed_plan(satisfaction_rolling_90d(spark, folder_of("awkward")))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.sub(r"#\d+", "", scanned_columns).split(",") == [
        "survey_id",
        "entity_id",
        "survey_date",
        "overall_satisfaction_score",
    ]


def test_month_filter_prunes_fact_table_partitions(spark, folder_of):
    fact_df = fact_training_programs(spark, folder_of("awkward"))
    plan = executed_plan(fact_df.filter("yyyymm = '2024-03'"))
    assert re.search(r"PartitionFilters: \[[^\]]*yyyymm#\d+ = 2024-03", plan)


def test_year_filter_is_pushed_down_to_raw_scan(spark, folder_of):
    year_df = Dataset(spark, folder_of("awkward")).clean_of_year(MEASUREMENTS, 2024)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(measurement_date,2024-01-01)" in executed_plan(
            year_df
        )


def test_kpi_outliers_uses_two_file_scans(spark, folder_of):
    with recorded_plans(spark) as plans:
        plans.append(executed_plan(kpi_outliers(spark, folder_of("awkward"))))
    assert "".join(plans).count("FileScan") == 2


def test_median_and_spread_are_independent_of_group_size_threshold(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 20) AS key", "sqrt(id) number"
    )
    split_df, unsplit_df = (
        with_median_and_spread(df, ["key"], "number", n) for n in (200, 10_000)
    )
    assert_same_rows(split_df, unsplit_df)


def test_large_ingest_day_is_written_by_multiple_tasks(spark, tmp_path):
    ingest_timestamps = [datetime(2024, 1, 31)] * 90 + [datetime(2024, 1, 1)] * 10
    surveys = [{"survey_id": "S", "_ingest_ts": ts} for ts in ingest_timestamps]
    folder = made_up.write_tables(tmp_path, {SURVEYS.name: surveys})
    monthly_stats_df = compact_small_files(spark, folder, rows_per_file=30)
    assert_same_rows(monthly_stats_df, [("2024-01", 100, 1, 2, 4, 1)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))

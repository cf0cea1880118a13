"""Tests that cube partition sizes stay bounded as the input grows."""

from pyspark.sql import functions as F

from civiclake.operators import cubes
from tests.support import assert_same_rows, executed_plan


def test_rollup_partition_count_scales_with_member_count(spark, monkeypatch):
    monkeypatch.setattr(cubes, "MEMBERSHIPS_PER_TASK", 40)
    num_tasks = spark.sparkContext.defaultParallelism + 5
    df = spark.range(10 * num_tasks).selectExpr(
        "id % 7 a", "nullif(id % 2, 0) b", "id DIV 2 AS who"
    )
    cube_df = cubes.cube_with_distinct_count(df, ["a", "b"], "who", total=F.count("*"))
    assert f", {num_tasks}), REPARTITION_BY_NUM" in executed_plan(cube_df)
    expected_df = df.cube("a", "b").agg(
        F.grouping_id(), F.count("*"), F.count_distinct("who")
    )
    assert_same_rows(
        cube_df.select("a", "b", "rolled_up", "total", "members"), expected_df
    )

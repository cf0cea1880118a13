"""Tests that large fact tables are joined and written with a single shuffle."""

import re
from datetime import date, datetime

from pyspark.sql import functions as F

from civiclake.maintenance.incremental_refresh import refresh_incrementally
from civiclake.operators.blocks import BLOCK_COLUMN, Blocks
from civiclake.operators.joins import join_dimensions
from civiclake.plans import fact_files, star
from civiclake.plans.cleaning import clean
from civiclake.plans.lakehouse import BRONZE, GOLD, SILVER
from civiclake.sources.feeds import ENTITIES, FEEDS, INDICATORS, MEASUREMENTS
from tests.made_up import make_raw_df
from tests.support import assert_same_rows, executed_plan, recorded_plans, settings


def test_blocks_colocate_two_dimension_joins_and_split_skewed_key(spark):
    fact_df = spark.range(1200).selectExpr(
        "id",
        "nullif(string(id % 2), '0') month",
        "IF(id < 600, NULL, id % 97) a",
        "id % 13 b",
    )
    dimensions = {
        k: spark.range(11).selectExpr(f"nullif(id, 0) {k}", f"id {k}_name")
        for k in "ab"
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        blocks = Blocks(fact_df, "a", ["id"], 100, within="month")
        joined_df = join_dimensions(blocks.rows, dimensions, blocks.lookup)
        assert_same_rows(
            joined_df.drop(BLOCK_COLUMN), join_dimensions(fact_df, dimensions)
        )
        assert executed_plan(joined_df).count("ShuffledHashJoin") == 2
        with_partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
        tasks = (
            with_partition_id_df.groupBy("task", BLOCK_COLUMN, "month")
            .count()
            .collect()
        )
    assert len(tasks) == 12 and all(
        task == block and size < 200 for task, block, _, size in tasks
    )


def test_multi_file_facts_match_plain_join_after_build_and_restatement(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(fact_files, "ROWS_PER_FILE", 8)
    measurements = [
        {
            "measurement_id": f"M{n}",
            "entity_id": ["E1", "E1", "E2", "unknown", None][n % 5],
            "indicator_id": ["I1", None][n % 2],
            "measurement_date": date(2024, 1, 1) if n % 3 else None,
        }
        for n in [*range(30), 1, 1]
    ]
    lake.set_fact_buckets(2)
    for year, feeds in {
        2024: FEEDS,
        2025: (ENTITIES, INDICATORS, MEASUREMENTS),
    }.items():
        attrs = {"_ingest_ts": datetime(year, 1, 1), "status": f"as of {year}"}
        rows_by_feed = {
            ENTITIES: [
                {"entity_id": "E1", **attrs},
                {"entity_id": f"E{year - 2022}", **attrs},
            ],
            INDICATORS: [{"indicator_id": "I1", **attrs}],
            MEASUREMENTS: measurements,
        }
        for feed in feeds:
            lake.table(BRONZE, feed).append(
                make_raw_df(spark, feed, *rows_by_feed.get(feed, ()))
            )
        refresh_incrementally(lake)
        expected_df = star.fact(
            MEASUREMENTS, lake.read(SILVER, MEASUREMENTS), lake.dimension
        )
        assert_same_rows(lake.read(GOLD, MEASUREMENTS), expected_df)


def write_and_verify_monthly_reports(spark, lake) -> None:
    """Write monthly measurement facts for 24 entities and assert that they match a plain join."""
    rows_by_feed = {
        ENTITIES: [{"entity_id": f"E{n}", "status": f"status {n}"} for n in range(20)],
        INDICATORS: [{"indicator_id": "I1", "status": "active"}],
        MEASUREMENTS: [
            {
                "measurement_id": f"M{n}-{month}",
                "entity_id": f"E{n}",
                "indicator_id": "I1",
                "measurement_date": date(2024, month, 1),
                "actual_value": float(month),
                "target_value": float(n),
            }
            for n in range(24)
            for month in range(1, 13)
        ],
    }
    for feed in rows_by_feed:
        lake.table(SILVER, feed).replace(
            clean(feed, make_raw_df(spark, feed, *rows_by_feed[feed]))
        )

    def build_dim(feed):
        return star.dimension(feed, lake.read(SILVER, feed))

    cleaned_df = lake.read(SILVER, MEASUREMENTS)
    staged_write = fact_files.write_fact(lake, MEASUREMENTS, cleaned_df, build_dim)
    lake.table(GOLD, MEASUREMENTS).replace(staged_write)
    assert_same_rows(
        lake.read(GOLD, MEASUREMENTS), star.fact(MEASUREMENTS, cleaned_df, build_dim)
    )


def test_each_entity_year_maps_to_one_partition_and_none_are_empty(
    spark, lake, monkeypatch
):
    captured_blocks = []

    def capture_blocks(*args, **kwargs) -> Blocks:
        captured_blocks.append(Blocks(*args, **kwargs))
        return captured_blocks[-1]

    monkeypatch.setattr(fact_files, "ROWS_PER_FILE", 110)
    monkeypatch.setattr(fact_files, "Blocks", capture_blocks)
    write_and_verify_monthly_reports(spark, lake.set_fact_buckets(2))
    [blocks] = [
        blocks for blocks in captured_blocks if blocks.rows.sparkSession is spark
    ]
    block_entity_pairs = (
        blocks.rows.select(BLOCK_COLUMN, "entity_id").distinct().collect()
    )
    assert len(block_entity_pairs) == 24
    assert (
        len({block for block, _ in block_entity_pairs})
        == blocks.rows.rdd.getNumPartitions()
    )


def test_derived_columns_are_pruned_before_shuffle(spark, lake, monkeypatch):
    monkeypatch.setattr(fact_files, "ROWS_PER_FILE", 110)
    with recorded_plans(spark) as plans:
        write_and_verify_monthly_reports(spark, lake)
    scanned_cols = "".join(re.findall(r"FileScan parquet \[(.*?)\]", plans[-1]))
    assert "actual_value" in scanned_cols
    assert (
        "variance_pct_calc" not in scanned_cols and "on_target_flag" not in scanned_cols
    )

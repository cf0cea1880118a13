"""Tests for table publishing, appends and compaction."""

import uuid
from pathlib import Path

import pytest

from civiclake.maintenance.change_feeds import update_change_feed
from civiclake.sources import metastore
from civiclake.sources.compaction import compact, compact_if_due, count_files
from civiclake.sources.tables import Table, TableSpec
from tests.support import assert_same_rows, make_df

SCHEMA = "month string, value int"


@pytest.fixture(params=[None, "month"], ids=["plain", "partitioned"])
def table(request, spark, tmp_path):
    spec = TableSpec("About it.", {"layer": "gold"}, ["source"], request.param)
    return Table(spark, str(tmp_path / "a table"), spec)


def test_staged_rows_are_not_visible_until_published(spark, table):
    staged_write = table.write(make_df(spark, SCHEMA, ("2024-01", 1)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(staged_write)
    table.write(make_df(spark, SCHEMA, ("2024-01", 2)))
    assert_same_rows(table.read(), [("2024-01", 1)])
    assert len(table.unused_folders()) == 1


def test_new_reader_loads_metadata_column_order_and_version_history(spark, table):
    rows = [("007", 1), (None, 2), ("a/b=c", 3)]
    table.replace(make_df(spark, SCHEMA, *rows)).replace(make_df(spark, SCHEMA))
    reader = Table(spark, table.path)
    assert (reader.spec.comment, reader.spec.tags) == ("About it.", {"layer": "gold"})
    assert (reader.read().columns, reader.read().count()) == (["month", "value"], 0)
    assert_same_rows(reader.read(version=1), rows)
    [superseded_folder] = set(reader.unused_folders(1)) - set(reader.unused_folders(2))
    assert spark.read.parquet(superseded_folder).count() == len(rows)


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(make_df(spark, SCHEMA, ("m", 1)))
    table.append(make_df(spark, "note string, month string", ("new", "m")))
    assert_same_rows(table.read(), [("m", 1, None), ("m", None, "new")])
    with pytest.raises(TypeError, match="value"):
        table.append(make_df(spark, "month string, value string", ("m", "one")))


def test_log_rejects_duplicate_version_number(spark, table):
    table.replace(make_df(spark, SCHEMA))
    with pytest.raises(FileExistsError):
        table.log.put(1, {})


def test_catalog_view_is_pinned_to_registered_version(spark, table, tmp_path):
    database = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/database'")
    table = Table(spark, f"{table.path}/it's/results", table.spec)

    def register_and_read():
        metastore.register(table, database)
        return spark.table(f"{database}.results")

    table.replace(make_df(spark, SCHEMA))
    assert_same_rows(register_and_read(), [])
    table.replace(make_df(spark, SCHEMA, ("gone", 0)))
    assert_same_rows(register_and_read(), [("gone", 0)])
    table.replace(make_df(spark, SCHEMA, ("a/b", 1), (None, 2)))
    table.append(make_df(spark, "month string, note string", ("a/b", "new")))
    assert_same_rows(spark.table(f"{database}.results"), [("gone", 0)])
    assert_same_rows(
        register_and_read(), [("a/b", 1, None), (None, 2, None), ("a/b", None, "new")]
    )
    assert spark.catalog.getTable(f"{database}.results").description == "About it."
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {database}.results").collect())["layer"]
        == "gold"
    )


def test_change_feed_records_each_version_exactly_once(spark, table):
    table.append(make_df(spark, SCHEMA, ("a", 1))).append(
        make_df(spark, SCHEMA, ("b", 1))
    )
    update_change_feed(table, ["month"])
    table.replace(make_df(spark, SCHEMA, ("b", 2)))
    update_change_feed(table, ["month"])
    assert_same_rows(
        update_change_feed(table, ["month"]).read(),
        [
            ("a", "insert", 1, 1),
            ("b", "insert", 1, 2),
            ("a", "delete", 1, 3),
            ("b", "update_preimage", 1, 3),
            ("b", "update_postimage", 2, 3),
        ],
    )


def test_compaction_preserves_rows_meets_target_size_and_is_idempotent(spark, table):
    df = spark.range(0, 6000, 1, 6).selectExpr(
        "IF(id % 3 = 0, NULL, 'm') AS month", "IF(id % 2 = 0, 0, hash(id)) AS value"
    )
    for _ in range(2):
        table.append(table.write(df, rebalance=False))
    stats_before = count_files(table)
    target_bytes = max(stats.bytes for stats in stats_before.values()) // 3 + 1
    assert set(compact(table, target_bytes)) == set(stats_before)
    assert max(stats.files for stats in count_files(table).values()) == 3
    assert_same_rows(table.read(), df.union(df))
    assert table.read_appended([3]).isEmpty()

    files = set(Path(table.path).rglob("*"))
    assert compact(table, target_bytes) == []
    assert set(Path(table.path).rglob("*")) == files


def test_compaction_skips_large_files(spark, table):
    large_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "'m' AS month", "hash(id) AS value"
    )
    [large_folder] = table.append(large_df).version().folders
    [large_stats] = count_files(table).values()
    for value in range(3):
        table.append(make_df(spark, SCHEMA, ("m", value)))
    assert compact(table, large_stats.bytes)
    assert large_folder in table.version().folders
    assert [stats.files for stats in count_files(table).values()] == [2]
    assert table.read().count() == 20_003


def test_compaction_triggers_at_append_threshold_and_preserves_progress(spark, table):
    folder_counts = []
    for batch_id in range(4):
        table.append(make_df(spark, SCHEMA, ("a b%20", batch_id)), batch_id=batch_id)
        folder_counts.append(len(compact_if_due(table, appends=2).version().folders))
    assert folder_counts == [1, 1, 2, 1]
    assert table.last_batch() == 3
    assert_same_rows(table.read(), [("a b%20", batch_id) for batch_id in range(4)])


def test_compaction_is_rejected_after_concurrent_replace(spark, table):
    old_folders = table.append(make_df(spark, SCHEMA, ("m", 1))).version().folders
    staged_write = table.write(table.read())
    table.replace(make_df(spark, SCHEMA, ("m", 2)))
    with pytest.raises(ValueError, match="replaced"):
        table.swap_folders(old_folders, staged_write)

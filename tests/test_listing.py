"""Check that file listing during ingestion does not launch one Spark task per file."""

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from civiclake.plans import bronze, trial_loads
from civiclake.quality.deliveries import ingest_type_inference
from civiclake.session import default_setting
from civiclake.sources.feeds import ENTITIES
from civiclake.sources.files import Folder
from civiclake.sources.tables import Table
from civiclake.streaming.ingest import CsvSource, ingested_files, ingest
from tests.made_up import TABLE_COLUMNS
from tests.support import assert_same_rows, make_df


def test_no_ingest_stage_runs_one_task_per_file(spark, tmp_path):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    task_counts = []
    file_count = 40 + 2 * spark.sparkContext.defaultParallelism
    (tmp_path / "in").mkdir()
    for i in range(file_count):
        (tmp_path / "in" / f"{i}.csv").write_text(f"id\n{i}")

    def record_task_counts() -> None:
        [query] = session.streams.active
        for job in filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
        ):
            stages = filter(None, map(tracker.getStageInfo, job.stageIds))
            task_counts.extend(stage.numTasks for stage in stages)

    source = CsvSource(str(tmp_path / "in"), str(tmp_path / "schema"), {"id": "int"})
    table = ingest(
        source, Table(session, str(tmp_path / "raw")), after_batch=record_task_counts
    )
    assert max(task_counts) < file_count / 2
    assert_same_rows(table.read().select("id"), zip(range(file_count)))


def test_default_setting_is_reentrant_and_respects_explicit_config(spark):
    session = spark.newSession()
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with default_setting(session, key, 3):
        with default_setting(session, key, 3):
            pass
        assert session.conf.get(key) == "3"
    assert session.conf.get(key, None) is None
    session.conf.set(key, 7)
    with default_setting(session, key, 3):
        assert session.conf.get(key) == "7"
    assert session.conf.get(key) == "7"


def test_small_files_are_coalesced_into_fewer_output_files(spark, tmp_path):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    (tmp_path / "in").mkdir()
    for i in range(4 * cores):
        (tmp_path / "in" / f"{i}.csv").write_text(f"id\n{i}")
    source = CsvSource(str(tmp_path / "in"), str(tmp_path / "schema"), {"id": "int"})
    df = ingest(source, Table(session, str(tmp_path / "raw"))).read()
    assert len(df.inputFiles()) <= 2 * cores
    assert_same_rows(df.select("id"), zip(range(4 * cores)))


def spy_on(cls: type, method: str):
    return mock.patch.object(
        cls, method, autospec=True, side_effect=getattr(cls, method)
    )


def test_later_load_discovers_new_files_without_redefining_stream(spark, tmp_path):
    source = CsvSource(str(tmp_path / "in"), str(tmp_path / "schema"), {"id": "int"})
    with spy_on(DataStreamReader, "load") as spy:
        for day in range(2):
            (tmp_path / "in" / f"day={day}").mkdir(parents=True)
            (tmp_path / "in" / f"day={day}" / f"{day}.csv").write_text(f"id\n{day}")
            table = ingest(source, Table(spark, str(tmp_path / "raw")))
    assert sum(source.folder in call.args for call in spy.call_args_list) == 1
    assert_same_rows(table.read().select("id"), zip(range(2)))


def test_type_inference_and_write_share_one_file_listing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("id,amount\n1,2.5")
    source = CsvSource(str(tmp_path / "in"), str(tmp_path / "schema"))
    with spy_on(DataFrameReader, "csv") as spy:
        table = ingest(source, Table(spark, str(tmp_path / "raw")))
    assert sum(source.folder in str(call.args) for call in spy.call_args_list) == 1
    assert_same_rows(table.read().select("id", "amount"), [(1, 2.5)])


def test_discovers_empty_files_without_relisting_landing_folder(spark, tmp_path):
    source = CsvSource(str(tmp_path / "in"), str(tmp_path / "schema"), {"id": "int"})
    deliveries = [
        {"a [1]+%é.csv": "", "b.csv": "id\n1"},
        {"a [1]+%é.csv": "id\n2", "c.csv": ""},
    ]
    with spy_on(DataFrameReader, "load") as spy:
        for day, files in enumerate(deliveries):
            (tmp_path / "in" / str(day)).mkdir(parents=True)
            for name, text in files.items():
                (tmp_path / "in" / str(day) / name).write_text(text)
            table = ingest(source, Table(spark, str(tmp_path / "raw")))
    assert not any(source.folder in call.args for call in spy.call_args_list)
    assert_same_rows(
        ingested_files(table), [("a [1]+%é.csv", 0), ("b.csv", 0), ("c.csv", 1)]
    )
    assert_same_rows(table.read().select("id"), [(1,)])


def test_infers_types_without_relisting_after_checkpoint_compaction(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    source = CsvSource(str(tmp_path / "in"), str(tmp_path / "schema"))
    (tmp_path / "in").mkdir()
    with spy_on(DataFrameReader, "load") as spy:
        for day, amount in enumerate(["", "2.5"]):
            (tmp_path / "in" / f"{day}.csv").write_text(f"id,amount\n{day},{amount}")
            (tmp_path / "in" / f"empty-{day}.csv").touch()
            table = ingest(source, Table(session, str(tmp_path / "raw")))
    assert list(tmp_path.rglob("1.compact"))
    assert not any(source.folder in call.args for call in spy.call_args_list)
    expected_files = [
        (f"{prefix}{day}.csv", day) for prefix in ("", "empty-") for day in range(2)
    ]
    assert_same_rows(ingested_files(table), expected_files)
    assert_same_rows(table.read().select("id", "amount"), [(0, None), (1, 2.5)])


@pytest.fixture
def archive(spark, tmp_path) -> str:
    """Write an archive of four single-file deliveries. The last reuses the first file name."""
    files = [("a.csv", "1"), ("b.csv", "2"), ("c.csv", "x"), ("a.csv", "4")]
    lines = [
        (name, ENTITIES.name, delivery_no, datetime(2026, 1, 1), line_no, text)
        for delivery_no, (name, value) in enumerate(files, start=1)
        for line_no, text in enumerate(["entity_id", value])
    ]
    schema = ", ".join(map(" ".join, TABLE_COLUMNS["landing_lines"].items()))
    make_df(spark, schema, *lines).write.parquet(
        str(tmp_path / "landing_lines.parquet")
    )
    return str(tmp_path)


@pytest.fixture
def files_to_list(monkeypatch) -> list[int]:
    """Record the number of files in the landing folder as each delivery is ingested."""
    file_counts = []

    def ingest_spy(
        source: CsvSource, table: Table, delivery_no: int | None = None, *args
    ) -> Table:
        if delivery_no is not None:
            file_counts.append(len(Folder(table.spark, source.folder).names("*/*")))
        return ingest(source, table, delivery_no, *args)

    for module in (bronze, trial_loads):
        monkeypatch.setattr(module, "ingest", ingest_spy)
    return file_counts


def test_type_inference_does_not_list_all_earlier_deliveries(
    spark, archive, files_to_list
):
    report_df = ingest_type_inference(spark, archive)
    assert_same_rows(report_df, [(ENTITIES.name, "entity_id", "bigint", 1, 3, 1)])
    assert files_to_list == [1, 2, 2, 2]


def test_archive_load_does_not_list_all_earlier_deliveries(
    spark, archive, files_to_list
):
    df = bronze.bronze_public_entities(spark, archive)
    assert_same_rows(df.select("_source_file"), [("a.csv",), ("b.csv",), ("c.csv",)])
    assert files_to_list == [1, 2, 2, 2]

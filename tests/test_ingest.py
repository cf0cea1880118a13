"""Tests for CSV ingestion. All file contents, including malformed ones, are synthetic."""

import gzip
import json
import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from civiclake.functions import csv
from civiclake.quality.file_audit import audit_files
from civiclake.quality.landing_check import file_status
from civiclake.sources.csv_batch import CsvBatch
from civiclake.sources.files import Folder
from civiclake.sources.landing import LandingReplay
from civiclake.sources.registry import SchemaRegistry
from civiclake.sources.tables import Table
from civiclake.streaming.ingest import CsvSource, ingested_files, ingest
from tests.made_up import TABLE_COLUMNS
from tests.support import assert_same_rows, make_df, settings, fail_before_publish


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in").mkdir()
    return CsvSource(str(tmp_path / "in"), str(tmp_path / "schema"), {"id": "string"})


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "raw"))


def deliver(source: CsvSource, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = Path(source.folder, name)
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())


def test_parses_lines_into_fields(spark):
    long_text = 'a ""quoted"", long text ' * 5000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ' a ,back\\slash,5" disk': [" a ", "back\\slash", '5" disk'],
        '"never closed,b': ['"never closed', "b"],
        f'"{long_text}",x': [long_text.replace('""', '"'), "x"],
    }
    lines_df = make_df(spark, "line string", *[(line,) for line in cases])
    assert_same_rows(lines_df.select("line", csv.fields(F.col("line"))), cases.items())


def test_maps_fields_by_name_as_schema_evolves(spark, source, table):
    deliver(source, {"1.csv": "id,size,later\n007,1,\n"})
    initial_folders = ingest(source, table).version().folders
    deliver(
        source,
        {"2.csv": "\ufeff Later , ID,extra\r\n2026-02-01,b,true\r\n\r\n", "3.csv": ""},
    )
    deliver(source, {"4.csv": "id,announced\n", "5.csv": "id,lost,ID\nx,y,z\n"})
    df = ingest(source, table).read()
    assert_same_rows(
        df.select("id", "size", "later", "extra", "_source_file", "_delivery_no"),
        [
            ("007", 1, None, None, "1.csv", 1),
            ("b", None, date(2026, 2, 1), True, "2.csv", 2),
        ],
    )
    assert [row.id for row in df.orderBy(F.desc("_ingest_ts")).collect()] == [
        "b",
        "007",
    ]
    assert set(initial_folders) < set(table.version().folders)
    assert_same_rows(
        SchemaRegistry(spark, source.schema_location).history(),
        [(1, 1, "id,later,size", 3), (2, 2, "announced,extra", 5)],
    )


def test_rescues_malformed_data_without_changing_column_type(source, table):
    deliver(source, {"1.csv": "id,size\nsound,1\n"})
    ingest(source, table)
    deliver(source, {"2.csv": "id,size\nbad,1.5\nshort\nlong,2,3\n"})
    rows = {row.id: row for row in ingest(source, table).read().collect()}
    assert (rows["sound"]._rescued, rows["bad"].size, rows["long"].size) == (
        None,
        None,
        2,
    )
    assert json.loads(rows["bad"]._rescued.bad_values) == {"size": "1.5"}
    assert rows["short"]._rescued == ("too_few_fields", "{}", "short")
    assert rows["long"]._rescued == ("too_many_fields", "{}", "long,2,3")


def test_ingests_special_reserved_and_empty_column_names(source, table):
    deliver(source, {"1.csv": 'id,"a,b",it\'s.`x`,_source_file,path,\n1,2,3,4,5,6\n'})
    row = ingest(source, table).read().first()
    columns = ("a,b", "it's.`x`", "delivered_source_file", "path", "delivered_unnamed")
    assert [row[name] for name in (*columns, "_source_file")] == [
        2,
        3,
        4,
        5,
        6,
        "1.csv",
    ]


def test_new_columns_stay_strings_without_type_inference(source, table):
    deliver(source, {"1.csv": "id,version\na,2.10\n"})
    assert (
        ingest(replace(source, infer_types=False), table).read().first().version
        == "2.10"
    )


def test_ingests_each_file_name_once_regardless_of_age_or_rewrites(source, table):
    deliver(
        source,
        {"a.csv": "id\nfirst\n", "day1/b.csv": "id\nb1\n", "day2/b.csv": "id\nb2\n"},
    )
    ingest(source, table)
    deliver(source, {"a.csv": "id\nrewritten\n", "old.csv": "id\nold\n"})
    os.utime(Path(source.folder, "old.csv"), (1e9, 1e9))
    version = ingest(source, table).version().number
    assert ingest(source, table).version().number == version
    assert_same_rows(table.read().select("id"), [("first",), ("b1",), ("old",)])


def test_file_status_reports_pending_zero_row_and_modified_files(source, table):
    deliver(
        source,
        {"a b.csv": "id\n1\n2,3\n", "twice.csv": "id,id\n1,1\n", "c.csv": "id\n1\n"},
    )
    ingest(source, table)
    deliver(source, {"c.csv": "id\n1\n2\n", "new.csv": "id\n1\n"})
    assert_same_rows(
        file_status(source, table).select(
            "_source_file", "status", "loaded_rows", "rescued_rows"
        ),
        [
            ("a b.csv", "loaded", 2, 1),
            ("twice.csv", "no_rows", 0, 0),
            ("c.csv", "changed_after_load", 1, 0),
            ("new.csv", "waiting", 0, 0),
        ],
    )


def test_batch_size_and_file_splits_do_not_affect_rows_or_load_metadata(
    spark, source, table
):
    records = [f"{n},{n}" for n in range(3000)]
    text = "\n".join(["id,size", *records, "id,size"])
    deliver(source, {"a.csv": text, "b.csv": text})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        df = ingest(replace(source, max_files_per_batch=1), table).read()
    assert len(table.version().appended) == 2
    assert_same_rows(
        df.select("id", "size"), [r.split(",") for r in [*records, "id,size"]] * 2
    )
    assert df.select("_ingest_ts", "_delivery_no").distinct().count() == 1


def test_ingests_exactly_once_despite_failure_before_or_after_publish(source, table):
    def interrupt():
        raise InterruptedError

    ingest(source, table)
    deliver(source, {"1.csv": "id,new\na,1\na,1\n"})
    with fail_before_publish(table), pytest.raises(StreamingQueryException):
        ingest(source, table)
    assert table.read().isEmpty()
    with pytest.raises(StreamingQueryException):
        ingest(source, table, after_batch=interrupt)
    assert_same_rows(
        ingest(source, table).read().select("id", "new"), [("a", 1), ("a", 1)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_audit_distinguishes_empty_from_header_only_files(spark, ansi):
    schema = ", ".join(map(" ".join, TABLE_COLUMNS["landing_lines"].items()))
    files = {"empty": None, "header_only": "id"}
    lines = [
        (name, "feed", 1, datetime(2026, 1, 1), 1, text) for name, text in files.items()
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        audit_df = audit_files(make_df(spark, schema, *lines))
        assert_same_rows(audit_df.select("file_name", "status"), zip(files, files))


def archived_file(spark, *deliveries: tuple[int, int]):
    """Build the archived lines of `long.csv` from (delivery number, record count) pairs."""
    lines = [
        ("long.csv", "feed", delivery_no, datetime(2026, 1, 1), line_no, text)
        for delivery_no, count in deliveries
        for line_no, text in enumerate(
            ["id", *[f"{delivery_no}-{n}" for n in range(count)]]
        )
    ]
    return make_df(
        spark, ", ".join(map(" ".join, TABLE_COLUMNS["landing_lines"].items())), *lines
    )


def test_large_archived_file_is_replayed_in_parts_and_ingested_as_one(
    spark, table, tmp_path
):
    archive_df = archived_file(spark, (1, 25), (2, 55))
    with mock.patch.object(
        Folder, "move", autospec=True, side_effect=Folder.move
    ) as spy:
        replay = LandingReplay(archive_df, str(tmp_path / "replay"), lines_per_part=10)
        for _ in replay.deliver():
            ingest(
                CsvSource(replay.source_folder("feed"), str(tmp_path / "schema")), table
            )
    assert len(list(Path(replay.landing).rglob("part-*"))) == 9
    assert (
        sum(
            call.args[0].path == str(tmp_path / "replay") for call in spy.call_args_list
        )
        == 2
    )
    assert_same_rows(
        table.read().select("id", "_source_file"),
        [(f"1-{n}", "long.csv") for n in range(25)],
    )
    assert_same_rows(ingested_files(table), [("long.csv", 0)])


def test_archive_growing_past_part_size_does_not_duplicate_rows(spark, table, tmp_path):
    for run, deliveries in enumerate([[(1, 3)], [(1, 3), (2, 30)]]):
        archive_df = archived_file(spark, *deliveries)
        replay = LandingReplay(
            archive_df, str(tmp_path / f"replay-{run}"), lines_per_part=10
        )
        for _ in replay.deliver():
            ingest(
                CsvSource(replay.source_folder("feed"), str(tmp_path / "schema")), table
            )
    assert_same_rows(table.read().select("id"), [("1-0",), ("1-1",), ("1-2",)])


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_infers_types_from_all_files_in_load_at_any_batch_size(
    source, table, files_per_batch
):
    source = replace(source, max_files_per_batch=files_per_batch)
    deliver(source, {"a.csv": "id,size,later\na,1,\n", "b.csv": "id,size\nb,1.5\n"})
    ingest(source, table)
    deliver(
        source,
        {"c.csv": "id\nc\n", "d.csv": "id,later\nd,2\n", "e.csv": "id,later\ne,x\n"},
    )
    df = ingest(source, table).read().select("id", "size", "later")
    assert df.dtypes[1:] == [("size", "double"), ("later", "string")]
    assert_same_rows(
        df,
        [
            ("a", 1.0, None),
            ("b", 1.5, None),
            ("c", None, None),
            ("d", None, "2"),
            ("e", None, "x"),
        ],
    )


def test_interrupted_load_publishes_nothing_and_resumes_with_one_timestamp(
    source, table
):
    source = replace(source, max_files_per_batch=1)
    original_write = table.write
    written = []

    def fail_on_second_write(df):
        if written:
            raise InterruptedError
        written.append(original_write(df))
        return written[0]

    deliver(source, {"a.csv": "id\na\n", "b.csv": "id\nb\n"})
    with mock.patch.object(table, "write", fail_on_second_write), pytest.raises(
        StreamingQueryException
    ):
        ingest(source, table)
    assert written and table.read().isEmpty()
    load_counts_df = (
        ingest(source, table).read().groupBy("_ingest_ts", "_delivery_no").count()
    )
    assert_same_rows(load_counts_df.drop("_ingest_ts"), [(1, 2)])


def test_empty_file_counts_as_ingested_and_hidden_file_is_logged(source, table, caplog):
    deliver(
        source, {"day1/a.csv": "", "day2/a.csv": "id\nlate\n", "_b.csv": "id\nhidden\n"}
    )
    ingest(source, table)
    deliver(source, {"day2/c.csv": ""})
    ingest(source, table)
    deliver(source, {"day3/c.csv": "id\nlate\n", "day3/d [1]+%é.csv": "id\nd\n"})
    Path(source.folder, "e.csv.gz").write_bytes(gzip.compress(b"id\n #e\0 \n"))
    df = ingest(source, table).read().select("id", "_source_file")
    assert_same_rows(df, [("d", "d [1]+%é.csv"), (" #e\0 ", "e.csv.gz")])
    assert "_b.csv" in caplog.text


def test_scans_file_once_even_if_column_remains_all_null(spark, source, table):
    deliver(source, {"1.csv": "id,size,unused\na,1,\n"})
    ingest(source, table)
    deliver(source, {"2.csv": "id,size,unused\nb,2,\n"})
    with mock.patch.object(
        CsvBatch, "_lines", autospec=True, side_effect=CsvBatch._lines
    ) as spy:
        assert ingest(source, table).read().count() == 2
    scanned_paths = [
        file.location for call in spy.call_args_list for file in call.args[0]._headers
    ]
    assert scanned_paths.count(f"file:{source.folder}/2.csv") == 1

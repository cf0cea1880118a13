"""Tests for streaming failure recovery and incremental reads from lakehouse tables."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from civiclake.jobs import all_jobs
from civiclake.plans.lakehouse import BRONZE
from civiclake.session import run_concurrently
from civiclake.sources.compaction import compact
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    EVENT_FEEDS,
    FEEDS,
    MEASUREMENTS,
    SURVEYS,
)
from civiclake.sources.tables import Table
from civiclake.sql_definitions import load_definition
from civiclake.streaming.layers import stream_clean_surveys, stream_dim_entities
from civiclake.streaming.patterns import stream_contact_episodes, stream_kpi_status
from civiclake.streaming.weekly import stream_quality_alerts, stream_weekly_satisfaction
from tests.made_up import awkward, make_raw_df, write_tables
from tests.support import SqlTables, assert_same_rows, stop_after_every_publish

STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_interrupted_after_each_write_is_processed_exactly_once(
    spark, folder_of, tmp_path, name
):
    def run_job():
        return all_jobs()[name](spark, folder_of("awkward"), str(tmp_path))

    result_df = None
    with stop_after_every_publish(str(tmp_path), batch_id=1) as interruptions:
        while result_df is None:
            try:
                result_df = run_job()
            except StreamingQueryException as error:
                assert "InterruptedError" in str(error)
    assert interruptions
    assert_same_rows(
        result_df, SqlTables(folder_of("awkward")).run(load_definition(name)).rows
    )


def test_incremental_run_over_plain_tables_matches_full_run(spark, tmp_path):
    def run_twice(name: str) -> None:
        (folder := tmp_path / name).mkdir()
        # Facts capture dimension attributes at ingestion, so fully load their dimensions up front.
        feeds = EVENT_FEEDS if name == "stream_fact_measurements" else FEEDS
        initial = {
            f.name: [r for r in full[f.name] if r["_ingest_ts"].year < 2025]
            for f in feeds
        }
        for tables in (full | initial, full):
            result_df = jobs[name](
                spark, write_tables(folder, tables), str(folder / "out")
            )
        assert_same_rows(
            result_df, SqlTables(str(folder)).run(load_definition(name)).rows
        )

    full, jobs = awkward(), all_jobs()
    run_concurrently(spark, run_twice, STREAMING_JOBS)


def test_rows_backfilled_into_plain_table_are_processed_exactly_once(spark, tmp_path):
    survey = {
        "survey_id": "S",
        "_ingest_ts": datetime(2024, 1, 1),
        "_source_file": "a.csv",
    }
    for row_count in (3, 6, 6):
        folder = write_tables(tmp_path, {SURVEYS.name: [survey] * row_count})
        assert (
            stream_clean_surveys(spark, folder, str(tmp_path / "out")).count()
            == row_count
        )


@pytest.mark.parametrize(
    "stream, feed, states",
    [
        (stream_dim_entities, ENTITIES, ["gold/streamed_entities"]),
        (stream_kpi_status, MEASUREMENTS, ["silver/kpi_states"]),
        (
            stream_contact_episodes,
            SURVEYS,
            ["gold/contact_episodes", "silver/contacts"],
        ),
    ],
)
def test_single_key_batch_does_not_rewrite_other_buckets(
    spark, lake, stream, feed, states
):
    def run_batch(num_entities: int, day: int) -> list[set[str]]:
        values = {
            "indicator_id": "I",
            "beneficiary_id": 1,
            "actual_value": 1,
            "target_value": 2,
        }
        values |= {feed.date: date(2024, 1, day), "_ingest_ts": datetime(2024, 1, day)}
        rows = [
            {**values, feed.key: f"{day}-{copy_index}", "entity_id": f"E{n}"}
            for n in range(num_entities)
            for copy_index in range(2)
        ]
        lake.table(BRONZE, feed).append(make_raw_df(spark, feed, *rows))
        stream(spark, lake.root, lake.root)
        return [
            set(Table(spark, f"{lake.root}/{state}").version().folders)
            for state in states
        ]

    for before, after in zip(run_batch(200, day=1), run_batch(1, day=2)):
        assert len(before) == 16 and len(before - after) <= len(after - before) == 1


def test_late_surveys_are_stored_separately_and_excluded_from_mean(spark, lake):
    survey = {"entity_id": "E", "survey_date": date(2024, 1, 1)}
    for survey_id, score, ts in [
        ("just in time", 8.0, "2024-01-31"),
        ("late", 2.0, "2024-02-01"),
    ]:
        row = {"survey_id": survey_id, "overall_satisfaction_score": score}
        row["_ingest_ts"] = datetime.fromisoformat(ts)
        lake.table(BRONZE, SURVEYS).append(make_raw_df(spark, SURVEYS, survey | row))
    weekly_df = stream_weekly_satisfaction(spark, lake.root, lake.root)
    assert_same_rows(
        weekly_df.select("surveys", "late_surveys", "mean_satisfaction"), [(1, 1, 8.0)]
    )
    late_df = Table(spark, f"{lake.root}/monitoring/late_surveys").read()
    assert_same_rows(late_df.select("survey_id"), [("late",)])


def test_stream_reads_only_published_bronze_appends(spark, lake):
    bronze = lake.table(BRONZE, SURVEYS)
    bronze.append(make_raw_df(spark, SURVEYS, {"survey_id": "a"}, {"survey_id": None}))
    stream_clean_surveys(spark, lake.root, lake.root)
    bronze.append(
        make_raw_df(spark, SURVEYS, {"survey_id": "b", "survey_date": date(2024, 1, 1)})
    )
    bronze.write(make_raw_df(spark, SURVEYS, {"survey_id": "never published"}))
    assert compact(bronze)
    surveys_df = stream_clean_surveys(spark, lake.root, lake.root)
    assert_same_rows(surveys_df.select("survey_id"), [("a",), ("b",)])
    counts_df = Table(spark, f"{lake.root}/monitoring/streamed_survey_counts").read()
    assert_same_rows(
        counts_df.select("batch_id", "rule_name", "checked_rows", "failed_rows"),
        [
            (0, "survey_id_not_null", 2, 1),
            (0, "survey_date_not_null", 2, 2),
            (1, "survey_id_not_null", 1, 0),
            (1, "survey_date_not_null", 1, 0),
        ],
    )


def test_stream_reads_multiple_bronze_tables(spark, lake):
    for feed in EVENT_FEEDS:
        lake.table(BRONZE, feed).append(make_raw_df(spark, feed, {}))
    stream_quality_alerts(spark, lake.root, lake.root)
    valid_row = {"training_id": "t", "start_date": date(2024, 1, 1)}
    lake.table(BRONZE, COURSES).append(make_raw_df(spark, COURSES, *[valid_row] * 19))
    weekly_df = stream_quality_alerts(spark, lake.root, lake.root)
    assert_same_rows(
        weekly_df.select("row_count", "alert"), [(1, True), (1, True), (20, False)]
    )


def test_out_of_order_record_does_not_overwrite_newer_version(spark, lake):
    for year, sector in [(2025, "new"), (2024, "old")]:
        row = {"entity_id": "E", "sector": sector, "_ingest_ts": datetime(year, 1, 1)}
        lake.table(BRONZE, ENTITIES).append(make_raw_df(spark, ENTITIES, row))
        entities_df = stream_dim_entities(spark, lake.root, lake.root)
    assert_same_rows(entities_df.select("sector", "rows_seen"), [("new", 2)])


def test_late_contact_merges_two_episodes(spark, lake):
    def run_batch(*days: int) -> list[int]:
        respondent = {"beneficiary_id": 1, "entity_id": "E"}
        rows = [
            {**respondent, "survey_id": str(n), "survey_date": date(2024, 1, n)}
            for n in days
        ]
        lake.table(BRONZE, SURVEYS).append(make_raw_df(spark, SURVEYS, *rows))
        episodes_df = stream_contact_episodes(spark, lake.root, lake.root)
        return [episode.surveys for episode in episodes_df.collect()]

    assert run_batch(1, 2, 30, 31) == [2, 2]
    assert run_batch(16) == [5]

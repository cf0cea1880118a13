"""Report tests on small inputs with hand-computed results, independent of the SQL definitions."""

from datetime import date, datetime, timedelta

import pytest

from civiclake.jobs import all_jobs
from civiclake.maintenance.change_feeds import apply_course_changes
from civiclake.sources.feeds import COURSES, ENTITIES, INDICATORS, MEASUREMENTS, SURVEYS
from civiclake.sources.tables import Table
from tests.made_up import write_tables
from tests.support import assert_same_rows

FIRST = datetime(2024, 1, 1)
LATER = datetime(2025, 1, 11)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, rows_by_feed: dict, *args, **kwargs):
        defaults = {"_ingest_ts": FIRST, "_source_file": "a.csv"}
        tables = {
            feed.name: [defaults | row for row in rows]
            for feed, rows in rows_by_feed.items()
        }
        return all_jobs()[name](spark, write_tables(tmp_path, tables), *args, **kwargs)

    return run_job


def test_stalled_feed_is_reported_missing_until_last_load_or_as_of_date(run):
    weekly_loads = [{"_ingest_ts": FIRST + timedelta(weeks=n)} for n in range(4)]
    rows = {SURVEYS: weekly_loads[:2], COURSES: weekly_loads}

    def get_gaps(**kwargs):
        missing_weeks_df = run("dq_load_volume", rows, **kwargs).filter(
            "status = 'missing'"
        )
        return missing_weeks_df.selectExpr("source_table", "day(week_start)")

    gaps = [(SURVEYS.name, 15), (SURVEYS.name, 22)]
    assert_same_rows(get_gaps(), gaps)
    assert_same_rows(
        get_gaps(as_of="2024-01-30"), [*gaps, (SURVEYS.name, 29), (COURSES.name, 29)]
    )


def test_unchanged_resend_of_conflicting_reports_is_not_counted_as_correction(run):
    reports = [
        ("resent", ts, actual) for ts in (FIRST, LATER) for actual in (5.0, 15.0)
    ]
    reports += [("corrected", FIRST, 5.0), ("corrected", LATER, 15.0)]
    rows = [
        {
            "measurement_id": key,
            "entity_id": key,
            "_ingest_ts": ts,
            "actual_value": actual,
        }
        for key, ts, actual in reports
    ]
    assert_same_rows(
        run(
            "kpi_corrections",
            {MEASUREMENTS: [row | {"target_value": 10.0} for row in rows]},
        ),
        [("resent", None, 1, 0, 0, 0, None), ("corrected", None, 1, 1, 1, 0, 376.0)],
    )


def test_change_feed_rerun_is_idempotent(spark, run, lake):
    active_entity = {"entity_id": "E", "status": "Active"}
    rows = {
        ENTITIES: [
            active_entity,
            active_entity | {"sector": "Trade", "_ingest_ts": LATER},
        ]
    }
    expected = [("update_preimage", None), ("update_postimage", "Trade")]
    for _ in range(2):
        returned_df = run("change_feed_entities", rows, lake.root)
        stored_df = Table(spark, f"{lake.root}/gold/active_entities/changes").read()
        assert_same_rows(returned_df.select("_change_type", "sector"), expected)
        assert_same_rows(stored_df.select("_change_type", "sector"), expected)


def test_change_feed_consumer_is_idempotent_on_replay_and_rerun(spark, run, lake):
    course = {"training_id": "T", "entity_id": "old", "number_completed": 3}
    rows = {COURSES: [course, course | {"entity_id": "new", "_ingest_ts": LATER}]}
    for _ in range(2):
        assert_same_rows(run("change_feed_apply", rows, lake.root), [("new", 1, 3, 1)])
    totals_table = Table(spark, f"{lake.root}/gold/course_totals")
    version = totals_table.version().number
    apply_course_changes(
        totals_table, Table(spark, f"{lake.root}/gold/course_results/changes")
    )
    assert totals_table.version().number == version


def test_target_revisions(run):
    targets = [(FIRST, 10.0), (FIRST + timedelta(days=1), 10.0), (LATER, 8.0)]
    rows = [
        {"indicator_id": "I", "_ingest_ts": ts, "target_value_2024": v}
        for ts, v in targets
    ]
    revisions_df = run("indicator_target_revisions", {INDICATORS: rows})
    assert_same_rows(revisions_df, [("I", LATER, None, 10.0, 8.0, "lowered", True)])


def test_dimension_coverage_and_placeholders(run):
    entities = [{"entity_id": "known"}, {"entity_id": "late", "_ingest_ts": LATER}]
    survey = {"survey_id": "S", "survey_date": date(2024, 1, 1)}
    surveys = [
        survey | {"entity_id": key} for key in ("known", "late", "unknown", None)
    ]
    rows = {ENTITIES: entities, SURVEYS: surveys}
    coverage_df = run("dq_dimension_coverage", rows).drop(
        "fact_table", "dimension_table"
    )
    assert_same_rows(coverage_df, [("2024-01", 4, 1, 1, 1, 0.5)])
    dimension_df = run("dim_entities_with_placeholders", rows).select("entity_id")
    assert_same_rows(dimension_df, [("known",), ("late",), ("unknown",)])


def test_restated_course_emits_delete_for_old_sector_and_insert_for_new(run):
    entities = [{"entity_id": "E", "sector": "old"}, {"entity_id": "same"}]
    entities.append({"entity_id": "E", "sector": "new", "_ingest_ts": LATER})
    courses = [{"training_id": "T", "entity_id": key} for key in ("E", "same")]
    changes_df = run("change_feed_course_facts", {ENTITIES: entities, COURSES: courses})
    expected = [("delete", "old"), ("insert", "new")]
    assert_same_rows(changes_df.select("_change_type", "sector"), expected)


def test_conflicting_versions_and_label_variants(run):
    sectors = [("E1", "Health"), ("E1", "HEALTH"), ("E2", "Health"), ("E2", " Health")]
    rows = {ENTITIES: [{"entity_id": key, "sector": sector} for key, sector in sectors]}
    expected_conflict = (ENTITIES.name, "E1", FIRST, 2, "sector")
    assert_same_rows(run("dq_conflicting_versions", rows), [expected_conflict])
    expected_variant = (ENTITIES.name, "sector", "HEALTH", 1, "Health", 3)
    assert_same_rows(run("dq_label_variants", rows), [expected_variant])


def test_significant_difference_from_sector_requires_sufficient_sample_size(run):
    responses_by_entity = {"liked": "y" * 20, "disliked": "n" * 20, "barely asked": "y"}
    surveys = [
        {
            "survey_id": "S",
            "survey_date": FIRST.date(),
            "entity_id": key,
            "would_recommend": value,
        }
        for key, responses in responses_by_entity.items()
        for value in responses
    ]
    entities = [{"entity_id": key, "sector": "Health"} for key in responses_by_entity]
    rows = {ENTITIES: entities, SURVEYS: surveys}
    assert_same_rows(
        run("recommend_share_vs_sector", rows).select(
            "entity_id", "peer_share", "verdict"
        ),
        [
            ("liked", 1 / 21, "above"),
            ("disliked", 1.0, "below"),
            ("barely asked", 0.5, "alike"),
        ],
    )

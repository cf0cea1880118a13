"""Check that each job with a SQL definition returns the same columns and rows as that query."""

import json

import pytest

from civiclake.jobs import all_jobs
from civiclake.sql_definitions import load_definition, has_definition
from tests.support import assert_same_rows

# Columns whose values the SQL definitions do not specify; they are tested separately below.
COLUMNS_NOT_IN_SQL = {
    "compact_small_files": {"files_before", "files_after"},
    "dq_quarantine": {"record_json"},
    "table_catalog": {"comment"},
}
JOBS_WITH_SQL = [
    pytest.param(n, marks=pytest.mark.job(n)) for n in all_jobs() if has_definition(n)
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(name, result, sql):
    expected = sql.run(load_definition(name))
    columns = [
        column
        for column in result.columns
        if column[0] not in COLUMNS_NOT_IN_SQL.get(name, ())
    ]
    assert columns == expected.columns
    assert_same_rows(result.values(*dict(columns)), expected.rows)


@pytest.mark.job("compact_small_files")
def test_compacts_daily_files_into_one_file_per_month(result):
    for month in result.rows:
        assert month.files_before >= month.load_days
        assert month.files_after == 1


@pytest.mark.job("dq_quarantine")
def test_quarantine_preserves_record_values(result, sql):
    records = [
        json.loads(row.record_json)
        for row in result.rows
        if row.source_table == "public_entities"
    ]
    expected = sql.run("FROM public_entities WHERE entity_id IS NULL").rows
    assert_same_rows(
        [(sorted(record), record.get("entity_name_en")) for record in records],
        [
            (
                sorted(k for k, v in row.asDict().items() if v is not None),
                row.entity_name_en,
            )
            for row in expected
        ],
    )


@pytest.mark.job("table_catalog")
def test_every_table_has_unique_comment(result):
    assert len({row.comment for row in result.rows if row.comment}) == 15

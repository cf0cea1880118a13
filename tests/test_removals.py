"""Tests for delivery withdrawal and personal data erasure. All test data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from civiclake.maintenance.removals import erase_respondents, withdraw
from civiclake.plans.bronze import LandingZone
from civiclake.plans.lakehouse import BRONZE, GOLD, LAYERS, Lakehouse
from civiclake.plans.refresh import refresh
from civiclake.sources.feeds import ENTITIES, FEEDS, SURVEYS
from tests.made_up import make_raw_df
from tests.support import assert_same_rows


def versions(lake) -> list[int]:
    return [table.version().number for table in lake.published_tables()]


def test_withdrawn_delivery_is_rolled_back_and_not_reingested(lake, tmp_path):
    landing = LandingZone(str(tmp_path / "landing"), lake.schema_folder)
    for feed in FEEDS:
        Path(landing.folder, feed.name).mkdir(parents=True)
    for delivery, lines in enumerate(
        ["E1,Health", "E1,Wrong\nE2,Wrong", "E3,Trade"], start=1
    ):
        csv_path = Path(landing.folder, ENTITIES.name, f"{delivery}.csv")
        csv_path.write_text(f"entity_id,sector\n{lines}")
        refresh(lake, landing, [BRONZE])
    expected_versions = versions(withdraw(lake, 2))
    entities_df = lake.dimension(ENTITIES).select("entity_id", "sector")
    assert_same_rows(entities_df, [("E1", "Health"), ("E3", "Trade")])
    assert lake.table(BRONZE, ENTITIES).version().progress["withdrawn"] == [2]
    assert (
        versions(refresh(withdraw(withdraw(lake, 2), 9), landing)) == expected_versions
    )


def test_erasure_purges_values_from_files_or_reports_remaining_folders(spark, lake):
    def make_survey(person: int | None, year: int | None, comment: str) -> dict:
        dates = {
            "survey_date": year and date(year, 1, 1),
            "_ingest_ts": datetime(2024, 6, 1),
        }
        return {
            "survey_id": "S",
            "beneficiary_id": person,
            "additional_comments": comment,
            **dates,
        }

    def find_folders_with(comment: str) -> set[str]:
        files = Path(lake.root).glob("*/*beneficiary_satisfaction/**/*.parquet")
        matches = [
            f for f in files if comment in pq.ParquetFile(f).read().to_pydict()[column]
        ]
        return {str(f.parent).partition("/yyyymm=")[0] for f in matches}

    column = "additional_comments"
    rows = [
        make_survey(1, 2023, "lapsed"),
        make_survey(None, 2023, "lapsed"),
        make_survey(None, 2025, "recent"),
    ]
    rows += [make_survey(2, 2023, "returned"), make_survey(2, None, "returned")]
    lake.table(BRONZE, ENTITIES).append(make_raw_df(spark, ENTITIES))
    lake.table(BRONZE, SURVEYS).append(make_raw_df(spark, SURVEYS, *rows))
    erase_respondents(lake, "2000-01-01")
    assert len(find_folders_with("lapsed")) == len(LAYERS)

    assert erase_respondents(lake, "2024-01-01") == [] and not find_folders_with(
        "lapsed"
    )
    assert_same_rows(
        lake.table(GOLD, SURVEYS).read().select("beneficiary_id", column),
        [(None, None)] * 2 + [(None, "recent")] + [("2", "returned")] * 2,
    )
    versions_before = versions(lake)
    assert (
        erase_respondents(lake, "2024-01-01") == []
        and versions(lake) == versions_before
    )
    remaining = erase_respondents(Lakehouse(spark, lake.root), "2025-01-01")
    assert set(remaining) == find_folders_with("returned") and len(remaining) == len(
        LAYERS
    )

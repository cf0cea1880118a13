"""Lifecycle tests on a small lakehouse: initial load, routine refreshes, repairs and the CLI."""

import json
from datetime import date, datetime

import pytest

from civiclake.analytics.annual import write_annual_report
from civiclake.analytics.satisfaction import satisfaction_cube
from civiclake.cli import main
from civiclake.maintenance.incremental_refresh import refresh_incrementally
from civiclake.plans.bronze import bronze_public_entities
from civiclake.plans.dataset import Dataset
from civiclake.plans.lakehouse import BRONZE, GOLD, SILVER
from civiclake.plans.refresh import refresh
from civiclake.quality.rules import dq_expectation_metrics, dq_quarantine, dq_rule_lists
from civiclake.session import run_concurrently
from civiclake.sources.feeds import (
    COURSES,
    ENTITIES,
    EVENT_FEEDS,
    FEEDS,
    INDICATORS,
    MEASUREMENTS,
    SURVEYS,
)
from civiclake.sources.landing import LandingReplay
from civiclake.sources.tables import Table
from tests.made_up import make_raw_df
from tests.support import assert_same_rows

LATER_TIMESTAMP = datetime(2024, 6, 1)


def versions(lake) -> dict[str, int]:
    return {table.name: table.version().number for table in lake.published_tables()}


def load(lake, feed, *rows: dict) -> None:
    lake.table(BRONZE, feed).append(make_raw_df(lake.spark, feed, *rows))


def make_measurement(month: int, entity_id: str, indicator_id: str = "I1") -> dict:
    ids = {"measurement_id": "M", "entity_id": entity_id, "indicator_id": indicator_id}
    return {**ids, "measurement_date": date(2024, month, 1)}


@pytest.fixture
def loaded(spark, lake):
    rows_by_feed = {
        ENTITIES: [{"entity_id": "E1", "sector": "Health"}, {"entity_id": "E2"}, {}],
        INDICATORS: [{"indicator_id": "I1"}, {"indicator_id": "I2", "unit": "Days"}],
        MEASUREMENTS: [
            make_measurement(1, "E1"),
            make_measurement(2, "E2"),
            make_measurement(3, "not yet known"),
            make_measurement(4, "E2", "I2"),
        ],
    }
    run_concurrently(
        spark, lambda feed: load(lake, feed, *rows_by_feed.get(feed, [])), FEEDS
    )
    return lake


def test_refresh_updates_only_stale_tables_in_selected_layers(loaded):
    def refresh_and_get_updated(**options) -> set[str]:
        before = versions(loaded)
        after = versions(refresh(loaded, **options))
        return {name for name in after if after[name] > before[name]}

    refresh(loaded)
    assert refresh_and_get_updated() == set()
    load(loaded, INDICATORS, {"indicator_id": "I3"})
    assert refresh_and_get_updated(layers=[SILVER]) == {"clean_performance_indicators"}
    assert refresh_and_get_updated() == {
        "dim_performance_indicators",
        "fact_performance_measurements",
    }
    assert_same_rows(
        loaded.rule_counts.read().groupBy("run_no").count(), [(1, 8), (2, 1)]
    )


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_partitions(
    spark, loaded
):
    fact = refresh_incrementally(loaded).table(GOLD, MEASUREMENTS)
    before = fact.version().folders_by_partition()
    load(
        loaded,
        ENTITIES,
        {"entity_id": "E1", "region": "North", "_ingest_ts": LATER_TIMESTAMP},
        {
            "entity_id": "not yet known",
            "sector": "Trade",
            "_ingest_ts": LATER_TIMESTAMP,
        },
    )
    load(
        loaded,
        INDICATORS,
        {"indicator_id": "I2", "unit": "Weeks", "_ingest_ts": LATER_TIMESTAMP},
    )
    load(
        loaded,
        MEASUREMENTS,
        make_measurement(1, "E1"),
        make_measurement(5, "E2"),
        {"measurement_id": "M"},
    )
    refresh_incrementally(loaded)

    dataset = Dataset(spark, loaded.root)
    for feed in EVENT_FEEDS:
        assert_same_rows(loaded.table(GOLD, feed).read(hidden=True), dataset.fact(feed))
    after = fact.version().folders_by_partition()
    assert [month for month in before if before[month] == after[month]] == ["2024-02"]
    assert loaded.table(SILVER, MEASUREMENTS).read_appended([2]).count() == 3


def test_entity_change_rewrites_only_its_bucket_in_each_partition(spark, loaded):
    load(
        loaded,
        MEASUREMENTS,
        *(make_measurement(m, f"E{n}") for m in (1, 2) for n in range(40)),
    )
    fact = refresh_incrementally(refresh(loaded).set_fact_buckets(8)).table(
        GOLD, MEASUREMENTS
    )
    files_before = set(fact.read().inputFiles())
    load(
        loaded,
        ENTITIES,
        {"entity_id": "E1", "sector": "Trade", "_ingest_ts": LATER_TIMESTAMP},
    )
    rebuilt_df = Dataset(spark, loaded.root).fact(MEASUREMENTS)
    refresh_incrementally(loaded)
    assert_same_rows(loaded.read(GOLD, MEASUREMENTS), rebuilt_df)
    assert (
        len(files_before) >= 16
        and len(files_before - set(fact.read().inputFiles())) == 2
    )


def test_jobs_read_highest_up_to_date_materialized_layer(spark, loaded):
    def get_input_layers(df) -> set[str]:
        return {path.split(loaded.root)[1].split("/")[1] for path in df.inputFiles()}

    def make_dataset() -> Dataset:
        return Dataset(spark, loaded.root)

    load(loaded, SURVEYS, {"survey_id": "S", "survey_date": date(2024, 1, 1)})
    load(
        loaded,
        MEASUREMENTS,
        {"measurement_id": "M", "measurement_date": date(2023, 5, 1)},
    )
    refresh(loaded, layers=[SILVER])
    assert get_input_layers(make_dataset().fact(MEASUREMENTS)) == {SILVER}
    refresh(loaded)
    assert get_input_layers(satisfaction_cube(spark, loaded.root)) == {SILVER, GOLD}
    assert get_input_layers(make_dataset().fact(MEASUREMENTS)) == {GOLD}
    files_2023 = make_dataset().clean_of_year(MEASUREMENTS, 2023).inputFiles()
    assert len(files_2023) == 1 and "yyyymm=2023-05" in files_2023[0]
    load(
        loaded,
        ENTITIES,
        {"entity_id": "E1", "sector": "Trade", "_ingest_ts": LATER_TIMESTAMP},
    )
    assert get_input_layers(make_dataset().fact(MEASUREMENTS)) == {BRONZE, SILVER, GOLD}
    assert (
        make_dataset().fact(MEASUREMENTS).filter("entity_id = 'E1'").first().sector
        == "Trade"
    )


def test_annual_report_requires_fact_tables_and_weights_entities_equally(loaded):
    hit, miss = ({"actual_value": actual, "target_value": 1.0} for actual in (1.0, 0.0))
    rows = [make_measurement(1, "E1") | hit] * 3 + [make_measurement(2, "E2") | miss]
    load(loaded, MEASUREMENTS, *rows, rows[0] | {"measurement_date": date(2023, 1, 1)})
    with pytest.raises(FileNotFoundError, match="clean_p"):
        refresh(loaded, layers=[GOLD])
    with pytest.raises(FileNotFoundError, match="fact_performance_measurements"):
        write_annual_report(loaded, 2024, 2024)
    report_df = write_annual_report(refresh(loaded), 2024, 2024).read()
    assert_same_rows(report_df, [(2024, None, None, "on_target", 4, 0.75, 2, 0.5)])


def test_registered_view_shows_new_rows_immediately_after_refresh(spark, loaded):
    main(["register", loaded.root, "--prefix", "current_"])
    for count in (4, 5):
        main(["refresh", loaded.root])
        assert (
            spark.table("current_gold.fact_performance_measurements").count() == count
        )
        load(loaded, MEASUREMENTS, make_measurement(6, "E1"))
        assert (
            spark.table("current_bronze.performance_measurements").count() == count + 1
        )


def test_rule_on_derived_column_applies_to_silver_metrics_and_quarantine(
    spark, loaded, tmp_path
):
    course = {"start_date": date(2024, 1, 1), "number_of_participants": 10}
    rows = [course | {"number_completed": completed} for completed in (5, 11, 12)]
    load(loaded, COURSES, *({"training_id": "T", **row} for row in rows), rows[2])
    dq_quarantine(spark, refresh(loaded).root, loaded.root)
    rule = {
        "name": "possible_rate",
        "condition": "completion_rate <= 1",
        "action": "drop",
    }
    (tmp_path / "rules.json").write_text(json.dumps({COURSES.name: [rule]}))
    main(["rules", loaded.root, str(tmp_path / "rules.json")])

    assert refresh_incrementally(loaded).table(GOLD, COURSES).read().count() == 1
    metrics_df = dq_expectation_metrics(spark, loaded.root).filter(
        "rule_name = 'possible_rate'"
    )
    assert metrics_df.first().failed_rows == 3
    dq_quarantine(spark, loaded.root, loaded.root)
    quarantine_df = Table(spark, f"{loaded.root}/monitoring/quarantine").read()
    assert_same_rows(
        quarantine_df.filter(f"source_table = '{COURSES.name}'").select("failed_rules"),
        [(["possible_rate"],)] * 2 + [(["possible_rate", "training_id_not_null"],)],
    )
    first_df, second_df = (
        dq_rule_lists(spark, loaded.root, str(tmp_path / "out")) for _ in range(2)
    )
    assert_same_rows(first_df, second_df)


def test_archive_reload_is_idempotent_and_restores_no_files(
    spark, lake, folder_of, monkeypatch
):
    bronze_public_entities(spark, folder_of("awkward"), lake.root)
    versions_before = versions(lake)
    original_write = LandingReplay._write
    write_sessions = []

    def write_spy(replay, lines, *args, **kwargs):
        write_sessions.append(lines.sparkSession)
        original_write(replay, lines, *args, **kwargs)

    monkeypatch.setattr(LandingReplay, "_write", write_spy)
    bronze_public_entities(spark, folder_of("awkward"), lake.root)
    assert versions(lake) == versions_before and spark not in write_sessions


def test_quarantine_processes_each_load_once_and_metrics_append_every_run(
    spark, loaded
):
    def run_quarantine() -> list[str]:
        rows = dq_quarantine(spark, loaded.root, loaded.root).collect()
        return sorted(row.source_table for row in rows)

    assert run_quarantine() == run_quarantine() == [ENTITIES.name]
    load(loaded, SURVEYS, {"_ingest_ts": datetime(2023, 1, 1)})
    load(loaded, ENTITIES, {"_ingest_ts": LATER_TIMESTAMP})
    assert run_quarantine() == [SURVEYS.name, ENTITIES.name, ENTITIES.name]
    for _ in range(2):
        assert dq_expectation_metrics(spark, loaded.root, loaded.root).count() == 8
    assert loaded.rule_counts.read().count() == 16


def test_cli_end_to_end_from_csv_to_report(spark, lake, tmp_path, capsys):
    landing = tmp_path / "landing"
    for feed in FEEDS:
        (landing / feed.name).mkdir(parents=True)
    (landing / ENTITIES.name / "1.csv").write_text("entity_id,sector\nE1, Health\n")
    (landing / MEASUREMENTS.name / "1.csv").write_text(
        "measurement_id,entity_id,measurement_date,actual_value,target_value\nM,E1,2024-03-31,5,4\n"
    )
    main(["refresh", lake.root, "--landing", str(landing)])
    (landing / ENTITIES.name / "2.csv").write_text("sector,entity_id\nTrade,E1\n")
    main(["refresh", lake.root, "--landing", str(landing), "--incremental"])
    main(["compact", lake.root])
    main(
        [
            "sql",
            lake.root,
            "SELECT sector, variance_pct_calc FROM fact_performance_measurements",
        ]
    )
    assert "|Trade|25.0|" in capsys.readouterr().out.replace(" ", "")

    main(["changes", lake.root, "dim_public_entities", "--key", "entity_id"])
    assert "|E1|update_postimage|NULL|Trade|" in capsys.readouterr().out.replace(
        " ", ""
    )
    main(["files", lake.root, str(landing)])
    assert capsys.readouterr().out.count("|loaded|") == 3
    main(["totals", lake.root])
    assert "|gold|dim_public_entities|1|1|" in capsys.readouterr().out.replace(" ", "")

    main(
        [
            "run",
            "kpi_rollup",
            lake.root,
            "--out",
            lake.root,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    main(["catalog", lake.root])
    assert "kpi_rollup" in capsys.readouterr().out
    main(["unused", lake.root, "--keep", "1"])
    assert f"{lake.root}/gold/dim_public_entities/data/" in capsys.readouterr().out


def test_adopted_tables_are_readable_by_catalog_name(spark, lake, folder_of):
    lake.adopt_raw_tables(folder_of("awkward"))
    main(["register", lake.root, "--prefix", "adopted_"])
    raw_df = Dataset(spark, folder_of("awkward")).raw(ENTITIES)
    assert_same_rows(spark.table("adopted_bronze.public_entities"), raw_df)


@pytest.mark.parametrize(
    "arguments",
    [
        "run no_such_job data",
        "run kpi_outliers data --out somewhere",
        "run dq_score_drift data --set year=2024",
        "refresh root --layer bronze",
        "refresh root --incremental --rebuild",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())

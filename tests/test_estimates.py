"""Tests that approximate aggregates and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from civiclake.analytics.assurance import audit_sample_measurements
from civiclake.analytics.respondents import rolling_distinct_respondents
from civiclake.quality.monitors import profile
from civiclake.sources.feeds import FEEDS
from tests import made_up
from tests.support import assert_same_rows, group_rows


def assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


@pytest.mark.job("approx_column_profile")
def test_column_profile(result, sql):
    profiles = {(row.source_table, row.column_name): row for row in result.rows}
    for feed in FEEDS:
        table = sql.run(f"FROM {feed.name}")
        for col_idx, (name, dtype) in enumerate(table.columns):
            values = [row[col_idx] for row in table.rows if row[col_idx] is not None]
            row, string_stats = profiles.pop((feed.name, name)), (None, None)
            if dtype == "string":
                padded_count = sum(value != value.strip(" ") for value in values)
                string_stats = (padded_count, max(map(len, values), default=None))
            assert (row.row_count, row.row_count - row.null_count) == (
                len(table.rows),
                len(values),
            )
            assert (row.padded_count, row.max_length) == string_stats
            assert_near(row.distinct_estimate, len(set(map(repr, values))))
    assert not profiles


def test_sketches_stay_accurate_beyond_their_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "id", "add_months('2024-01-01', id DIV 100000) AS month"
    )
    assert_near(profile(df.select("id")).first().distinct_estimate, 300_000)
    sketches_df = spark.sql(
        "SELECT 'Health' AS sector, month, count(*) AS surveys,"
        " theta_sketch_agg(id % 150000, 14) AS respondents FROM {ids} GROUP BY month",
        ids=df,
    )
    reach_rows = rolling_distinct_respondents(sketches_df).orderBy("yyyymm").collect()
    for row, expected_year_reach in zip(
        reach_rows, [100_000, 150_000, 150_000], strict=True
    ):
        assert_near(row.month_reach, 100_000)
        assert_near(row.year_reach, expected_year_reach)


@pytest.mark.job("approx_beneficiary_reach")
def test_beneficiary_reach(result, sql):
    sector_by_entity = {
        row.entity_id: row.sector for row in sql.rows("dim_public_entities")
    }
    beneficiary_ids = {}
    for row in sql.rows(
        "cleaned_surveys", "beneficiary_id NOTNULL AND survey_date NOTNULL"
    ):
        sector_month = (sector_by_entity.get(row.entity_id), row.year * 12 + row.month)
        beneficiary_ids.setdefault(sector_month, []).append(row.beneficiary_id)
    assert len(result.rows) == len(beneficiary_ids)
    for row in result.rows:
        month_idx = int(row.yyyymm[:4]) * 12 + int(row.yyyymm[5:])
        monthly_ids = [
            beneficiary_ids.get((row.sector, month_idx - lag), []) for lag in range(12)
        ]
        assert row.surveys == len(monthly_ids[0])
        assert_near(row.month_reach, len(set(monthly_ids[0])))
        assert_near(row.year_reach, len(set().union(*monthly_ids)))


@pytest.mark.job("approx_frequent_respondents")
def test_frequent_respondents(result, sql):
    surveys = sql.rows("cleaned_surveys", "beneficiary_id NOTNULL")
    counts = Counter(int(row.beneficiary_id) for row in surveys)
    expected = [
        (key, n, len(surveys))
        for key, n in counts.items()
        if n >= 0.0015 * len(surveys)
    ]
    assert_same_rows(result.rows, expected)


@pytest.mark.job("approx_variance_quantiles")
def test_variance_quantiles(result, sql):
    facts = sql.rows("fact_performance_measurements", "isfinite(variance_pct_calc)")
    groups = group_rows(facts, "indicator_category", "year")
    assert len(result.rows) == len(groups)
    for row in result.rows:
        values = sorted(
            r.variance_pct_calc for r in groups[row.indicator_category, row.year]
        )
        assert row.measurements == len(values)
        for q, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - q * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


@pytest.mark.job("audit_sample_measurements")
def test_audit_sample_is_unbiased_five_percent_per_stratum(result, sql):
    measurements = sql.rows(
        "cleaned_measurements", "entity_id NOTNULL AND year NOTNULL"
    )
    strata = group_rows(measurements, "entity_id", "year")
    samples = group_rows(result.rows, "entity_id", "year")
    assert samples.keys() == strata.keys()
    in_lower_half = []
    for stratum, draws in samples.items():
        ids = sorted({row.measurement_id for row in strata[stratum]})
        sample_size = math.ceil(len(ids) / 20)
        sampled_indices = {ids.index(draw.measurement_id) for draw in draws}
        assert len(sampled_indices) == sample_size
        assert sorted(draw.draw_no for draw in draws) == list(range(1, sample_size + 1))
        assert {(d.stratum_size, d.weight) for d in draws} == {
            (len(ids), len(ids) / sample_size)
        }
        if len(ids) % 2 == 0:
            in_lower_half += [idx < len(ids) / 2 for idx in sampled_indices]
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) <= 2.5 * math.sqrt(
        len(in_lower_half)
    )


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, folder_of, tmp_path
):
    rows = made_up.awkward()["performance_measurements"]
    resent_dir = made_up.write_tables(
        tmp_path, {"performance_measurements": rows[::-1] + rows[:500]}
    )
    baseline_sample = set(
        audit_sample_measurements(spark, folder_of("awkward")).collect()
    )
    assert (
        set(audit_sample_measurements(spark, resent_dir).collect()) == baseline_sample
    )
    assert (
        set(audit_sample_measurements(spark, resent_dir, seed=1).collect())
        != baseline_sample
    )

"""Tests for deterministic model fits against pure Python and NumPy reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from civiclake.operators.fitting import least_squares, rake
from civiclake.sources.feeds import ASPECT_SCORES, OVERALL_SCORE
from tests.support import assert_same_rows, make_df, group_rows


@pytest.mark.job("satisfaction_driver_model")
def test_aspect_weights_match_numpy_least_squares(result, sql):
    surveys = sql.rows(
        "cleaned_surveys", "service_category NOTNULL AND COLUMNS('_score$') NOTNULL"
    )
    expected = []
    for (service,), rows in group_rows(surveys, "service_category").items():
        if len(rows) >= 50:
            features = np.array(
                [[1.0, *(row[name] for name in ASPECT_SCORES)] for row in rows]
            )
            target = np.array([row[OVERALL_SCORE] for row in rows])
            coefficients, residual_ss, *_ = np.linalg.lstsq(features, target)
            r_squared = 1 - float(residual_ss[0] / (len(rows) * target.var()))
            expected.append((service, len(rows), *coefficients.tolist(), r_squared))
    assert_same_rows(result.rows, expected)


def test_least_squares_returns_nulls_for_degenerate_groups(spark):
    points = [(0.1 * n, float(n * n % 7)) for n in range(9)]
    df = make_df(
        spark,
        "kind string, a double, b double, y double",
        *[("exact", a, b, 1 + 2 * a - 3 * b) for a, b in points],
        *[("collinear", a, 0.3 * a + 1, b) for a, b in points],
        *[("constant input", a, 0.1, b) for a, b in points],
        *[("constant outcome", a, b, 0.7) for a, b in points],
        ("one row", 1.0, 2.0, 3.0),
    )
    degenerate_groups = ("collinear", "constant input", "constant outcome")
    assert_same_rows(
        least_squares(df.repartition(3), ["kind"], "y", ["a", "b"]),
        [
            ("exact", 9, 1.0, 2.0, -3.0, 1.0),
            ("one row", 1, None, None, None, None),
            *[(group, 9, None, None, None, None) for group in degenerate_groups],
        ],
    )


@pytest.mark.job("satisfaction_mix_adjusted")
def test_mix_adjustment_matches_row_level_backfitting(result, sql):
    factors = ("service_category", "beneficiary_id", "entity_id")
    not_null_filter = " AND ".join(
        f"{name} NOTNULL" for name in (*factors, OVERALL_SCORE)
    )
    surveys = sql.rows("cleaned_surveys", not_null_filter)
    scores = [
        (row[OVERALL_SCORE], [(name, row[name]) for name in factors]) for row in surveys
    ]
    mean = sum(score for score, _ in scores) / max(len(scores), 1)
    effects = defaultdict(float)
    for factor_idx in list(range(3)) * 10:
        residuals = defaultdict(list)
        for score, levels in scores:
            other_effects = sum(
                effects[level] for level in levels if level != levels[factor_idx]
            )
            residuals[levels[factor_idx]].append(score - mean - other_effects)
        effects.update({level: sum(r) / (len(r) + 5) for level, r in residuals.items()})
    expected = [
        (
            entity,
            len(rows),
            sum(row[OVERALL_SCORE] for row in rows) / len(rows),
            mean + effects["entity_id", entity],
        )
        for (entity,), rows in group_rows(surveys, "entity_id").items()
    ]
    assert_same_rows(result.rows, expected)


def rake_counts(counts: Counter, iterations: int) -> list[tuple]:
    """Run iterative proportional fitting on cell counts keyed by (stratum, *attribute values)."""
    weights = dict.fromkeys(counts, 1.0)
    for stratum in {cell[0] for cell in counts}:
        cells = [cell for cell in counts if cell[0] == stratum]
        for axis in list(range(1, len(cells[0]))) * iterations:
            targets, margins = Counter(), Counter()
            for cell in counts:
                targets[cell[axis]] += counts[cell]
            for cell in cells:
                margins[cell[axis]] += counts[cell] * weights[cell]
            scale = sum(counts[cell] for cell in cells) / sum(
                targets[level] for level in margins
            )
            for cell in cells:
                weights[cell] *= scale * targets[cell[axis]] / margins[cell[axis]]
    return [(*cell, counts[cell], weights[cell]) for cell in counts]


@pytest.mark.job("survey_raking_weights")
def test_raking_weights_match_iterative_proportional_fitting(result, sql):
    attributes = ("beneficiary_type", "service_category", "response_channel")
    not_null_filter = " AND ".join(f"{name} NOTNULL" for name in ("year", *attributes))
    counts = Counter(
        (row.year, *(row[name].lower() for name in attributes))
        for row in sql.rows("cleaned_surveys", not_null_filter)
    )
    assert_same_rows(result.rows, rake_counts(counts, 10))


def test_raking_matches_reference_when_stratum_exceeds_single_task_limit(spark):
    counts = Counter(
        {(1, "a", "x"): 5, (1, "b", "x"): 1, (1, "b", "y"): 2, (2, "a", "y"): 7}
    )
    df = make_df(
        spark,
        "year int, kind string, channel string, count bigint",
        *[(*cell, count) for cell, count in counts.items()],
    )
    assert_same_rows(
        rake(df, "year", ["kind", "channel"], 2, limit=0), rake_counts(counts, 2)
    )

"""Tests that backfitting does not materialise intermediate effects for its largest factor."""

from collections import defaultdict

from civiclake.operators.fitting import additive_effects
from tests.support import assert_same_rows, make_df, recorded_plans


def test_largest_factor_is_materialised_once_and_fitted_correctly_under_skew(spark):
    factors = ("kind", "person", "place")
    rows = [
        (n % 3 or None, n % 50 * (n < 120), n % 7, 1 + n % 4, n % 11 - 5.0)
        for n in range(200)
    ]
    df = make_df(
        spark, "kind int, person int, place int, count long, deviation double", *rows
    )
    with recorded_plans(spark) as plans:
        actual = additive_effects(df, factors, 5, 2)
    assert sum("person_effect" in plan for plan in plans) == 1

    effects = [{}, {}, {}]
    for factor_idx in [0, 1, 2] * 2:
        sums, counts = defaultdict(float), defaultdict(int)
        for *levels, count, deviation in rows:
            other_effects = sum(
                effects[n].get(levels[n], 0) for n in range(3) if n != factor_idx
            )
            sums[levels[factor_idx]] += deviation - count * other_effects
            counts[levels[factor_idx]] += count
        effects[factor_idx] = {
            level: sums[level] / (counts[level] + 5) for level in sums
        }
    for factor, expected in zip(factors, effects):
        assert_same_rows(actual[factor], expected.items())

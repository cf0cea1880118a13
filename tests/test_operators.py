"""Check generic operators against brute force, using low limits to exercise large-data paths."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from civiclake.operators.changes import apply_changes, changes_between, row_changes
from civiclake.operators.cubes import cube_with_distinct_count
from civiclake.operators.graphs import connected_components, nearest_targets
from civiclake.operators.intervals import filter_streaks
from civiclake.operators.joins import join_dimensions, lookup, lookup_as_of
from civiclake.operators.overlaps import find_overlaps
from civiclake.operators.quantiles import exact_median
from civiclake.operators.versions import latest_per_key
from tests.support import assert_same_rows, make_df

NAN = float("nan")


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def test_latest_per_key_returns_whole_row_and_breaks_ties_deterministically(spark):
    rows = [
        *[("nulls stay", 1, "old", 1.0), ("nulls stay", 2, None, None)],
        *[("null lowest", 1, None, 9.0), ("null lowest", 1, "", 1.0)],
        *[("code points", 1, "～", 1.0), ("code points", 1, "😀", 1.0)],
        *[("nan highest", 1, "a", NAN), ("nan highest", 1, "a", float("inf"))],
    ]
    expected = [(*rows[n], 2) for n in (1, 3, 5, 6)]
    for input_rows in (rows, rows[::-1]):
        df = make_df(
            spark, "key string, time int, text string, number double", *input_rows
        )
        assert_same_rows(
            latest_per_key(df, ["key"], ["time"], seen=F.count("*")), expected
        )


def test_join_dimensions_keeps_rows_with_null_or_unmatched_keys(spark):
    fact_df = make_df(
        spark, "id int, key string", (1, "a"), (1, "a"), (2, "A"), (3, None)
    )
    dimension_df = make_df(
        spark, "key string, name string", ("a", "first"), ("b", "unused")
    )
    assert_same_rows(
        join_dimensions(fact_df, {"key": dimension_df}),
        [("a", 1, "first"), ("a", 1, "first"), ("A", 2, None), (None, 3, None)],
    )


def test_lookup_rejects_conflicting_non_key_columns(spark):
    df = make_df(spark, "key string, status string")
    with pytest.raises(ValueError, match="status"):
        lookup(df, df, ["key"])


def test_lookup_as_of_returns_latest_state_on_or_before_date(spark):
    state_df = make_df(
        spark, "key int, day date, state string", (1, day(1), "a"), (1, day(5), None)
    )
    rows = [*[(1, day(n)) for n in (0, 1, 4, 4, 9)], (1, None), (2, day(3))]
    assert_same_rows(
        lookup_as_of(
            make_df(spark, "key int, day date", *rows), state_df, ["key"], "day"
        ),
        [
            (*row, state)
            for row, state in zip(rows, [None, "a", "a", "a", None, None, None])
        ],
    )


@pytest.mark.parametrize("backdate", [False, True])
def test_lookup_as_of_matches_brute_force_over_multi_year_history(spark, backdate):
    rng = random.Random(4)
    days = [
        date.min,
        date.max,
        *[day(n) for n in range(-1500, 1500, 25)],
        day(-1),
        day(365),
    ]
    states = [
        (key, start, str(start))
        for key in range(6)
        for start in rng.sample(days, key**2)
    ]
    rows = [(key, as_of_date) for key in range(6) for as_of_date in days]

    def get_state_as_of(key: int, as_of_date: date) -> str | None:
        history = sorted(state[1:] for state in states if state[0] == key)
        candidates = [row for row in history if row[0] <= as_of_date] or history[
            : 1 if backdate else 0
        ]
        return candidates[-1][1] if candidates else None

    result_df = lookup_as_of(
        make_df(spark, "key int, day date", *rows, (5, None)),
        make_df(spark, "key int, day date, state string", *states),
        ["key"],
        "day",
        backdate=backdate,
    )
    assert_same_rows(
        result_df, [(5, None, None), *[(*row, get_state_as_of(*row)) for row in rows]]
    )


def test_filter_streaks_splits_above_max_gap_and_drops_short_streaks(spark):
    df = make_df(
        spark, "key int, day date", *[(1, day(n)) for n in (0, 3, 6, 10, 14, 14)]
    )
    assert_same_rows(
        filter_streaks(df, ["key"], "day", max_gap=3, min_rows=2),
        [
            (1, day(n), day(start))
            for n, start in [(0, 0), (3, 0), (6, 0), (14, 14), (14, 14)]
        ],
    )


def test_cube_with_distinct_count_matches_builtin_cube(spark):
    df = spark.range(500).selectExpr(
        "nullif(id % 3, 0) AS a",
        "nullif(id % 4, 0) AS b",
        "nullif(id DIV 7 % 40, 0) AS who",
        "id",
    )
    expected_df = df.cube("a", "b").agg(
        F.grouping_id().alias("rolled_up"), F.sum("id"), F.count_distinct("who")
    )
    assert_same_rows(
        cube_with_distinct_count(df, ["a", "b"], "who", total=F.sum("id")),
        expected_df.selectExpr("rolled_up", "* EXCEPT (rolled_up)"),
    )


def test_applying_change_feed_reproduces_new_version(spark):
    schema = "key int, value double"
    old_df = make_df(
        spark, schema, (1, NAN), (2, None), (3, 1.0), (4, None), (None, 1.0)
    )
    new_df = make_df(
        spark, schema, (1, NAN), (2, None), (3, None), (5, None), (None, 1.0)
    )
    changes_df = changes_between(old_df, new_df, ["key"])
    assert_same_rows(
        changes_df,
        [
            (3, "update_preimage", 1.0),
            (3, "update_postimage", None),
            (4, "delete", None),
            (5, "insert", None),
        ],
    )
    assert_same_rows(apply_changes(old_df, changes_df, ["key"]), new_df)


def test_keyless_row_changes_count_duplicates(spark):
    old_df = make_df(spark, "value int", (1,), (1,), (1,), (2,), (None,))
    new_df = make_df(spark, "value int", (1,), (2,), (None,), (None,))
    assert_same_rows(
        row_changes(old_df, new_df), [("delete", 2, 1), ("insert", 1, None)]
    )


def test_exact_median_handles_groups_larger_than_limit(spark):
    rng = random.Random(3)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(30_000)],
        "odd": [rng.expovariate(1) for _ in range(5_001)],
        "two camps": [rng.random() + 100 * (n % 2) for n in range(4_000)],
        "ties": [float(rng.randrange(4)) for _ in range(4_000)],
        "constant": [0.1] * 500,
        "just over": [float(n * n) for n in range(12)],
        None: [5.0, 1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    assert_same_rows(
        exact_median(
            make_df(spark, "key string, x double", *rows), ["key"], "x", limit=10
        ),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("days", [8, 120, 900])
def test_find_overlaps_matches_pairwise_comparison(spark, days):
    rng = random.Random(5)
    starts = [rng.randrange(days) for _ in range(250)]
    intervals = {
        (
            rng.randrange(3),
            rng.randrange(25),
            day(start),
            day(start + rng.choice([0, 1, 3, 9, 30])),
        )
        for start in starts
    }
    intervals |= {
        (0, 99, day(50), date.max),
        (7, 1, day(0), day(9)),
        (7, 1, day(5), day(6)),
    }
    expected = []
    for key, item, start, end in intervals:
        overlaps = [
            (other_item, (min(end, other_end) - max(start, other_start)).days + 1)
            for other_key, other_item, other_start, other_end in intervals
            if other_key == key
            and other_item != item
            and other_start <= end
            and start <= other_end
        ]
        if overlaps:
            others, lengths = zip(*overlaps)
            expected.append(
                (key, item, start, end, len(set(others)), min(others), max(lengths))
            )
    df = make_df(
        spark, "who int, what int, first date, last date", *intervals, *intervals
    )
    assert_same_rows(find_overlaps(df, "who", "what", "first", "last"), expected)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(599, n) for n in range(500, 599)]]
    edges += [(700, 701), (701, 702), (702, 700), (800, 800)]
    expected = [(n, 0) for n in range(1, 300)] + [(n, 500) for n in range(501, 600)]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", *edges)),
        [*expected, (701, 700), (702, 700)],
    )


def test_nearest_targets_prefers_fewest_hops_then_smallest_target(spark):
    edges = ["az", "ay", "ba", "cb", "bc", "db", "dz", "ye", "ff"]
    nearest_df = nearest_targets(
        make_df(spark, "a string, b string", *edges),
        make_df(spark, "node string", "y", "z"),
    )
    assert_same_rows(nearest_df, zip("yzabcd", [0, 0, 1, 2, 3, 1], "yzyyyz"))

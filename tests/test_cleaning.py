"""Unit tests for cleaning rules and data quality expectations."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from civiclake.operators.expectations import (
    DROP,
    ObservedExpectations,
    Expectation,
    measure,
    violations,
)
from civiclake.plans.cleaning import clean, standardise
from civiclake.sources.feeds import COURSES, ENTITIES, INDICATORS, MEASUREMENTS, SURVEYS
from tests.made_up import make_raw_df
from tests.support import assert_same_rows, make_df

NAN, INF = math.nan, math.inf
JAN_1, JAN_5 = date(2024, 1, 1), date(2024, 1, 5)

# Cleaned column -> (feed, raw input columns, cases). Each case is (*raw values, expected value).
CASES = {
    "entity_id": (
        ENTITIES,
        ["entity_id"],
        [(" 007 ", " 007 "), ("", ""), (None, None)],
    ),
    "contact_phone": (ENTITIES, ["contact_phone"], [(" +0501", " +0501")]),
    "contact_email": (
        ENTITIES,
        ["contact_email"],
        [(" Éa@X.Example ", "éa@x.example")],
    ),
    "entity_status": (
        ENTITIES,
        ["status"],
        [("  A b ", "A b"), ("\tA\xa0", "\tA\xa0"), (" ", "")],
    ),
    "baseline_value_2023": (
        INDICATORS,
        ["baseline_value_2023"],
        [
            *[
                (" 8\t", 8.0),
                ("-.5e1", -5.0),
                ("+3.", 3.0),
                ("NaN", NAN),
                ("-Infinity", -INF),
            ],
            *[
                (text, None)
                for text in ("abc", "", "5%", "1,250", "3d", "2f", "0x1p3", "\xa08")
            ],
        ],
    ),
    "yyyymm": (
        SURVEYS,
        ["survey_date"],
        [(date(2024, 12, 31), "2024-12"), (None, None)],
    ),
    "beneficiary_id": (SURVEYS, ["beneficiary_id"], [(10**17, "100000000000000000")]),
    "communication_score": (
        SURVEYS,
        ["communication_score"],
        [(-3, 0.0), (11.5, 10.0), (7.25, 7.25), (None, None), (NAN, 10.0), (-INF, 0.0)],
    ),
    "would_recommend_flag": (
        SURVEYS,
        ["would_recommend"],
        [
            *[(text, True) for text in (" Yes ", "Y", "TRUE", "1")],
            *[(text, False) for text in ("no", "N", "False", "0")],
            *[(text, None) for text in ("maybe", "", None, "1.0", "yes\t")],
        ],
    ),
    "variance_pct_calc": (
        MEASUREMENTS,
        ["actual_value", "target_value", "variance_percentage"],
        [
            (120, 100, "5", 20.0),
            (80, -100, None, -180.0),
            (None, 100, "7", 7.0),
            (5, 0, "9", 9.0),
            (5, -0.0, "9", 9.0),
            (5, None, None, None),
            (NAN, 100, "1", NAN),
        ],
    ),
    "on_target_flag": (
        MEASUREMENTS,
        ["actual_value", "target_value"],
        [
            (120, 100, True),
            (80, 100, False),
            (None, 100, None),
            (100, 100, True),
            (NAN, 100, True),
        ],
    ),
    "training_days": (
        COURSES,
        ["start_date", "end_date"],
        [(JAN_1, JAN_1, 1), (JAN_1, JAN_5, 5), (JAN_5, JAN_1, -3), (JAN_1, None, None)],
    ),
    "completion_rate": (
        COURSES,
        ["number_of_participants", "number_completed"],
        [(10, 8, 0.8), (0, 0, None), (-1, 1, None), (10, 12, 1.2), (10, None, None)],
    ),
    "total_training_cost": (
        COURSES,
        ["number_of_participants", "cost_per_participant"],
        [
            (10, 2.5, 25.0),
            (0, 5, 0.0),
            (-1, 2, -2.0),
            (10, None, None),
            (None, 1, None),
        ],
    ),
}


@pytest.mark.parametrize("column", CASES)
def test_cleaned_value(spark, column):
    feed, input_cols, cases = CASES[column]
    rows = [
        dict(zip(input_cols, case), _source_file=str(n)) for n, case in enumerate(cases)
    ]
    assert_same_rows(
        standardise(feed, make_raw_df(spark, feed, *rows)).select(
            "_source_file", column
        ),
        [(str(n), case[-1]) for n, case in enumerate(cases)],
    )


def test_clean_casts_mismatched_types_without_failing(spark):
    raw_df = make_raw_df(spark, COURSES, {}).withColumns(
        {
            "training_id": F.lit(7),
            "start_date": F.lit("05/03/2024"),
            "end_date": F.lit("2024-01-05"),
            "duration_hours": F.lit(6),
            "cost_per_participant": F.lit("n/a"),
        }
    )
    row = clean(COURSES, raw_df).first()
    assert (row.training_id, row.start_date, row.end_date) == ("7", None, JAN_5)
    assert (row.duration_hours, row.cost_per_participant) == (6.0, None)


def test_clean_ignores_extra_columns_and_raises_on_missing_columns(spark):
    df = make_raw_df(spark, ENTITIES, {"entity_id": "E"})
    assert (
        clean(ENTITIES, df.withColumn("new", F.lit(1))).columns
        == clean(ENTITIES, df).columns
    )
    with pytest.raises(ValueError, match="region"):
        clean(ENTITIES, df.drop("region"))


RULES = [Expectation("positive", "a > 0", DROP), Expectation.never("too_big", "b > 9")]
EXPECTED_COUNTS = [("positive", "drop", 4, 2, 2, 2), ("too_big", "warn", 4, 2, 2, 0)]


@pytest.fixture
def numbers(spark):
    return make_df(spark, "a int, b int", (1, 10), (1, None), (0, 10), (None, 1))


def test_all_rules_count_all_rows_but_only_drop_rules_filter(numbers):
    observed = ObservedExpectations(numbers, RULES)
    assert_same_rows(observed.rows, [(1, 10), (1, None)])
    assert_same_rows(observed.counts(), EXPECTED_COUNTS)
    assert_same_rows(measure(numbers, RULES), EXPECTED_COUNTS)


def test_violations_returns_one_row_per_failed_rule(numbers):
    assert_same_rows(
        violations(numbers, RULES),
        [
            (1, 10, "too_big"),
            (0, 10, "positive"),
            (0, 10, "too_big"),
            (None, 1, "positive"),
        ],
    )


def test_expectation_rejects_unknown_action():
    with pytest.raises(ValueError):
        Expectation("any", "true", "ignore")

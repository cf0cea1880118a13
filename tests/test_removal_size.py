"""Check that removals keep shuffle size small. All people and comments are synthetic."""

from datetime import date
from unittest import mock

from civiclake.maintenance import removals
from civiclake.plans.lakehouse import BRONZE
from civiclake.sources.feeds import ENTITIES, SURVEYS
from tests.made_up import make_raw_df
from tests.support import assert_same_rows, make_df


def test_row_hashes_differ_exactly_when_rows_differ(spark):
    nan = float("nan")
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("A", ""),
        (None, None),
    ]
    rows = [
        (*pair, number)
        for pair in string_pairs
        for number in (0.0, -0.0, nan, -nan, None)
    ]
    df = make_df(spark, "a string, b string, c double", *rows)
    hashes_df = df.select(removals._row_hash(df.columns))
    assert (
        hashes_df.distinct().count() == df.distinct().count() == 3 * len(string_pairs)
    )


def test_only_expired_rows_with_pii_are_joined_to_active_respondents(spark, lake):
    responses = [(1, 2023), (2, 2023), (2, 2025), (3, 2025), (None, 2023)]
    surveys = [
        {"beneficiary_id": respondent_id, "survey_date": date(year, 1, 1)}
        for respondent_id, year in responses
    ]
    lake.table(BRONZE, ENTITIES).append(make_raw_df(spark, ENTITIES))
    bronze_table = lake.table(BRONZE, SURVEYS).append(
        make_raw_df(spark, SURVEYS, *surveys)
    )
    join_input_counts = []
    original_lookup = removals.lookup

    def lookup_spy(df, *args):
        join_input_counts.append(df.count())
        return original_lookup(df, *args)

    with mock.patch.object(removals, "lookup", lookup_spy):
        removals.erase_respondents(lake, "2024-01-01")
    assert join_input_counts == [2, 2]
    assert_same_rows(
        bronze_table.read().select("beneficiary_id"), zip([None, 2, 2, 3, None])
    )

from civiclake.llm.quality_rules import LineLimits, remove_boilerplate
from civiclake.llm.queries import quality_rule_verdicts
from tests.llm.corpora import documents, has_its_columns, run_sql
from tests.support import assert_same_rows


def test_statistics_match_sql_reference_and_clean_documents_are_kept(spark, folder):
    results = quality_rule_verdicts(spark, folder).collect()
    assert_same_rows([row[:7] for row in results], run_sql(folder, "text_statistics"))
    assert not any(row.kept for row in results if row.base_failed)
    kept_flags = [row.kept for row in results if not row.base_failed]
    assert sum(kept_flags) >= 0.98 * len(kept_flags)


def test_line_frequency_counts_distinct_documents_per_host(spark):
    unique_lines = [
        f"a sentence that only document {letter} has" for letter in "abcdefgh"
    ]
    cases = [
        ((1, f"Page 1\n{unique_lines[0]}", "big"), (unique_lines[0], [0], True)),
        (
            (2, f"{unique_lines[1]}\n\n  PAGE \t22 \npage 3", "big"),
            (f"{unique_lines[1]}\n", [2, 3], True),
        ),
        ((3, "page 4\nrest", "big"), ("rest", [0], False)),
        ((None, "page 5\nhalves", "big"), ("halves", [0], True)),
        ((4, "page 6", "big"), ("", [0], False)),
        ((4, "page 6", "other"), ("page 6", [], True)),
        (
            (5, "again\nagain\nagain\nagain", "other"),
            ("again\nagain\nagain\nagain", [], True),
        ),
        *[((6, unique_lines[2], "other"), (unique_lines[2], [], True))] * 5,
        *[
            (
                (n, f"menu\n{unique_lines[n - 7]}", None),
                (unique_lines[n - 7], [0], True),
            )
            for n in range(10, 14)
        ],
        ((20, None, "big"), (None, [], False)),
        ((21, " \n", "big"), (" \n", [], False)),
    ]
    docs = documents(spark, [row for row, _ in cases], ", source string")
    limits = LineLimits(max_documents=3, max_share=1.0)
    actual = remove_boilerplate(
        docs.selectExpr("*", "1 AS kept"), limits=limits
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.removed_lines, row.kept) for row in actual],
        [(row[0], *expected) for row, expected in cases],
    )
    assert all(map(has_its_columns, actual))


def test_small_hosts_have_lower_boilerplate_threshold(spark):
    rows = [(n, f"menu\n{'x' * n}", "small") for n in range(5)]
    rows += [
        (n, f"{'menu' if n < 105 else ''}\n{'x' * n}", "large") for n in range(100, 160)
    ]
    actual = remove_boilerplate(documents(spark, rows, ", source string")).collect()
    assert sorted(row.doc_id for row in actual if row.removed_lines) == [0, 1, 2, 3, 4]

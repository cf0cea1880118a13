import random
import string

import pytest

from civiclake.llm.arrow_shingles import ArrowShingles
from civiclake.llm.line_dedup import CharacterShingles, remove_similar_lines
from civiclake.llm.queries import texts_without_similar_lines
from civiclake.llm.quality_rules import remove_boilerplate
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    brute_force_clusters,
    has_its_columns,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, executed_plan, make_df, recorded_plans

parametrize_shingle_impls = pytest.mark.parametrize(
    "form", [CharacterShingles, ArrowShingles]
)


def char_shingles(line: str) -> set[str]:
    line = line.strip(" ").lower()
    return {line[n : n + 8] for n in range(max(len(line) - 7, 1))}


@parametrize_shingle_impls
def test_keeps_first_line_per_cluster_matching_brute_force(spark, in_rank_order, form):
    rng = random.Random(4)
    footer = generate_text(rng, 12)
    notices = [generate_text(rng, 90) for _ in range(6)]
    rows = edge_case_rows()
    for doc_id in range(120):
        notice = apply_random_edits(
            rng, rng.choice(notices), rng.choice([0, 1, 1, 1, 25])
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 15)}\n\n{notice}\n  {footer.upper()}\n{footer}\n",
            )
        )

    ranked_rows = in_rank_order(rows)
    lines = [(text or "").split("\n") for _, text in ranked_rows]
    positions = [
        (n, m)
        for n, doc_lines in enumerate(lines)
        for m, line in enumerate(doc_lines)
        if split_words(line)
    ]
    clusters = brute_force_clusters(
        {(n, m): char_shingles(lines[n][m]) for n, m in positions}
    )
    expected = {}
    for n, (doc_id, text) in enumerate(ranked_rows):
        removed_lines = [
            m
            for m in range(len(lines[n]))
            if min(clusters.get((n, m), [(n, m)])) != (n, m)
        ]
        deduped_text = "\n".join(
            line for m, line in enumerate(lines[n]) if m not in removed_lines
        )
        expected[doc_id, text] = (doc_id, text and deduped_text, removed_lines)

    actual = remove_similar_lines(documents(spark, rows), form()).collect()
    assert_same_rows(
        [(r.doc_id, r.text, r.removed_lines) for r in actual], map(expected.get, rows)
    )
    assert all(map(has_its_columns, actual))


@parametrize_shingle_impls
@pytest.mark.parametrize("shingles", [18, 45, 450])
def test_lsh_has_high_recall_at_similarity_threshold(spark, form, shingles):
    rng = random.Random(5)
    num_pairs = 1500
    shift = shingles // 9
    texts = [
        "".join(rng.choices("abcdefghij", k=shingles + shift + 7))
        for _ in range(num_pairs)
    ]
    rows = [(n, 0, text[shift:]) for n, text in enumerate(texts)]
    rows += [(n, 1, text[:-shift]) for n, text in enumerate(texts)]
    sketches = form().sketches(
        make_df(spark, "pair int, side int, content string", *rows)
    )
    bands = {(row.pair, row.side): set(row.bands) for row in sketches.collect()}
    assert (
        sum(bool(bands[n, 0] & bands[n, 1]) for n in range(num_pairs))
        >= 0.98 * num_pairs
    )


@parametrize_shingle_impls
def test_lsh_has_high_recall_for_short_lines(spark, form):
    rng = random.Random(8)
    num_pairs = 2000
    sizes = range(5, 16)
    rows = []
    for size in sizes:
        for n in range(num_pairs):
            text = "".join(rng.choices(string.ascii_lowercase, k=size + 7))
            rows += [(size, n, 0, text), (size, n, 1, text[size // 5 :])]
    sketches = form().sketches(
        make_df(spark, "size int, pair int, side int, content string", *rows)
    )
    bands = {
        (row.size, row.pair, row.side): set(row.bands) for row in sketches.collect()
    }
    false_negatives = [
        sum(not bands[s, n, 0] & bands[s, n, 1] for n in range(num_pairs))
        for s in sizes
    ]
    assert max(false_negatives) <= 0.009 * num_pairs, false_negatives


@pytest.mark.parametrize("shingles", [1, 3, 20, 200])
def test_unrelated_lines_share_no_band_regardless_of_empty_signature_slots(
    spark, shingles
):
    rng = random.Random(6)
    texts = {
        "".join(rng.choices(string.ascii_lowercase, k=shingles + 7)) for _ in range(500)
    }
    lines_df = make_df(spark, "line int, content string", *enumerate(texts))
    bands = [
        band
        for row in CharacterShingles().sketches(lines_df).collect()
        for band in row.bands
    ]
    assert len(set(bands)) == CharacterShingles.bands * len(texts)


def test_long_signature_match_rate_approximates_jaccard_similarity(spark):
    rng, num_pairs = random.Random(7), 100
    texts = [
        "".join(rng.choices(string.ascii_lowercase, k=207)) for _ in range(num_pairs)
    ]
    rows = [
        (n, offset, text[offset:])
        for n, text in enumerate(texts)
        for offset in (0, 100)
    ]
    lines_df = make_df(spark, "pair int, cut int, content string", *rows, *rows)
    sketches = CharacterShingles(bands=70, band_rows=1).sketches(lines_df).collect()
    bands = {(row.pair, row.cut): set(row.bands) for row in sketches}
    num_matches = sum(len(bands[n, 0] & bands[n, 100]) for n in range(num_pairs))
    assert num_matches / (70 * num_pairs) == pytest.approx(0.5, abs=0.03)
    assert [row.copies for row in sketches] == [2] * len(rows)


def test_empty_table_returns_no_rows(spark, empty_folder):
    assert texts_without_similar_lines(spark, empty_folder).collect() == []


@pytest.mark.parametrize("operator", [remove_similar_lines, remove_boilerplate])
def test_plans_contain_no_python_udfs(spark, operator):
    docs = documents(spark, [(1, "a line", "host")], ", source string")
    with recorded_plans(spark) as plans:
        plans.append(executed_plan(operator(docs)))
    assert not any(
        node_name in "".join(plans)
        for node_name in ("EvalPython", "InArrow", "InPandas")
    )

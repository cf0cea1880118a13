import random
import re

import pytest

from civiclake.llm.queries import texts_without_repeated_spans
from civiclake.llm.substring_dedup import RepeatThresholds, remove_repeated_spans
from tests.llm.corpora import documents, has_its_columns, generate_text, read_rows
from tests.support import assert_same_rows


def brute_force_dedup(
    ranked_rows: list[tuple], thresholds: RepeatThresholds
) -> dict[tuple, tuple]:
    """Deduplicate the corpus in one pass, removing previously seen lines and word windows."""
    seen, results = set(), {}
    for doc_id, text in ranked_rows:
        text_bytes = (text or "").encode()
        word_matches = list(re.finditer(rb"\S+", text_bytes))
        words, width = [
            match[0].decode().lower() for match in word_matches
        ], thresholds.passage_words
        candidates = [
            (
                ("window", *words[n : n + width]),
                word_matches[n].start(),
                word_matches[n + width - 1].end(),
            )
            for n in range(len(words) - width + 1)
        ]
        for line in re.finditer(rb"\S[^\n]*\n?", text_bytes):
            if len(line[0].split()) >= thresholds.line_words:
                candidates.append(
                    (
                        ("line", *(w.decode().lower() for w in line[0].split())),
                        *line.span(),
                    )
                )
        removal_mask = bytearray(len(text_bytes))
        for key, start, end in candidates:
            if hash(key) in seen:
                removal_mask[start:end] = b"\1" * (end - start)
            seen.add(hash(key))
        deduped_text = b"".join(
            text_bytes[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        ).decode()
        removed_spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = (doc_id, text and deduped_text, removed_spans)
    return results


def plain(rows) -> list[tuple]:
    return [
        (row.doc_id, row.text, [tuple(span) for span in row.removed_spans])
        for row in rows
    ]


def test_removed_spans_match_brute_force(spark, folder, in_rank_order):
    rows = read_rows(folder, "documents", "doc_id", "text")
    expected = brute_force_dedup(in_rank_order(rows), RepeatThresholds())
    actual = texts_without_repeated_spans(spark, folder).collect()
    assert_same_rows(plain(actual), map(expected.get, rows))


@pytest.mark.parametrize("units", [RepeatThresholds(3, 7), RepeatThresholds(1, 12)])
def test_handles_dense_overlapping_repeats_and_ties(spark, in_rank_order, units):
    rng = random.Random(6)
    fragments = [
        word + separator
        for word in ("é", "É", "bb")
        for separator in (" ", " ", " ", "\t ", "\n")
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(60)
    ]
    expected = brute_force_dedup(in_rank_order(rows), units)
    actual = remove_repeated_spans(documents(spark, rows), units).collect()
    assert_same_rows(plain(actual), map(expected.get, rows))


def test_removes_repeated_mid_line_passages_of_at_least_fifty_words(spark):
    rng = random.Random(7)
    long_passage = generate_text(rng, 50)
    short_passage = generate_text(rng, 49)
    rows = [(n, f"ü{n} {long_passage} v{n} {short_passage} w{n}") for n in range(300)]
    actual = remove_repeated_spans(documents(spark, rows)).collect()
    expected = [
        rows[0],
        *((n, f"ü{n}  v{n} {short_passage} w{n}") for n in range(1, 300)),
    ]
    assert_same_rows([(row.doc_id, row.text) for row in actual], expected)
    assert all(map(has_its_columns, actual))

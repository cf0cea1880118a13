import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from civiclake.llm.crf import forward_backward
from civiclake.llm.language_id import identify_languages, train_language_model
from civiclake.llm.queries import document_languages
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    has_its_columns,
    generate_text,
    read_rows,
    write_corpus,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros(emissions.shape)
    transition_counts = np.zeros(transitions.shape)
    for positions in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        weights = np.exp(
            [
                emissions[positions, p].sum()
                + sum(transitions[edge] for edge in pairwise(p))
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            for edge in pairwise(path):
                transition_counts[edge] += probability
    actual = forward_backward(emissions, transitions, lengths)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_predicts_held_out_languages_and_und_for_text_without_letters(spark, folder):
    rows = read_rows(folder, "documents", "doc_id", "text", "lang")
    predictions = document_languages(spark, folder).collect()
    correct = []
    assert len(predictions) == len(rows)
    for (doc_id, text, lang), row in zip(rows, predictions):
        assert (row.doc_id, row.held_out) == (
            doc_id,
            is_held_out(doc_id),
        ) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        if row.held_out and lang and row.lang_pred != "und":
            correct.append(row.lang_pred == lang)
    assert sum(correct) >= 0.99 * len(correct)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rng = random.Random(11)
    languages = ["cc" if is_held_out(n) else "aa" for n in range(40)]
    rows = [(n, generate_text(rng, 30, lang), lang) for n, lang in enumerate(languages)]
    predictions = document_languages(spark, write_corpus(tmp_path, rows)).collect()
    assert {row.lang_pred for row in predictions} == {"aa"}


def test_detects_code_switching_and_labels_shared_words_from_context(spark):
    rng = random.Random(12)

    def generate_passage(num_words: int, lang: str) -> str:
        return " ok ".join(generate_text(rng, 5, lang) for _ in range(num_words // 5))

    rows = [
        (n, generate_passage(40, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    model = train_language_model(documents(spark, rows, ", lang string"))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()
    segments = [
        (lang, generate_passage(num_words, lang))
        for lang, num_words in [("bb", 10), ("cc", 50), ("aa", 15)]
    ]
    text = "\n- ".join(segment for _, segment in segments)
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    spans = [
        (lang, text.encode()[start:end].decode())
        for lang, start, end in row.language.spans
    ]
    assert spans == segments and has_its_columns(row)
    assert (row.language.lang, row.language.score) == (
        "cc",
        pytest.approx(59 / 87, abs=0.02),
    )

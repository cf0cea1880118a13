"""Tests for quality and toxicity scoring. Insults and their obfuscations are synthetic test data."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civiclake.llm.boosting import Boosting, sigmoid
from civiclake.llm.deobfuscation import train_character_model
from civiclake.llm.documents import labelled_sample
from civiclake.llm.quality_model import (
    document_statistics,
    score_quality,
    train_quality_model,
)
from civiclake.llm.queries import quality_scores, toxicity_scores
from civiclake.llm.toxicity import (
    deobfuscate_texts,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    documents,
    has_its_columns,
    edge_case_rows,
    generate_text,
    read_rows,
    sample_folder,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

SCORERS = {"quality": (quality_scores, 0.3), "toxic": (toxicity_scores, 0.5)}


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("label", SCORERS)
def test_predicts_held_out_labels(spark, label):
    labels = read_rows(sample_folder("sf0.1"), "labels", "doc_id", label, "quality")
    # Low-quality documents can be labelled toxic even when no insults remain in their text.
    ground_truth = {
        doc_id: value
        for doc_id, value, is_prose in labels
        if is_prose or label == "quality"
    }
    scored = (
        SCORERS[label][0](spark, sample_folder("sf0.1")).filter("held_out").collect()
    )
    for value in (0, 1):
        correct = [
            row.predicted == value
            for row in scored
            if ground_truth.get(row.doc_id) == value
        ]
        assert len(correct) > 50 and np.mean(correct) >= 0.95


@pytest.mark.parametrize("label", SCORERS)
def test_scores_edge_cases_without_held_out_label_leakage(
    spark, odd_folder, tmp_path, label
):
    query, threshold = SCORERS[label]
    rows = read_rows(odd_folder, "documents", "doc_id", "text")
    scored = query(spark, odd_folder).collect()
    assert_same_rows(
        [row[:2] for row in scored], [(n, is_held_out(n)) for n, _ in rows]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scored
    )
    labels = read_rows(odd_folder, "labels", "doc_id", "quality", "toxic")
    modified_labels = [(row[0], 1, 1) if is_held_out(row[0]) else row for row in labels]
    assert_same_rows(
        query(spark, write_corpus(tmp_path, rows, modified_labels)), scored
    )


@pytest.mark.parametrize("label", SCORERS)
def test_handles_empty_corpus_and_missing_labels(spark, empty_folder, tmp_path, label):
    query, _ = SCORERS[label]
    assert query(spark, empty_folder).collect() == []
    assert query(spark, write_corpus(tmp_path, [(1, None)])).first().score == 0.5


def test_labelled_sample_is_bounded_and_independent_of_row_order(spark):
    docs = documents(spark, [(n % 200, "text") for n in range(600)])
    labels = make_df(spark, "doc_id long, label int", *((n, n % 2) for n in range(200)))
    sample = labelled_sample(docs, labels, 25).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 25
    assert_same_rows(
        labelled_sample(docs.coalesce(1), labels.repartition(5), 25), sample
    )


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)
    model = Boosting().fit(features[:2000], labels[:2000].astype(int))
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.98

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + goes_right)

    logits = [
        sum(traverse(row, tree) for tree in range(len(model.leaves)))
        for row in features[:20]
    ]
    assert model.probabilities(features[:20]) == pytest.approx(
        sigmoid(model.bias + np.array(logits))
    )


def test_document_statistics_for_short_and_empty_texts():
    statistics = document_statistics(pa.array(["Go go GO now.\n#1\n#1", ""]))
    expected = {
        "words": 6,
        "repeated_words": 0.5,
        "doubled_words": 0.6,
        "repeated_lines": 1 / 3,
    }
    expected |= {"finished_lines": 1 / 3, "upper": 3 / 19, "digit": 2 / 19}
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())


def test_quality_scoring_preserves_input_columns(spark):
    docs = documents(spark, edge_case_rows())
    labels = make_df(spark, "doc_id long, label int", (-5, 1))
    scored_df = score_quality(docs, train_quality_model(docs, labels))
    assert all(map(has_its_columns, scored_df.collect()))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Train a toxicity model on texts whose insults are never obfuscated."""
    rng = random.Random(13)
    insults = ["idiot", "loser", "stupid", "worthless", "fool"]
    toxic_phrases = [
        " ".join(rng.choices(insults, k=2)) * (n % 5 == 0) for n in range(500)
    ]
    rows = [
        (n, f"{generate_text(rng, 40)} you are a {toxic_phrases[n]} good person")
        for n in range(500)
    ]
    labels = make_df(
        spark, "doc_id long, label int", *((n, int(n % 5 == 0)) for n in range(500))
    )
    return train_toxicity_model(documents(spark, rows), labels)


def test_deobfuscation_restores_insults_and_preserves_plain_text(spark, toxicity_model):
    cases = {
        "You 1D10T!": "you idiot!",
        "1o$er, 5tup!d": "loser, stupid",
        "you are a s t u p i d person": "you are a stupid person",
        "i.d.i.o.t l-0-s-3-r": "idiot loser",
        "looooser foooool worthlessss ssttuuppiidd": "loser fool worthless stupid",
        "good, 1000 or 3.14 $$$ -- good!! 😀": "good, 1000 or 3.14 $$$ -- good!! 😀",
        "": "",
        None: "",
    }
    restored_df = deobfuscate_texts(
        documents(spark, enumerate(cases)), toxicity_model.restore
    )
    assert {row.text: row.restored for row in restored_df.collect()} == cases


def test_detects_obfuscated_insults_anywhere_in_long_text(spark, toxicity_model):
    filler = generate_text(random.Random(14), 30_000)
    texts = [
        filler,
        f"{filler} g00d",
        f"{filler} 1d10t l o s e r",
        f"stuuupid f00l {filler}",
    ]
    texts.append(f"stuuupid {filler} f00l")
    scored = sorted(
        score_toxicity(documents(spark, enumerate(texts)), toxicity_model).collect()
    )
    assert [round(row.toxicity.insults) for row in scored] == [0, 0, 2, 2, 2]
    assert [row.toxicity.score >= 0.5 for row in scored[:4]] == [
        False,
        False,
        True,
        True,
    ]
    # Widely separated insults score lower than insults in the same passage.
    assert (
        scored[0].toxicity.score < scored[4].toxicity.score < scored[3].toxicity.score
    )
    assert all(map(has_its_columns, scored))


def test_uniformly_toxic_text_scores_high_regardless_of_length(spark, toxicity_model):
    # Synthetic data: every 50th word is one of three insults.
    rng = random.Random(15)
    lengths = [500, 5_000, 20_000]
    words = generate_text(rng, lengths[-1]).split()
    words[::50] = rng.choices(["idiot", "loser", "fool"], k=len(words) // 50)
    docs = documents(spark, [(length, " ".join(words[:length])) for length in lengths])
    scored = [
        row.toxicity for row in sorted(score_toxicity(docs, toxicity_model).collect())
    ]
    assert min(row.score for row in scored) >= 0.99
    assert [row.insults for row in scored] == pytest.approx(
        [n / 50 for n in lengths], rel=0.02
    )


def test_deobfuscates_single_doubled_letter_or_inner_separator(spark, toxicity_model):
    # The obfuscated spellings are synthetic test data.
    cases = {
        "you iddiot, looser!": "you idiot, loser!",
        "id.iot lo-ser stu_pid worth*less": "idiot loser stupid worthless",
        "good-person you.fool worthless.": "good-person you.fool worthless.",
    }
    restored_df = deobfuscate_texts(
        documents(spark, enumerate(cases)), toxicity_model.restore
    )
    assert {row.text: row.restored for row in restored_df.collect()} == cases


def test_character_model_counts_a_million_distinct_ngrams_without_collisions(spark):
    # Synthetic data: words of random CJK ideographs, so nearly all n-grams are distinct.
    rng = random.Random(16)
    alphabet = [chr(0x4E00 + n) for n in range(5000)]
    words = ["".join(rng.choices(alphabet, k=10)) for _ in range(40_000)]
    words += words[:5000]
    rows = [(n, " ".join(words[n : n + 100])) for n in range(0, len(words), 100)]
    model = train_character_model(documents(spark, rows))
    spans = [(n, n + size) for size in range(1, 6) for n in range(13 - max(size, 2))]
    counts = Counter(f" {word} "[start:end] for word in words for start, end in spans)
    counts[""] = 11 * len(words)
    assert len(counts) > 2**20
    query_ngrams = ["", " ", *rng.sample(list(counts), 998)]
    query_ngrams += ["".join(rng.choices(alphabet, k=4)) for _ in range(1000)]
    num_mismatches = sum(model.count(ngram) != counts[ngram] for ngram in query_ngrams)
    assert num_mismatches == 0

"""Toxicity scoring on deobfuscated text, so that obfuscated insults score like plain ones.

A lexicon of word stems is learned from labelled documents. Each word is assigned the highest insult
probability among its stems. A logistic regression then scores the text from its overall insult
density and its peak insult count in a sliding window.
"""

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    ASCII_NON_LETTERS,
    Words,
    to_list_array,
    mix64,
    parent_indices,
    to_struct_array,
)
from civiclake.llm.boosting import sigmoid
from civiclake.llm.deobfuscation import Deobfuscator, train_character_model
from civiclake.llm.documents import labelled_sample
from civiclake.llm.runtime import materialise, make_text_udf

# A stem is a prefix of a word with a space appended, so a short word is its own stem.
_STEM_LENGTHS = range(3, 13)
_PASSAGE_WORDS = 200
# Priors: one stem in e^8 is an insult, and 90% of an insult's occurrences are in toxic texts.
_PRIOR_LOG_ODDS, _INSULT_PURITY = -8.0, 0.9
_MIN_LOG_ODDS = -3.0
_MEASURES_SCHEMA = "insults double, peak double, words long"
_RIDGE, _NEWTON_STEPS = 0.3, 25


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training uses at most `sample_size` labelled documents and keeps at most `stems` stems."""

    sample_size: int = 20_000
    stems: int = 20_000


@dataclass(frozen=True)
class Lexicon:
    """Per-stem counts of matching words in toxic and clean texts.

    Words are deduplicated within each text, then across texts by context (the adjacent words).
    Otherwise every rare word in a heavily duplicated toxic text would be classified as an insult.
    """

    stems: pa.Array
    in_toxic: np.ndarray
    in_clean: np.ndarray
    toxic_share: float

    def measure(self, texts: pa.Array, own_label: int | None = None) -> pa.Array:
        """Return each text's expected `insults`, their `peak` in any window, and its `words` count.

        For training texts, pass their label as `own_label` to exclude each text's own contribution
        from the stem counts (leave-one-out).
        """
        words = Words(texts, ASCII_NON_LETTERS)
        vocab, word_ids = words.spellings()
        stem_matrix = self._look_up(vocab)
        hits = np.flatnonzero((stem_matrix >= 0).any(axis=0)[word_ids])
        pairs = parent_indices(words.counts)[hits] << 32 | word_ids[hits]
        pairs, pair_idx, term_freqs = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        text_idx = pairs >> 32
        vocab_idx = pairs & 0xFFFFFFFF
        probs = np.zeros(len(vocab_idx))
        for stem_ids in stem_matrix[:, vocab_idx]:
            matched = np.flatnonzero(stem_ids >= 0)
            counts = [
                self.in_clean[stem_ids[matched]],
                self.in_toxic[stem_ids[matched]],
            ]
            if own_label is not None:
                pairs = text_idx[matched] << 32 | stem_ids[matched]
                _, inverse, own_counts = np.unique(
                    pairs, return_inverse=True, return_counts=True
                )
                counts[own_label] -= own_counts[inverse]
            logits = _log_odds(counts[1], counts[0], self.toxic_share)
            probs[matched] = np.maximum(
                probs[matched], sigmoid(logits) * (logits > _MIN_LOG_ODDS)
            )
        insults = np.bincount(text_idx, probs * term_freqs, len(texts))
        ends = np.minimum(hits + _PASSAGE_WORDS, words.offsets[text_idx[pair_idx] + 1])
        cum_probs = np.append(0, np.cumsum(probs[pair_idx]))
        peak = np.zeros(len(texts))
        np.maximum.at(
            peak,
            text_idx[pair_idx],
            cum_probs[hits.searchsorted(ends)] - cum_probs[:-1],
        )
        return to_struct_array(
            insults=insults.astype(float), peak=peak.round(6), words=words.counts
        )

    def _look_up(self, vocab: pa.Array) -> np.ndarray:
        """Return a (stem length, word) matrix of lexicon indices, with -1 for unknown stems."""
        padded = pc.binary_join_element_wise(vocab, " ", "")
        stem_matrix = np.full((len(_STEM_LENGTHS), len(padded)), -1)
        candidates = np.arange(len(padded))
        for row, length in enumerate(_STEM_LENGTHS):
            eligible_stems = self.stems.filter(
                pc.greater_equal(pc.utf8_length(self.stems), length)
            )
            prefixes = pc.utf8_slice_codeunits(padded.take(candidates), 0, length)
            stem_matrix[row, candidates] = (
                pc.index_in(prefixes, self.stems).fill_null(-1).to_numpy()
            )
            is_stem_prefix = pc.is_in(
                prefixes, pc.utf8_slice_codeunits(eligible_stems, 0, length)
            )
            candidates = candidates[is_stem_prefix.to_numpy(zero_copy_only=False)]
        return stem_matrix


def _log_odds(toxic_count, clean_count, toxic_share: float):
    """Return the log odds that a stem is an insult, not neutral. Accepts arrays or columns."""
    return (
        toxic_count * log(_INSULT_PURITY / toxic_share)
        + clean_count * log((1 - _INSULT_PURITY) / (1 - toxic_share))
        + _PRIOR_LOG_ODDS
    )


@dataclass(frozen=True)
class ToxicityModel:
    restore: Deobfuscator
    lexicon: Lexicon
    weights: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        stats = self.lexicon.measure(self.restore(texts))
        score = sigmoid(_regressors(stats) @ self.weights)
        return to_struct_array(score=score, insults=stats.field("insults"))


def _regressors(stats: pa.Array) -> np.ndarray:
    """Build the feature matrix. `peak` ignores length, so padding cannot hide a toxic passage."""
    insults, peak, word_counts = (field.to_numpy() for field in stats.flatten())
    insult_density = 1000 * insults / (word_counts + 100)
    return np.column_stack([np.ones(len(word_counts)), peak, np.log1p(insult_density)])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`: the probability of label 1 as `score`, and the expected number of `insults`.

    Uses the full text and no other columns. Null and empty texts score like texts without insults.
    """
    score_udf = make_text_udf(model.judge, "score double, insults double")
    return docs.withColumn("toxicity", score_udf("text"))


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add `restored`: the lowercased, deobfuscated text, or '' if the text is null."""
    return docs.withColumn("restored", make_text_udf(deobfuscator, "string")("text"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on a sample of `labels` (`doc_id`, `label`), fitting the character model on all `docs`.

    Duplicate texts count as one example. If there are no labels, every score is 0.5.
    """
    deobfuscator = Deobfuscator(train_character_model(docs))
    sample = (
        labelled_sample(docs, labels, config.sample_size)
        .select("label", "text")
        .distinct()
    )
    sample = materialise(
        deobfuscate_texts(sample, deobfuscator).drop("text"), "restored"
    )
    lexicon = _learn_lexicon(sample, config.stems)

    def collect_stats(label: int) -> pa.Array:
        stats_udf = make_text_udf(
            partial(lexicon.measure, own_label=label), _MEASURES_SCHEMA
        )
        df = sample.filter(F.col("label") == label).select(
            stats_udf("restored").alias("measured")
        )
        return df.toArrow()["measured"].combine_chunks().sort()

    clean, toxic = collect_stats(0), collect_stats(1)
    targets = np.repeat([0, 1], [len(clean), len(toxic)])
    weights = _fit_logistic_regression(
        _regressors(pa.concat_arrays([clean, toxic])), targets
    )
    return ToxicityModel(deobfuscator, lexicon, weights)


def _distinct_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words, with a hash of their neighbours at first occurrence."""
    words = Words(texts, ASCII_NON_LETTERS)
    (vocab, word_ids), text_idx = words.spellings(), parent_indices(words.counts)
    _, first = np.unique(text_idx << 32 | word_ids, return_index=True)
    padded = np.insert(words.hashes(), words.offsets, 0)
    context = (
        mix64(padded[first + text_idx[first]]) + padded[first + text_idx[first] + 2]
    )
    entries = to_struct_array(
        word=vocab.take(word_ids[first]), context=context.astype(np.int32)
    )
    return to_list_array(entries, np.bincount(text_idx[first], minlength=len(texts)))


def _learn_lexicon(sample: DataFrame, max_stems: int) -> Lexicon:
    vocab_udf = make_text_udf(
        _distinct_words, "array<struct<word: string, context: int>>"
    )
    vocabs = materialise(
        sample.select("label", vocab_udf("restored").alias("words")), "vocabularies"
    )
    share = vocabs.selectExpr(
        "(sum(label * size(words)) + 1) / (sum(size(words)) + 2)"
    ).first()[0]
    share = min(share or 0.5, 0.5)
    lengths_sql = (
        f"sequence({_STEM_LENGTHS[0]}, least({_STEM_LENGTHS[-1]}, length(word)))"
    )
    top_stems = (
        vocabs.selectExpr("label", "inline(words)")
        .distinct()
        .withColumn("word", F.concat("word", F.lit(" ")))
        .filter(F.length("word") >= _STEM_LENGTHS[0])
        .selectExpr("label", "word", f"explode({lengths_sql}) AS size")
        .groupBy(F.left("word", "size").alias("stem"))
        .agg(
            F.sum("label").alias("in_toxic"),
            F.sum(1 - F.col("label")).alias("in_clean"),
        )
        .withColumn("odds", _log_odds(F.col("in_toxic"), F.col("in_clean"), share))
        .filter(F.col("odds") > _MIN_LOG_ODDS)
        .orderBy(F.desc("odds"), "stem")
        .limit(max_stems)
        .toArrow()
    )
    counts = (top_stems[name].to_numpy() for name in ("in_toxic", "in_clean"))
    return Lexicon(top_stems["stem"].combine_chunks(), *counts, share)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - ridge @ weights
        )
    return weights

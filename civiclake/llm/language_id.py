"""Word- and document-level language identification with a conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    code_points,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
)
from civiclake.llm.crf import forward_backward
from civiclake.llm.documents import HAS_WORD, sampling_key
from civiclake.llm.runtime import make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<lang: string, start: int, end: int>>"
)
_SLOT_BITS = 18
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_CELLS_PER_SLICE = 12 << 20
_SPANS_PER_CHAIN, _CHAINS_PER_STEP = 3, 48


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. `documents_per_language` and `excerpt_words` cap the sample size."""

    documents_per_language: int = 1000
    excerpt_words: int = 60
    lexicon_words: int = 200
    steps: int = 120
    learning_rate: float = 0.1


@dataclass(frozen=True)
class _Features:
    """Features of distinct words: hashed feature indices per character, plus lexicon flags."""

    slots: np.ndarray
    lengths: np.ndarray
    in_lexicon: np.ndarray

    @staticmethod
    def of(vocabulary: pa.Array, lexicons: list[pa.Array]) -> "_Features":
        """Extract character n-gram, prefix, suffix, whole-word and lexicon membership features."""
        char_codes, lengths = code_points(
            pc.binary_join_element_wise("<", vocabulary, ">", "")
        )
        positions = concat_ranges(0, lengths)
        remaining_chars = np.repeat(lengths, lengths) - positions
        starts = lengths_to_offsets(lengths)[:-1]
        ends = lengths_to_offsets(lengths)[1:]
        # Index 0 means no feature. Unused positions near a word's end hold its other features.
        feature_ids = np.zeros((_LONGEST_AFFIX + 1, len(char_codes)), np.int32)
        hashes = np.zeros(len(char_codes), np.uint64)
        for row, size in enumerate(range(1, _LONGEST_AFFIX + 2)):
            hashes = (hashes + np.roll(char_codes, -row)) * GOLDEN_RATIO_64
            if size <= _LONGEST_GRAM:
                selection = remaining_chars >= size
            else:
                selection = np.append(
                    starts[lengths >= size], ends[lengths >= size] - size
                )
            feature_ids[row, selection] = _feature_indices(hashes[selection])
        feature_ids[-1, ends - 1] = _feature_indices(hash_strings(vocabulary))
        in_lexicon = [
            pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)
            for lexicon in lexicons
        ]
        return _Features(
            feature_ids, lengths, np.column_stack(in_lexicon).astype(np.float32)
        )


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)) + 1


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights for hashed features, lexicon membership and transitions between languages."""

    languages: list[str]
    lexicons: list[pa.Array]
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: _Features) -> np.ndarray:
        char_scores = sum(
            self.feature_weights.take(row, axis=0) for row in features.slots
        )
        word_scores = np.add.reduceat(
            char_scores, lengths_to_offsets(features.lengths)[:-1]
        )
        return word_scores + features.in_lexicon @ self.lexicon_weights

    def label(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        vocabulary, word_ids = words.spellings()
        has_letter = _has_letter(vocabulary)[word_ids]
        text_ids = parent_indices(words.counts)[has_letter]
        counts = np.bincount(text_ids, minlength=len(texts))
        scores = self.scores(_Features.of(vocabulary, self.lexicons))[
            word_ids[has_letter]
        ]
        marginals, _ = forward_backward(scores, self.transitions, counts)

        expected_counts = np.column_stack(
            [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T]
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        predictions = marginals.argmax(axis=1)
        is_span_start = (np.diff(text_ids, prepend=-1) != 0) | (
            np.diff(predictions, prepend=-1) != 0
        )
        text_offsets = words.text_offsets[text_ids[is_span_start]]
        spans = to_struct_array(
            lang=lang_codes.take(predictions[is_span_start]),
            start=words.starts[has_letter][is_span_start] - text_offsets,
            end=words.ends[has_letter][np.roll(is_span_start, -1)] - text_offsets,
        )
        return to_struct_array(
            lang=lang_codes.take(
                np.where(
                    counts > 0, expected_counts.argmax(axis=1), len(self.languages)
                )
            ),
            score=np.clip(expected_counts.max(axis=1) / np.maximum(counts, 1), 0, 1),
            spans=to_list_array(
                spans, np.bincount(text_ids[is_span_start], minlength=len(texts))
            ),
        )


def _has_letter(vocabulary: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(vocabulary, r"\pL").to_numpy(zero_copy_only=False)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` struct (`lang`, `score`, `spans`), predicted solely from the full text.

    Every word containing a letter is labelled. `lang` is the language with the highest expected
    fraction of those words, and `score` is that fraction. `spans` lists single-language runs with
    their byte offsets. Null texts and texts without letters get `und` with a score of 0.
    """
    language_udf = make_text_udf(
        model.label, _RESULT_SCHEMA, _CELLS_PER_SLICE // max(len(model.languages), 4)
    )
    return docs.withColumn("language", language_udf("text"))


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on a bounded sample of documents with a non-null `lang` and at least one letter.

    Words inherit their document's label. Excerpts are concatenated at random so the model also
    learns code-switching. If there are no training examples, the model predicts only `und`.
    """
    sample = _sample_excerpts(docs, config)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    words = Words(sample["excerpt"].combine_chunks())
    vocabulary, word_ids = words.spellings()
    has_letter = _has_letter(vocabulary)[word_ids]
    word_ids, excerpt_ids = (
        word_ids[has_letter],
        parent_indices(words.counts)[has_letter],
    )
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[excerpt_ids]

    def build_lexicon(lang_id: int) -> pa.Array:
        counts = np.bincount(word_ids[labels == lang_id])
        top_word_ids = np.argsort(-counts, kind="stable")[: config.lexicon_words]
        return vocabulary.take(top_word_ids[counts[top_word_ids] > 1])

    num_langs = len(languages)
    model = LanguageModel(
        languages,
        [build_lexicon(lang_id) for lang_id in range(num_langs)],
        np.zeros((2**_SLOT_BITS + 1, num_langs), np.float32),
        np.zeros((num_langs, num_langs), np.float32),
        np.zeros((num_langs, num_langs)),
    )
    if len(word_ids):
        _fit(model, vocabulary, word_ids, labels, np.bincount(excerpt_ids), config)
    return model


def _sample_excerpts(docs: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    """Return a bounded sample of excerpts per `lang`, each taken at a pseudorandom word offset."""
    labelled_df = docs.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull()
    )
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("map<string,long>")
    max_docs = config.documents_per_language
    max_words = config.excerpt_words
    start = (
        F.pmod(
            F.xxhash64("text"), F.greatest(F.size("words") - max_words + 1, F.lit(1))
        )
        + 1
    )
    sample_window = Window.partitionBy("lang").orderBy("lot", "excerpt")
    return (
        labelled_df.filter(sampling_key() * count_by_lang[F.col("lang")] < 2 * max_docs)
        .filter(F.col("text").rlike(r"\p{L}"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(f"{HAS_WORD}+"), 0))
        .select(
            "lang",
            sampling_key().alias("lot"),
            F.array_join(F.slice("words", start.cast("int"), max_words), " ").alias(
                "excerpt"
            ),
        )
        .withColumn("rank", F.row_number().over(sample_window))
        .filter(F.col("rank") <= max_docs)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )


def _fit(
    model: LanguageModel,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    labels: np.ndarray,
    excerpt_sizes: np.ndarray,
    config: LanguageTrainingConfig,
) -> None:
    """Maximise conditional likelihood with AdaGrad, sampling code-switched sequences each step."""
    rng = np.random.default_rng(0)
    excerpt_starts = lengths_to_offsets(excerpt_sizes)
    nonempty_ids = np.flatnonzero(excerpt_sizes)
    num_langs = len(model.languages)
    params = (model.feature_weights, model.lexicon_weights, model.transitions)
    # The few transition weights compete with dozens of features per word, so use a higher rate.
    learning_rates = config.learning_rate * np.array([1, 1, 5], np.float32)
    accumulators = [np.ones_like(param) for param in params]
    for _ in range(config.steps):
        sampled_ids = rng.choice(nonempty_ids, _CHAINS_PER_STEP * _SPANS_PER_CHAIN)
        lengths = rng.integers(1, excerpt_sizes[sampled_ids], endpoint=True)
        offsets = rng.integers(0, excerpt_sizes[sampled_ids] - lengths, endpoint=True)
        positions = concat_ranges(excerpt_starts[sampled_ids] + offsets, lengths)
        seq_lengths = lengths.reshape(-1, _SPANS_PER_CHAIN).sum(axis=1)
        targets = labels[positions]

        features = _Features.of(vocabulary.take(word_ids[positions]), model.lexicons)
        marginals, expected = forward_backward(
            model.scores(features), model.transitions, seq_lengths
        )
        errors = (np.eye(num_langs)[targets] - marginals).astype(np.float32)
        transition_ids = (np.roll(targets, 1) * num_langs + targets)[
            concat_ranges(0, seq_lengths) > 0
        ]
        observed = np.bincount(transition_ids, minlength=num_langs * num_langs).reshape(
            num_langs, num_langs
        )

        _, char_indices = active_indices = np.nonzero(features.slots)
        feature_ids, inverse = np.unique(
            features.slots[active_indices], return_inverse=True
        )
        feature_errors = errors[parent_indices(features.lengths)[char_indices]]
        feature_gradient = np.column_stack(
            [np.bincount(inverse, column) for column in feature_errors.T]
        )
        gradients = (
            feature_gradient,
            features.in_lexicon.T @ errors,
            observed - expected,
        )
        for param, accumulator, rate, rows, gradient in zip(
            params, accumulators, learning_rates, (feature_ids, ..., ...), gradients
        ):
            accumulator[rows] += gradient**2
            param[rows] += rate * gradient / np.sqrt(accumulator[rows])

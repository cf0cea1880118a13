"""Document quality scoring with boosted trees over full-text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civiclake.llm.arrays import (
    CharClass,
    RollingHashes,
    Words,
    character_kinds,
    code_points,
    to_list_array,
    parent_indices,
)
from civiclake.llm.boosting import Boosting, Forest
from civiclake.llm.documents import labelled_sample
from civiclake.llm.runtime import make_text_udf

_LINE_BREAKS = np.isin(np.arange(256), list(b"\n\r"))
_SENTENCE_ENDS = list(b'.!?"')
_HASH_BITS = 40


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, repetition and character class features. All are 0 for an empty text."""
    num_docs = len(texts)
    words = Words(pc.utf8_lower(texts))
    lines = Words(texts, _LINE_BREAKS)
    word_to_doc = parent_indices(words.counts)
    line_to_doc = parent_indices(lines.counts)
    word_hashes = words.hashes()
    word_lengths = words.ends - words.starts
    rolling_hashes = RollingHashes(word_hashes)

    def mean_per_doc(doc_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, num_docs) / np.maximum(
            np.bincount(doc_idx, None, num_docs), 1
        )

    def duplicate_fraction(doc_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(
            doc_idx.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
        )
        return mean_per_doc(
            doc_idx, np.append(False, keys[1:] == keys[:-1])[: len(keys)]
        )

    def duplicate_ngram_fraction(width: int) -> np.ndarray:
        starts, _ = words.windows(width)
        return duplicate_fraction(
            word_to_doc[starts], rolling_hashes(starts, starts + width)
        )

    chars, lengths = code_points(texts)
    class_counts = np.bincount(
        parent_indices(lengths) * len(CharClass) + character_kinds()[chars],
        minlength=num_docs * len(CharClass),
    ).reshape(num_docs, len(CharClass))
    bigram_starts, _ = words.windows(2)
    return {
        "words": words.counts,
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "bytes_per_word": mean_per_doc(word_to_doc, word_lengths),
        "one_byte_words": mean_per_doc(word_to_doc, word_lengths == 1),
        "short_words": mean_per_doc(
            word_to_doc, (word_lengths > 1) & (word_lengths < 5)
        ),
        "long_words": mean_per_doc(word_to_doc, word_lengths > 15),
        "sentence_ends": mean_per_doc(
            word_to_doc, np.isin(words.data[words.ends - 1], _SENTENCE_ENDS)
        ),
        "finished_lines": mean_per_doc(
            line_to_doc, np.isin(lines.data[lines.ends - 1], _SENTENCE_ENDS)
        ),
        "doubled_words": mean_per_doc(
            word_to_doc[bigram_starts],
            word_hashes[bigram_starts] == word_hashes[bigram_starts + 1],
        ),
        "repeated_words": duplicate_fraction(word_to_doc, word_hashes),
        "repeated_pairs": duplicate_ngram_fraction(2),
        "repeated_phrases": duplicate_ngram_fraction(5),
        "repeated_lines": duplicate_fraction(line_to_doc, lines.hashes()),
        **{
            char_class.name.lower(): class_counts[:, char_class]
            / np.maximum(lengths, 1)
            for char_class in CharClass
        },
    }


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    boosting: Boosting = Boosting(),
) -> Forest:
    """Fit on at most `sample_size` documents that have a row (`doc_id`, `label`) in `labels`.

    Features are extracted on the executors, so the texts are never collected to the driver. If no
    documents are labelled, the model scores everything 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _statistics_matrix(texts).ravel(), np.full(len(texts), num_features)
        )

    num_features = len(document_statistics(pa.array([""])))
    features_col = make_text_udf(extract_features, "array<double>")("text").alias(
        "statistics"
    )
    sample = labelled_sample(docs, labels, sample_size).select(
        "doc_id", "label", features_col
    )
    sample = sample.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, num_features)
    )
    return boosting.fit(features, sample["label"].to_numpy())


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add `quality`, the probability of label 1 given only the text. Null is treated as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_statistics_matrix(texts)))

    return docs.withColumn("quality", make_text_udf(score, "double")("text"))

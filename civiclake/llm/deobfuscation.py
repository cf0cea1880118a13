"""Noisy-channel decoding of leetspeak, spaced-out letters and repeated letters.

A character language model trained on the corpus scores candidate words, and fixed channel costs
score each obfuscation. Viterbi decoding finds the lowest-cost path through the combined lattice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    ASCII_NON_LETTERS,
    GOLDEN_RATIO_64,
    CharClass,
    Words,
    character_kinds,
    code_points,
    lengths_to_offsets,
    concat_ranges,
)
from civiclake.llm.runtime import ship_package, iter_slices

# Maps digits and symbols to the letters they can substitute for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}
SEPARATOR_CHARS = " .-_*"

# Channel costs, expressed as the negative natural log of each event's probability.
_LOOKALIKE = 2.0
_SPACER = 0.5
_STRETCH = 1.0
_DOUBLING = 3.0
_SIGN_AT_EDGE, _SIGN_IN_WORD = 1.0, 8.0

_ORDER, _SMOOTHING, _ALPHABET = 5, 2.0, 100
_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts over words padded with a space on each side.

    Each distinct n-gram has a 64-bit hash in the sorted `grams` array and an entry in `counts`.
    """

    grams: np.ndarray
    counts: np.ndarray

    def count(self, ngram: str) -> int:
        """Return the n-gram's count. The empty n-gram (hash 0) holds the total character count."""
        ngram_hash, multiplier = 0, int(GOLDEN_RATIO_64)
        for char in ngram:
            ngram_hash = (ngram_hash + ord(char)) * multiplier & 0xFFFFFFFFFFFFFFFF
        index = self.grams.searchsorted(np.uint64(ngram_hash))
        is_known = index < len(self.grams) and self.grams.item(index) == ngram_hash
        return self.counts.item(index) if is_known else 0


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Count n-grams across the corpus, aggregating words first so each is processed only once."""
    ship_package()

    def sum_counts(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.sum("uses").alias("uses"))

    word_counts = sum_counts(
        docs.select("text").mapInArrow(_count_words, "word string, uses long"), "word"
    )
    ngram_counts = sum_counts(
        word_counts.mapInArrow(_count_ngrams, "gram long, uses long"), "gram"
    ).toArrow()
    hashes = ngram_counts["gram"].to_numpy().view(np.uint64)
    sort_order = hashes.argsort()
    return CharacterModel(
        hashes[sort_order], ngram_counts["uses"].to_numpy()[sort_order]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            words = Words(batch["text"][rows].fill_null(""), ASCII_NON_LETTERS)
            vocabulary, word_ids = words.spellings()
            counts = np.bincount(word_ids, minlength=len(vocabulary))
            yield pa.record_batch({"word": vocabulary, "uses": counts})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in (
        batch[rows] for batch in batches for rows in iter_slices(batch["word"])
    ):
        char_codes, lengths = code_points(
            pc.binary_join_element_wise(" ", words["word"], " ", "")
        )
        counts = np.repeat(words["uses"].to_numpy(), lengths)
        remaining_chars = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
        yield pa.record_batch(
            {"gram": [0], "uses": [counts[remaining_chars > 1].sum()]}
        )
        hashes = np.zeros(len(char_codes), np.uint64)
        for size in range(1, _ORDER + 1):
            hashes = (hashes + np.roll(char_codes, 1 - size)) * GOLDEN_RATIO_64
            # For unigrams, count only one of the word's two padding spaces.
            is_valid = remaining_chars >= max(size, 2)
            yield pa.record_batch(
                {"gram": hashes[is_valid].view(np.int64), "uses": counts[is_valid]}
            )


class Deobfuscator:
    """Decodes obfuscated text with a character model, using LRU caches for words and n-grams."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._probability = lru_cache(_CACHE_SIZE)(self._smoothed)
        self.read = lru_cache(_CACHE_SIZE)(self._viterbi)

    def __reduce__(self):
        return Deobfuscator, (self._model,)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each suspect span with its most likely decoding."""
        texts = pc.utf8_lower(texts)
        char_codes, lengths = code_points(
            pc.binary_join_element_wise("\n", texts, "\n", "")
        )
        starts, ends = _find_suspect_spans(char_codes)
        offsets = lengths_to_offsets(lengths)
        span_offsets = np.searchsorted(starts, offsets)
        decoded = texts.to_pylist()
        for i in np.flatnonzero(np.diff(span_offsets)).tolist():
            text = decoded[i]
            span_slice = slice(*span_offsets[i : i + 2])
            base, parts, cursor = offsets[i] + 1, [], 0
            for start, end in zip(
                (starts[span_slice] - base).tolist(), (ends[span_slice] - base).tolist()
            ):
                parts += text[cursor:start], self.read(text[start:end])
                cursor = end
            decoded[i] = "".join(parts) + text[cursor:]
        return pa.array(decoded, pa.string())

    def _smoothed(self, ngram: str) -> float:
        """Return P(last character | context), interpolated with lower-order n-grams."""
        lower_order_prob = (
            self._probability(ngram[1:]) if len(ngram) > 1 else 1 / _ALPHABET
        )
        context_count = self._model.count(ngram[:-1])
        return (
            min(self._model.count(ngram), context_count) + _SMOOTHING * lower_order_prob
        ) / (context_count + _SMOOTHING)

    def _viterbi(self, span: str) -> str:
        """Decode a span. Each state is an n-gram context with its best path as a linked list."""
        states = {" ": (0.0, None)}
        probability = self._probability
        for arcs in _build_lattice(span):
            next_states = {}
            for context, (path_cost, path) in states.items():
                for output, symbol, cost in arcs:
                    state, cost = context, path_cost + cost
                    if symbol and not symbol == context == " ":
                        cost -= log(probability(context + symbol))
                        state = (
                            " " if symbol == " " else (context + symbol)[1 - _ORDER :]
                        )
                    if cost < next_states.get(state, (inf,))[0]:
                        next_states[state] = (cost, (output, path))
            states = next_states
        reversed_output, (_, path) = [], states[" "]
        while path:
            output, path = path
            reversed_output.append(output)
        return "".join(reversed(reversed_output))


def _build_lattice(span: str) -> Iterator[list[tuple[str, str, float]]]:
    """Yield each character's candidate arcs as (output, language model symbol, channel cost)."""
    letter_positions = [i for i, char in enumerate(span) if char.isalpha()] or [0]
    for i, char in enumerate(span):
        if char.isalpha():
            arcs = [(char, char, 0.0)]
        else:
            in_word = (
                letter_positions[0] < i < letter_positions[-1] and char in HOMOGLYPHS
            )
            arcs = [(char, " ", _SIGN_IN_WORD if in_word else _SIGN_AT_EDGE)]
            arcs += [
                (letter, letter, _LOOKALIKE) for letter in HOMOGLYPHS.get(char, "")
            ]
        if char in SEPARATOR_CHARS:
            if 0 < i < len(span) - 1 and char not in span[i - 1 : i + 2 : 2]:
                arcs.append(("", "", _SPACER))
        elif i and char == span[i - 1] and i <= letter_positions[-1]:
            is_elongated = char * 3 in span[max(i - 2, 0) : i + 2]
            arcs.append(("", "", _STRETCH if is_elongated else _DOUBLING))
        yield arcs
    yield [("", " ", 0.0)]


def _find_suspect_spans(char_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find spaced-out letters and words with a homoglyph, repeated letter or internal separator.

    Returns start and end offsets. The input must begin and end with whitespace.
    """

    def lag(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, offset)

    def lead(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, -offset)

    def is_in(chars: str) -> np.ndarray:
        lookup_table = np.zeros(len(character_kinds()), bool)
        lookup_table[list(map(ord, chars))] = True
        return lookup_table.take(char_codes)

    char_codes = char_codes.astype(np.int64)
    char_classes = character_kinds().take(char_codes)
    is_letter = char_classes <= CharClass.UPPER.value
    is_alnum = char_classes <= CharClass.DIGIT.value
    is_homoglyph = is_in("".join(HOMOGLYPHS))
    is_isolated = (is_letter | is_homoglyph) & ~lag(is_alnum) & ~lead(is_alnum)
    is_gap = is_in(SEPARATOR_CHARS) & lag(is_isolated) & lead(is_isolated)
    is_gap &= lag(is_gap, 2) | lead(is_gap, 2)
    is_separator = is_in(SEPARATOR_CHARS.replace(" ", ""))
    is_suspect = is_gap | is_homoglyph & (lag(is_letter) | lead(is_letter))
    is_suspect |= is_letter & (char_codes == lag(char_codes))
    is_suspect |= (
        is_separator & lag(is_letter) & lead(is_letter | is_homoglyph | is_separator)
    )
    is_suspect |= is_separator & lag(is_homoglyph) & lead(is_letter)
    boundaries = np.flatnonzero((char_classes == CharClass.SPACE.value) & ~is_gap)
    next_boundary = np.unique(np.searchsorted(boundaries, np.flatnonzero(is_suspect)))
    return boundaries[next_boundary - 1] + 1, boundaries[next_boundary]

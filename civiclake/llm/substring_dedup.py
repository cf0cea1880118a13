"""Substring deduplication: hash long units of text and keep only the first occurrence of each.

A unit is hashed as its sequence of lowercased words, ignoring whitespace differences. Whole lines
are one kind of unit. Line hashes miss passages copied into the middle of a line, so every sliding
window of `passage_words` words is also a unit.

Shuffling one digest per window would move several times the corpus size. Instead, consecutive
windows with the same anchor (the half-length word n-gram with the minimum hash) are shuffled as one
unit (Schleimer et al., "Winnowing", 2003). Identical windows have identical anchors. Units are only
expanded into windows if they share an anchor but differ, as at the boundaries of repeated passages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    RollingHashes,
    Words,
    hash_strings,
    to_list_array,
    to_struct_array,
)
from civiclake.llm.documents import join_results, document_key, let
from civiclake.llm.runtime import materialise, make_text_udf
from civiclake.operators.joins import lookup

_UNITS_SCHEMA = "array<struct<anchor: long, digest: long, start: int, end: int>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatThresholds:
    """Minimum word counts for deduplicating lines (`line_words`) and passages (`passage_words`)."""

    line_words: int = 20
    passage_words: int = 50

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Return each text's units: long lines and runs of windows that share an anchor."""
        batch = _HashedWords(texts)
        lines = batch.lines(self.line_words)
        runs = batch.anchored_runs(self.passage_words)
        return batch.units(*map(np.concatenate, zip(lines, runs)))

    def windows(self, texts: pa.Array) -> pa.Array:
        """Return one unit per sliding window of each text."""
        batch = _HashedWords(texts)
        start, _ = batch.words.windows(self.passage_words)
        stop = start + self.passage_words
        return batch.units(
            batch.anchor(start, stop), start, stop, batch.words.ends[stop - 1]
        )


class _HashedWords:
    """Extracts units as four arrays: anchor, start word, stop word (exclusive) and end byte."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        hashes = hash_strings(pc.utf8_lower(self.words.strings()))
        self.anchor = RollingHashes(hashes, 0)
        self.digest = RollingHashes(hashes, 1)

    def lines(self, min_words: int) -> tuple[np.ndarray, ...]:
        words = self.words
        boundaries = np.union1d(
            np.flatnonzero(words.data == ord("\n")) + 1, words.text_offsets
        )
        word_offsets = np.searchsorted(words.starts, boundaries)
        is_long = np.diff(word_offsets) >= max(min_words, 1)
        start = word_offsets[:-1][is_long]
        stop = word_offsets[1:][is_long]
        # Invert the hash so that a line never shares its anchor with a run of windows.
        return ~self.anchor(start, stop), start, stop, boundaries[1:][is_long]

    def anchored_runs(self, width: int) -> tuple[np.ndarray, ...]:
        anchor_width = width // 2 + 1
        anchor_starts = np.arange(max(len(self.words.starts) - anchor_width + 1, 0))
        anchors = self.anchor(anchor_starts, anchor_starts + anchor_width)
        starts, _ = self.words.windows(width)
        min_idx = _sliding_argmin(anchors, width - anchor_width + 1)[starts]
        is_run_start = np.diff(min_idx, prepend=-1) != 0
        stop = starts[np.roll(is_run_start, -1)] + width
        return (
            anchors[min_idx[is_run_start]],
            starts[is_run_start],
            stop,
            self.words.ends[stop - 1],
        )

    def units(
        self,
        anchor: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        end_byte: np.ndarray,
    ) -> pa.Array:
        words = self.words
        text_idx = np.searchsorted(words.offsets, start, side="right") - 1
        units = to_struct_array(
            anchor=anchor.view(np.int64),
            digest=self.digest(start, stop).view(np.int64),
            start=words.starts[start] - words.text_offsets[text_idx],
            end=end_byte - words.text_offsets[text_idx],
        )
        counts = np.bincount(text_idx, minlength=len(words.counts))
        return to_list_array(units.take(np.argsort(text_idx, kind="stable")), counts)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's leftmost minimum, computed by doubling the window size."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices


def remove_repeated_spans(
    docs: DataFrame, config: RepeatThresholds = RepeatThresholds()
) -> DataFrame:
    """Remove units from `text` that occur earlier in the corpus, keeping every row.

    Occurrences are ordered by document rank, then by offset. `removed_spans` lists the removed
    ranges as sorted, disjoint (`start`, `end`) byte offsets into the original UTF-8 text; a removed
    line includes its trailing newline. Null, empty and short texts are unchanged.
    """
    texts = docs.select(document_key().alias("doc"), "text")
    units = texts.select(
        "doc", F.inline_outer(make_text_udf(config.of_texts, _UNITS_SCHEMA)("text"))
    )
    units = materialise(units.filter("anchor IS NOT NULL"), "units")
    dup_anchors = units.groupBy("anchor").count().filter("count > 1").select("anchor")
    candidates = materialise(
        lookup(units, dup_anchors.hint("shuffle_hash"), ["anchor"], "inner"), "shared"
    )
    flagged = materialise(_mark_repeats(candidates), "ranked")

    first_occurrences = flagged.filter(~F.col("repeats"))
    ambiguous = (
        first_occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    boundary_runs = lookup(first_occurrences, ambiguous, ["anchor"], "inner")
    windows = materialise(_expand_runs(boundary_runs, texts, config), "edges")
    duplicates = flagged.unionByName(_mark_repeats(windows)).filter("repeats")

    spans = F.coalesce("removed_spans", F.array().cast(_SPANS_SCHEMA))
    return join_results(docs, _merge_spans(duplicates)).withColumns(
        {"text": _remove_spans(spans), "removed_spans": spans}
    )


def _mark_repeats(units: DataFrame) -> DataFrame:
    """Add a `repeats` flag that is true for every occurrence of a unit after the first."""
    position = F.struct("doc", "start")
    earliest = units.groupBy("anchor", "digest").agg(F.min(position).alias("earliest"))
    joined = lookup(units, earliest, ["anchor", "digest"], "inner")
    return joined.withColumn("repeats", position != F.col("earliest")).drop("earliest")


def _expand_runs(
    runs: DataFrame, texts: DataFrame, config: RepeatThresholds
) -> DataFrame:
    """Expand each run into its individual sliding windows."""
    runs_by_doc = runs.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("runs")
    )
    text_bytes = texts.select("doc", F.col("text").cast("binary").alias("bytes"))
    substrings = (
        lookup(text_bytes, runs_by_doc.hint("shuffle_hash"), ["doc"], "inner")
        .selectExpr("doc", "bytes", "inline(runs)")
        .selectExpr(
            "doc",
            "start AS base",
            "string(substr(bytes, start + 1, end - start)) AS text",
        )
    )
    windows = F.inline_outer(make_text_udf(config.windows, _UNITS_SCHEMA)("text"))
    return substrings.select("doc", "base", windows).selectExpr(
        "doc", "anchor", "digest", "base + start AS start", "base + end AS end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one `removed_spans` array per document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select("doc", "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "stretch")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("removed_spans"))
    )


def _remove_spans(spans: Column) -> Column:
    def concat_remaining(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        parts = F.zip_with(starts, ends, lambda a, b: F.substring(data, a + 1, b - a))
        return F.array_join(parts.cast("array<string>"), "")

    text = F.col("text")
    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), concat_remaining)
    ).otherwise(text)

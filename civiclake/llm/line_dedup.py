"""Corpus-wide removal of near-duplicate lines using MinHash in Spark SQL."""

import math
import random
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.documents import (
    HAS_WORD,
    join_results,
    document_key,
    let,
    text_lines,
    remove_lines,
)
from civiclake.llm.linking import (
    DIGEST_COLUMNS,
    Similarity,
    content_digest,
    find_similar_groups,
    with_representatives,
)
from civiclake.llm.runtime import materialise
from civiclake.operators.joins import lookup

# Fixed-width UTF-32 allows direct indexing. With UTF-8, Spark would rescan up to each shingle.
_BYTES_PER_CHARACTER = 4
# Shingles batched into one row share a single group lookup during aggregation.
_SHINGLES_PER_ROW = 3
_COMPILED_DENSIFY_PROBES = 3


@dataclass(frozen=True)
class CharacterShingles:
    """Compares trimmed, lowercased lines by their distinct shingles of `width` characters.

    A shorter line is a single shingle. The default LSH bands give 99.8% recall at exactly 80%
    similarity, over 99.9% at 85%, and 100% for identical lines. For lines with few shingles, where
    slot collisions matter more, recall at 80% similarity is about 99.6%.
    """

    width: int = 8
    percent: int = 80
    bands: int = 12
    band_rows: int = 4

    def sets(self, line: Column) -> Column:
        """Return the distinct shingle hashes of a line."""
        return F.array_distinct(self.with_repeats(line))

    def with_repeats(self, line: Column) -> Column:
        """Return the shingle hashes of a line, including duplicates."""

        def hash_shingles(characters: Column) -> Column:
            starts = F.sequence(
                F.lit(1), self._last_start(characters), F.lit(_BYTES_PER_CHARACTER)
            )
            return F.transform(starts, lambda start: self._hash(characters, start))

        return let(_encode_utf32(line), hash_shingles)

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Return `DIGEST_COLUMNS`, `copies` and band hashes (`bands`) per distinct `content`.

        Other columns should be numeric and take their values from an arbitrary duplicate.

        The hash range is split into one slot per signature value, and each slot keeps its minimum
        hash (Li et al., "One Permutation Hashing", 2012). Each shingle thus updates one minimum
        rather than all of them. This runs in one compiled loop, so only signatures are shuffled.
        """
        other_cols = lines.drop("content").columns
        num_slots = self.bands * self.band_rows
        content, characters, start, last_start = map(
            F.col, ("content", "characters", "start", "last")
        )
        starts = F.sequence(
            F.lit(1), last_start, F.lit(_BYTES_PER_CHARACTER * _SHINGLES_PER_ROW)
        )
        hash_cols = {}
        for n in range(_SHINGLES_PER_ROW):
            shingle_hash = self._hash(
                characters, F.least(start + n * _BYTES_PER_CHARACTER, last_start)
            )
            hash_cols[f"draw_{n}"] = F.shiftrightunsigned(shingle_hash, 32) * num_slots
        min_aggs = {
            f"minimum_{slot}": _min_rank_expr(hash_cols, slot)
            for slot in range(num_slots)
        }
        line_aggs = {name: f"first({name})" for name in other_cols} | {
            "copies": "count(*)"
        }
        line_aggs = {
            name: f"{expr} FILTER (WHERE start = 1)" for name, expr in line_aggs.items()
        }
        signature = _densify(list(min_aggs))
        band_hashes = [
            F.xxhash64(F.lit(n), *signature[n :: self.bands]) for n in range(self.bands)
        ]
        return (
            lines.select(
                *content_digest(content),
                *other_cols,
                _encode_utf32(content).alias("characters"),
            )
            .withColumn("last", self._last_start(characters))
            .withColumn("start", F.explode(starts))
            .withColumns(hash_cols)
            .withColumns(_slot_bitmasks(hash_cols, num_slots))
            .groupBy(*DIGEST_COLUMNS)
            .agg(
                *(
                    F.expr(expr).alias(name)
                    for name, expr in (line_aggs | min_aggs).items()
                )
            )
            .select(*DIGEST_COLUMNS, *line_aggs, F.array(*band_hashes).alias("bands"))
        )

    def _last_start(self, characters: Column) -> Column:
        return F.greatest(
            F.lit(1), F.length(characters) - _BYTES_PER_CHARACTER * self.width + 1
        )

    def _hash(self, characters: Column, start: Column) -> Column:
        return F.xxhash64(
            F.substring(characters, start, _BYTES_PER_CHARACTER * self.width)
        )


def _slot_bitmasks(hash_cols: Collection[str], num_slots: int) -> dict[str, Column]:
    """Build bitmasks of the slots a row's hashes fall in. Each hash is `(slot << 32) | rank`."""

    def build_mask(n: int) -> Column:
        bits = (
            f"shiftleft(bigint(({col} >> 38) = {n}), int({col} >> 32))"
            for col in hash_cols
        )
        return F.expr(" | ".join(bits))

    return {f"hit_{n}": build_mask(n) for n in range(math.ceil(num_slots / 64))}


def _min_rank_expr(hash_cols: Collection[str], slot: int) -> str:
    """Build a slot's minimum-rank SQL. XOR reduces its hashes to ranks and leaves others larger."""
    ranks = ", ".join(f"{col} ^ {slot << 32}L" for col in hash_cols)
    return f"min(least({ranks})) FILTER (WHERE hit_{slot // 64} & shiftleft(1L, {slot % 64}) <> 0)"


def _densify(min_cols: list[str]) -> list[Column]:
    """Fill each empty slot from the first non-empty slot in a probe order shared by all lines.

    Two lines of any length then match in each slot with probability equal to their Jaccard
    similarity (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    Each slot has its own probe order to avoid bias towards any one shingle of a short line.
    """
    rng = random.Random(0)

    def fill_slot(slot_col: str) -> Column:
        probe_order = rng.sample(min_cols, len(min_cols))
        compiled, fallback = map(
            ", ".join,
            (
                probe_order[:_COMPILED_DENSIFY_PROBES],
                probe_order[_COMPILED_DENSIFY_PROBES:],
            ),
        )
        # A lambda keeps rarely used probes out of the generated code, which has a size limit.
        return F.expr(
            f"coalesce({slot_col}, {compiled}, transform(array(0), n -> coalesce({fallback}))[0])"
        )

    return [fill_slot(slot_col) for slot_col in min_cols]


def normalise_line(line: Column) -> Column:
    return F.lower(F.trim(line))


def _encode_utf32(line: Column) -> Column:
    return F.encode(normalise_line(line), "UTF-32")


def remove_similar_lines(
    docs: DataFrame, shingles: CharacterShingles = CharacterShingles()
) -> DataFrame:
    """Remove near-duplicate lines from `text` and record their line numbers in `removed_lines`.

    Similar lines are linked after verification against their full shingle sets. Each connected
    component keeps its first line, ordered by document and zero-based line number, both within and
    across documents. All input rows, blank lines and null texts are preserved. If every line is
    removed, the text becomes empty. By default, no Python runs on the executors.
    """
    starts_with_word = F.col("content") >= "!"
    lines = (
        docs.select(document_key().alias("doc"), "text")
        .select("doc", F.posexplode(text_lines()).alias("line_no", "content"))
        .filter(starts_with_word | F.col("content").rlike(HAS_WORD))
        .select("doc.*", "line_no", "content")
    )
    line_key = F.struct("id", "text_hash", "line_no").alias("place")
    sketches = shingles.sketches(lines).select(
        *DIGEST_COLUMNS, line_key, "copies", "bands"
    )
    similarity = Similarity(
        shingles.sets, shingles.percent, with_repeats=shingles.with_repeats
    )
    groups = find_similar_groups(
        sketches, partial(_fetch_lines, docs), similarity
    ).drop("place")
    occurrences = lines.select(line_key, *content_digest(F.col("content")))
    members = lookup(occurrences, groups.hint("shuffle_hash"), DIGEST_COLUMNS, "inner")
    duplicate_lines = (
        with_representatives(materialise(members.select("place", "root"), "members"))
        .filter("place <> leader")
        .groupBy(F.struct("place.id", "place.text_hash"))
        .agg(F.sort_array(F.collect_set("place.line_no")).alias("removed_lines"))
    )
    line_numbers = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return join_results(docs, duplicate_lines).withColumns(
        {"text": remove_lines(line_numbers), "removed_lines": line_numbers}
    )


def _fetch_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Look up the line `content` for each `place`, splitting documents only after the join."""
    requests = wanted.groupBy(F.struct("place.id", "place.text_hash").alias("doc")).agg(
        F.collect_list(F.struct(*wanted.columns)).alias("requests")
    )
    texts = docs.select(document_key().alias("doc"), "text")
    return (
        lookup(texts, requests.hint("shuffle_hash"), ["doc"], "inner")
        .select(text_lines().alias("lines"), "requests")
        .select("lines", F.inline("requests"))
        .select(*wanted.columns, F.expr("lines[place.line_no]").alias("content"))
    )

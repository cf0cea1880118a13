"""Near-duplicate document detection using SuperMinHash over word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHashes,
    Words,
    band_keys,
    distinct_per_segment,
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    to_struct_array,
)
from civiclake.llm.documents import (
    MAX_DOC_ID,
    join_results,
    document_key,
    unique_column_name,
)
from civiclake.llm.linking import (
    DIGEST_COLUMNS,
    Similarity,
    content_digest,
    make_text_fetcher,
    find_group_representatives,
)
from civiclake.llm.runtime import materialise, make_text_udf
from civiclake.operators.joins import lookup

_FRACTION_BITS = 48
_UNSET = np.iinfo(np.uint64).max
_SKETCH_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class WordShingles:
    """Shingling and LSH settings. A shingle is an ASCII-lowercased n-gram of `width` words.

    A text with fewer words has one shingle, and a text with no words has none. With the default
    bands, the false negative rate at exactly 80 percent similarity is about one in eight million.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5

    def distinct(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles and the count per text."""
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.width)
        counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = RollingHashes(words.hashes())(
            starts, starts + np.repeat(widths, counts)
        )
        return distinct_per_segment(hashes, counts)

    def sets(self, texts: pa.Array) -> pa.Array:
        hashes, sizes = self.distinct(texts)
        return to_list_array(hashes.view(np.int64), sizes)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count and one hash per LSH band of its signature."""
        hashes, sizes = self.distinct(texts)
        signatures = super_minhash(hashes, sizes, self.bands * self.band_rows)
        return to_struct_array(
            n_shingles=sizes, bands=band_keys(signatures, self.bands)
        )


def super_minhash(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature for each consecutive set of the given sizes (Ertl, "SuperMinHash", 2017).

    Each element seeds its own permutation of the slots and generates rank + fraction for the slot
    at each rank; a slot keeps its minimum value. Each Fisher-Yates step is vectorised across all
    elements. A set stops early once all its slots are filled, as later ranks give larger values.
    """
    signatures = np.full((len(sizes), num_slots), _UNSET)
    set_ids = parent_indices(sizes)
    # Entry i of each permutation is stored XORed with i, so all zeros represents the identity.
    permutations = np.zeros(len(elements) * num_slots, np.min_scalar_type(num_slots))
    row_offsets = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        elements = elements + GOLDEN_RATIO_64
        random_bits = mix64(elements)
        swap_idx = rank + (
            (random_bits >> 32) * np.uint64(num_slots - rank) >> 32
        ).astype(np.int64)
        hash_values = (np.uint64(rank) << _FRACTION_BITS) | (
            mix64(random_bits) >> (64 - _FRACTION_BITS)
        )
        slot_idx = permutations[row_offsets + swap_idx] ^ swap_idx if rank else swap_idx
        np.minimum.at(
            signatures.reshape(-1), set_ids * num_slots + slot_idx, hash_values
        )

        active_sets = set_ids[np.flatnonzero(np.diff(set_ids, prepend=-1))]
        has_empty_slots = np.zeros(len(sizes), bool)
        has_empty_slots[active_sets] = signatures[active_sets].max(axis=1) == _UNSET
        is_active = has_empty_slots[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        row_offsets = row_offsets[is_active]
        swap_idx = swap_idx[is_active]
        if not len(elements):
            break
        permutations[row_offsets + swap_idx] = (
            permutations[row_offsets + rank] ^ swap_idx ^ rank
        )
    return signatures


def near_duplicates(
    docs: DataFrame, shingles: WordShingles = WordShingles()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Similar documents are linked after verification on their full shingle sets. `component_id` is
    the minimum id in the connected component, and rows with that id are marked `kept`. Texts with
    no words are never linked. A group containing only null ids has a null `component_id`.
    """
    component_id = F.when(F.col("leader.id") != MAX_DOC_ID, F.col("leader.id"))
    return (
        _with_representatives(docs, shingles)
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce(component_id, "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, shingles: WordShingles = WordShingles()
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` group, even if rows or ids are duplicated."""
    duplicate_keys = (
        _with_representatives(docs, shingles)
        .filter("place <> leader")
        .select("place")
        .distinct()
    )
    flag_col = unique_column_name(docs, "_follows")
    flagged = join_results(
        docs, duplicate_keys.withColumn(flag_col, F.lit(True)), distinct=True
    )
    return flagged.filter(F.col(flag_col).isNull()).drop(flag_col)


def _with_representatives(docs: DataFrame, shingles: WordShingles) -> DataFrame:
    sketch_udf = make_text_udf(
        shingles.sketches, "n_shingles long, bands array<long>", _SKETCH_SLICE_BYTES
    )
    texts = docs.select(
        "doc_id", document_key().alias("place"), F.col("text").alias("content")
    )
    sketches = materialise(
        texts.select(
            "*",
            *content_digest(F.col("content")),
            sketch_udf("content").alias("sketch")
        ).select("doc_id", "place", *DIGEST_COLUMNS, "sketch.*"),
        "sketches",
    )
    similarity = Similarity(
        make_text_udf(shingles.sets, "array<long>"), shingles.percent
    )
    fetch_texts = make_text_fetcher(texts.drop("doc_id"))
    representatives = find_group_representatives(
        sketches.filter("n_shingles > 0"), fetch_texts, similarity
    )
    return lookup(sketches, representatives, DIGEST_COLUMNS).withColumn(
        "leader", F.coalesce("leader", "place")
    )

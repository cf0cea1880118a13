"""Exact deduplication by Grace hashing: partition and spill until each bucket fits in memory.

Hashes only identify candidates; duplicates are confirmed by comparing their full contents.
Duplicates are pre-aggregated before every shuffle, so even a text that makes up a third of the
corpus contributes only one record per batch. Spill files are Parquet in the shared directory.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import utf8_buffers
from civiclake.llm.runtime import (
    ship_package,
    iter_slices,
    materialise,
    materialise_and_count,
)
from civiclake.operators.joins import lookup

# A record represents `group_size` duplicates. Only representatives (record = leader) have content.
_SPILL_SCHEMA = (
    "record long, doc_id long, leader long, keep_id long, group_size long, "
    "hash long, bytes long, content string"
)
_RESOLVED_SCHEMA = "leader long, keep_id long, group_size long, text_sha256 string"
_BYTES_PER_RECORD = 64
_MIN_BUCKET_CAPACITY = 4
_BUCKETS_PER_TASK = 4


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[pa.Array], pa.Array] = pc.ascii_lower,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after `normalise`; null is treated as empty. In each
    group, all rows with the largest id are kept. `keep_id` is null only if all the group's ids are.
    A task holds `bucket_bytes` of text at a time, or a few texts if they exceed that limit.
    """
    ship_package()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["content"], bucket_bytes // 4):
                records = pa.table(batch[rows])
                contents = normalise(records["content"].fill_null(""))
                records = records.drop_columns("content").append_column(
                    "content", contents
                )
                yield from _partial_deduplicate(records, level=0).to_batches()

    records = docs.selectExpr(
        "monotonically_increasing_id() AS record",
        "bigint(doc_id) AS doc_id",
        "bigint(doc_id) AS keep_id",
        "1L AS group_size",
        "text AS content",
    )
    spill = materialise(records.mapInArrow(deduplicate_batches, _SPILL_SCHEMA), "spill")
    resolved_df = lookup(
        spill.select("doc_id", "leader"), _settle(spill, 0, bucket_bytes), ["leader"]
    )
    return resolved_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def _settle(spill: DataFrame, level: int, bucket_bytes: int) -> DataFrame:
    """Resolve the final duplicate group for each representative in a spill.

    Buckets are sized to be half full. Any that still overflow are split, deduplicated per part and
    spilled again with a new hash seed, which collapses duplicates and redistributes the rest.
    """
    records = spill.filter("record = leader")
    total_bytes = records.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = int(spill.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        2 * total_bytes // bucket_bytes + 1, _BUCKETS_PER_TASK * num_partitions
    )
    records = records.withColumn(
        "bucket", F.pmod(F.xxhash64("hash"), F.lit(num_buckets))
    )
    oversized_buckets, num_oversized = materialise_and_count(
        records.groupBy("bucket")
        .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("records"))
        .filter(f"bytes > {bucket_bytes} AND records > {_MIN_BUCKET_CAPACITY}")
        .selectExpr(
            "bucket", f"least(2 * bytes DIV {bucket_bytes} + 1, records DIV 2) AS parts"
        ),
        "overfull",
    )
    if not num_oversized:
        return records.groupBy("bucket").applyInArrow(_resolve_bucket, _RESOLVED_SCHEMA)

    flagged_df = lookup(records, oversized_buckets, ["bucket"])
    resolved_df = (
        flagged_df.filter("parts IS NULL")
        .groupBy("bucket")
        .applyInArrow(_resolve_bucket, _RESOLVED_SCHEMA)
    )
    next_spill = materialise(
        flagged_df.filter("parts IS NOT NULL")
        .withColumn("part", F.pmod(F.xxhash64("record"), "parts"))
        .groupBy("bucket", "part")
        .applyInArrow(
            lambda part: _partial_deduplicate(part, level + 1), _SPILL_SCHEMA
        ),
        "spill",
    )
    overflow_groups = _settle(next_spill, level + 1, bucket_bytes)
    overflow_df = lookup(
        next_spill.select("record", "leader"), overflow_groups, ["leader"]
    ).drop("leader")
    return resolved_df.unionByName(overflow_df.withColumnRenamed("record", "leader"))


def find_representatives(contents: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each value's representative: the equal value stored in the hash table.

    The table uses open addressing with linear probing, vectorised across all values.
    """
    mask = (1 << (2 * len(hashes)).bit_length()) - 1
    table = np.full(mask + 1, -1)
    representatives = np.full(len(hashes), -1)
    pending = np.arange(len(hashes))
    slots = hashes & mask
    while len(pending):
        is_empty = table[slots] < 0
        table[slots[is_empty]] = pending[is_empty]
        candidates = table[slots]
        is_match = candidates == pending
        needs_check = ~is_match & (hashes[candidates] == hashes[pending])
        same_content = pc.equal(
            contents.take(candidates[needs_check]), contents.take(pending[needs_check])
        )
        is_match[needs_check] = same_content.to_numpy(zero_copy_only=False)
        representatives[pending[is_match]] = candidates[is_match]
        pending = pending[~is_match]
        slots = (slots[~is_match] + 1) & mask
    return representatives


def _group_totals(
    records: pa.Table, representatives: np.ndarray
) -> dict[str, pa.ChunkedArray]:
    """Return the maximum id and total row count of each record's duplicate group."""
    totals = (
        records.select(["keep_id", "group_size"])
        .append_column("group", pa.array(representatives))
        .group_by("group", use_threads=False)
        .aggregate([("keep_id", "max"), ("group_size", "sum")])
    )
    totals = totals.take(pc.index_in(representatives, totals["group"]))
    return {"keep_id": totals["keep_id_max"], "group_size": totals["group_size_sum"]}


def _split_contents(contents: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8_buffers(contents)
    return np.split(data, offsets[1:-1])


def _partial_deduplicate(records: pa.Table, level: int) -> pa.Table:
    contents = records["content"].combine_chunks()
    digests = (
        xxhash.xxh3_64_intdigest(content, level)
        for content in _split_contents(contents)
    )
    hashes = np.fromiter(digests, np.uint64).view(np.int64)
    representatives = find_representatives(contents, hashes)
    return pa.table(
        {
            "record": records["record"],
            "doc_id": records["doc_id"],
            "leader": records["record"].take(representatives),
            **_group_totals(records, representatives),
            "hash": hashes,
            "bytes": pc.add(
                pc.binary_length(contents).cast(pa.int64()), _BYTES_PER_RECORD
            ),
            "content": pc.if_else(
                representatives == np.arange(len(representatives)), contents, None
            ),
        }
    )


def _resolve_bucket(records: pa.Table) -> pa.Table:
    contents = records["content"].combine_chunks()
    totals = _group_totals(
        records, find_representatives(contents, records["hash"].to_numpy())
    )
    digests = [
        hashlib.sha256(content).hexdigest() for content in _split_contents(contents)
    ]
    return pa.table({"leader": records["record"], **totals, "text_sha256": digests})

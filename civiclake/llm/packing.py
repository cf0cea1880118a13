"""Pack tokenized documents into fixed-length training sequences with balanced compute cost."""

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from civiclake.llm.arrays import to_list_array, lengths_to_offsets, strings
from civiclake.llm.runtime import release_memory, ship_package, iter_slices
from civiclake.llm.word_tokens import TextEncoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_TASK = 1 << 32


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing documents into sequences of `capacity` tokens.

    A chunk of n tokens costs n + `attention_weight` * n * n. The default weight models a
    transformer with hidden size 4096, where attention costs as much as the other layers at a
    sequence length of 6 * 4096. Documents are balanced within pools of `pool_sequences` sequences
    or slightly more, and total padding per pool is less than one sequence.
    """

    capacity: int = 4096
    attention_weight: float = 1 / (6 * 4096)
    pool_sequences: int = 512

    def cost(self, length: int) -> float:
        return length + self.attention_weight * length * length

    def assign(
        self, lengths: Iterable[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Bin-pack one pool's documents, yielding (sequence, offset, document, start, length).

        The longest pending chunk is assigned to the lowest-cost sequence with enough free space. If
        there is none, the chunk is split to fill the largest gap and the remainder is requeued.
        """
        pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
        heapq.heapify(pending)
        num_sequences = -(
            sum(neg_length for neg_length, _, _ in pending) // self.capacity
        )
        cost_heap = [(0.0, seq_idx, self.capacity) for seq_idx in range(num_sequences)]
        space_heap: list[tuple[int, float, int]] = []
        while pending:
            neg_length, doc_idx, start = heapq.heappop(pending)
            length = min(-neg_length, self.capacity)
            while space_heap and -space_heap[0][0] >= length:
                neg_space, cost, seq_idx = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, seq_idx, -neg_space))
            if cost_heap:
                cost, seq_idx, free_space = heapq.heappop(cost_heap)
            else:
                neg_space, cost, seq_idx = heapq.heappop(space_heap)
                length = free_space = -neg_space
            yield seq_idx, self.capacity - free_space, doc_idx, start, length
            if free_space > length:
                heapq.heappush(
                    space_heap, (length - free_space, cost + self.cost(length), seq_idx)
                )
            if -neg_length > length:
                heapq.heappush(pending, (neg_length + length, doc_idx, start + length))


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its position in a sequence.

    Each document is encoded with a `tokenizers` file and terminated with `eos_id`; a null or empty
    text yields only that id. Duplicate rows are each packed. The output columns are `doc_id`,
    `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids` (little-endian uint32).

    Each partition is packed independently, so there is no shuffle or key skew. Sequence ids are
    unique but not consecutive, and a sequence's chunks are contiguous and in order.
    """
    ship_package()
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        tokenized = _tokenize_batches(batches, _get_encoder(definition), eos_id)
        for pool in _pool_batches(tokenized, config.pool_sequences * config.capacity):
            chunks = _pack_pool(pool, next_id, config)
            next_id = chunks["sequence_id"][-1].as_py() + 1
            yield chunks
            del pool, chunks
        release_memory()

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encode: Callable, eos_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            ids, offsets = encode(batch["text"][row_slice].fill_null(""))
            ids_with_eos = to_list_array(
                np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": ids_with_eos}
            )


def _pool_batches(
    batches: Iterable[pa.RecordBatch], min_tokens: int
) -> Iterator[pa.RecordBatch]:
    pool, num_tokens = [], 0
    for batch in batches:
        pool.append(batch)
        num_tokens += len(batch["ids"].values)
        if num_tokens >= min_tokens:
            yield pa.concat_batches(pool)
            pool, num_tokens = [], 0
    if pool:
        yield pa.concat_batches(pool)


def _pack_pool(
    pool: pa.RecordBatch, first_sequence_id: int, config: PackingConfig
) -> pa.RecordBatch:
    doc_starts = pool["ids"].offsets.to_numpy().astype(np.int64)
    doc_tokens = np.diff(doc_starts)
    assignments = np.array(sorted(config.assign(doc_tokens.tolist())), np.int64)
    seq_idx, offset, doc_idx, start, length = assignments.T
    flat_ids = pool["ids"].values.to_numpy()
    chunk_starts = doc_starts[doc_idx] + start
    ids = np.concatenate(
        [flat_ids[begin:end] for begin, end in zip(chunk_starts, chunk_starts + length)]
    )
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": first_sequence_id + seq_idx,
            "offset": offset,
            "ids": strings(
                ids.astype(_TOKEN_ID_DTYPE),
                lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize,
                pa.binary(),
            ),
        }
    )

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civiclake.llm.packing import PackingConfig, pack
from civiclake.llm.queries import PACKING_TOKENIZER, packed_sequences
from civiclake.llm.tokens import ID_LIST_TYPE, WordCache, tokenizer_file
from tests.llm.corpora import documents, edge_case_rows, read_rows, sample_folder
from tests.support import group_rows


def tokenize(tokenizer_name: str, texts: list[str | None]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def covered_length(spans: list[tuple[int, int]]) -> int:
    """Return the total length of (start, length) spans, asserting no gaps or overlaps from 0."""
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    return end


def sequence_lengths(pieces: list) -> list[int]:
    sequences = group_rows(pieces, "sequence_id").values()
    return [
        covered_length([(p.offset, p.length) for p in sequence])
        for sequence in sequences
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths):
    assignments = list(PackingConfig(capacity=32).assign(lengths))
    for doc_index, length in enumerate(lengths):
        assert (
            covered_length([p[3:] for p in assignments if p[2] == doc_index]) == length
        )
    sequence_ids = {p[0] for p in assignments}
    assert len(sequence_ids) == -(-sum(lengths) // 32)
    assert all(
        covered_length([(p[1], p[4]) for p in assignments if p[0] == s]) <= 32
        for s in sequence_ids
    )


def test_selects_sequence_by_attention_cost_rather_than_length():
    def get_lengths_packed_with_last(weight: float) -> list[int]:
        assignments = list(
            PackingConfig(capacity=16, attention_weight=weight).assign([10, 6, 6, 3])
        )
        return [
            length
            for sequence_id, *_, length in assignments
            if sequence_id == assignments[-1][0]
        ]

    assert get_lengths_packed_with_last(0.0) == [10, 3]
    assert get_lengths_packed_with_last(1.0) == [6, 6, 3]


def test_packed_ids_match_tokenizer_with_little_padding(spark):
    doc_ids, texts = zip(*read_rows(sample_folder(), "documents", "doc_id", "text"))
    pieces = packed_sequences(spark, sample_folder()).collect()
    pieces_by_doc = group_rows(pieces, "doc_id")
    for doc_id, ids in zip(doc_ids, tokenize(PACKING_TOKENIZER, texts)):
        doc_pieces = pieces_by_doc.pop((doc_id,))
        assert (
            covered_length([(p.start, p.length) for p in doc_pieces])
            == len(ids)
            == doc_pieces[0].doc_tokens
        )
        assert all(
            p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length])
            for p in doc_pieces
        )
    lengths = sequence_lengths(pieces)
    assert (
        not pieces_by_doc
        and max(lengths) == 4096
        and sum(lengths) > 0.995 * 4096 * len(lengths)
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_edge_cases_with_tokenizers_that_drop_or_keep_whitespace(spark, name):
    doc_ids, texts = zip(*edge_case_rows())
    pieces = pack(
        documents(spark, edge_case_rows()), tokenizer_file(name), 2, PackingConfig(128)
    ).collect()
    actual = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    tokenized_docs = zip(doc_ids, tokenize(name, texts))
    assert actual == Counter(
        (n, *indexed_token)
        for n, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert max(sequence_lengths(pieces)) == 128


def test_empty_table_returns_no_rows(spark, empty_folder):
    assert packed_sequences(spark, empty_folder).collect() == []


def test_cache_eviction_does_not_change_token_ids():
    def encode_as_bytes(words: pa.Array) -> pa.ListArray:
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], ID_LIST_TYPE
        )

    rng = random.Random(9)
    cache = WordCache(encode_as_bytes, capacity=20)
    for num_words in [0, *range(40)]:
        words = [str(rng.randrange(150)) for _ in range(num_words)]
        ids, offsets = cache.ids(pa.array(words, pa.string()))
        assert [
            bytes(ids[a:b].tolist()).decode() for a, b in zip(offsets, offsets[1:])
        ] == words

"""Tokenizer file resolution and a per-worker cache that avoids re-tokenizing repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_LIST_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 8192


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a path in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


class WordCache:
    """Caches the token IDs of up to `capacity` words in two Arrow arrays.

    Most words are cache hits, and a lookup is much cheaper than repeating the BPE merges. When the
    cache is full, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 1 << 20
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of `words` and the offsets that delimit each word."""
        if len(self._words) > self._capacity:
            older_half = slice(self._capacity // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        dict_encoded = words.dictionary_encode()
        # It is cheaper to hash the batch's few distinct words and probe with the cached words.
        matches = pc.index_in(self._words, dict_encoded.dictionary)
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        ids = self._ids.take(cache_idx).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _learn(self, words: pa.Array) -> None:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = list(map(self._encode, batches))
        self._words, self._ids = (
            pa.concat_arrays([self._words, words]),
            pa.concat_arrays([self._ids, *encoded]),
        )

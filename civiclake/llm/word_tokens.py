"""Fast batch encoding that produces the same token IDs as calling `tokenizers` directly."""

import os
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from civiclake.llm.arrays import Words, to_list_array
from civiclake.llm.tokens import ID_LIST_TYPE, WordCache

_WHITESPACE_PROBE_TEXT = " It's  one,\ttwo\n\nor 3 4\v- five\f.\r\n"
_PUNCTUATION = ".,!?;:#$%&*)"
_WORDS_PER_TEXT = 128


class TextEncoder:
    """Encodes texts as flattened token IDs, without special tokens, and per-text offsets.

    A tokenizer that discards whitespace encodes each word independently, so it is called only for
    uncached words. Any other tokenizer is called on the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Each task gets one core, so the tokenizer must not start a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._is_word_by_word = self._splits_into(
            _WHITESPACE_PROBE_TEXT, _WHITESPACE_PROBE_TEXT.split()
        )
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        use_bulk = suffix and all(
            self._splits_into(f"a{p}", ["a", p]) for p in _PUNCTUATION
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._is_end = np.array(
            [token.endswith(suffix) for token in tokens] if use_bulk else []
        )
        self._cache = WordCache(self._words_in_bulk if use_bulk else self._each)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._is_word_by_word:
            encoded = self._each(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = Words(texts)
        ids, offsets = self._cache.ids(words.strings())
        return ids, offsets[words.offsets]

    def _each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def _splits_into(self, text: str, parts: list[str]) -> bool:
        return self._each(pa.array([text])).values == self._each(pa.array(parts)).values

    def _words_in_bulk(self, words: pa.Array) -> pa.ListArray:
        """Encode simple words in joined batches to halve the cost, splitting at end-of-word tokens.

        A word's letters yield at least one end-of-word token, and trailing punctuation another. If
        the total equals that minimum, each word has exactly its expected number of them.
        """
        is_simple = pc.match_substring_regex(words, rf"^\pL+[{_PUNCTUATION}]*$")
        simple = words.filter(is_simple)
        others = words.filter(pc.invert(is_simple))
        has_punctuation = pc.not_equal(pc.ascii_rtrim(simple, _PUNCTUATION), simple)
        end_counts = 1 + has_punctuation.to_numpy(zero_copy_only=False)
        texts = [
            " ".join(batch) for batch in batched(simple.to_pylist(), _WORDS_PER_TEXT)
        ]
        ids = self._each(pa.array(texts, pa.string())).values
        end_offsets = np.flatnonzero(self._is_end[ids.to_numpy()]) + 1
        if len(end_offsets) != end_counts.sum():
            return self._each(words)
        simple_ids = to_list_array(
            ids, np.diff(end_offsets[np.cumsum(end_counts) - 1], prepend=0)
        )
        permutation = np.argsort(
            ~is_simple.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([simple_ids, self._each(others)]).take(
            np.argsort(permutation)
        )

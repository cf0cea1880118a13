"""Flat NumPy representations of text batches: bytes, code points, words and hashes."""

import sys
import unicodedata
from enum import IntEnum
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ASCII_NON_LETTERS = np.array(
    [byte < 128 and not chr(byte).isalpha() for byte in range(256)]
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from data and offset buffers; the inverse of `utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the count per text."""
    joined = utf8_buffers(texts)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )


class CharClass(IntEnum):
    """Character classes. `LOWER` includes uncased letters and combining marks."""

    LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE, OTHER = range(7)


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to `CharClass`."""
    class_map = {
        "L": CharClass.LOWER,
        "M": CharClass.LOWER,
        "N": CharClass.DIGIT,
        "P": CharClass.PUNCTUATION,
    }
    class_map |= {"S": CharClass.SYMBOL, "Z": CharClass.SPACE, "C": CharClass.OTHER}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (CharClass.UPPER if c == "Lu" else class_map[c[0]] for c in categories),
        np.uint8,
    )
    classes[np.flatnonzero(WHITE_SPACE)] = CharClass.SPACE
    return classes


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        block_view[np.repeat(starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(
        mix64(mix64(blocks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])


def hash_strings(values: pa.Array) -> np.ndarray:
    data, offsets = utf8_buffers(values)
    return hash_bytes(data, offsets[:-1], offsets[1:])


def distinct_per_segment(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values and distinct count. Sorts the segments in place."""
    offsets = lengths_to_offsets(lengths)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = values != np.roll(values, 1)
    is_first[offsets[:-1][lengths > 0]] = True
    return values[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def band_keys(signatures: np.ndarray, num_bands: int) -> pa.ListArray:
    """Split each signature into LSH bands and hash each band together with its index."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys + row)
    return to_list_array(
        keys.ravel().view(np.int64), np.full(len(signatures), num_bands)
    )


class RollingHashes:
    """Polynomial rolling hashes over a sequence of hashes, in constant time per span."""

    def __init__(self, hashes: np.ndarray, variant: int = 0):
        base = _MULTIPLIERS[variant]
        inverse = np.uint64(pow(int(base), -1, 2**64))
        self._undo = np.cumprod(np.full(len(hashes), inverse))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])


class Words:
    """A batch of texts tokenized into words: maximal runs of non-separator bytes.

    `starts` and `ends` are the words' byte offsets in `data`; `text_offsets` are those of the texts.
    Text i has `counts[i]` words, starting at word index `offsets[i]`.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE):
        self.data, self.text_offsets = utf8_buffers(texts)
        self._inside = (~separators).take(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        return strings(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram of `width` words and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def spellings(self) -> tuple[pa.Array, np.ndarray]:
        """Return the normalized vocabulary (lowercased, letters only) and each word's index in it."""
        raw_words = self.strings().dictionary_encode()
        letters = pc.replace_substring_regex(raw_words.dictionary, r"[^\pL\pM]+", "")
        normalized = pc.utf8_lower(letters).dictionary_encode()
        return (
            normalized.dictionary,
            normalized.indices.to_numpy()[raw_words.indices.to_numpy()],
        )

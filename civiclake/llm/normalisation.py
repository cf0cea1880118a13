"""SentencePiece text normalisation with byte-level alignment to the original text."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from civiclake.llm.arrays import lengths_to_offsets, concat_ranges, utf8_buffers

SPACE = ord(" ")
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Aligned:
    """Texts stored in `data`, delimited by `offsets`. Byte i maps to original byte `sources[i]`.

    For each text, `source_starts` is the original offset just after any leading spaces, and
    `source_ends` is the end offset of the original span that it covers.
    """

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    source_starts: np.ndarray
    source_ends: np.ndarray

    def keep(self, mask: np.ndarray) -> "Aligned":
        offsets = lengths_to_offsets(mask)[self.offsets]
        return replace(
            self, data=self.data[mask], offsets=offsets, sources=self.sources[mask]
        )


class CharacterMap:
    """A precompiled character map: a UTF-8 double-array trie followed by replacement strings."""

    def __init__(self, charsmap: bytes):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each double-array unit.
        self._label = units & 0x800000FF
        self._has_leaf = (units & 0x100) != 0
        self._jump = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: pa.Array) -> Aligned:
        """Apply longest-prefix replacements from left to right, copying unmatched characters."""
        data, offsets = utf8_buffers(texts)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(starts, append=len(data))

        def get_source_bounds(non_space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first_non_space = np.append(non_space, len(data))[
                non_space.searchsorted(offsets[:-1])
            ]
            return np.minimum(first_non_space, offsets[1:]), offsets[1:]

        if not len(self._label):
            non_space = np.flatnonzero(data != SPACE)
            return Aligned(
                data, offsets, np.repeat(starts, sizes), *get_source_bounds(non_space)
            )

        limits = offsets[np.searchsorted(offsets, starts, side="right")]
        match_lengths, rules = self._longest_prefixes(data, starts, limits)
        keep_mask = np.ones(len(starts), bool)
        match_end = 0
        for char_idx in np.flatnonzero(match_lengths > sizes).tolist():
            if char_idx >= match_end:
                match_end = np.searchsorted(
                    starts, starts[char_idx] + match_lengths[char_idx]
                )
                keep_mask[char_idx + 1 : match_end] = False
        starts = starts[keep_mask]
        sizes = sizes[keep_mask]
        rules = rules[keep_mask]

        has_rule = rules >= 0
        sizes[has_rule] = (
            self._terminators[self._terminators.searchsorted(rules[has_rule])]
            - rules[has_rule]
        )
        buffer = np.concatenate([data, self._replacements])
        buffer_starts = np.where(has_rule, len(data) + rules, starts)
        return Aligned(
            buffer[concat_ranges(buffer_starts, sizes)],
            lengths_to_offsets(sizes)[np.searchsorted(starts, offsets)],
            np.repeat(starts, sizes),
            *get_source_bounds(starts[(sizes != 1) | (buffer[buffer_starts] != SPACE)]),
        )

    def _longest_prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length and rule of the longest trie match at each start, or 0 and -1."""
        match_lengths = np.zeros(len(starts), np.int64)
        rules = np.full(len(starts), -1)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._jump[0])
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            nodes = nodes ^ byte
            has_transition = (self._label[nodes] == byte) & (byte != 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_match = self._has_leaf[nodes]
            nodes = nodes ^ self._jump[nodes]
            match_lengths[active[is_match]] = depth
            rules[active[is_match]] = self._value[nodes[is_match]]
            has_more = starts[active] + depth < limits[active]
            active, nodes = active[has_more], nodes[has_more]
        return match_lengths, rules


@dataclass(frozen=True)
class Normaliser:
    """Applies a character map and the model's whitespace rules. Output spaces are not escaped."""

    characters: CharacterMap
    squeezes_spaces: bool
    adds_leading_space: bool

    def __call__(self, texts: pa.Array) -> Aligned:
        aligned = self.characters.apply(texts)
        if self.squeezes_spaces:
            aligned = _collapse_spaces(aligned)
        if self.adds_leading_space:
            source_offsets = (
                aligned.source_starts
                if self.squeezes_spaces
                else utf8_buffers(texts)[1][:-1]
            )
            aligned = _add_leading_space(aligned, source_offsets)
        aligned = _replace_space_symbols(aligned)
        return _strip_trailing_spaces(aligned) if self.squeezes_spaces else aligned


def _collapse_spaces(texts: Aligned) -> Aligned:
    is_space = texts.data == SPACE
    follows_space = np.append(False, is_space)
    follows_space[texts.offsets] = True
    return texts.keep(~(is_space & follows_space[:-1]))


def _replace_space_symbols(texts: Aligned) -> Aligned:
    """Replace `SPACE_SYMBOL` with a plain space, since the model treats them identically."""
    first, second, third = SPACE_SYMBOL.encode()
    symbol_starts = np.flatnonzero(texts.data == first)
    symbol_starts = symbol_starts[
        (texts.data[symbol_starts + 1] == second)
        & (texts.data[symbol_starts + 2] == third)
    ]
    if not len(symbol_starts):
        return texts
    data = texts.data.copy()
    keep_mask = np.ones(len(texts.data), bool)
    data[symbol_starts] = SPACE
    keep_mask[symbol_starts + 1] = keep_mask[symbol_starts + 2] = False
    return replace(texts, data=data).keep(keep_mask)


def _strip_trailing_spaces(texts: Aligned) -> Aligned:
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    non_space_ends = np.append(0, np.flatnonzero(texts.data != SPACE) + 1)
    trimmed_ends = np.maximum(
        non_space_ends[non_space_ends.searchsorted(ends, side="right") - 1], starts
    )
    source_ends = texts.source_ends.copy()
    keep_mask = np.ones(len(texts.data), bool)
    source_ends[trimmed_ends < ends] = texts.sources[trimmed_ends[trimmed_ends < ends]]
    keep_mask[concat_ranges(trimmed_ends, ends - trimmed_ends)] = False
    return replace(texts, source_ends=source_ends).keep(keep_mask)


def _add_leading_space(texts: Aligned, source_offsets: np.ndarray) -> Aligned:
    is_non_empty = source_offsets < texts.source_ends
    starts = texts.offsets[:-1][is_non_empty]
    return replace(
        texts,
        data=np.insert(texts.data, starts, SPACE),
        offsets=texts.offsets + lengths_to_offsets(is_non_empty),
        sources=np.insert(texts.sources, starts, source_offsets[is_non_empty]),
    )

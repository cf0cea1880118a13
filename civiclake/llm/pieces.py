"""SentencePiece encoding with byte offsets into the original text for every piece.

Normalisation is implemented in this package because that step would otherwise lose the alignment.
The sentencepiece library is used only to tokenize each distinct normalised word and to decode.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from civiclake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    strings,
    to_struct_array,
    utf8_buffers,
)
from civiclake.llm.normalisation import (
    SPACE,
    SPACE_SYMBOL,
    Aligned,
    CharacterMap,
    Normaliser,
)
from civiclake.llm.runtime import ship_package, make_text_udf
from civiclake.llm.tokens import ID_LIST_TYPE, WordCache

_PIECES_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"

# Field numbers in the SentencePiece model protobuf.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _ADDS_LEADING_SPACE, _SQUEEZES_SPACES, _ESCAPES_SPACES = 2, 3, 4, 5
# Appending this message to a model clears its character map and disables both whitespace rules.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


def encode_pieces(
    docs: DataFrame, model_path: str | Path, *, and_back: bool = False
) -> DataFrame:
    """Add `pieces`, a struct of three arrays of equal length: `ids`, `starts` and `ends`.

    The ids match the sentencepiece library's output, followed by the EOS id; a null or empty text
    yields only EOS. Starts and ends are byte offsets into the original UTF-8 text. If a character
    is split into several pieces, the last covers it and the others have empty spans, as does EOS.

    If `and_back` is set, the struct also includes `decoded`. This matches `decode_pieces` but
    avoids a second Python worker per task.
    """
    model = Path(model_path).read_bytes()

    def encode(texts: pa.Array) -> pa.Array:
        fields = _get_encoder(model).encode(texts)
        if and_back:
            fields["decoded"] = _decode(model, fields["ids"])
        return to_struct_array(**fields)

    schema = f"{_PIECES_SCHEMA}, decoded string" if and_back else _PIECES_SCHEMA
    return docs.withColumn("pieces", make_text_udf(encode, schema)("text"))


def decode_pieces(
    df: DataFrame, model_path: str | Path, ids_col: str = "pieces.ids"
) -> DataFrame:
    """Decode the token ids in `ids_col` into a `decoded` column. Null or empty arrays give ''."""
    ship_package()
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return _decode(model, batch)

    return df.withColumn("decoded", decode(ids_col))


def _decode(model: bytes, batch: pa.Array) -> pa.Array:
    decoder = _get_decoder(model)
    id_lists = (row.values.to_numpy().tolist() if row.is_valid else [] for row in batch)
    return pa.array(
        (decoder.decode(ids) if ids else "" for ids in id_lists), pa.string()
    )


class PieceEncoder:
    """Encodes batches of texts with a SentencePiece model."""

    def __init__(self, model: bytes):
        self._normalise = _build_normaliser(model)
        self._splitter = processor = SentencePieceProcessor(
            model_proto=model + _NO_NORMALISATION
        )
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        pieces = [piece.replace(SPACE_SYMBOL, " ") for piece in pieces]
        self._sizes = np.array(
            [
                1 if processor.is_byte(i) else len(piece.encode())
                for i, piece in enumerate(pieces)
            ]
        )
        self._words_are_apart = " " in pieces and not any(
            " " in p.lstrip(" ") for p in pieces
        )
        self._cache = (
            WordCache(self._split)
            if self._words_are_apart
            else WordCache(self._split, 0)
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.ListArray]:
        normalised = self._normalise(texts)
        boundaries = self._cuts(normalised)
        ids, word_offsets = self._cache.ids(strings(normalised.data, boundaries))
        offsets = word_offsets[np.searchsorted(boundaries, normalised.offsets)]
        is_unknown = ids < 0
        sizes = np.where(is_unknown, -ids, self._sizes.take(ids, mode="clip"))
        ids = np.where(is_unknown, self._splitter.unk_id(), ids)

        counts = np.diff(offsets) + 1
        starts = np.insert(
            normalised.sources[lengths_to_offsets(sizes)[:-1]],
            offsets[1:],
            normalised.source_ends,
        )
        starts = (starts - np.repeat(utf8_buffers(texts)[1][:-1], counts)).astype(
            np.int32
        )
        ends = np.roll(starts, -1)
        eos_positions = np.cumsum(counts) - 1
        ends[eos_positions] = starts[eos_positions]
        ids = np.insert(ids, offsets[1:], self._splitter.eos_id())
        flat_fields = {"ids": ids, "starts": starts, "ends": ends}
        return {
            name: to_list_array(values, counts) for name, values in flat_fields.items()
        }

    def _cuts(self, normalised: Aligned) -> np.ndarray:
        """Return the offsets no piece can cross: text boundaries and the start of each space run."""
        is_boundary = np.zeros(len(normalised.data) + 1, bool)
        if self._words_are_apart:
            is_space = normalised.data == SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[normalised.offsets] = True
        return np.flatnonzero(is_boundary)

    def _split(self, batch: pa.Array) -> pa.ListArray:
        """Return each word's ids. Unknown pieces vary in size, so use their negated byte length."""
        words = batch.to_pylist()
        unk_id = self._splitter.unk_id()
        encoded = self._splitter.encode(words, num_threads=1)
        for word, ids in zip(words, encoded):
            if unk_id in ids:
                for i, piece in enumerate(self._splitter.encode_as_pieces(word)):
                    if ids[i] == unk_id:
                        ids[i] = -len(piece.replace(SPACE_SYMBOL, " ").encode())
        return pa.array(encoded, ID_LIST_TYPE)


@lru_cache(maxsize=1)
def _get_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _get_decoder(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _build_normaliser(model: bytes) -> Normaliser:
    fields = list(_parse_protobuf_fields(model))
    trainer_spec, normaliser_spec = (
        dict(
            _parse_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALISER)
    )
    if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
        _ESCAPES_SPACES, True
    ):
        raise ValueError(
            "Only models whose pieces begin with an escaped space are supported"
        )
    char_map = CharacterMap(normaliser_spec.get(_CHARACTER_MAP, b""))
    pieces = (
        dict(_parse_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    )
    symbols = [
        piece[_PIECE_TEXT]
        for piece in pieces
        if piece.get(_PIECE_TYPE) == _USER_DEFINED
    ]
    if char_map.apply(pa.array(symbols, pa.string())).data.tobytes() != b"".join(
        symbols
    ):
        raise ValueError(
            "User-defined symbols that the character map rewrites are not supported"
        )
    return Normaliser(
        char_map,
        bool(normaliser_spec.get(_SQUEEZES_SPACES, 1)),
        bool(normaliser_spec.get(_ADDS_LEADING_SPACE, 1)),
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[position : position + size]
            position += size

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import SentencePieceProcessor

from civiclake.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from civiclake.llm.queries import PIECE_MODEL, piece_round_trip
from civiclake.llm.tokens import tokenizer_file
from tests.llm.corpora import documents, has_its_columns, edge_case_rows, read_rows
from tests.support import assert_same_rows, make_df


def field(field_number: int, value: bytes) -> bytes:
    """Encode a length-delimited protobuf field."""
    size, header = len(value), [field_number << 3 | 2]
    while size >= 0x80:
        header.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*header, size]) + value


def build_tokenizer_model(rules: str | None, remove_extra_whitespaces: bool) -> bytes:
    """Build a model from the production vocabulary and a bundled SentencePiece character map."""
    charsmap_dir = Path(sentencepiece.__file__).parent / "package_data"
    charsmap = (charsmap_dir / f"{rules}.bin").read_bytes() if rules else b""
    normalizer_spec = field(2, charsmap) + bytes([4 << 3, remove_extra_whitespaces])
    return tokenizer_file(PIECE_MODEL).read_bytes() + field(3, normalizer_spec)


def test_round_trip_digests_match_sentencepiece(spark, folder):
    processor = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    expected = []
    for doc_id, text in read_rows(folder, "documents", "doc_id", "text"):
        ids = processor.encode(text or "", add_eos=True)
        results = (" ".join(map(str, ids)), processor.decode(ids))
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(result.encode()).hexdigest() for result in results),
            )
        )
    assert_same_rows(piece_round_trip(spark, folder), expected)


@pytest.mark.parametrize("squeezes_spaces", [False, True])
@pytest.mark.parametrize("rules", [None, "nfkc", "nmt_nfkc_cf"])
def test_ids_and_spans_match_sentencepiece_across_normalization_rules(
    rules, squeezes_spaces
):
    pytest.importorskip("google.protobuf")
    rng = random.Random(10)
    model = build_tokenizer_model(rules, squeezes_spaces)
    invisible_chars = "    \t\n\0\1\xa0　​̣́̂"
    fragments = [*invisible_chars, *"aeA▁ﬁ㍿Ｈｶﾞ😀¨각", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    processor = SentencePieceProcessor(model_proto=model)
    encoded = pa.table(PieceEncoder(model).encode(pa.array(texts)))
    for text, actual in zip(texts, encoded.to_pylist()):
        expected = [
            (p.id, p.begin, p.end)
            for p in processor.encode_as_proto(text.encode()).pieces
        ]
        assert list(zip(*actual.values()))[:-1] == expected, ascii(text)
        assert actual["ids"][-1] == 2 and actual["starts"][-1] == actual["ends"][-1]


def test_spans_cover_original_bytes_and_decoding_restores_text(spark):
    model_path = tokenizer_file(PIECE_MODEL)
    for row in decode_pieces(
        encode_pieces(documents(spark, edge_case_rows()), model_path), model_path
    ).collect():
        text_bytes, (_, starts, ends) = (row.text or "").encode(), row.pieces
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(starts, ends))
            == text_bytes
        )
        assert row.decoded == (row.text or "").replace("▁", " ") and has_its_columns(
            row
        )


def test_null_or_empty_ids_decode_to_empty_string(spark):
    ids_df = make_df(spark, "ids array<int>", (None,), ([],))
    decoded_df = decode_pieces(ids_df, tokenizer_file(PIECE_MODEL), "ids")
    assert [row.decoded for row in decoded_df.collect()] == ["", ""]

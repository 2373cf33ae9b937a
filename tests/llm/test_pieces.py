import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from placelink.llm import jobs, pieces
from placelink.llm.piece_model import PieceModel
from placelink.llm.pieces import decode_ids, encode_texts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    with_extra_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def build_unigram_model(scores):
    """Build a unigram model with synthetic scores and no byte fallback by hand-encoding the protobuf wire format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    encoded_pieces = b"".join(
        encode_piece(text, score, kind=1) for text, score in scores.items()
    )
    return PieceModel.parse(
        encode_piece("<unk>", 0, kind=2)
        + encoded_pieces
        + encode_field(3, encode_field(1, b"identity"))
    )


def assert_encodes_like_sentencepiece(docs_of, texts, model, **options):
    processor = SentencePieceProcessor(model_proto=model.proto)
    encoded = encode_texts(docs_of(texts), model, **options)
    encoded = encoded.withColumn("decoded", decode_ids(F.col("token_ids"), model))
    for text, row in zip(texts, sorted(encoded.collect()), strict=True):
        assert row.token_ids == processor.encode(text), text[:100]
        assert row.decoded == processor.decode(row.token_ids)


def test_token_ids_match_sentencepiece_on_edge_case_texts(docs_of, model, monkeypatch):
    rng = random.Random(0)
    vocab = [text for text, _, _ in model.pieces]
    alphabets = [
        vocab,
        " ",
        " a",
        "-=",
        "ab",
        "*/",
        " \r\n;",
        "aeilnst",
        "é語😀𐐀\x00▁ x",
        "<s>0x",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
        for alphabet in alphabets
        for _ in range(60)
    ]
    monkeypatch.setattr(pieces, "_STEP_ROWS", 7)
    monkeypatch.setattr(pieces, "_GROUP_BLOCKS", 20)
    monkeypatch.setattr(pieces, "_SHARDS", 8)
    assert model.is_bpe
    assert_encodes_like_sentencepiece(docs_of, texts, model, block_bytes=500)


def test_encodes_long_texts_and_words_without_truncation(docs_of, model):
    assert_encodes_like_sentencepiece(
        docs_of,
        [generate_text(0, 30_000), "th" * 30_000, " " * 5000, "語" * 20_000],
        model,
    )


def test_unigram_model_selects_highest_scoring_segmentation(docs_of):
    rng = random.Random(0)
    texts = {
        "▁",
        *"abc",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 6))) for _ in range(300)),
    }
    # Sums of these scores are exact in single precision, so rounding cannot affect tie-breaking.
    model = build_unigram_model(
        {text: -rng.randint(1, 640) / 64 for text in sorted(texts)}
    )
    assert not model.is_bpe
    texts = [
        "".join(rng.choices("abc é?", [9, 9, 9, 4, 1, 1], k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    assert_encodes_like_sentencepiece(docs_of, texts, model)


def test_job_matches_sentencepiece_and_round_trips(
    spark, sample_dir, sample_docs, model
):
    processor = SentencePieceProcessor(model_proto=model.proto)
    expected = [
        (doc.doc_id, processor.encode(doc.text)) for doc in sample_docs.collect()
    ]
    assert rows(jobs.tokenized_documents(spark, sample_dir)) == rows(
        (n, ids, len(ids), True) for n, ids in expected
    )
    assert not [
        table.name
        for table in spark.catalog.listTables()
        if table.name.startswith("placelink")
    ]


def test_handles_edge_case_rows(docs_of):
    docs = with_extra_columns(
        docs_of([(1, None), (2, ""), (None, "a"), (None, "a"), (3, "a▁a")]),
        "token_ids",
        "block",
    )
    encoded = jobs.tokenize_and_verify(docs)
    expected = [
        (1, None, 0, True),
        (2, [], 0, True),
        *[(None, [264], 1, True)] * 2,
        (3, [264, 264], 2, False),
    ]
    assert rows(
        encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")
    ) == rows(expected)
    assert_extra_columns_preserved(encoded)


@pytest.mark.parametrize(
    ("texts", "expected"), [([], []), ([None, ""], [(0, None), (1, [])])]
)
def test_handles_empty_table_and_null_or_empty_texts(docs_of, model, texts, expected):
    assert rows(encode_texts(docs_of(texts), model)) == expected


def test_decodes_null_special_and_invalid_ids(table, model):
    cases = [(None, None), ([], ""), ([1, 264, 2], "a")]
    cases += [([264, None, -1, 99_999], "a" + " ⁇ " * 3), ([3 + 0xE2], "�")]
    ids_df = table("ids array<int>", [case[:1] for case in cases])
    assert rows(ids_df.withColumn("text", decode_ids(F.col("ids"), model))) == rows(
        cases
    )

"""Piece ids against the model's own library, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from gridstar.llm import pieces


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(8)
    parts = ["the ", "  ", "ing", "Ünder", "\n", "\t", "a", "aaaa", "日本", "🙂", "0x1f", "é", " ", "==", "token", "\x00", "Straße", "ization"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]
    return [*made, None, "", " ", "x" * 5000, "word " * 30_000]


def test_ids_equal_library_and_texts_return(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "no id", "x"), (1, texts()[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    found = pieces.decode_pieces(pieces.encode_texts(docs, model_path), model_path).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.pieces == library.encode(row.text or "")
        assert row.restored is (None if row.text is None else True)
        assert row.decoded == (row.text or "")


def test_words_seen_before_are_dropped_when_full(model_path):
    library, model = sentencepiece.SentencePieceProcessor(model_file=model_path), pieces.PieceModel(model_path)
    model.word_pieces = model.word_pieces[:500]
    for text in texts():
        assert model.encode([text])[0].tolist() == library.encode(text or "")


def test_empty_table(spark, model_path):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), model_path).count() == 0

"""Piece ids against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest

from clinspark.llm import pieces
from clinspark.llm.pieces import PieceEncoder, PieceModel, decode_ids, decode_pieces, encode_checked, encode_pieces, read_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of the model")


def made_up_texts():
    rng = random.Random(1)
    bits = ["a", "b", "the", "ing", " ", "  ", "\n", "%", "é", "梦", "🙂", "1", "23", "tion", "ß", "​", "\t", "==", "/", " " * 7, "_", "²"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(3000)]
    return [*texts, "", "ab" * 3000, "梦中" * 2000, " " * 500, "therethen" * 400]


def test_ids_equal_the_library(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = read_model()
    monkeypatch.setattr(pieces, "MEMORY", 50)
    encoder = PieceEncoder(model)
    for text in made_up_texts():
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text)
        assert decode_ids(model, ids) == text


def test_unigram_window_gives_the_best_whole_path():
    rng = random.Random(4)
    scores = {p: -rng.random() * 9 for p in ["a", "b", "ab", "ba", "aab", "bba", "abab", "c", "ca"]}
    ids = {p: i + 1 for i, p in enumerate(scores)}
    encoder = PieceEncoder(PieceModel(scores, ids, [b"?", *(p.encode() for p in ids)], [], 0, False, False))
    for n in (1, 5, 60, 700):
        text = "".join(rng.choices("abc", k=n))
        best = [(0.0, [])]
        for end in range(1, n + 1):
            ways = [(best[s][0] + scores[text[s:end]], s, ids[text[s:end]]) for s in range(max(0, end - 4), end) if text[s:end] in scores]
            top = max(ways)
            best.append((top[0], [*best[top[1]][1], top[2]]))
        assert encoder.encode(text).tolist() == best[-1][1]


def test_columns(spark):
    docs = spark.createDataFrame([(1, "Ein Wort.", 1), (1, None, 2), (None, "", 3)], "doc_id bigint, text string, ids int")
    model = read_model()
    rows = docs.select(encode_checked(spark, model).alias("p"), encode_pieces(spark, model).alias("e")).collect()
    assert [(bool(r.p.ids), r.p.round_trip) for r in rows] == [(True, True), (False, True), (False, True)]
    assert [r.e for r in rows] == [r.p.ids for r in rows]
    back = docs.select(encode_pieces(spark, model).alias("ids")).select(decode_pieces(spark, model).alias("t")).collect()
    assert [r.t for r in back] == ["Ein Wort.", "", ""]

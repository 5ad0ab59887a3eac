"""Encoding and decoding against the sentencepiece library, on made-up and random texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from kennel.llm.sentencepiece_codec import Codec, decoder, encoder, read_vocabulary

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    odd = ["", " ", "   ", "a", "  two  spaces ", "tab\tand\r\nlines\n\n", "▁x <s> </s> <unk> <0x0A>", "\x00", "é \U0001f600\U0001f600 梦", "aaaaaaaaaaaaaaaaaaa", "!!!!!!!! ======== ........", " ​"]
    letters = "aaeeiinnttooss   .,\n'-_()0123éüßçñДа中の"
    return odd + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 400))) for _ in range(400)]


def test_ids_and_texts_match_the_library(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    ids = rows.select("i", encoder(spark, MODEL)("text").alias("ids"))
    got = {r.i: (r.ids, r.text) for r in ids.select("i", "ids", decoder(spark, MODEL)("ids").alias("text")).collect()}
    for i, text in enumerate([*texts, ""]):
        expected = model.encode(text)
        assert got[i] == (expected, model.decode(expected)), repr(text)


def test_every_piece_encodes_like_the_library():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    codec = Codec(read_vocabulary(MODEL))
    rng = random.Random(7)
    pieces = [p for p in codec.encoded if "▁" not in p]
    for _ in range(20_000):
        text = rng.choice(pieces) + rng.choice(pieces) + rng.choice(pieces)
        assert memoryview(codec.encode(text)).cast("i").tolist() == model.encode(text)


def test_long_unspaced_texts_are_not_remembered():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    codec = Codec(read_vocabulary(MODEL))
    rng = random.Random(9)
    for _ in range(20):
        text = "".join(rng.choice("中文の日本語ab梦") for _ in range(20_000))
        assert memoryview(codec.encode(text)).cast("i").tolist() == model.encode(text)
    assert sum(map(len, codec.words)) + sum(map(len, codec.words.values())) < 1000

"""Seeded positions, exact splits, vocabularies and encodings against plain Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from carelens.operators.vocabulary import build_vocabulary, encode_keyed_texts, encode_texts

WORD = re.compile(r"[^\W]+", re.UNICODE)


def py_tokens(text):
    return [] if text is None else WORD.findall(text.lower())


TEXTS = [
    (0, "Hola mundo, hola AMIGO"),
    (1, None),                       # no text: no tokens
    (2, "   "),                      # blank: no tokens
    (3, "año 2024_v2 ÉXITO mundo"),
    (4, "x² naïve café"),
    (5, "hola"),
]


def py_vocabulary(texts):
    vocab = {}
    for _, text in sorted(texts, key=lambda t: t[0]):
        for tok in py_tokens(text):
            vocab.setdefault(tok, len(vocab) + 1)
    return vocab


def test_vocabulary_numbers_tokens_by_first_appearance(spark):
    df = spark.createDataFrame(TEXTS, "pos long, text string")
    got = {r.token: r.token_id for r in build_vocabulary(df, "pos", "text", num_buckets=3).collect()}
    want = {"<unk>": 0, **py_vocabulary(TEXTS)}
    assert got == want


def test_encoding_keeps_order_and_marks_unknown_tokens(spark):
    train = spark.createDataFrame(TEXTS[:3], "pos long, text string")
    vocab = build_vocabulary(train, "pos", "text")
    ids = py_vocabulary(TEXTS[:3])
    docs = spark.createDataFrame([(7, "mundo desconocido hola"), (8, ""), (9, None)],
                                 "doc long, text string")
    for hot in (1, 10_000):
        got = {r.doc: list(r.token_ids) for r in
               encode_texts(docs, ["doc"], "text", vocab, max_hot_tokens=hot).collect()}
        assert got == {7: [ids["mundo"], 0, ids["hola"]], 8: [], 9: []}


@pytest.mark.parametrize("looked_up", [0, 2, 100])
def test_keyed_texts_are_encoded_in_place(spark, looked_up):
    texts = spark.createDataFrame(
        [(0, "b a b"), (1, "c, a d"), (2, None), (3, "?"), (4, "zz b zz a"), (5, "a b")],
        "pos long, t string")
    vocabulary = build_vocabulary(texts.where("pos < 4"), "pos", "t")
    got = encode_keyed_texts(texts, "pos", [], "t", vocabulary, F.col("pos") < 4, looked_up)
    assert {r.pos: r.token_ids for r in got.collect()} == {
        0: [1, 2, 1], 1: [3, 2, 4], 2: [], 3: [], 4: [0, 1, 0, 2], 5: [2, 1]}

"""Token ids and token counts against the public libraries."""

import os
import random
from hashlib import sha256

import sentencepiece
import tiktoken

from carelens.llm import byte_bpe, piece_counts
from tests.llm.odd_rows import TEXTS, no_documents, odd_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(parts, n=3000):
    pick = random.Random(7)
    return ["".join(pick.choice(parts) if pick.random() < 0.5
                    else pick.choice(" ab\n\té中😀▁  the'\r\x85") for _ in range(pick.randint(0, 15)))
            for _ in range(n)]


def test_ids_equal_the_library_and_decode_back(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECE_CHARS", 12)
    ranks = byte_bpe.read_ranks(RANKS)
    bpe = byte_bpe.ByteBpe(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks,
                                special_tokens={})
    texts = [*random_texts([t.decode() for t in ranks if t.isascii()]), "a" * 999, "abab" * 300]
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids)[0].tobytes() == text.encode()


def test_a_very_long_pre_token_is_encoded_whole():
    bpe = byte_bpe.load_bpe(RANKS)
    text = "ab" * 200_000
    assert bpe.decode(bpe.encode([text])[0])[0].tobytes() == text.encode()


def test_round_trip_of_odd_rows(spark):
    encoded = byte_bpe.encode_texts(odd_documents(spark), RANKS)
    rows = byte_bpe.decode_ids(encoded, RANKS).collect()
    assert sorted(bytes(r["decoded"]) for r in rows) == sorted(
        (t or "").encode() for t in [*TEXTS, TEXTS[0], None])
    assert byte_bpe.encode_texts(no_documents(spark), RANKS).collect() == []


def test_counts_equal_the_library_in_chunks_of_any_size():
    counter = piece_counts.load_transducer(PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for k, text in enumerate(random_texts(list(counter.pieces))):
        assert counter.count(text, 1 + k % 9) == len(library.encode(text)), text


def test_counts_of_odd_rows(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = piece_counts.count_tokens(odd_documents(spark), PIECES).collect()
    want = {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in enumerate(TEXTS)}
    assert len(rows) == len(TEXTS) + 2
    assert all(want.get(r["doc_id"], (0, 0)) == (r["n_bytes"], r["n_tokens"]) for r in rows)
    assert piece_counts.count_tokens(no_documents(spark), PIECES).collect() == []


def test_indented_text_is_cut_into_words():
    ranks = byte_bpe.read_ranks(RANKS)
    bpe = byte_bpe.ByteBpe(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks,
                                special_tokens={})
    code = "def f(x):\n    if x:\n\n\n        return 'a   b'  \x1c !\x1c! \t\t x\x85  y   \u3000 z\n  " * 99
    assert bpe.encode([code])[0].tolist() == library.encode_ordinary(code)
    assert bpe.known.chars < len(code) / 20


def test_digests_are_those_of_ids_and_decoded_text(spark):
    ranks = byte_bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks,
                                special_tokens={})
    for row in byte_bpe.round_trip_digests(odd_documents(spark), RANKS).collect():
        text = "" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()

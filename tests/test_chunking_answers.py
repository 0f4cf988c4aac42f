"""Chunking against a plain-Python cut, and answer assembly on built hits."""

from __future__ import annotations

from carelens.operators.answers import NO_ANSWER, assemble_answers
from carelens.operators.chunking import chunk_documents, markdown_files


def py_chunks(text, size=500, overlap=50):
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    stride = size - overlap if overlap < size else size
    pieces = [text[s:s + size].strip() for s in range(0, len(text), stride)]
    return [p for p in pieces if p]


DOCS = [
    ("a", "x" * 1200),
    ("b", ""),                                       # empty: no chunks
    ("c", " \t\n "),                                 # blank: no chunks
    ("d", "línea uno\r\nlínea dos\rlínea tres " * 40),
    ("e", "y" * 455 + "   \n" + "z" * 4),            # the tail lies inside the overlap
    ("f", "ñ" * 499 + " " + "é" * 600),
]


def test_chunks_match_python_cut(spark):
    docs = spark.createDataFrame(DOCS, "doc string, text string")
    normalized = docs.selectExpr("doc", "regexp_replace(text, '\\r\\n?', '\\n') AS text")
    got = {}
    for r in chunk_documents(normalized, ["doc"], "text").collect():
        got.setdefault(r.doc, []).append((r.fragmento, r.texto))
    for doc, text in DOCS:
        want = py_chunks(text)
        assert sorted(got.get(doc, [])) == list(enumerate(want, start=1)), doc


def test_only_markdown_paths_are_read(spark):
    files = spark.createDataFrame(
        [("kb/a/x.md", "uno"), ("kb/b/x.md", "dos"), ("kb/c/y.MD", "tres"), ("kb/d/z.txt", "cuatro")],
        "path string, texto string")
    rows = sorted((r.path, r.archivo) for r in markdown_files(files).collect())
    assert rows == [("kb/a/x.md", "x.md"), ("kb/b/x.md", "x.md")]


def test_answers_join_hits_in_rank_order_or_fall_back(spark):
    accepted = spark.createDataFrame([(1,), (2,), (3,)], "question_id long")
    hits = spark.createDataFrame(
        [(1, 2, "b.md", 4, "segundo"), (1, 1, "a.md", 1, "primero"), (3, 1, "a.md", 2, "solo")],
        "question_id long, rank int, archivo string, fragmento int, texto string")
    got = {r.question_id: (r.respuesta, [(c.archivo, c.fragmento) for c in r.citas])
           for r in assemble_answers(accepted, hits).collect()}
    assert got == {
        1: ("primero\n\nsegundo", [("a.md", 1), ("b.md", 4)]),
        2: (NO_ANSWER, []),
        3: ("solo", [("a.md", 2)]),
    }

"""Cutting texts into overlapping, stripped, numbered chunks.

The whole cut is one array expression per text (windows, strip, blank
filter), exploded with its position, so chunking is map-only: no shuffle and
no Python.  Lengths and positions count Unicode code points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.text import base_name, normalize_newlines, strip_ws

CHUNK_SIZE = 500
CHUNK_OVERLAP = 50


def chunk_stride(size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> int:
    """Distance between window starts; the size itself when overlap is not smaller."""
    return size - overlap if overlap < size else size


def chunk_texts(text: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Kept chunks of ``text`` in order: windows of up to ``size`` code points
    starting at 0, stride, 2*stride, ... while inside the text, each stripped of
    leading and trailing white space, blank ones dropped."""
    # Each match consumes one stride and looks ahead over its whole window, so the text is
    # read once however long it is.
    pattern = f"(?s)(?=(.{{1,{size}}})).{{1,{chunk_stride(size, overlap)}}}"
    windows = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), strip_ws)
    return F.coalesce(F.filter(windows, lambda w: w != F.lit("")), F.array().cast("array<string>"))


def chunk_documents(docs: DataFrame, key_cols: Sequence[str], text_col: str,
                    size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    chunk_col: str = "texto", number_col: str = "fragmento") -> DataFrame:
    """One row per kept chunk: the key columns, the chunk number from 1 and its text."""
    exploded = docs.select(*key_cols, F.posexplode(chunk_texts(F.col(text_col), size, overlap))
                           .alias("_pos", chunk_col))
    return exploded.select(*key_cols, (F.col("_pos") + 1).cast("int").alias(number_col),
                           chunk_col)


def markdown_files(kb_files: DataFrame, path_col: str = "path",
                   text_col: str = "texto", suffix: str = ".md") -> DataFrame:
    """Knowledge-base files whose path ends in ``suffix`` exactly (case counts).

    Returns ``path``, ``archivo`` (base name) and ``texto`` with CRLF and lone CR
    turned into LF.  Empty files are kept; several paths may share a base name.
    """
    return (kb_files.where(F.col(path_col).endswith(suffix))
            .select(F.col(path_col).alias("path"),
                    base_name(F.col(path_col)).alias("archivo"),
                    normalize_newlines(F.col(text_col)).alias("texto")))


def kb_chunks(markdown: DataFrame, size: int = CHUNK_SIZE,
              overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Chunks of Markdown files: ``path, archivo, fragmento, texto``."""
    return chunk_documents(markdown, ["path", "archivo"], "texto", size, overlap)


def corpus_chunks(documents: DataFrame, size: int = CHUNK_SIZE,
                  overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Chunks of corpus documents: ``doc_id, fragmento, texto``."""
    normalized = documents.select("doc_id", normalize_newlines(F.col("text")).alias("text"))
    return chunk_documents(normalized, ["doc_id"], "text", size, overlap)

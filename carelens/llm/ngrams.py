"""Hashed byte n-gram profiles of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.blocks import text_blocks

BITS = 14
BUCKETS = 1 << BITS
# Odd multipliers spread the packed bytes of an n-gram over the buckets.
SPREAD = np.uint32(2654435761)


def ngram_counts(data: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """How often the n-grams of ``data`` (bytes) fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    wide = data.astype(np.uint32)
    for size in sizes:
        if len(wide) < size:
            continue
        packed = np.full(len(wide) - size + 1, size, np.uint32)
        for k in range(size):
            packed = packed * np.uint32(257) + wide[k:len(wide) - size + 1 + k]
        counts += np.bincount((packed * SPREAD) >> np.uint32(32 - BITS), minlength=BUCKETS)
    return counts


def one_text_per_id(texts: DataFrame, chosen: DataFrame, label_col: str) -> DataFrame:
    """(id, label, text) for each id of a bounded sample ``chosen`` (id, label).

    Ids may be repeated on both sides; one label and one text of each is used.
    """
    single = chosen.groupBy("id").agg(F.min(label_col).alias(label_col))
    return (texts.join(F.broadcast(single), "id").groupBy("id")
            .agg(F.min(label_col).alias(label_col), F.min("text").alias("text")))


def profiles(docs: DataFrame, prepare, sizes: tuple[int, ...], label_col: str,
             text_col: str = "text") -> tuple[list, list[tuple[np.ndarray, np.ndarray]]]:
    """Labels of the rows of a bounded sample, and the buckets and counts of their n-grams.

    Tasks count; the driver gets at most one count per bucket and row, however long the
    texts are, and keeps only the buckets that a row uses.
    """
    rows = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            found = [ngram_counts(prepare(text), sizes) for text in texts]
            used = [np.flatnonzero(c) for c in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("label"),
                 pa.array([u.astype("<u2").tobytes() for u in used], pa.binary()),
                 pa.array([c[u].astype("<u4").tobytes() for c, u in zip(found, used)],
                          pa.binary())], ["label", "buckets", "counts"])

    label_type = rows.schema["label"].dataType.simpleString()
    sample = rows.mapInArrow(
        count, f"label {label_type}, buckets binary, counts binary").collect()
    return ([row["label"] for row in sample],
            [(np.frombuffer(row["buckets"], "<u2"), np.frombuffer(row["counts"], "<u4"))
             for row in sample])


def rows_with(profiles_: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """How many rows hold an n-gram of each bucket."""
    held = np.zeros(BUCKETS, np.int64)
    for buckets, _ in profiles_:
        held[buckets] += 1
    return held

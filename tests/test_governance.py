"""Retention and identity masks on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from carelens.operators.chunking import chunk_texts
from carelens.operators.governance import mask_document
from carelens.plans.operations import purge_expired
from carelens.session import new_run_dir
from carelens.sources.tables import write_day_partitioned
from pyspark.sql import functions as F


@pytest.mark.parametrize("as_of, kept", [(dt.date(2024, 1, 10), [1, 2, 3]),
                                         (dt.date(2025, 6, 1), [2, 3]),
                                         (dt.date(2099, 1, 1), [3])])
def test_purge_keeps_days_in_the_window(spark, as_of, kept):
    rows = [(1, "a", dt.datetime(2022, 3, 1, 5)), (2, "a", dt.datetime(2024, 3, 1, 5)),
            (3, "b", None)]
    path = new_run_dir(spark, "purge-test")
    write_day_partitioned(spark.createDataFrame(rows, "id long, who string, at timestamp"),
                          path, "at", ["who"], ["id"])
    left = purge_expired(spark, path, as_of, "at", ["who"], ["id"])
    assert sorted(r.id for r in left.collect()) == kept


def test_purge_of_everything_leaves_an_empty_table(spark):
    path = new_run_dir(spark, "purge-test")
    rows = spark.createDataFrame([(1, "a", dt.datetime(2022, 3, 1))],
                                 "id long, who string, at timestamp")
    write_day_partitioned(rows, path, "at", ["who"], ["id"])
    left = purge_expired(spark, path, dt.date(2099, 1, 1), "at", ["who"], ["id"])
    assert left.columns == ["id", "who", "at"] and left.count() == 0


def test_masks_depend_on_the_key(spark):
    masks = (spark.createDataFrame([("123",), ("123",), (None,)], "d string").coalesce(1)
             .select(mask_document(F.col("d"), "one").alias("a"),
                     mask_document(F.col("d"), "two").alias("b")).collect())
    assert masks[0] == masks[1] and masks[0].a != masks[0].b and masks[2].a is None


@pytest.mark.parametrize("size, overlap", [(500, 50), (5, 2), (5, 4), (5, 5), (3, 7)])
def test_chunks_equal_plain_slices(spark, size, overlap):
    stride = size - overlap if overlap < size else size
    texts = ["", " ", "a\nb  c" * 7, "ñ😀x" * 400, None, "abcde"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(frame.select("i", chunk_texts(F.col("t"), size, overlap)).collect())
    for i, text in enumerate(texts):
        slices = [text[s:s + size].strip() for s in range(0, len(text), stride)] if text else []
        assert got[i] == [s for s in slices if s]

"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, id string, key string, component string"
LONG = "word number " * 40_000
TEXTS = ["The cat sat on the mat today.", None, "", " \t\n", "x", "éà 中文 ß", "123 456",
         "The cat sat on the mat today.", "The cat sat on the mat today.", "a" * 5_000, LONG,
         "one\x0btwo\r\nthree   four ", "!!! ??? ...", "\n\n\n", "'s 't  I'll go\x85now"]


def odd_documents(spark):
    """Nulls, blank, very long and repeated texts, with columns named like internal ones."""
    rows = [(k, text, "i", "k", None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None)], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

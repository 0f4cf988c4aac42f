"""Exact duplicates by a tree merge of sorted digest runs.

Every partition sorts the digests of its texts into a run with one entry per digest: the row
that stays and the number of copies.  Runs then merge in rounds.  In each round ``fan_in``
neighbouring runs exchange their entries by digest range, and a streaming pass over the
sorted entries keeps the best row of each digest, until one run is left.  An entry moves
once per round, so a text that makes up a third of all rows costs one entry per run and
never meets in one task; nor does it when the result goes back to its rows.

Rows are equal when their texts are identical; null counts as the empty text.  Digests
are SHA-256, verified by the text's length in bytes.  Of rows that are equal in id and text
one stays.  A table without rows gives none.  Very long texts are only hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.joins import join_counted, stored

FAN_IN = 16
# Row numbers hold the number of their partition above this bit.
PARTITION_BIT = 33


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each run and digest of sorted batches: the first, with all copies."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        new = np.zeros(len(rows), bool)
        new[0] = True
        for name in ("run", "digest", "n_bytes"):
            column = rows[name]
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        first = np.flatnonzero(new)
        sizes = np.add.reduceat(rows["group_size"].to_numpy(), first)
        merged = rows.take(pa.array(first))
        merged = merged.set_column(merged.schema.get_field_index("group_size"),
                                   merged.schema.field("group_size"), pa.array(sizes))
        merged = merged.combine_chunks().to_batches()[0]
        yield merged.slice(0, len(first) - 1)
        last = merged.slice(len(first) - 1)
    if last is not None:
        yield last


def merge_runs(rows: DataFrame, n_runs: int, keep: str = "largest",
               fan_in: int = FAN_IN) -> DataFrame:
    """(digest, n_bytes, keep_id, keep_row, group_size) from (id, row, digest, n_bytes) rows.

    ``row`` numbers the rows by partition, of which there are ``n_runs``.
    """
    best = {"largest": F.desc_nulls_last, "smallest": F.asc_nulls_last}[keep]
    order = ["run", "digest", "n_bytes", best("keep_id"), "keep_row"]
    runs = rows.select(F.shiftright("row", PARTITION_BIT).alias("run"), "digest", "n_bytes",
                       F.col("id").alias("keep_id"), F.col("row").alias("keep_row"),
                       F.lit(1).cast("long").alias("group_size"))
    schema = runs.schema
    runs = runs.sortWithinPartitions(*order).mapInArrow(merge_sorted, schema)
    while True:
        n_runs = -(-n_runs // fan_in)
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .repartition("run", F.substring("digest", 1, 2))
                .sortWithinPartitions(*order).mapInArrow(merge_sorted, schema))
        if n_runs <= 1:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest", fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays for its text, the number of
    rows with that text, whether it is the one that stays, and the text's SHA-256.

    ``keep`` names which id stays, the ``largest`` or the ``smallest``; null ids lose to
    any other.  Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                              F.octet_length(text).alias("n_bytes"),
                              F.monotonically_increasing_id().alias("row")), "text-digests")
    n_rows, last = rows.agg(F.count("*"), F.max("row")).first()
    merged = stored(merge_runs(rows, ((last or 0) >> PARTITION_BIT) + 1, keep, fan_in),
                    "distinct-texts")
    return join_counted(rows, merged, ["digest", "n_bytes"], "group_size", n_rows).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

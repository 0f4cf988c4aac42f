"""Scoring a set of query vectors against all rows of an index, shard by shard.

The index is dealt once over shards of bounded size and never copied; every query goes to
every shard.  A task first reads its shard, then streams the queries past it, so memory
follows the shard and not the number of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A shard holds at most SHARD_ROWS rows.  Smaller indexes are still cut into enough shards to
# keep all cores busy, but not below LEAST_ROWS.
SHARD_ROWS = 65_536
LEAST_ROWS = 1_000


def whole_weights(vector: str, scale: int) -> Column:
    """Every component x of a vector as floor(scale * x), in 64-bit integers."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))


def is_finite(vector: str) -> Column:
    """Whether the vector is there and every component is a finite number."""
    def bad(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.coalesce(F.exists(F.col(vector), bad), F.lit(True))


def one_per_id(queries: DataFrame) -> DataFrame:
    """``queries`` (id, ...) with a single row, the greatest, for each id."""
    rest = [c for c in queries.columns if c != "id"]
    return (queries.groupBy("id").agg(F.max(F.struct(*rest)).alias("row"))
            .select("id", *[F.col("row")[c].alias(c) for c in rest]))


def scan_shards(index: DataFrame, queries: DataFrame, schema: str,
                scan: Callable[[pa.Table], Callable[[pa.Table], dict]]) -> DataFrame:
    """What ``scan`` finds for all ``queries`` in each shard of ``index``.

    Both have a column ``id``.  ``scan`` takes a shard, in order of id, and returns a function
    from some of the queries to columns of the given schema.
    """
    context = index.sparkSession.sparkContext
    rows = index.count()
    shards = max(1, -(-rows // SHARD_ROWS), min(2 * context.defaultParallelism, rows // LEAST_ROWS))
    dealt = index.select(F.lit(False).alias("asks"), *index.columns).withColumn(
        "shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int"))
    asked = queries.select(F.lit(True).alias("asks"), *queries.columns).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    together = (dealt.unionByName(asked, allowMissingColumns=True)
                .repartitionById(shards, "shard").sortWithinPartitions("asks", "id").drop("shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, answer = [], None
        for batch in batches:
            rows = batch.num_rows - pc.sum(batch.column("asks")).as_py()
            if rows:
                held.append(batch.slice(0, rows))
            if rows < batch.num_rows and held:
                if answer is None:
                    answer = scan(pa.Table.from_batches(held))
                yield pa.RecordBatch.from_pydict(answer(pa.Table.from_batches([batch.slice(rows)])))

    return together.mapInArrow(run, schema)


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix

"""Stored intermediate tables, and joins of whole documents with short ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import new_run_dir

# Rows of a few numbers each, so a broadcast table takes well under 100 MB.
BROADCAST_ROWS = 1_000_000
# Tasks that the rows of a very frequent key are dealt over.
PARTS = 64


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared run folder and read from there."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class Scratch:
    """Stored tables that only one computation needs; their files go when it ends.

    A table must not be read after that, so results are stored or collected before.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        for name in list(self.paths):
            self.drop(name)

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        self.paths[name] = new_run_dir(self.spark, name)
        rows.write.parquet(self.paths[name])
        return self.spark.read.parquet(self.paths[name])

    def drop(self, name: str) -> None:
        """Replace a table by one without columns or rows worth keeping."""
        nothing = self.spark.range(0).coalesce(1)
        nothing.write.mode("overwrite").parquet(self.paths.pop(name))


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` (a stored table) marked for broadcast when it has at most ``max_rows``.

    A longer table is left to a shuffle join, with the same result.
    """
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def join_counted(rows: DataFrame, found: DataFrame, keys: list[str], count_col: str,
                 n_rows: int) -> DataFrame:
    """``rows`` joined to ``found`` (a stored table with one row per key) on ``keys``.

    ``count_col`` of ``found`` is the number of ``rows`` with the key, of ``n_rows`` in all.
    The rows of a key that has more than a thousandth of them are dealt over ``PARTS`` tasks;
    there are fewer than a thousand such keys, so they are broadcast.
    """
    frequent = F.col(count_col) * 1000 > n_rows
    hot = found.where(frequent).select(*keys, F.lit(PARTS).alias("_parts"))
    # Part 0 is for all keys that are not dealt.
    part = F.when(F.col("_parts").isNull(), 0).otherwise(
        1 + F.pmod(F.monotonically_increasing_id(), F.col("_parts"))).cast("int")
    dealt = rows.join(F.broadcast(hot), keys, "left").withColumn("_part", part).drop("_parts")
    copied = found.withColumn("_part", F.explode(
        F.when(frequent, F.sequence(F.lit(1), F.lit(PARTS))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copied, [*keys, "_part"]).drop("_part")

"""Readers and writers for the Parquet tables the jobs consume and produce."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Names of the raw input tables of the service-analytics workload.
VISITS = "visits"
CUSTOMERS = "customers"
APP_EVENTS = "app_events"
KB_FILES = "kb_files"
QUESTIONS = "questions"
API_REQUESTS = "api_requests"

# Column added to day-partitioned tables; it names the partition folders.
DAY_COLUMN = "dia"
# Second level of tables that also grow batch by batch: which load wrote the rows.
BATCH_COLUMN = "lote"
WHOLE_LOAD = "carga"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition folders that are cleared at the same time.
CLEARED_AT_ONCE = 16


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir``; a missing table is an error."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_day_partitioned(df: DataFrame, path: str, time_col: str,
                          cluster_cols: Sequence[str], tie_cols: Sequence[str] = (),
                          num_partitions: int | None = None,
                          batch: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``, one folder per UTC day of ``time_col``.

    Rows are range-partitioned on (day, cluster columns, tie columns) so that a large
    day, or a customer holding a large share of one day, is spread over several
    writers, and each file holds a sorted, narrow key range: Parquet min/max
    statistics then skip files for filters on the cluster columns.  Null times land
    in a partition of their own.  With no rows the table is one empty file that
    carries the schema, so readers and views over it still resolve.

    With ``batch`` each day has a folder below it that is named for the batch, so that
    :func:`append_day_batch` can add others.
    """
    keys = [DAY_COLUMN, *cluster_cols, *tie_cols]
    folders = [DAY_COLUMN] if batch is None else [DAY_COLUMN, BATCH_COLUMN]
    staged = df.withColumn(DAY_COLUMN, F.to_date(F.col(time_col)))
    if batch is not None:
        staged = staged.withColumn(BATCH_COLUMN, F.lit(batch))
    if staged.isEmpty():
        # A partitioned write of no rows leaves no file; keep the schema readable.
        staged.write.mode("overwrite").parquet(path)
        return
    if num_partitions:
        staged = staged.repartitionByRange(num_partitions, *keys)
    else:
        staged = staged.repartitionByRange(*keys)
    (staged.sortWithinPartitions(*keys)
        .write.mode("overwrite").partitionBy(*folders).parquet(path))


def append_day_batch(df: DataFrame, path: str, time_col: str, cluster_cols: Sequence[str],
                     batch: str) -> None:
    """Add the rows of one named batch to a day-partitioned table, exactly once.

    Writing a batch again with the same rows replaces what it wrote before; the rows of
    other batches and loads stay as they are.
    """
    staged = df.withColumn(DAY_COLUMN, F.to_date(F.col(time_col))).withColumn(
        BATCH_COLUMN, F.lit(batch))
    replace_partitions(staged, path, [DAY_COLUMN, BATCH_COLUMN], cluster_cols)


def replace_partitions(df: DataFrame, path: str, folders: Sequence[str],
                       cluster_cols: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows for; all others keep their files."""
    keys = [*folders, *cluster_cols]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders).parquet(path))


def clear_partitions(partitions: DataFrame, path: str) -> None:
    """Leave no rows in the given partitions of the table at ``path``.

    ``partitions`` has one row for each and the partition columns in the order of the folders.
    Each gets an empty file in place of its own; the files of other partitions are not touched.
    """
    spark = partitions.sparkSession
    table = spark.read.parquet(path)
    columns = [f for f in table.schema.fields if f.name not in partitions.columns]
    nothing = spark.createDataFrame([], T.StructType(columns)).coalesce(1)

    def clear(values: Sequence[object]) -> None:
        folder = "/".join(f"{name}={NULL_PARTITION if value is None else value}"
                          for name, value in zip(partitions.columns, values))
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")

    with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
        list(pool.map(clear, partitions.distinct().collect()))


def write_clustered(df: DataFrame, path: str, cluster_cols: Sequence[str],
                    tie_cols: Sequence[str] = (), num_partitions: int | None = None) -> None:
    """Replace the table at ``path`` with ``df`` sorted by ``cluster_cols``."""
    keys = [*cluster_cols, *tie_cols]
    staged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    staged.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def read_day_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned table; the day column stays available for pruning."""
    return spark.read.parquet(path)


def without_day(df: DataFrame) -> DataFrame:
    """``df`` without the columns that only name partition folders."""
    return df.drop(DAY_COLUMN, BATCH_COLUMN)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the session has task slots.

    A scan of a few large row groups yields a few non-empty partitions, and a
    CPU-heavy step after it (chunking, tokenising, embedding) then runs on a few
    cores.  When ``df`` has fewer partitions than the default parallelism its rows
    are dealt round-robin over that many; an input that already has enough
    partitions - any large table - keeps its scan partitions and no shuffle is added.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df

"""Merging new exports into a day-partitioned table that holds one row for each key."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.stores import exists
from carelens.sources.tables import (
    DAY_COLUMN, clear_partitions, replace_partitions, write_day_partitioned,
)


def latest_rows(rows: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the greatest ``version`` for each ``key``.

    Between different rows of one version the greater one wins, comparing the columns in
    order with null lowest.  So the result does not depend on the order of the rows.
    """
    whole = F.struct(F.col(version).alias("_version"), *rows.columns)
    return (rows.groupBy(F.col(key).alias("_key")).agg(F.max(whole).alias("row"))
            .select(*[F.col("row")[c].alias(c) for c in rows.columns]))


def merge_by_key(changes: DataFrame, path: str, key: str, version: str, time_col: str,
                 cluster_cols: Sequence[str]) -> list[_dt.date]:
    """Merge ``changes`` into the table at ``path`` and return the days that were written.

    For every key the table keeps the latest row of all that were ever merged, whole and in
    the partition of its own day, whatever the order in which exports arrive.  The key columns
    of the table are read to find out which days hold older states of the changed keys.  Only
    those days and the days of the new rows are written; all others keep their files.

    A merge that was stopped is finished by merging the same export again.
    """
    spark = changes.sparkSession
    changes = latest_rows(changes, key, version)
    if not exists(spark, path):
        write_day_partitioned(changes, path, time_col, cluster_cols, [key])
        written = spark.read.parquet(path).select(DAY_COLUMN).distinct()
        return sorted(row[0] for row in written.collect())

    day = F.col(DAY_COLUMN)
    changes = changes.withColumn(DAY_COLUMN, F.to_date(time_col)).checkpoint()
    table = spark.read.parquet(path).select(*changes.columns)
    held = table.select(key, F.col(version).alias("held_version"), day.alias("held_day"))
    # An older state that arrives late changes nothing.
    newer = (changes.select(key, version, DAY_COLUMN).join(held, key, "left")
             .where(F.col("held_version").isNull() | (F.col(version) >= F.col("held_version")))
             .select(key, "held_day", DAY_COLUMN).checkpoint())
    left_days = {r[0] for r in newer.where("held_day is not null").select("held_day")
                 .distinct().collect()}
    days = left_days | {r[0] for r in newer.select(DAY_COLUMN).distinct().collect()}
    if not days:
        return []

    keys = newer.select(key).distinct()
    touched = table.where(day.isin(*days))
    merged = latest_rows(changes.join(keys, key, "left_semi").select(*changes.columns).unionByName(
        touched.join(keys, key, "left_semi")), key, version).checkpoint()
    others = touched.join(keys, key, "left_anti").select(*changes.columns)
    kept_days = (merged.select(DAY_COLUMN)
                 .union(table.select(DAY_COLUMN, key).where(day.isin(*days))
                        .join(keys, key, "left_anti").select(DAY_COLUMN)).distinct())
    emptied = days - {r[0] for r in kept_days.collect()}
    replace_partitions(others.unionByName(merged), path, [DAY_COLUMN], [*cluster_cols, key])
    if emptied:
        clear_partitions(spark.createDataFrame([(d,) for d in emptied], f"{DAY_COLUMN} date"), path)
    return sorted(days)

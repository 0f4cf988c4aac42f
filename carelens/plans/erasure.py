"""Erasing customers who ask for it from the loaded visits, customers and app events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.identity import ID_RULES, written_for
from carelens.plans.layout import Store
from carelens.sources.tables import (
    BATCH_COLUMN, DAY_COLUMN, clear_partitions, replace_partitions, write_clustered,
)


def _rows_per_id(rows: DataFrame, written: DataFrame, count: str) -> DataFrame:
    """How many ``rows`` go for each id; one that is written for several counts for each."""
    used = written.schema["written"].dataType.names
    return (rows.groupBy(F.struct(*used).alias("written")).agg(F.count("*").alias("_n"))
            .join(written, "written").groupBy("id_cliente").agg(F.sum("_n").alias(count)))


def _erase_written(spark: SparkSession, path: str, written: DataFrame,
                   cluster_cols: Sequence[str]) -> None:
    """Remove the rows whose columns read as in ``written`` from a day-partitioned table.

    Only the partitions that hold such rows are written.
    """
    table = spark.read.parquet(path)
    folders = [c for c in (DAY_COLUMN, BATCH_COLUMN) if c in table.columns]
    columns = table.columns
    gone = written.select("written").distinct()
    keyed = table.withColumn("written", F.struct(*written.schema["written"].dataType.names))
    touched = (keyed.join(gone, "written", "left_semi")
               .groupBy(F.struct(*folders).alias("folder")).agg(F.count("*").alias("_n"))
               .checkpoint())
    # There is one row for each touched partition, as many as days at most.
    held = keyed.withColumn("folder", F.struct(*folders)).join(F.broadcast(touched), "folder")
    sizes = held.groupBy("folder", "_n").agg(F.count("*").alias("_all"))
    emptied = sizes.where("_n = _all").select("folder.*").checkpoint()
    replace_partitions(held.join(gone, "written", "left_anti").select(*columns), path, folders,
                       cluster_cols)
    clear_partitions(emptied, path)


def erase_customers(spark: SparkSession, store: Store, ids: DataFrame) -> DataFrame:
    """Erase the customers in ``ids`` (``id_cliente``) from the store's three tables.

    Visits and events go also where they write the id differently, and visits where only the
    identity document tells whose they are.  Returns one row for each id with the rows that
    were erased because of it: ``id_cliente, clientes_borrados, atenciones_borradas,
    eventos_borrados``.  Null and empty ids match nothing.

    Customers go last, as they tell which visits and events are theirs: a run that was
    stopped is finished by running it again.
    """
    ids = ids.select("id_cliente").where("id_cliente <> ''").distinct().checkpoint()
    customers = spark.read.parquet(store.customers)
    visits, events = spark.read.parquet(store.visits), spark.read.parquet(store.app_events)
    in_visits = written_for(visits, customers, ids).checkpoint()
    in_events = written_for(events, customers, ids, ID_RULES).checkpoint()

    report = ids
    for counts in (customers.groupBy("id_cliente").agg(F.count("*").alias("clientes_borrados")),
                   _rows_per_id(visits, in_visits, "atenciones_borradas"),
                   _rows_per_id(events, in_events, "eventos_borrados")):
        report = report.join(counts, "id_cliente", "left")
    report = report.na.fill(0).checkpoint()

    _erase_written(spark, store.visits, in_visits, ["id_cliente", "estado"])
    _erase_written(spark, store.app_events, in_events, ["event_name", "id_cliente"])
    kept = customers.join(ids, "id_cliente", "left_anti").select(*customers.columns).checkpoint()
    write_clustered(kept, store.customers, ["ciudad", "segmento"], ["id_cliente"])
    return report

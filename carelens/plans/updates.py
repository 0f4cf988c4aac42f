"""Tables kept current export by export: the latest state of each visit, and daily revenue."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.cleaning import clean_visits
from carelens.operators.conform import type_visits
from carelens.operators.revenue import daily_revenue
from carelens.plans.layout import Store
from carelens.session import use_utc
from carelens.sources.stores import exists
from carelens.sources.tables import (
    DAY_COLUMN, clear_partitions, replace_partitions, without_day, write_day_partitioned,
)
from carelens.sources.upserts import latest_rows, merge_by_key

REVENUE_COLUMNS = ("dia", "segmento", "ciudad", "atenciones", "total_facturado")


def exported_visits(raw_visits: DataFrame) -> DataFrame:
    """Cleaned and typed visits with their exact processing time, which tells states apart."""
    use_utc(raw_visits.sparkSession)
    return type_visits(clean_visits(raw_visits, cut_processing_date=False),
                       whole_processing_time=True)


def latest_visits(raw_visits: DataFrame) -> DataFrame:
    """One row per visit id, its latest state, computed without a stored table."""
    return latest_rows(exported_visits(raw_visits), "id_atencion", "fecha_proceso")


def merge_visit_export(raw_visits: DataFrame, store: Store) -> list[_dt.date]:
    """Merge one export into the store's table of current visits; returns the days it wrote.

    A visit that is exported again replaces its older state and may move to another day.
    """
    return merge_by_key(exported_visits(raw_visits), store.current_visits, "id_atencion",
                        "fecha_proceso", "fecha_atencion", ["id_cliente", "estado"])


def current_visits(spark: SparkSession, store: Store) -> DataFrame:
    """The store's visits as they stand after the last export."""
    return without_day(spark.read.parquet(store.current_visits))


def update_daily_revenue(raw_visits: DataFrame, customers: DataFrame, store: Store) -> DataFrame:
    """Merge one visit export and bring the stored revenue table up to date.

    Only the days that the merge wrote are computed again, so a visit that moved, changed its
    amount or is no longer completed is taken out where it was counted.  ``customers`` are the
    loaded customers; when they change, older days keep what was computed from the old ones.
    """
    spark = raw_visits.sparkSession
    days = merge_visit_export(raw_visits, store)
    visits = spark.read.parquet(store.current_visits)
    revenue = daily_revenue(visits.where(F.col(DAY_COLUMN).isin(*days)).drop(DAY_COLUMN),
                            customers).checkpoint()
    if exists(spark, store.daily_revenue):
        stored = spark.read.parquet(store.daily_revenue).where(F.col(DAY_COLUMN).isin(*days))
        gone = stored.select(DAY_COLUMN).distinct().join(revenue, DAY_COLUMN, "left_anti")
        clear_partitions(gone, store.daily_revenue)
        replace_partitions(revenue, store.daily_revenue, [DAY_COLUMN], ["segmento", "ciudad"])
    else:
        write_day_partitioned(revenue, store.daily_revenue, DAY_COLUMN, ["segmento", "ciudad"])
    return spark.read.parquet(store.daily_revenue).select(*REVENUE_COLUMNS)

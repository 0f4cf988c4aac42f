"""Operational jobs: request-latency reports, masking, retention and bounded reads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import governance, latency
from carelens.operators.cleaning import clean_visits
from carelens.plans.ingest import (
    load_app_events_table, load_visits_table, typed_customers,
)
from carelens.plans.layout import Store, run_store
from carelens.sources.tables import (
    API_REQUESTS, APP_EVENTS, BATCH_COLUMN, DAY_COLUMN, VISITS, clear_partitions, read_table,
    without_day,
)
from carelens.session import mask_key, use_utc

# Reporting date and range used by the registered retention and bounded-read jobs.
RETENTION_AS_OF = _dt.date(2026, 6, 30)
BOUNDED_START = _dt.date(2024, 3, 1)
BOUNDED_END = _dt.date(2024, 5, 31)


def latest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency of the most recent API request, to two decimals, with its time."""
    use_utc(spark)
    return latency.latest_latency(read_table(spark, tables_dir, API_REQUESTS))


def latency_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge value and band of every API request."""
    return latency.latency_bands(read_table(spark, tables_dir, API_REQUESTS))


def latency_gauge_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint, the latest request's latency, time, gauge value and band."""
    use_utc(spark)
    return latency.gauge_by_endpoint(read_table(spark, tables_dir, API_REQUESTS))


def mask_customer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded customers with the identity document replaced by a one-way mask.

    The secret key of the mask comes from the session (``carelens.mask.key``).
    """
    return governance.mask_customers(typed_customers(spark, tables_dir), mask_key(spark))


def purge_expired(spark: SparkSession, table_path: str, as_of: _dt.date, *layout: object,
                  months: int = governance.RETENTION_MONTHS) -> DataFrame:
    """Clear the day partitions of a table that are older than the cutoff.

    Only the expired partitions are written to; all others keep their files.  Rows without
    a day stay.  Callers may pass the ``layout`` that the table was written by (its time,
    cluster and tie columns); files that stay have it already, so it is not needed.
    """
    table = spark.read.parquet(table_path)
    folders = [c for c in (DAY_COLUMN, BATCH_COLUMN) if c in table.columns]
    expired = table.where(F.col(DAY_COLUMN) < governance.retention_cutoff(as_of, months))
    clear_partitions(expired.select(*folders), table_path)
    return without_day(spark.read.parquet(table_path))


def apply_retention(spark: SparkSession, store: Store, as_of: _dt.date) -> DataFrame:
    """Purge expired days from the store's visits and app events; returns the kept visits."""
    purge_expired(spark, store.app_events, as_of)
    return purge_expired(spark, store.visits, as_of)


def read_visits_between(spark: SparkSession, store: Store, start: _dt.date | None,
                        end: _dt.date | None) -> DataFrame:
    """Visits whose visit day lies in [start, end]; both bounds are required."""
    bounded = governance.between_days(spark.read.parquet(store.visits), start, end)
    return without_day(bounded)


def retention_purge(spark: SparkSession, tables_dir: str,
                    as_of: _dt.date = RETENTION_AS_OF) -> DataFrame:
    """Load visits and app events into a fresh store, then apply two-year retention."""
    store = run_store(spark, "retention_purge")
    load_visits_table(spark, clean_visits(read_table(spark, tables_dir, VISITS)), store)
    load_app_events_table(spark, read_table(spark, tables_dir, APP_EVENTS), store)
    return apply_retention(spark, store, as_of)


def date_bounded_visits(spark: SparkSession, tables_dir: str,
                        start: _dt.date = BOUNDED_START, end: _dt.date = BOUNDED_END) -> DataFrame:
    """Load visits into a fresh store and read one date range from it."""
    store = run_store(spark, "date_bounded_visits")
    load_visits_table(spark, clean_visits(read_table(spark, tables_dir, VISITS)), store)
    return read_visits_between(spark, store, start, end)


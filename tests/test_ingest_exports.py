"""Ingesting raw export files loads the same tables as ingesting the input tables."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq

from carelens.plans.ingest import ingest_exports, run_ingestion
from carelens.plans.layout import run_store
from tests.conftest import tables


def _export(tables_dir: str, out: str) -> tuple[str, str, str]:
    """Write the visits and customers tables as CSV and the events as a JSON array."""
    paths = []
    for name in ("visits", "customers"):
        folder = os.path.join(out, name)
        os.makedirs(folder)
        frame = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pandas()
        frame.to_csv(os.path.join(folder, "part-0.csv"), index=False)
        paths.append(folder)
    folder = os.path.join(out, "app_events")
    os.makedirs(folder)
    records = pq.read_table(os.path.join(tables_dir, "app_events.parquet")).to_pylist()
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False)
    paths.append(folder)
    return tuple(paths)


def _rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).drop("dia").collect()), key=str)


def test_exports_load_like_tables(spark):
    tables_dir = tables("sf0.001")
    visits_csv, customers_csv, events_json = _export(
        tables_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    from_files = run_store(spark, "ingest_exports")
    from_tables = run_store(spark, "ingest_tables")
    counts_files = {r.table_name: r.rows_loaded for r in
                    ingest_exports(spark, visits_csv, customers_csv, events_json, from_files).collect()}
    counts_tables = {r.table_name: r.rows_loaded for r in
                     run_ingestion(spark, tables_dir, from_tables).collect()}
    assert counts_files == counts_tables
    assert all(counts_tables.values())
    for attr in ("visits", "customers", "app_events"):
        a = _rows(spark, getattr(from_files, attr))
        b = _rows(spark, getattr(from_tables, attr))
        assert a == b, attr


def test_missing_events_export_loads_no_events(spark):
    tables_dir = tables("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    visits_csv, customers_csv, _ = _export(tables_dir, out)
    counts = {r.table_name: r.rows_loaded for r in ingest_exports(
        spark, visits_csv, customers_csv, os.path.join(out, "absent"),
        run_store(spark, "ingest_no_events")).collect()}
    assert counts["app_events"] == 0 and counts["visits"] > 0

"""Customers are erased from all tables; the rows are made up for the test."""

import datetime as dt

import pytest

from carelens.plans.erasure import erase_customers
from carelens.plans.layout import run_store
from carelens.sources.tables import WHOLE_LOAD, write_clustered, write_day_partitioned

DAYS = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]


@pytest.fixture
def store(spark):
    store = run_store(spark, "erasure-test")
    write_clustered(spark.createDataFrame(
        [("12", "100", "A", "x"), ("12", "100", "B", "x"), ("34", "200", "A", "x"),
         ("034", "300", "A", "x"), ("56", "300", "A", "x"), ("", "400", "A", "x")],
        "id_cliente string, documento string, ciudad string, segmento string"),
        store.customers, ["ciudad", "segmento"])
    visits = [("1", "12", "9", 0), ("2", "0012.0", "9", 0), ("2", "0012.0", "9", 0),
              ("3", "99", "1.00", 1), ("4", "34", "100", 1), ("5", "0034", "9", 1),
              ("6", "77", "300", 1), ("7", "99", "9", 2), ("8", "", "400", 2), ("9", "56", "9", None)]
    write_day_partitioned(spark.createDataFrame(
        [(*v[:3], "ok", None if v[3] is None else DAYS[v[3]]) for v in visits],
        "id_atencion string, id_cliente string, documento_cliente string, estado string, "
        "fecha_atencion timestamp"), store.visits, "fecha_atencion", ["id_cliente"])
    write_day_partitioned(spark.createDataFrame(
        [("a", "login", "12", DAYS[0]), ("b", "login", "012", DAYS[1]),
         ("c", "login", "56", DAYS[1]), ("d", None, None, DAYS[1]), ("e", "login", "12", None)],
        "event_id string, event_name string, id_cliente string, fecha_evento timestamp"),
        store.app_events, "fecha_evento", ["id_cliente"], batch=WHOLE_LOAD)
    return store


def _left(spark, path, column):
    return sorted(r[0] for r in spark.read.parquet(path).select(column).collect())


def test_erased_rows_are_gone_and_counted(spark, store):
    ids = spark.createDataFrame([("12",), ("12",), ("034",), ("zz",), ("",), (None,)],
                                "id_cliente string")
    found = sorted(tuple(r) for r in erase_customers(spark, store, ids).collect())
    # "0034" may be 34 or 034, and document 300 is of 034 and 56: both go for 034.
    assert found == [("034", 1, 2, 0), ("12", 2, 4, 3), ("zz", 0, 0, 0)]
    assert _left(spark, store.visits, "id_atencion") == ["4", "7", "8", "9"]
    assert _left(spark, store.app_events, "event_id") == ["c", "d"]
    assert _left(spark, store.customers, "id_cliente") == ["", "34", "56"]
    again = erase_customers(spark, store, ids).collect()
    assert {tuple(r)[1:] for r in again} == {(0, 0, 0)}


def test_nothing_to_erase_changes_no_file(spark, store):
    before = sorted(spark.read.parquet(store.visits).inputFiles())
    ids = spark.createDataFrame([], "id_cliente string")
    assert erase_customers(spark, store, ids).collect() == []
    assert sorted(spark.read.parquet(store.visits).inputFiles()) == before

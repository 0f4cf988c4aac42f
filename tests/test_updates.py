"""Tables that are changed in parts: merged exports, added batches and cleared days."""

import datetime as dt
import os
from itertools import permutations

import pytest

from carelens.operators.conform import payload_text
from carelens.operators.joins import join_evenly
from carelens.plans.ingest import load_app_events_table, load_visits_table
from carelens.plans.layout import Store
from carelens.plans.operations import purge_expired
from carelens.plans.updates import current_visits, merge_visit_export, update_daily_revenue
from carelens.sources.tables import read_table
from carelens.streaming.jobs import start_event_load
from tests.conftest import tables

COLUMNS = ("id_atencion string, id_cliente string, documento_cliente string, "
           "fecha_atencion string, fecha_proceso string, valor_facturado string, estado string, "
           "codigo_cups string, canal_ingreso string, json_detalle string")


def visit(number, day, processed, amount="10", status="COMPLETADO"):
    return (str(number), "7", "1", f"2024-05-{day:02} 10:00:00", f"2024-06-01 {processed:02}:00:00",
            amount, status, "1", "WEB", "{}")


def files_of(path):
    """Data files below ``path`` with the time of their last change."""
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def merged(spark, store, exports):
    for rows in exports:
        merge_visit_export(spark.createDataFrame(rows, COLUMNS), store)
    return sorted((r["id_atencion"], r["fecha_atencion"].day, r["valor_facturado"])
                  for r in current_visits(spark, store).collect())


def test_exports_merge_to_one_table_in_any_order(spark, tmp_path):
    exports = [[visit(1, 1, 1), visit(2, 2, 1), visit(2, 2, 1)],
               [visit(1, 3, 5, "20"), visit(3, 2, 1)],           # visit 1 moves to another day
               [visit(1, 4, 3, "30"), visit(3, 2, 1, "40"), visit(4, 9, 1, "")]]
    expected = [("1", 3, 20.0), ("2", 2, 10.0), ("3", 2, 40.0)]
    for k, order in enumerate(permutations(exports)):
        assert merged(spark, Store(str(tmp_path / str(k))), [*order, order[0]]) == expected


def test_a_merge_leaves_other_days_alone(spark, tmp_path):
    store = Store(str(tmp_path))
    merged(spark, store, [[visit(k, k, 1) for k in range(1, 6)]])
    before = files_of(store.current_visits)
    days = merge_visit_export(spark.createDataFrame(
        [visit(1, 2, 4), visit(5, 9, 0)], COLUMNS), store)  # the second is an older state
    assert [day.day for day in days] == [1, 2]
    after = files_of(store.current_visits)
    assert {f for f in before if "05-01" not in f and "05-02" not in f} == {
        f for f, time in after.items() if before.get(f) == time}
    assert merge_visit_export(spark.createDataFrame([], COLUMNS), store) == []


def test_revenue_is_taken_back_when_a_visit_changes(spark, tmp_path):
    when = [dt.datetime(2024, 5, 2), dt.datetime(2024, 5, 4), dt.datetime(2024, 5, 4)]
    customers = spark.createDataFrame(
        [("7", when[0], "A", "X"), ("7", when[1], "B", "X"), ("7", when[2], "B", "Y")],
        "id_cliente string, fecha_registro timestamp, segmento string, ciudad string")

    def revenue(rows):
        found = update_daily_revenue(spark.createDataFrame(rows, COLUMNS), customers,
                                     Store(str(tmp_path)))
        return sorted((r["dia"].day, *r[1:]) for r in found.collect())

    assert revenue([visit(1, 1, 1), visit(2, 3, 1), visit(3, 4, 1, "x")]) == [
        (1, "A", "X", 1, 10.0), (3, "A", "X", 1, 10.0), (4, "B", "Y", 1, None)]
    assert revenue([visit(1, 1, 2, status="CANCELADO"), visit(2, 4, 2, "5")]) == [
        (4, "B", "Y", 2, 5.0)]


def test_batch_and_stream_fill_one_events_table(spark, tmp_path):
    store = Store(str(tmp_path / "store"))
    events = read_table(spark, tables("sf0.001"), "app_events")
    source = str(tmp_path / "source")
    load_app_events_table(spark, events.limit(300), store)

    def stream():
        start_event_load(spark.readStream.schema(events.schema).parquet(source), store,
                         str(tmp_path / "checkpoint")).awaitTermination()
        return spark.read.parquet(store.app_events).count()

    events.write.parquet(source)
    assert stream() == 300 + events.count()
    assert stream() == 300 + events.count()
    # A batch whose end was not recorded is repeated in place.
    commits = tmp_path / "checkpoint" / "commits"
    for name in (f"{0}", f".{0}.crc"):
        (commits / name).unlink()
    events.limit(10).write.mode("append").parquet(source)
    assert stream() == 310 + events.count()
    assert load_app_events_table(spark, events.limit(5), store).count() == 5


def test_retention_keeps_the_files_of_other_days(spark, tmp_path):
    from carelens.operators.cleaning import clean_visits
    store = Store(str(tmp_path))
    rows = [visit(k, k, 1) for k in range(1, 9)]
    load_visits_table(spark, clean_visits(spark.createDataFrame(rows, COLUMNS)), store)
    before = files_of(store.visits)
    kept = purge_expired(spark, store.visits, dt.date(2026, 5, 4))
    assert sorted(r["fecha_atencion"].day for r in kept.collect()) == [4, 5, 6, 7, 8]
    after = files_of(store.visits)
    assert sum(before.get(f) == time for f, time in after.items()) == 5
    assert purge_expired(spark, store.visits, dt.date(2027, 5, 4)).count() == 0


@pytest.mark.parametrize("how", ["left", "inner"])
def test_a_hot_key_is_joined_by_many_tasks(spark, how):
    left = spark.createDataFrame([("hot", k) for k in range(3000)] + [("b", 1), (None, 2), ("c", 3)],
                                 "key string, n int").repartition(4)
    right = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("b", "z"), (None, "w")],
                                  "key string, v string")
    joined = join_evenly(left, right, "key", how)
    assert sorted(map(repr, joined.select("key", "n", "v").collect())) == sorted(
        map(repr, left.join(right, "key", how).select("key", "n", "v").collect()))


def test_nested_payloads_become_text(spark):
    rows = spark.createDataFrame([(["a", None],), (None,)], "p array<string>")
    assert [r[0] for r in rows.select(payload_text(rows, "p")).collect()] == ['["a",null]', "{}"]

"""Readers return all rows whatever the layout, and a failed load changes nothing."""

import json
from collections import Counter

import pytest

from carelens.operators.encoders import HashingEncoder
from carelens.plans.ingest import ingest_frames
from carelens.plans.layout import Store
from carelens.plans.training import prepare_training
from carelens.sources.raw import read_json_records, read_markdown_folder
from carelens.sources.tables import read_table
from carelens.streaming.jobs import stream_table
from tests.conftest import tables


def test_json_arrays_and_json_lines_load_whole(spark, tmp_path):
    rows = [{"a": k, "b": "x"} for k in range(6)]
    (tmp_path / "array one.json").write_text(json.dumps(rows[:2], indent=1))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, rows[2:5])))
    (tmp_path / "export [1] {a}*?.json").write_text(json.dumps(rows[5], indent=1))
    found = read_json_records(spark, str(tmp_path)).collect()
    assert sorted(r["a"] for r in found) == list(range(6))


def test_markdown_paths_are_plain_text(spark, tmp_path):
    root = tmp_path / "base común"
    (root / "área +1").mkdir(parents=True)
    (root / "área +1" / "Guía de uso.md").write_text("hola", encoding="utf-8")
    assert [tuple(r) for r in read_markdown_folder(spark, str(root)).collect()] == [
        ("área +1/Guía de uso.md", "hola")]


@pytest.mark.parametrize("parts", [None, 3])
def test_a_stream_reads_tables_of_one_file_and_of_many(spark, tmp_path, parts):
    source = read_table(spark, tables("sf0.001"), "api_requests")
    folder = tables("sf0.001")
    if parts:
        folder = str(tmp_path / "tables")
        source.repartition(parts).write.parquet(f"{folder}/api_requests.parquet")
        source.limit(5).write.parquet(f"{folder}/api_requests_old.parquet")
    name = f"streamed_{parts or 1}"
    (stream_table(spark, folder, "api_requests").writeStream.format("memory").queryName(name)
     .trigger(availableNow=True).start().awaitTermination())
    assert spark.table(name).count() == source.count()


def test_text_without_tokens_has_a_vector_far_from_all_others(spark):
    docs = spark.createDataFrame([("?",), ("one two",), ("",)], "text string")
    marks, words, blank = (r[0] for r in docs.select(HashingEncoder(16).embed(docs.text)).collect())
    assert marks == blank and len(marks) == 16
    assert sum((a - b) ** 2 for a, b in zip(marks, words)) == pytest.approx(2)


def test_a_failed_ingestion_keeps_the_old_tables(spark, tmp_path):
    visits, customers, events = (read_table(spark, tables("sf0.001"), n).limit(300)
                                 for n in ("visits", "customers", "app_events"))
    store = Store(str(tmp_path / "store"))
    ingest_frames(spark, visits, customers, events, store)
    before = spark.read.parquet(store.visits).count()
    broken = customers.na.fill("x").selectExpr(
        *[f"'not a time' {c}" if c == "fecha_registro" else c for c in customers.columns])
    with pytest.raises(Exception):
        ingest_frames(spark, visits.limit(20), broken, events, store)
    assert spark.read.parquet(store.visits).count() == before


def test_equal_training_rows_are_spread_over_the_order(spark, tmp_path):
    rows = spark.createDataFrame([(f"{k}", f"text {k}") for k in range(20) for _ in range(10)],
                                 "id_atencion string, json_detalle string")
    encoded = prepare_training(spark, rows, Store(str(tmp_path / "t")))["encoded"].where(
        "split = 'train'").orderBy("position").collect()
    ids = [r["id_atencion"] for r in encoded]
    assert len(ids) == 190 and max(Counter(ids).values()) <= 10
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 40

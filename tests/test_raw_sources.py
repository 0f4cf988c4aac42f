"""Raw folder readers: Markdown files at any depth and JSON record arrays."""

from __future__ import annotations

import json
import os
import tempfile

from carelens.operators.chunking import kb_chunks, markdown_files
from carelens.operators.conform import map_app_events
from carelens.sources.raw import read_json_records, read_markdown_folder


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_markdown_folder_reads_every_file_whole(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{root}/kb/a/guia.md", "# Guía\r\n\r\nPaso uno.\r\n".encode())
    _write(f"{root}/kb/b/c/guia.md", b"Otra gu\xeda")          # not UTF-8: replaced
    _write(f"{root}/kb/notas.txt", b"no es markdown")
    _write(f"{root}/kb/vacio.md", b"")                      # empty: not listed by Spark
    rows = {r.path: r.texto for r in read_markdown_folder(spark, root).collect()}
    assert set(rows) == {"kb/a/guia.md", "kb/b/c/guia.md"}
    assert rows["kb/a/guia.md"] == "# Guía\r\n\r\nPaso uno.\r\n"
    assert rows["kb/b/c/guia.md"] == b"Otra gu\xeda".decode("utf-8", errors="replace")
    chunks = kb_chunks(markdown_files(read_markdown_folder(spark, root))).collect()
    assert sorted((c.path, c.fragmento) for c in chunks) == [("kb/a/guia.md", 1), ("kb/b/c/guia.md", 1)]
    assert {c.archivo for c in chunks} == {"guia.md"}


def test_json_records_feed_the_event_mapping(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Telemetry records made up for the test.
    records = [
        {"id_evento": "e1", "id_cliente": "c1", "tipo_evento": "login", "plataforma": "web",
         "timestamp": "2024-03-01T10:00:00Z", "version_app": "1.2",
         "metadata": {"ip": "10.0.0.1"}, "latencia_ms": 120},
        {"id_evento": "e2", "id_cliente": "c2", "tipo_evento": "pago", "plataforma": "ios",
         "timestamp": "no es fecha", "version_app": "1.3", "metadata": None, "latencia_ms": "abc"},
    ]
    _write(f"{root}/events/part1.json", json.dumps(records).encode())
    events = map_app_events(read_json_records(spark, f"{root}/events")).orderBy("event_id").collect()
    assert [(e.event_id, e.event_name, e.ip_origen, e.latencia_ms) for e in events] == [
        ("e1", "login", "10.0.0.1", 120.0), ("e2", "pago", None, None)]
    assert events[1].fecha_evento is None


def test_missing_or_empty_json_gives_no_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_json_records(spark, f"{root}/absent").count() == 0
    _write(f"{root}/empty/part.json", b"[]")
    assert read_json_records(spark, f"{root}/empty").count() == 0

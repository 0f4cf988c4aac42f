"""Graph store and retrieval hit rate on small built rows."""

from __future__ import annotations

from carelens.operators.encoders import DEFAULT_ENCODER
from carelens.plans.layout import run_store
from carelens.plans.retrieval import build_kb_index, hit_rate
from carelens.session import new_run_dir
from carelens.sources.stores import read_graphs, write_graphs


def test_newest_graph_of_each_question_is_read(spark):
    path = new_run_dir(spark, "graph-test")
    for tag, rows in (("z", [(1, "old"), (2, "only")]), ("a", [(1, "older")]), ("a", [(1, "new")])):
        write_graphs(spark.createDataFrame(rows, "question_id long, graph string"), path, tag)
    assert dict(read_graphs(spark, path).collect()) == {1: "new", 2: "only"}


def test_hit_rate_counts_judged_questions(spark):
    files = [("kb/a.md", "facturas y pagos pendientes"), ("kb/b.md", "claves de acceso remoto")]
    index = build_kb_index(spark, spark.createDataFrame(files, "path string, texto string"),
                           run_store(spark, "hit-rate-test"), DEFAULT_ENCODER)
    # Questions made up for the test.
    judged = [(1, "facturas y pagos", ["kb/a.md", None]), (2, "facturas y pagos", ["kb/zz.md"]),
              (3, "claves de acceso", [None]), (4, "", ["kb/a.md"]), (5, None, ["kb/a.md"]),
              (6, "claves de acceso", ["a.md", "kb/b.md"]), (7, "pagos", None)]
    frame = spark.createDataFrame(
        judged, "question_id long, pregunta string, rutas_relevantes array<string>")
    row = hit_rate(frame, index, DEFAULT_ENCODER, k=1).first()
    assert (row["items"], row["hits"]) == (3, 2) and abs(row["hit_rate"] - 2 / 3) < 1e-9

"""Training preparation on built rows: exact split sizes, train-only vocabulary, encodings."""

from __future__ import annotations

import re
from carelens.plans.layout import run_store
from carelens.plans.training import prepare_training

WORD = re.compile(r"[^\W]+", re.UNICODE)

ROWS = [(f"A{i:03d}", f"Texto {i % 9} pago_{i % 4} CLIENTE {i}") for i in range(60)]
ROWS += [ROWS[3], ROWS[3], ROWS[17]]                 # repeated rows keep every copy
ROWS += [("A900", ""), ("A901", "¡¿ !!"), ("A902", "x² ÉXITO")]  # no tokens / odd symbols


def test_preparation_is_repeatable(spark):
    rows = spark.createDataFrame(ROWS, "id_atencion string, json_detalle string")
    first = prepare_training(spark, rows, run_store(spark, "training_repeat"))
    again = prepare_training(spark, rows.repartition(3), run_store(spark, "training_repeat"),
                             expected_rows=10_000_000)
    assert sorted(map(tuple, first["encoded"].collect()), key=str) == \
        sorted(map(tuple, again["encoded"].collect()), key=str)

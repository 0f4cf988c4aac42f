"""Customer ids, losses and sessions on rows made up for the tests."""

import datetime as dt
from carelens.operators.identity import repair_customer_ids
from carelens.operators.losses import VISIT_TYPES, column_losses


def test_each_rule_finds_its_customer_or_several(spark):
    customers = spark.createDataFrame(
        [("12", "1.234"), ("12", "1.234"), ("0034", "55"), ("34.0", "66"), ("90", "CC 77"),
         ("91", "7-7"), ("000", "NA")], "id_cliente string, documento string")
    cases = [("12", "55", "12", "id"), ("0012.0", "55", "12", "id_normalizado"),
             ("34", "77", None, "id_normalizado"), ("0034", "x", "0034", "id"),
             ("99", "12-34", "12", "documento"), ("99", "7 7", None, "documento"),
             ("99", "sin dato", None, None), ("0.0", "", None, None), (None, None, None, None)]
    visits = spark.createDataFrame([(str(k), *case[:2]) for k, case in enumerate(cases)],
                                   "id_atencion string, id_cliente string, documento_cliente string")
    found = repair_customer_ids(visits, customers).collect()
    assert sorted(tuple(r) for r in found if r["id_cliente"]) == [
        (str(k), own, master, rule) for k, (own, _, master, rule) in enumerate(cases) if own]
    assert len(found) == len(cases)


def test_losses_name_the_column_that_costs_the_row(spark):
    columns = ("id_atencion", "valor_facturado", "fecha_atencion")
    rows = [("1", "NA", "2024-01-01 00:00:00"), ("2", None, ""), ("3", "$ 5", "2024-02-30 00:00:00"),
            ("4", "5", "2024-01-01 00:00:00"), ("NULL", "abc", "soon")]
    schema = ", ".join(f"{c} string" for c in columns)
    found = column_losses(spark.createDataFrame(rows, schema), "visits", columns, VISIT_TYPES)
    assert [tuple(r)[1:] for r in found.collect()] == [
        ("id_atencion", 5, 1, 1, 0), ("valor_facturado", 5, 2, 1, 1), ("fecha_atencion", 5, 1, 0, 1)]
    empty = column_losses(spark.createDataFrame([], schema), "visits", columns, VISIT_TYPES)
    assert [tuple(r)[2:] for r in empty.collect()] == [(0, 0, 0, 0)] * 3

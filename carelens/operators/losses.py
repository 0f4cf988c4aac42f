"""What ingestion loses: missing fields that drop a row, and values that cannot be typed."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.parse import (
    PLAIN_TIME_FORMAT, PLAIN_TIME_SHAPE, is_missing, lenient_timestamp, parse_number,
    parse_whole_number,
)


def plain_time(value: Column) -> Column:
    return lenient_timestamp(value, PLAIN_TIME_SHAPE, PLAIN_TIME_FORMAT)


# How the loads type the columns that do not stay text.
VISIT_TYPES = {"valor_facturado": parse_number, "fecha_atencion": plain_time,
               "fecha_proceso": plain_time}
CUSTOMER_TYPES = {"score_crediticio": parse_whole_number, "fecha_registro": plain_time}


def column_losses(rows: DataFrame, name: str, columns: tuple[str, ...], types: dict) -> DataFrame:
    """One row per column of a raw table, all counted in a single pass.

    ``faltantes`` counts rows where the column is missing, ``unica_causa`` those where no other
    one is, and ``ilegibles`` complete rows whose value cannot be typed.
    """
    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(condition.cast("bigint")), F.lit(0))

    missing = [is_missing(F.col(c)) for c in columns]
    marked = rows.select(
        *[m.alias(f"missing_{c}") for c, m in zip(columns, missing)],
        *[types[c](F.col(c)).isNull().alias(f"untyped_{c}") for c in columns if c in types],
        reduce(add, [m.cast("int") for m in missing]).alias("n_missing"))
    alone, complete = F.col("n_missing") == 1, F.col("n_missing") == 0
    counts = [F.struct(
        F.lit(c).alias("column_name"), F.count("*").alias("filas"),
        total(F.col(f"missing_{c}")).alias("faltantes"),
        total(F.col(f"missing_{c}") & alone).alias("unica_causa"),
        (total(F.col(f"untyped_{c}") & complete) if c in types else F.lit(0).cast("bigint"))
        .alias("ilegibles")) for c in columns]
    return (marked.agg(F.array(*counts).alias("counts"))
            .select(F.lit(name).alias("table_name"), F.inline("counts")))

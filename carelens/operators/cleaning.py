"""Cleaning of raw CSV exports: drop rows with missing fields and upper-case the text.

The cleaning is deliberately blunt, as the downstream loads expect: a row with any
missing field is dropped, never repaired, and every text column is upper-cased with
full Unicode case mapping, JSON payloads included.  Nothing is trimmed or
deduplicated, so repeated rows and re-registered ids survive.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.parse import MISSING_TOKENS, is_missing, strict_date_text

# Columns of the raw visit export, in file order.
VISIT_COLUMNS = (
    "id_atencion", "id_cliente", "documento_cliente", "fecha_atencion", "fecha_proceso",
    "valor_facturado", "estado", "codigo_cups", "canal_ingreso", "json_detalle",
)
# Columns of the raw customer export, in file order.
CUSTOMER_COLUMNS = (
    "id_cliente", "documento", "fecha_registro", "segmento", "ciudad", "score_crediticio",
)


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")


def drop_missing_rows(df: DataFrame, columns: Sequence[str] | None = None,
                      tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Keep only rows whose every field (of ``columns``) is present."""
    cols = list(columns) if columns is not None else df.columns
    any_missing = reduce(lambda a, b: a | b, [is_missing(F.col(c), tokens) for c in cols])
    return df.where(~any_missing)


def upper_text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Upper-case every string column except those in ``exclude``; order is kept."""
    skip = set(exclude)
    return df.select([
        F.upper(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) and f.name not in skip else F.col(f.name)
        for f in df.schema.fields
    ])


def clean_standardize(df: DataFrame, columns: Sequence[str],
                      exclude_from_upper: Iterable[str] = ()) -> DataFrame:
    """Select ``columns`` as text, drop rows with a missing field, upper-case the rest."""
    require_columns(df, columns, "input")
    text = df.select([F.col(c).cast("string").alias(c) for c in columns])
    return upper_text_columns(drop_missing_rows(text), exclude_from_upper)


def clean_visits(raw_visits: DataFrame, cut_processing_date: bool = True) -> DataFrame:
    """Cleaned visit export, all text.

    With ``cut_processing_date`` the processing time ``YYYY-MM-DD HH:MM:SS`` becomes
    its date text ``YYYY-MM-DD``; a value that does not parse fails the job.
    """
    cleaned = clean_standardize(raw_visits, VISIT_COLUMNS)
    if cut_processing_date:
        cleaned = cleaned.withColumn(
            "fecha_proceso", strict_date_text(F.col("fecha_proceso"), "fecha_proceso"))
    return cleaned


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Cleaned customer export, all text."""
    return clean_standardize(raw_customers, CUSTOMER_COLUMNS)

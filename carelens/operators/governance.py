"""Data-governance operators: identity masking, retention and bounded date scans."""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.sources.tables import DAY_COLUMN

RETENTION_MONTHS = 24


def mask_document(col: Column, key: str) -> Column:
    """A one-way mask of an identity document: SHA-256 of the keyed text.

    Equal texts give equal masks in every run, so masked columns still join;
    different texts give different masks.  Null stays null.  Documents are short, so only
    a secret key keeps others from masking every possible one and comparing.
    """
    return F.when(col.isNotNull(), F.sha2(F.concat(F.lit(key + "\u0000"), col), 256))


def mask_customers(customers: DataFrame, key: str) -> DataFrame:
    """Loaded customers with ``documento`` replaced by ``documento_mask``."""
    return customers.select(
        "id_cliente", mask_document(F.col("documento"), key).alias("documento_mask"),
        "fecha_registro", "segmento", "ciudad", "score_crediticio")


def months_before(day: _dt.date, months: int) -> _dt.date:
    """Same day of month ``months`` earlier, or that month's last day when shorter."""
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return _dt.date(year, month + 1, min(day.day, last))


def retention_cutoff(as_of: _dt.date, months: int = RETENTION_MONTHS) -> _dt.date:
    """First day kept under a retention of ``months`` months before ``as_of``."""
    return months_before(as_of, months)


def within_retention(df: DataFrame, as_of: _dt.date, day_col: str = DAY_COLUMN,
                     months: int = RETENTION_MONTHS, keep_null: bool = True) -> DataFrame:
    """Rows whose day is on or after the cutoff; null days stay when ``keep_null``."""
    keep = F.col(day_col) >= F.lit(retention_cutoff(as_of, months))
    if keep_null:
        keep = keep | F.col(day_col).isNull()
    return df.where(keep)


def between_days(df: DataFrame, start: _dt.date | None, end: _dt.date | None,
                 day_col: str = DAY_COLUMN) -> DataFrame:
    """Rows whose day lies in [start, end]; both bounds are required.

    On a day-partitioned table the filter prunes whole partitions, so only the
    days in range are read.
    """
    if start is None or end is None:
        raise ValueError("both start and end dates are required for a bounded scan")
    return df.where(F.col(day_col).between(F.lit(start), F.lit(end)))

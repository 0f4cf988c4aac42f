"""Parsing of raw text fields into typed values, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the export tools write for a missing field.  A field equal to one
# of them (exactly: case and spaces count) is treated as missing, like null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A decimal number with optional sign, fraction and exponent, padded by white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Exact shapes accepted by the strict and lenient time parsers.
PLAIN_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ZULU_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ZULU_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_missing(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the value is null or one of the missing-value tokens."""
    return col.isNull() | col.isin(*tokens)


def parse_number(col: Column) -> Column:
    """Lenient number parse: the double a decimal text reads as, else null.

    ``"-1200"`` gives -1200.0 and ``"1E5"`` 100000.0, while ``"abc"``, ``"$ 45.000"``,
    ``"1.250,50"``, ``"NaN"`` and ``"timeout"`` give null.
    """
    digits = F.regexp_extract(col, NUMBER_PATTERN, 1)
    return F.when(col.rlike(NUMBER_PATTERN), digits.try_cast("double"))


def parse_whole_number(col: Column) -> Column:
    """The integer a decimal text reads as when that number is whole, else null.

    ``"712"`` and ``"712.0"`` give 712; ``"712.5"`` and ``"7OO"`` give null.
    """
    value = parse_number(col)
    whole = (value == F.floor(value)) & (F.abs(value) < F.lit(9.0e18))
    return F.when(whole, value.cast("bigint"))


def strict_timestamp(col: Column, name: str, shape: str = PLAIN_TIME_SHAPE,
                     fmt: str = PLAIN_TIME_FORMAT) -> Column:
    """Parse ``col`` as a UTC time, failing the job on any value that does not parse.

    Nulls stay null; every other text must have the exact shape and name a real time.
    """
    parsed = F.when(col.rlike(shape), F.try_to_timestamp(col, F.lit(fmt)))
    message = F.concat(F.lit(f"unparseable {name}: "), col)
    return F.when(col.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def lenient_timestamp(col: Column, shape: str = ZULU_TIME_SHAPE,
                      fmt: str = ZULU_TIME_FORMAT) -> Column:
    """Parse ``col`` as a UTC time when it has the exact shape and names a real time."""
    return F.when(col.rlike(shape), F.try_to_timestamp(col, F.lit(fmt)))


def strict_date_text(col: Column, name: str) -> Column:
    """The ``YYYY-MM-DD`` date of a ``YYYY-MM-DD HH:MM:SS`` text; fails the job otherwise."""
    parsed = strict_timestamp(col, name)
    return F.date_format(parsed, "yyyy-MM-dd")

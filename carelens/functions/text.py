"""Text expressions: white-space stripping, newline normalisation, tokens, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping: Unicode separators, tab, line
# feed, vertical tab, form feed, carriage return, U+001C..U+001F and U+0085.
WHITESPACE_CLASS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"
_STRIP_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# A token is a maximal run of Unicode letters, Unicode numbers and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE_CLASS``)."""
    return F.regexp_replace(col, F.lit(_STRIP_PATTERN), F.lit(""))


def normalize_newlines(col: Column) -> Column:
    """Turn every CRLF and every lone CR into LF."""
    return F.regexp_replace(col, F.lit("\r\n?"), F.lit("\n"))


def tokenize(col: Column) -> Column:
    """Lower-case word tokens in order, repeats kept; null or blank text gives []."""
    lowered = F.lower(F.coalesce(col, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), F.lit(0))


def base_name(col: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.element_at(F.split(col, "/"), -1)


def shorten(col: Column, limit: int, ellipsis: str = "…") -> Column:
    """``col`` when at most ``limit`` code points long, else its first ``limit`` plus ``ellipsis``."""
    return F.when(F.length(col) > limit,
                  F.concat(F.substring(col, 1, limit), F.lit(ellipsis))).otherwise(col)


def prefix(col: Column, limit: int) -> Column:
    """The first ``limit`` code points of ``col``."""
    return F.substring(col, 1, limit)

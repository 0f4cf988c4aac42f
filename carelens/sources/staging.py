"""CSV staging files: cleaned exports written with a header and read back unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    # The writer trims values unless told otherwise; staging keeps them exact.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_staging_csv(df: DataFrame, path: str) -> None:
    """Replace the staging CSV folder at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_staging_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a staging CSV back as text columns, in the given order.

    Values may span lines (JSON payloads, free text), so records are parsed in
    multi-line mode; each written part file is read by one task.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a raw CSV export with a header, every field as text."""
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
        reader = reader.schema(schema)
    return reader.csv(path)

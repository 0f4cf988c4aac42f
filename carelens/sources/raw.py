"""Readers for raw exports as they arrive in folders: JSON record arrays and Markdown files.

Both return the same columns as the corresponding input tables, so every job can run
from raw folders as well as from Parquet tables.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that a path given to a reader takes for a pattern.
PATTERN_MARKS = re.compile(r"[\\*?\[\]{}]")


def read_json_records(spark: SparkSession, path: str,
                      schema: T.StructType | None = None) -> DataFrame:
    """Records of JSON files that each hold an array of objects, one object, or JSON Lines.

    A missing path or an empty array gives no rows.  Without ``schema`` the fields
    are inferred; nested objects stay structs, to be flattened by schema later.
    """
    def read(paths: list[str], multi_line: bool) -> DataFrame:
        reader = spark.read.option("multiLine", multi_line).option("mode", "PERMISSIVE")
        reader = reader.schema(schema) if schema is not None else reader
        names = [PATTERN_MARKS.sub(r"\\\g<0>", name) for name in paths]
        if multi_line and names != paths:
            # The schema of such files can only be inferred from their texts.
            texts = spark.read.text(names, wholetext=True)
            return reader.json(texts.rdd.map(lambda row: row["value"]))
        return reader.json(names)

    try:
        by_lines = _json_lines_files(spark, path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        by_lines = {}
    groups: dict[tuple[bool, bool], list[str]] = {}
    for file, lines in by_lines.items():
        groups.setdefault((lines, bool(PATTERN_MARKS.search(file))), []).append(file)
    found = [read(files, not lines) for (lines, _), files in sorted(groups.items())]
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found) if found else None
    if records is None or records.columns == ["_corrupt_record"]:
        return spark.createDataFrame([], schema or T.StructType([]))
    return records


def _json_lines_files(spark: SparkSession, path: str) -> dict[str, bool]:
    """Whether each file under ``path`` is JSON Lines: its first line is a whole object."""
    lines = spark.read.text(path).where(F.trim("value") != "").select(
        F.col("_metadata.file_path").alias("file"), F.trim("value").alias("line"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"))
    is_object = F.col("line").startswith("{") & F.get_json_object("line", "$").isNotNull()
    first = lines.groupBy("file").agg(F.min_by(is_object, "at").alias("by_lines"))
    return {unquote(row["file"]): row["by_lines"] for row in first.collect()}


def read_markdown_folder(spark: SparkSession, root: str, pattern: str = "*.md") -> DataFrame:
    """Every file under ``root`` (any depth) matching ``pattern``: ``path, texto``.

    One row per file with its whole text; ``path`` is relative to ``root``.  Bytes
    that are not UTF-8 become replacement characters, and files that cannot be read
    are skipped.  Spark's file sources do not list zero-length files, so an empty
    file has no row here (it would yield no chunks either); the ``kb_files`` table
    form keeps such files.  Names that start with ``_`` or ``.`` are not listed either.  Each file is read by one task, so the scan scales by
    file count.
    """
    prefix = root.rstrip("/")
    if prefix.startswith("file:"):
        prefix = "/" + prefix[len("file:"):].lstrip("/")
    texts = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).option("ignoreCorruptFiles", "true")
             .text(root, wholetext=True))
    # Spark reports paths percent-encoded; a plus sign in them stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = F.instr(full, F.lit(prefix + "/")) + F.lit(len(prefix) + 1)
    return texts.select(full.substr(start, F.length(full)).alias("path"),
                        F.make_valid_utf8(F.col("value")).alias("texto"))

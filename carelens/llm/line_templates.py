"""Lines that recur across documents, found with a tree of line templates.

Each line goes down a tree of fixed depth, by its number of words and then by its leading
words.  The lines of one leaf are compared word by word: two lines are of one template if
at least three quarters of the words after the leading ones agree, so lines that differ in
a name or a date recur.  How often a name or a date occurs elsewhere does not matter, so
further documents never make a line unique.  Words that hold a digit always agree.

A line stays in the text of the smallest id and goes from all others that hold it; it goes
from that text too if one of a smaller id has another line of its template.  Copies of a
whole text count as one text, so they are left as they are.  Lines of fewer than
``min_words`` words always stay.  Null and empty texts have no lines to drop.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from carelens.llm.blocks import text_blocks
from carelens.llm.hashing import GOLDEN, mix
from carelens.llm.joins import (BROADCAST_ROWS, Scratch, broadcast_if_small, join_counted,
                                stored)

MIN_WORDS = 4
LEADING = 3
DIGIT = re.compile(r"\d")
VARIABLE = "<*>"
# Words are counted in so many buckets, whatever the number of lines.
BUCKETS = 1 << 18
# Text parsed at a time; its lines take many times as much.
TEXT_BYTES = 1_000_000
# Lists of dropped lines are broadcast up to so many numbers.
DROPPED_NUMBERS = 4 * BROADCAST_ROWS
# Lines that may differ in more words than this have single words as keys, not pairs.
PAIRED = 3


def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def parse_line(line: str, min_words: int) -> tuple[int, int, str] | None:
    """Leaf, identity and the words after the leading ones, or None for a short line."""
    words = line.split()
    if len(words) < min_words:
        return None
    if DIGIT.search(line):
        words = [VARIABLE if DIGIT.search(word) else word for word in words]
    return (_key(" ".join((str(len(words)), *words[:LEADING]))), _key(" ".join(words)),
            " ".join(words[LEADING:]))


def _text_key(text: Column) -> Column:
    return F.xxhash64(text, F.length(text))


def _parsed_lines(docs: DataFrame, min_words: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, max_bytes=TEXT_BYTES):
            rows = [(row, at, *found) for row, text in enumerate(texts)
                    for at, line in enumerate(text.split("\n"))
                    if (found := parse_line(line, min_words))]
            row, at, leaf, line, rest = zip(*rows) if rows else ([], [], [], [], [])
            own = part.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own.column("id"), own.column("text_key"), pa.array(at, pa.int32()),
                 pa.array(leaf, pa.int64()), pa.array(line, pa.int64()),
                 pa.array(rest, pa.string())],
                ["id", "text_key", "at", "leaf", "line", "rest"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(parse, f"id {id_type}, text_key bigint, at int, leaf bigint, "
                                  "line bigint, rest string")


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word at its place in its leaf as one number, where each line starts, and sizes."""
    words = batch.column("words")
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    flat = words.flatten().to_numpy().astype(np.int64).view(np.uint64)
    leaf = np.repeat(batch.column("leaf").to_numpy().view(np.uint64), sizes)
    return mix(flat + place.astype(np.uint64) * GOLDEN ^ mix(leaf)), starts, sizes


def _token_counts(lines: DataFrame) -> np.ndarray:
    """How many lines have a token of each bucket, whose number is fixed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            counts += np.bincount((_tokens(batch)[0] % BUCKETS).astype(np.int64),
                                  minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = (lines.select("leaf", "words").mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def rare_keys(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys for lines of one size (rows of ``tokens``): two of one template share one.

    If at most d tokens differ, the d + 2 rarest tokens of both lines hold the same two, so
    each pair of these is a key.  Long lines have a key for each of their d + 1 rarest.
    """
    differ = tokens.shape[1] // 4
    order = np.lexsort((tokens, counts[(tokens % BUCKETS).astype(np.int64)]), axis=-1)
    rare = np.take_along_axis(tokens, order, axis=1)
    if differ > PAIRED:
        return rare[:, :differ + 1]
    one, other = np.triu_indices(differ + 2, 1)
    return mix(rare[:, one] + mix(rare[:, other] + GOLDEN))


def _keyed(lines: DataFrame) -> DataFrame:
    """(line, first, segment): lines of one template share a segment, their rarest words.

    What is constant in a layout is frequent, so lines that have only that in common do not
    meet.  Lines too short for a word to differ in have no segment.
    """
    counts = lines.sparkSession.sparkContext.broadcast(_token_counts(lines))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, starts, sizes = _tokens(batch)
            for size in np.unique(sizes[sizes >= 4]):
                rows = np.flatnonzero(sizes == size)
                keys = rare_keys(tokens[starts[rows, None] + np.arange(size)], counts.value)
                own = batch.select(["line", "first"]).take(
                    pa.array(np.repeat(rows, keys.shape[1])))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(keys.ravel().view(np.int64))],
                    ["line", "first", "segment"])

    first = lines.schema["first"].dataType.simpleString()
    return lines.select("leaf", "line", "first", "words").mapInArrow(
        keyed, f"line bigint, first {first}, segment bigint")


def _of_one_template(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct ``line`` of those (line, other) that are of one template."""
    words = lines.select("line", "words")
    differ = F.filter(F.zip_with("words", "other_words", lambda a, b: a != b), lambda x: x)
    return (pairs.distinct().join(words, "line")
            .join(words.toDF("other", "other_words"), "other")
            .where(F.size(differ) * 4 <= F.size("words")).select("line").distinct())


def _lines_seen_before(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Each ``line`` with another of its template in a text of a smaller id."""
    segments = scratch.store(_keyed(lines), "line-segments")
    heads = (segments.groupBy("segment")
             .agg(F.min(F.struct("first", "line")).alias("head"), F.count("*").alias("n"))
             .where("n > 1").select("segment", "head"))
    # Nearly all lines of a frequent template agree with the first one of a segment, so
    # few are left to be compared with every earlier line.
    held = scratch.store(segments.join(heads, "segment").where("head.first < first")
                         .select("segment", "line", "first", F.col("head.line").alias("other")),
                         "later-lines")
    seen = scratch.store(_of_one_template(held.select("line", "other"), lines), "seen-lines")
    left = held.join(seen, "line", "left_anti").select("segment", "line", "first", "other")
    earlier = segments.toDF("earlier", "earlier_first", "segment")
    pairs = (left.join(earlier, "segment")
             .where("earlier_first < first and earlier <> other")
             .select("line", F.col("earlier").alias("other")))
    return seen.union(_of_one_template(pairs, lines))


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = MIN_WORDS) -> DataFrame:
    """(text_key, places): for each distinct text that loses lines, their numbers from 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       _text_key(F.col(text_col)).alias("text_key"))
    with Scratch(docs.sparkSession) as scratch:
        parsed = scratch.store(_parsed_lines(rows, min_words), "parsed-lines")
        # Most lines are alone in their leaf; the rest of the work is on the others.
        leaves = scratch.store(parsed.groupBy("leaf")
                               .agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
                               .where("low < high").select("leaf"), "shared-leaves")
        parsed = scratch.store(parsed.join(broadcast_if_small(leaves), "leaf", "left_semi"),
                               "shared-lines")
        scratch.drop("parsed-lines")
        # One row per distinct line, however many documents hold it.
        lines = scratch.store(parsed.groupBy("leaf", "line").agg(
            F.first("rest").alias("rest"), F.min(F.struct("id", "text_key")).alias("first"),
            F.count("*").alias("n")).select("leaf", "line", "first", "n",
                    F.transform(F.split("rest", " "), lambda word: F.hash(word)).alias("words")),
            "distinct-lines")
        seen = _lines_seen_before(lines, scratch).withColumn("seen", F.lit(True))
        stays = scratch.store(lines.join(seen, "line", "left").select(
            "line", "n", F.when(F.col("seen").isNull(), F.col("first.text_key")).alias("stays")),
            "staying-lines")
        places = parsed.select("text_key", "at", "line")
        return stored(join_counted(places, stays, ["line"], "n", places.count())
                      .where("stays is null or text_key <> stays").groupBy("text_key")
                      .agg(F.collect_set("at").alias("places")), "recurring-lines")


@pandas_udf(StringType())
def _without(texts: pd.Series, places: pd.Series) -> pd.Series:
    def cut(text, at):
        if text is None or at is None:
            return text
        gone = set(at)
        return "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)

    return pd.Series([cut(t, p) for t, p in zip(texts, places)], dtype=object)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_words: int = MIN_WORDS, count_into: str | None = None) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text_col``; all rows and columns stay.

    ``count_into`` names a further column for the number of lines that went.
    """
    drops = recurring_lines(docs, id_col, text_col, min_words)
    numbers = drops.agg(F.sum(F.size("places") + 1)).first()[0] or 0
    if numbers <= DROPPED_NUMBERS:
        # Whole documents are shuffled only when the lists are too long for a broadcast.
        drops = F.broadcast(drops)
    drops = drops.alias("drops")
    own = {c: F.col(f"docs.`{c}`") for c in docs.columns}
    joined = docs.alias("docs").join(
        drops, _text_key(own[text_col]) == F.col("drops.text_key"), "left")
    places = F.col("drops.places")
    own[text_col] = F.when(places.isNull(), own[text_col]).otherwise(
        _without(F.when(places.isNotNull(), own[text_col]), places))
    if count_into:
        own[count_into] = F.coalesce(F.size(places), F.lit(0))
    return joined.select(*[column.alias(name) for name, column in own.items()])

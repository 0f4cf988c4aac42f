"""Phrases whose words stand together more often than apart, counted by prefix-free parsing.

Every run of words is cut into chunks.  A chunk starts where the text itself triggers it: at a
window of words whose bytes add up to a multiple of a fixed number.  It runs to the end of the
next such window, so neighbours overlap by one window, which is one word less than the longest
phrase.  Equal passages give equal chunks wherever they stand, and the distinct chunks with
their frequencies form a dictionary of the corpus.

Phrases are counted inside the distinct chunks, weighted by frequency.  Each phrase lies whole
in some chunk; one that starts in an overlap is assigned to the later chunk only.  Lengths are
counted one after another: a phrase can only be frequent if both of its parts that are a word
shorter are.  A bitmap of fixed size tells which parts may be frequent.  It only saves work,
as what it lets through by mistake is counted and found rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.blocks import text_blocks
from carelens.llm.joins import stored

WORD, BLANK, BREAK = range(3)
# What each byte is: space and tab part words, punctuation and line ends part runs of words.
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
# One window in so many starts a chunk.
TRIGGER_EVERY = 11
BITMAP_LOG = 26
# Bytes of chunks that are counted together before anything leaves a task.
COUNT_BYTES = 4_000_000
# Parts of phrases that make up a larger share of all words than this are joined by broadcast.
# There are at most as many of each length as its inverse.
HOT_SHARE = 1 / 50_000
# Groups that each language is dealt over before its best phrases are ranked.
RANK_GROUPS = 64


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts data[start:end], which may overlap."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at]))


def chunk_texts(texts: list[str], window: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The chunks of some texts: the text of each, its words, and whether another one follows.

    Words are in lower case (A-Z only), with single spaces between them.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]).lower(), np.uint8)
    is_word = KINDS[data] == WORD
    edges = np.diff(is_word, prepend=False, append=False).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    run = np.cumsum(KINDS[data] == BREAK, dtype=np.int32)[starts]
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    # Only the words are left, each with a space after it.
    kept = is_word.copy()
    kept[ends] = True
    words = np.where(is_word, data, ord(" "))[kept].astype(np.uint8)
    at = np.concatenate(([0], np.cumsum(ends - starts + 1)))
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.large_string()), np.zeros(0, bool)
    sums = np.concatenate(([0], np.cumsum(np.add.reduceat(words, at[:-1], dtype=np.int64))))
    n = len(starts)
    opens = np.diff(run, prepend=-1) != 0
    triggers = np.zeros(n, bool)
    if n >= window:
        first = np.arange(n - window + 1)
        triggers[first] = ((sums[first + window] - sums[first]) % TRIGGER_EVERY == 0) & (
            run[first] == run[first + window - 1])
    first = np.flatnonzero(opens | triggers)
    following = np.append(first[1:], n)
    goes_on = np.append(~opens[first[1:]], False)
    last = following + np.where(goes_on, window, 0)
    return (np.searchsorted(text_ends, starts[first], side="right"),
            _cut(words, at[first], at[last] - 1), goes_on)


def parse_chunks(docs: DataFrame, window: int) -> DataFrame:
    """(lang, chunk, goes_on, n): the distinct chunks of all texts and how often each occurs."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            text, chunks, goes_on = chunk_texts(texts, window)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(text)), chunks.cast(pa.string()),
                 pa.array(goes_on)], ["lang", "chunk", "goes_on"])

    chunks = docs.mapInArrow(cut, "lang string, chunk string, goes_on boolean")
    return chunks.groupBy("lang", "chunk", "goes_on").agg(F.count("*").alias("n"))


class _Words:
    """The words of some chunks, as places in one row of bytes."""

    def __init__(self, langs: pa.ChunkedArray, chunks: pa.ChunkedArray):
        chunks = pa.concat_arrays(chunks.cast(pa.large_string()).chunks)
        offsets = np.frombuffer(chunks.buffers()[1], np.int64)[
            chunks.offset:chunks.offset + len(chunks) + 1]
        self.data = np.frombuffer(chunks.buffers()[2] or b"", np.uint8)[:offsets[-1]]
        spaces = np.flatnonzero(self.data == ord(" "))
        spaces = spaces[spaces >= offsets[0]]
        self.starts = np.sort(np.concatenate((offsets[:-1], spaces + 1)))
        self.ends = np.sort(np.concatenate((offsets[1:], spaces)))
        self.chunk = np.searchsorted(offsets, self.starts, side="right") - 1
        self.left = np.searchsorted(self.starts, offsets[1:])[self.chunk] - np.arange(
            len(self.starts))  # words from each one to the end of its chunk
        self.langs = langs

    def slots(self, size: int) -> np.ndarray:
        """The bit of the phrase of ``size`` words that starts at each word.

        Phrases that run over the end of their chunk have one too, without a meaning.
        """
        mixed = np.cumsum(np.full(256, 0x9E3779B97F4A7C15, np.uint64)) | np.uint64(1)
        place = np.arange(len(self.data)) - np.repeat(
            self.starts, np.diff(self.starts, append=len(self.data)))
        value = (self.data.astype(np.uint64) + np.uint64(1)) * mixed[place % 256]
        value ^= value >> np.uint64(29)
        value[self.data == ord(" ")] = 0
        hashes = np.add.reduceat(value * np.uint64(0xBF58476D1CE4E5B9), self.starts)
        lang = self.langs.combine_chunks().dictionary_encode()
        seeds = np.array([int.from_bytes(x.encode()[:8], "little") for x in
                          lang.dictionary.to_pylist()], np.uint64)
        total = seeds[lang.indices.to_numpy()][self.chunk]
        for k in range(size):
            total = (total ^ (total >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            total += np.append(hashes[k:], np.zeros(k, np.uint64))
        total *= np.uint64(0x9E3779B97F4A7C15)
        return (total >> np.uint64(64 - BITMAP_LOG)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches in tables of about COUNT_BYTES."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > COUNT_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def count_phrases(chunks: DataFrame, size: int, window: int,
                  may_be_frequent: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, f): how often each phrase of ``size`` words occurs in the corpus.

    With a bitmap of phrases one word shorter, phrases with a part that is not in it are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words = _Words(block["lang"], block["chunk"])
            passed_on = np.where(block["goes_on"].to_numpy(), window, 0)[words.chunk]
            counts = (words.left >= size) & (words.left > passed_on)
            if may_be_frequent is not None:
                slots = words.slots(size - 1)
                known = (may_be_frequent[slots >> 3] >> (slots & 7)) & 1 == 1
                counts &= known & np.append(known[1:], False)
            first = np.flatnonzero(counts)
            phrases = _cut(words.data, words.starts[first], words.ends[first + size - 1])
            found = pa.table({
                "lang": block["lang"].take(pa.array(words.chunk[first])),
                "phrase": phrases.cast(pa.string()),
                "n": block["n"].take(pa.array(words.chunk[first]))}).group_by(
                    ["lang", "phrase"]).aggregate([("n", "sum")])
            yield from found.select(["lang", "phrase", "n_sum"]).to_batches(100_000)

    return (chunks.mapInArrow(count, "lang string, phrase string, n_sum long")
            .groupBy("lang", "phrase").agg(F.sum("n_sum").alias("f")))


def bitmap_of(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap in which the bits of all ``phrases`` (lang, phrase), ``size`` words each, are set.

    The driver receives at most 2 ** BITMAP_LOG bits, however many phrases there are.
    """
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words = _Words(block["lang"], block["phrase"])
            yield pa.RecordBatch.from_pydict({"slot": words.slots(size)[words.left == size]})

    groups = (phrases.select("lang", "phrase").mapInArrow(bits, "slot long")
              .groupBy(F.shiftright("slot", 5).alias("place"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 31 as int)))").alias("bits"))
              .toArrow())
    bitmap = np.zeros((1 << BITMAP_LOG) // 32, "<u4")
    bitmap[groups["place"].to_numpy()] = groups["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _with_count(cuts: DataFrame, part: str, counts: DataFrame, hot: DataFrame,
                name: str) -> DataFrame:
    """``cuts`` with the count of the phrase in column ``part``.

    Cuts of the few very frequent parts find it by broadcast and are dealt out evenly after.
    """
    found = cuts.join(F.broadcast(hot.select("lang", F.col("phrase").alias(part),
                                             F.col("f").alias("hot_f"))), ["lang", part], "left")
    # No phrase starts with a space.
    key = F.when(F.col("hot_f").isNull(), F.col(part)).otherwise(F.concat(F.lit(" "), "phrase"))
    others = counts.select("lang", F.col("phrase").alias("key"), F.col("f").alias("other_f"))
    return (found.withColumn("key", key).join(others, ["lang", "key"], "left")
            .withColumn(name, F.coalesce("hot_f", "other_f")).drop("hot_f", "other_f", "key"))


def _part(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10,
                 inside_percent: int = 50, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of every language.

    Result: lang, rank, phrase, a (its count), l and r (the counts of its two parts), n (all
    words of the language) and score = floor(1000000 * a * a / (l * r)), at the cut with the
    lowest score.  Phrases do not cross punctuation or line ends.  A phrase that occurs fewer
    than ``min_count`` times is left out, as is one that lies inside a longer such phrase with
    at least ``inside_percent`` of its count.  Ties go to the more frequent phrase, then to the
    first one in byte order.

    A null language counts as ``und``, a null text as empty; repeated rows count each.  Texts of
    any length are read whole.  An empty table gives no rows.
    """
    window = max_words - 1
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    chunks = stored(parse_chunks(texts, window), "phrase-chunks")
    words = stored(count_phrases(chunks, 1, window), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    counts = [words.where(F.col("f") >= min_count)]
    for size in range(2, max_words + 1):
        found = count_phrases(chunks, size, window, bitmap_of(counts[-1], size - 1))
        counts.append(stored(found.where(F.col("f") >= min_count), f"phrases-of-{size}"))

    shorter, longer = counts[0], None
    for level in counts[1:-1]:
        shorter = shorter.unionByName(level)
    for size, level in enumerate(counts[1:], 2):
        sized = level.withColumn("size", F.lit(size))
        longer = sized if longer is None else longer.unionByName(sized)
    candidates = longer.withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    all_words = words.agg(F.sum("f")).first()[0] or 0
    hot = shorter.where(F.col("f") > all_words * HOT_SHARE)
    cuts = candidates.select(
        "lang", "phrase", "a", "words", "size",
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("head"),
        _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = _with_count(_with_count(cuts, "head", shorter, hot, "l"), "rest", shorter, hot, "r")
    # Products may pass 64 bits; div keeps whole numbers exact.
    score = F.expr("(cast(a as decimal(18, 0)) * a * 1000000) div (cast(l as decimal(18, 0)) * r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = (candidates.where("size > 2")
             .select("lang", "a", "words", "size",
                     F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
             .select("lang", "a", "words", "k",
                     F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at"))
             .groupBy("lang", _part(F.col("words"), F.col("at"), F.col("k")).alias("phrase"))
             .agg(F.max("a").alias("around")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    best_first = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    for keys in (["lang", group], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(*best_first)
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (kept.join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))

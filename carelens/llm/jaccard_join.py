"""Near-duplicate groups by an exact Jaccard join over word n-grams.

Two texts link when the intersection of their shingle sets is at least a given share of
the union; groups are the connected components of all links.  No link is missed:

1. Texts with the same set are represented by one of them.
2. Each set is dealt into segments by token hash, one segment more than the number of
   tokens in which a linked pair of that size can differ.  So a linked pair agrees in a
   whole segment, and only sets with an equal segment need to meet.  Tokens of passages
   that very many texts share are left out of the segments, so texts that have only such
   passages in common do not meet; sets with little else meet by their rarest tokens.
3. Sets that meet are compared by short bitmaps, which rule out nearly all that don't link.
4. What is left forms candidate groups, which signature trees join exactly.  A large group
   is cut into blocks, and each pair of blocks is joined by a task of its own.

Texts without a word have an empty set and link with nothing.  Ids are integers that name
a row; rows that share an id and a text are copies.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.blocks import text_blocks
from carelens.llm.components import connected_components
from carelens.llm.hashing import GOLDEN, mix
from carelens.llm.joins import broadcast_if_small, stored
from carelens.llm.set_sketches import may_link, sketches
from carelens.llm.signature_tree import SignatureTree

WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Text shingled at a time; its arrays take some 50 times as much.
TEXT_BYTES = 1_000_000
# Limits of one signature tree; larger groups are joined block by block.
BLOCK_SETS = 1024
BLOCK_TOKENS = 500_000
# Bitmaps are so much shorter than tokens that their blocks hold more sets.
SKETCHES = 4
SIZE_STEP = 1.5
# Tokens that stand in a larger share of the texts are common; they are told apart by bucket.
COMMON_SHARE = 1 / 1000
BUCKETS = 1 << 22
# Column that tells the rows of a table apart.
ROW = "_row"
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, sorted within each text, and how
    many each text has.

    Words are runs of characters other than white space after A-Z are lower-cased; a text
    with fewer than ``size`` words has all of them as its one shingle.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]).lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    inside = ~WHITE_SPACE[data]
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, lengths = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    lengths = lengths - starts
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max() + 1, GOLDEN | np.uint64(1)))
    words = mix(np.add.reduceat(BYTE_CODES[data[inside]] * powers[place], first)
                 + lengths.astype(np.uint64))
    owner = np.searchsorted(text_ends, starts, side="right")
    n_words = np.bincount(owner, minlength=len(texts))
    shingles = np.zeros(len(words), np.uint64)
    last = np.cumsum(n_words)[owner]
    index = np.arange(len(words))
    for k in range(size):
        at = index + k
        held = at < last
        shingles[held] = mix(shingles[held] + words[at[held]])
    # Windows that run over the end of their text count only as its one short shingle.
    whole = (index + size <= last) | ((n_words[owner] < size) & (index == last - n_words[owner]))
    shingles, owner = shingles[whole], owner[whole]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(texts))


@cache
def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest size, number of segments and spare segments of each size class.

    Spare segments make up for segments that are empty in both sets of a pair.
    """
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * SIZE_STEP)))
    bounds = np.array(bounds)
    differ = 2 * bounds * (100 - percent) // (100 + percent)
    least = np.concatenate(([1], bounds[:-1] + 1)) * percent / 100
    spare = np.zeros(len(bounds))
    for _ in range(20):
        segments = differ + 1 + spare
        empty = segments * np.exp(-least / segments)
        spare = np.where(differ == 0, 0, np.minimum(np.ceil(empty + 4 * np.sqrt(empty) + 1),
                                                    2 * differ + 2))
    return bounds, (differ + 1 + spare).astype(np.int64), spare.astype(np.int64)


def segment_keys(tokens: np.ndarray, sizes: np.ndarray, percent: int, common: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys such that any two linked sets have one in common, with the set and the size
    class of each key.  ``common`` tells which tokens are too frequent for segments."""
    bounds, segments, spare = _size_classes(percent)
    own = np.searchsorted(bounds, sizes)
    partner = np.searchsorted(bounds, sizes * 100 // percent)
    keys, owners, classes = [], [], []
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed = mix(tokens ^ GOLDEN)
    starts = np.cumsum(sizes) - sizes
    for step in range(int((partner - own).max(initial=0)) + 1):
        # A pair meets in the size class of its larger set.
        meets = np.flatnonzero((sizes > 0) & (own + step <= partner))
        size_class = np.minimum(own + step, len(bounds) - 1)
        n = np.zeros(len(sizes), np.int64)
        n[meets] = segments[size_class[meets]]
        base = np.cumsum(n) - n
        used = (n[owner] > 0) & ~common
        held = owner[used]
        at = base[held] + (mixed[used] % n[held].astype(np.uint64)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        at, content = at[order], mix(tokens[used][order] * GOLDEN)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        total = np.add.reduceat(content, first)
        whose = held[order][first]
        number = (at[first] - base[whose]).astype(np.uint64)
        keys.append(mix(total + mix(number * GOLDEN + size_class[whose].astype(np.uint64))))
        owners.append(whose)
        classes.append(size_class[whose])
        # Sets with more empty segments than spare ones also meet by their first tokens, in
        # an order that has the common ones last.
        empty = n - np.bincount(whose, minlength=len(sizes))
        for k in np.flatnonzero(empty > spare[size_class] * (n > 0)):
            own_tokens = tokens[starts[k]:starts[k] + sizes[k]]
            late = common[starts[k]:starts[k] + sizes[k]]
            prefix = sizes[k] - -(-sizes[k] * percent // 100) + 1
            keys.append(mix(np.append(own_tokens[~late], own_tokens[late])[:prefix] + GOLDEN))
            owners.append(np.full(prefix, k))
            classes.append(np.full(prefix, size_class[k]))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(classes)


def _set_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One key for each set, equal for equal sets."""
    ends = np.cumsum(sizes)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(tokens + GOLDEN))))
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _nodes(set_keys: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A set within a size class.  Candidates are grouped by class, so that a chain of sets
    that merely share a passage does not run through texts of all sizes."""
    return mix(set_keys.view(np.uint64) + (classes + 1).astype(np.uint64) * GOLDEN).view(np.int64)


def _shingle_counts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n_shingles, set_key, nodes, sketch) for every row; empty sets have no key."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = _size_classes(percent)[0]
        for part, texts in text_blocks(batches, max_bytes=TEXT_BYTES):
            tokens, sizes = shingle_sets(texts, words)
            whole = _set_keys(tokens, sizes)
            own = np.searchsorted(bounds, sizes)
            n = np.searchsorted(bounds, sizes * 100 // percent) - own + 1
            ends = np.cumsum(n)
            step = np.arange(n.sum()) - np.repeat(ends - n, n)
            nodes = _nodes(np.repeat(whole, n), np.repeat(own, n) + step)
            bits, width = sketches(tokens, sizes)
            starts = np.cumsum(np.append(0, width * 8)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()),
                 pa.array(whole, pa.int64(), mask=sizes == 0),
                 pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(nodes)),
                 pa.Array.from_buffers(pa.binary(), len(sizes),
                                       [None, pa.py_buffer(starts), pa.py_buffer(bits)])],
                ["id", "n_shingles", "set_key", "nodes", "sketch"])

    return docs.mapInArrow(counted, "id bigint, n_shingles bigint, set_key bigint, "
                                    "nodes array<bigint>, sketch binary")


def common_tokens(docs: DataFrame, words: int, n_texts: int) -> np.ndarray:
    """For each bucket of tokens whether more than ``COMMON_SHARE`` of the texts have one.

    Tasks report what is frequent among their own texts, so few counts are shuffled.  What
    is common only decides which sets meet, never which ones link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(BUCKETS, np.int64), 0
        for _, texts in text_blocks(batches, max_bytes=TEXT_BYTES):
            np.add.at(counts, (shingle_sets(texts, words)[0] % BUCKETS).astype(np.int64), 1)
            n += len(texts)
        used = np.flatnonzero(counts >= max(2, n * COMMON_SHARE / 2))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = (docs.select("text").mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n"))
             .where(F.col("n") > max(2, n_texts * COMMON_SHARE)).select("bucket").toArrow())
    common = np.zeros(BUCKETS, bool)
    common[found["bucket"].to_numpy()] = True
    return common


def _postings(docs: DataFrame, words: int, percent: int, n_texts: int) -> DataFrame:
    """(key, node) for every segment of every set.

    Postings outweigh all else that is derived from the texts, so they go straight into
    their one shuffle.
    """
    packed = docs.sparkSession.sparkContext.broadcast(
        np.packbits(common_tokens(docs, words, n_texts)))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(packed.value).astype(bool)
        for _, texts in text_blocks(batches, max_bytes=TEXT_BYTES):
            tokens, sizes = shingle_sets(texts, words)
            whole = _set_keys(tokens, sizes)
            keys, owners, classes = segment_keys(
                tokens, sizes, percent, is_common[(tokens % BUCKETS).astype(np.int64)])
            # Of equal sets in a block one has keys, so copies cost next to nothing.
            first = np.zeros(len(sizes), bool)
            first[np.unique(whole, return_index=True)[1]] = True
            used = first[owners]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[used].view(np.int64)),
                 pa.array(_nodes(whole[owners[used]], classes[used]))], ["key", "node"])

    return docs.select("text").mapInArrow(keyed, "key bigint, node bigint")


def _links_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, hub) links between the first node of each key and the others.

    The batches are one partition of postings in the order of their keys.
    """
    last_key = last_hub = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = (batch.column(c).to_numpy() for c in ("key", "node"))
        new = np.append(True, key[1:] != key[:-1])
        hub = node[np.flatnonzero(new)][np.cumsum(new) - 1]
        if key[0] == last_key:
            hub[key == last_key] = last_hub
        last_key, last_hub = key[-1], hub[-1]
        linked = node != hub
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[linked]), pa.array(hub[linked])], ["node", "hub"])


def _with_blocks(members: DataFrame, times: int = 1) -> DataFrame:
    """``members`` with ``n_blocks``, the number of blocks that their component is cut into."""
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / (BLOCK_SETS * times), F.sum("size") / (BLOCK_TOKENS * times)))
        .cast("int").alias("n_blocks"))
    return members.join(blocks, "component")


def _join_blocks(members: DataFrame, column: str,
                 connect: Callable[[list[bytes], np.ndarray, int | None], np.ndarray]
                 ) -> DataFrame:
    """(a, b) links that ``connect`` finds between the sets of each component.

    It gets ``column`` and the sizes of the sets of one or two blocks, and where the second
    one starts.
    """
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    dealt = (members.withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other"))
             .select("component", "low", "high", "block", "id", "size", column))

    def links(group: pa.Table) -> pa.Table:
        group = group.sort_by([("block", "ascending"), ("size", "ascending"), ("id", "ascending")])
        ids = group["id"].to_numpy()
        block, low, high = (group[c].to_numpy() for c in ("block", "low", "high"))
        split = None if low[0] == high[0] else int(np.searchsorted(block, high[0]))
        if len(ids) < 2 or split in (0, len(ids)):
            first = ids
        else:
            first = ids[connect(group[column].to_pylist(), group["size"].to_numpy(), split)]
        linked = ids != first
        return pa.table({"a": ids[linked], "b": first[linked]})

    return dealt.groupBy("component", "low", "high").applyInArrow(links, "a bigint, b bigint")


def _candidate_groups(postings: DataFrame, same: DataFrame, percent: int) -> DataFrame:
    """(id, component, n_blocks) of the representatives that may link with another one.

    Sets that share a segment meet with their sketches only, however many there are.
    """
    links = postings.repartition("key").sortWithinPartitions("key", "node").mapInArrow(
        _links_by_key, "node bigint, hub bigint")
    met = same.withColumn("node", F.explode("nodes")).join(connected_components(links), "node")
    possible = _join_blocks(
        _with_blocks(met.select(F.col("rep").alias("id"), "component", "size", "sketch"), SKETCHES),
        "sketch", lambda found, sizes, split: may_link(found, sizes, percent, split))
    members = connected_components(possible).withColumnRenamed("node", "id").join(
        same.select(F.col("rep").alias("id"), "size"), "id")
    return _with_blocks(members).select("id", "component", "n_blocks")


def _links_in_groups(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) links that connect the sets of each candidate group as all its links do."""
    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, max_bytes=TEXT_BYTES):
            tokens, sizes = shingle_sets(texts, words)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("component"), part.column("n_blocks"),
                 pa.array(sizes, pa.int64()),
                 pa.array([tokens[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())],
                ["id", "component", "n_blocks", "size", "tokens"])

    def connect(found: list[bytes], sizes: np.ndarray, split: int | None) -> np.ndarray:
        tokens = [np.frombuffer(t, np.uint64) for t in found]
        return SignatureTree(tokens, sizes, percent).connect(split)

    sets = docs.join(broadcast_if_small(members), "id").select(
        "id", "component", "n_blocks", "text").mapInArrow(
        tokens_of, "id bigint, component bigint, n_blocks int, size bigint, tokens binary")
    return _join_blocks(sets, "tokens", connect)


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached by links, the row's own
    included.  ``words`` is the shingle length, ``percent`` the least similarity.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = stored(_shingle_counts(rows, words, percent), "shingle-counts")
    same = sets.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("rep"), F.first("n_shingles").alias("size"),
        F.first("nodes").alias("nodes"), F.first("sketch").alias("sketch"))
    members = stored(_candidate_groups(
        _postings(rows, words, percent, sets.count()), same, percent), "candidates")
    groups = connected_components(_links_in_groups(rows, members, words, percent))
    named = same.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component_id"))
    return sets.drop("sketch", "nodes").join(named, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that with the smallest id, of each group of similar texts.

    Rows are told apart by a hash of id and text, so no copy of the documents is written.  Ids
    may be null or repeated: a null id comes last, and of equal ids one row stays.  Texts
    without a word all stay.
    """
    row = F.xxhash64(F.isnull(F.col(f"`{id_col}`")), F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    texts = docs.select(row.alias("row"), F.col(f"`{id_col}`").alias("id"),
                        F.col(f"`{text_col}`").alias("text"))
    groups = stored(similar_groups(texts, words, percent, id_col="row").where("n_shingles > 0")
                    .groupBy("row").agg(F.first("component_id").alias("component_id"),
                                        F.count("*").alias("n")), "similar-rows")
    shared = groups.groupBy("component_id").agg(F.count("*").alias("sets")).where("sets > 1")
    members = groups.join(shared, "component_id").join(
        texts.select("row", "id").distinct(), "row")
    stays = members.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("id"), "id", "row"))["row"].alias("stays"))
    copies = stored(members.join(stays, "component_id").where("row <> stays").select("row"),
                    "near-copies")
    left = docs.withColumn(ROW, row).join(
        broadcast_if_small(copies.withColumnRenamed("row", ROW)), ROW, "left_anti")
    # Rows that agree in id and text share their hash; only these are shuffled.
    repeated = stored(groups.where("n > 1").select(F.col("row").alias(ROW)), "repeated-rows")
    if repeated.isEmpty():
        return left.select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = broadcast_if_small(repeated)
    return left.join(repeated, ROW, "left_anti").unionByName(
        left.join(repeated, ROW, "left_semi").dropDuplicates([ROW])).select(
            *[F.col(f"`{c}`") for c in docs.columns])

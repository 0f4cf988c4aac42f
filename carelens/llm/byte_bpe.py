"""Byte-level BPE encoding and decoding with a rank queue.

A text is cut into pre-tokens, whose bytes then merge pair by pair, lowest rank first
and leftmost first.  The queue keeps one bucket of linked-list positions per merge rank
and a two-level bitmap of the buckets in use, so the next rank is a find-first-set; an
entry whose pair has changed since it was queued is skipped when its bucket is read.
Pre-tokens never influence each other, so one queue serves all new words of a block
at once, and a pre-token of a million bytes costs no more per byte than a short one.

Encoding then decoding gives back the text's UTF-8 bytes.  Null texts are read as empty
and have no ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.blocks import return_memory, text_blocks

# How the public rank files cut a text into pre-tokens.
PRE_TOKENS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
              r"""|\s+(?!\S)|\s+""")
# White space, a space, then white space or the end of the text.
WIDE_SPACE = re.compile(r"\s (?!\S)")
# No pre-token spans the place before white space that follows other text.
SPACED_WORD = regex.compile(r"\s*\S+|\s+")
PIECE_CHARS = 100_000
# Words are forgotten, long ones included, once together they pass this many characters.
REMEMBERED_CHARS = 4_000_000
# Text encoded at a time where the ids are written out, which takes memory of its own.
WRITTEN_BYTES = 1_000_000
WORD = 64


class RankBuckets:
    """Positions by merge rank, lowest rank first."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * (n_ranks // WORD + 1)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        ends = [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
            else:
                self.buckets[rank] = [positions[start:end]]
                self.words[rank // WORD] |= 1 << rank % WORD
                self.summary |= 1 << rank // WORD

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use with its positions in order, or None."""
        if not self.summary:
            return None
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


class ByteBpe:
    """Encoder and decoder over a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PRE_TOKENS):
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {ranks[t[:k]] * self.size + ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        # Tokens that can be part of a token of lower rank.  After the merge that makes one
        # a lower rank may come up, which has to go before further merges in its pre-token.
        self.leads_lower = np.zeros(self.size, bool)
        for part in (self.pair_keys // self.size, self.pair_keys % self.size):
            self.leads_lower[part[part > self.pair_ranks]] = True
        self.split = regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        """Free the memory of all words met so far."""
        self.known = _Numbered()
        self.known_ids = np.zeros(0, np.int32)
        self.known_sizes = np.zeros(0, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``size`` for pairs that don't merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.size)

    def merge(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens in a row, and how many each has."""
        lengths = np.array([len(p) for p in pre_tokens], np.int64)
        token = self.of_byte[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        n = len(token)
        owner = np.repeat(np.arange(len(pre_tokens), dtype=np.int32), lengths)
        # Linked lists with an end mark at position n; rank[p] is that of p and its next.
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        last = np.cumsum(lengths)[lengths > 0] - 1
        after[last] = n
        before[last + 1] = n
        if n:
            before[0] = n
        rank = np.full(n + 1, self.size, np.int32)
        open_ = np.flatnonzero(after[:n] < n)
        rank[open_] = self._rank(token[open_], token[open_ + 1])
        queue = RankBuckets(self.size)
        ready = open_[rank[open_] < self.size]
        queue.push(rank[ready], ready)
        alive = np.ones(n, bool)
        while (found := queue.pop()) is not None:
            lowest, at = found
            at = at[rank[at] == lowest]
            if not len(at):
                continue
            queued = at
            if len(at) > 1:
                # Of overlapping pairs in a row, such as in "aaaa", every other one merges.
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                if chained.any():
                    index = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(chained, 0, index))
                    at = at[(index - start) % 2 == 0]
            if self.leads_lower[lowest]:
                stops = at[self._interrupts(lowest, at, token, after, before)]
                if len(stops):
                    # In these pre-tokens merging stops at the first such place for now.
                    owners, first = np.unique(owner[stops], return_index=True)
                    rest = queued[_beyond(queued, owner[queued], owners, stops[first])]
                    at = at[~_beyond(at, owner[at], owners, stops[first])]
                    queue.push(np.full(len(rest), lowest), rest)
            gone = after[at]
            alive[gone] = False
            rank[gone] = self.size
            token[at] = lowest
            following = after[gone]
            after[at] = following
            before[following] = at  # position n takes whatever comes
            left = before[at]
            left = left[left < n]
            changed = np.concatenate((at, left))
            rank[changed] = self.size
            changed = changed[after[changed] < n]
            now = self._rank(token[changed], token[after[changed]])
            rank[changed] = now
            merges = now < self.size
            if merges.any():
                queue.push(now[merges], changed[merges])
        return token[alive], np.bincount(owner[alive], minlength=len(pre_tokens))

    def _interrupts(self, lowest: int, at: np.ndarray, token: np.ndarray,
                    after: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Which merges at ``at`` make a pair that goes before any other of this rank."""
        n = len(token)
        right, left = after[after[at]], before[at]
        made = np.full(len(at), lowest)
        merged_left = np.concatenate(([False], after[after[at[:-1]]] == at[1:]))
        lefts = np.where(merged_left, lowest, token[np.minimum(left, n - 1)])
        low = (right < n) & (self._rank(made, token[np.minimum(right, n - 1)]) < lowest)
        return low | ((left < n) & (self._rank(lefts, made) < lowest))

    def _learn(self) -> None:
        """Encode the words first met since the last call."""
        new, self.known.new = self.known.new, []
        cut = [self.split(word) for word in new]
        ids, sizes = self.merge([t.encode() for pre_tokens in cut for t in pre_tokens])
        word = np.repeat(np.arange(len(new)), [len(pre_tokens) for pre_tokens in cut])
        sizes = np.bincount(word, sizes, minlength=len(new)).astype(np.int64)
        self.known_ids = np.concatenate((self.known_ids, ids))
        self.known_sizes = np.concatenate((self.known_sizes, sizes))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if self.known.chars > REMEMBERED_CHARS:
            self.forget()
        found = [np.concatenate([np.fromiter(map(self.known.__getitem__, words), np.int32)
                                 for words in _words(text)]) for text in texts]
        if self.known.new:
            self._learn()
        starts = np.cumsum(self.known_sizes) - self.known_sizes
        encoded = []
        for index in found:
            held = self.known_sizes[index]
            offset = np.repeat(starts[index] - (np.cumsum(held) - held), held)
            encoded.append(self.known_ids[offset + np.arange(len(offset))])
        return encoded

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, in a row, and how many come from each."""
        sizes = self.token_sizes[ids]
        offset = np.repeat(self.token_starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.token_bytes[offset + np.arange(len(offset))], sizes


def _beyond(at: np.ndarray, owner: np.ndarray, owners: np.ndarray,
            limits: np.ndarray) -> np.ndarray:
    """Which positions lie beyond the limit of their owner, if that has one."""
    k = np.minimum(np.searchsorted(owners, owner), len(owners) - 1)
    return (owners[k] == owner) & (at > limits[k])


class _Numbered(dict):
    """Numbers strings in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.chars = 0

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        self.new.append(text)
        self.chars += len(text)
        return number


def _words(text: str) -> Iterator[list[str]]:
    """``text`` cut before spaces where no pre-token can span, some words at a time.

    A cut before a space is safe unless white space stands on both of its sides.  Where that
    occurs, such as in indented code, cuts are made before whole runs of white space.
    """
    start = 0
    while start < len(text):
        end = text.find(" ", start + PIECE_CHARS)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        piece = text[start:end] if end > 0 else text[start:]
        start += len(piece)
        if WIDE_SPACE.search(piece):
            yield SPACED_WORD.findall(piece)
        else:
            first, *others = piece.split(" ")
            yield [first, *map(" ".__add__, others)]
    if not text:
        yield []


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string from lines of base64 text and rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@cache
def load_bpe(path: str) -> ByteBpe:
    """The encoder of a rank file, built once per worker process."""
    return ByteBpe(read_ranks(path))


def _as_lists(found: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *found]))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, ids) for every row of ``docs``: the token ids of its text; other columns are
    not read.  ``ranks_path`` must name the same file on every executor.  Repeated rows are
    encoded each, an empty table gives no rows."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(ranks_path)
        for part, texts in text_blocks(batches, max_bytes=WRITTEN_BYTES):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), _as_lists(bpe.encode(texts))], ["id", "ids"])
        bpe.forget()
        return_memory()

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>").withColumnRenamed(
        "id", id_col)


def round_trip_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs``.

    The digests are those of the decimal token ids, joined by commas, and of the bytes that
    the ids decode to.  Ids and decoded texts stay in the worker that makes them.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(ranks_path)
        for part, texts in text_blocks(batches):
            found = bpe.encode(texts)
            decimal = (",".join(map(str, ids.tolist())) for ids in found)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "n_tokens": np.array([len(ids) for ids in found], np.int64),
                "ids_sha256": [sha256(text.encode()).hexdigest() for text in decimal],
                "decoded_sha256": [sha256(bpe.decode(ids)[0]).hexdigest() for ids in found]})
        bpe.forget()
        return_memory()

    return rows.mapInArrow(
        digest, f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids",
               into: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column ``into``: the bytes its token ids stand for."""
    schema = encoded.withColumn(into, F.lit(b"")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(ranks_path)
        for batch in batches:
            ids = batch.column(ids_col)
            text, sizes = bpe.decode(np.asarray(ids.flatten()))
            row_ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
            ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], row_ends))]
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)),
                                              pa.py_buffer(text)]).cast(pa.binary())
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != into}
            columns[into] = texts
            yield pa.RecordBatch.from_pydict({f.name: columns[f.name] for f in schema})

    return encoded.mapInArrow(decode, schema)

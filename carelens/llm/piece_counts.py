"""Token counts from a finite-state transducer compiled from a piece vocabulary.

The vocabulary is that of a byte-pair model over pieces with byte fallback: pieces merge
by score, and a character that no piece holds becomes one token per UTF-8 byte.  How
such a text ends is decided by a bounded window: the token that ends at a place is the
one piece there that fits next to the token before it.  So counting needs no merging.
A deterministic transducer reads characters; a state holds the places where a later
piece may still begin, and each transition carries the number of tokens it adds (fewer
than zero where a character joins earlier tokens).  States are compiled when first met.

Long texts are read in chunks.  A chunk's map holds the count of its inner part and the
open text at both of its ends; maps compose associatively, so chunks can be counted in
any order and then joined by a prefix scan.

Counts equal those of the model's own library without begin, end or added special
tokens.  Null and empty texts have none.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.blocks import text_blocks

SPACE = "▁"
LETTERS = "A-Za-z\u00c0-\u024f"
CHUNK_CHARS = 1_000_000
# Compiled states and remembered segments are dropped beyond these numbers.
MAX_STATES = 250_000
MAX_SEGMENTS = 700_000
NORMAL, UNUSED, USER_DEFINED = 1, 5, 4


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a model file; only plain byte-pair models are accepted."""
    from sentencepiece import sentencepiece_model_pb2 as model_pb2

    model = model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if (model.trainer_spec.model_type != model_pb2.TrainerSpec.BPE
            or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or any(p.type in (UNUSED, USER_DEFINED) for p in model.pieces)):
        raise ValueError(f"{path} is not a byte-pair model with byte fallback over plain text")
    return {p.piece: p.score for p in model.pieces if p.type == NORMAL}


def _segment_pattern(pieces: dict[str, float]) -> str:
    """A pattern for the segments of a text that no piece spans, each counted alone.

    A text falls apart before a space that follows other text, around a control character
    that no piece holds, and between a word and a mark that no piece joins to letters.
    """
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError("pieces that hold a space after other text are not supported")
    alone = "".join(c for c in "\n\r\t" if not any(c in p for p in pieces))
    joined = {m for p in pieces for m in re.findall(f"(?<=[{LETTERS}]).", p)}
    marks = re.escape("".join(c for c in string.punctuation if c not in joined))
    return "|".join(([f"[{alone}]"] if alone else [])
                    + ([f"{SPACE}*[{LETTERS}]+(?=[{marks}])"] if marks else [])
                    + [f"{SPACE}*[^{SPACE}{alone}]+", f"{SPACE}+"])


class ChunkMap(NamedTuple):
    """What a chunk adds: its closed tokens between the open text at its two ends."""

    head: str
    count: int
    tail: str | None  # None: nothing in the chunk closes, all of it is head


class CountingTransducer:
    """Counts the tokens of texts over a piece vocabulary."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.prefixes = {p[:k] for p in pieces for k in range(len(p))}
        self.segments = re.compile(_segment_pattern(pieces)).findall
        self.edges = cache(self._edges)
        self.fits = cache(self._fits)
        self._reset_states()
        self.known = _Remembered(self.run)

    def _reset_states(self) -> None:
        # A state: the open text, then for each place in it where a piece may begin
        # (place, last token before it, tokens up to there less tokens so far).
        self.states: dict[tuple, int] = {}
        self.keys: list[tuple] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self._state(("", ((0, None, 0),)))

    def _state(self, key: tuple) -> int:
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
            self.steps.append({})
        return self.states[key]

    def _edges(self, piece: str) -> tuple[dict[str, float], dict[str, float]] | None:
        """The parts that stand at the left and at the right end of ``piece`` while it is
        merged from characters, each with the score of the merge that ends it; None if
        the characters don't merge into it.

        Merging takes the best-scored pair, leftmost first.
        """
        parts, ends = list(piece), ({}, {})
        while len(parts) > 1:
            score, k = max(((self.pieces[a + b], -k) for k, (a, b)
                            in enumerate(zip(parts, parts[1:])) if a + b in self.pieces),
                           default=(None, 0))
            if score is None:
                return None
            if k == 0:
                ends[0][parts[0]] = score
            if -k == len(parts) - 2:
                ends[1][parts[-1]] = score
            parts[-k:2 - k] = [parts[-k] + parts[1 - k]]
        ends[0][piece] = ends[1][piece] = -math.inf
        return ends

    def _fits(self, before: str | None, piece: str) -> bool:
        """Whether ``piece`` stays whole and apart next to ``before``.

        It does unless a part at the right end of ``before`` would merge with one at the
        left end of ``piece`` before either merges within its own piece.
        """
        if self.edges(piece) is None:
            return False
        if before is None:
            return True
        for left, left_end in self.edges(before)[1].items():
            for right, right_end in self.edges(piece)[0].items():
                score = self.pieces.get(left + right)
                if score is not None and score > left_end and score >= right_end:
                    return False
        return True

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition on ``char``: next state and tokens added."""
        text, places = self.keys[state]
        text += char
        token, added = None, len(char.encode("utf-8", "surrogatepass"))
        for at, before, count in places:
            if text[at:] in self.pieces and self.fits(before, text[at:]):
                token, added = text[at:], count + 1
                break
        still = [(at, before, count - added) for at, before, count in places
                 if text[at:] in self.prefixes]
        still.append((len(text), token, 0))
        first = still[0][0]
        key = (text[first:], tuple((at - first, before, n) for at, before, n in still))
        step = self.steps[state][char] = (self._state(key), added)
        return step

    def run(self, text: str) -> int:
        """Tokens of ``text``, read from the start state."""
        if len(self.keys) > MAX_STATES:
            self._reset_states()
        state = total = 0
        steps = self.steps
        for char in text:
            step = steps[state].get(char) or self._compile(state, char)
            state = step[0]
            total += step[1]
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        parts = self.segments(chunk)
        if len(parts) < 2:
            return ChunkMap(chunk, 0, None)
        return ChunkMap(parts[0], sum(map(self.known.__getitem__, parts[1:-1])), parts[-1])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read as one; associative."""
        if left.tail is None and right.tail is None:
            return self.chunk_map(left.head + right.head)
        if left.tail is None:
            inner = self.chunk_map(left.head + right.head)
            return self._open(inner, right.count, right.tail)
        inner = self.chunk_map(left.tail + right.head)
        if right.tail is None:
            return (ChunkMap(left.head, left.count, inner.head) if inner.tail is None
                    else ChunkMap(left.head, left.count + self.known[inner.head] + inner.count,
                                  inner.tail))
        return ChunkMap(left.head, left.count + self._closed(inner) + right.count, right.tail)

    def _open(self, inner: ChunkMap, count: int, tail: str) -> ChunkMap:
        more = 0 if inner.tail is None else inner.count + self.known[inner.tail]
        return ChunkMap(inner.head, more + count, tail)

    def _closed(self, whole: ChunkMap) -> int:
        ends = [x for x in (whole.head, whole.tail) if x]
        return whole.count + sum(map(self.known.__getitem__, ends))

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        maps = (self.chunk_map(text[k:k + chunk_chars])
                for k in range(0, len(text), chunk_chars))
        total = self._closed(reduce(self.compose, maps))
        if len(self.known) > MAX_SEGMENTS:
            self.known.clear()
        return total


class _Remembered(dict):
    """Counts of segments, computed when first asked for."""

    def __init__(self, count):
        super().__init__()
        self.of = count

    def __missing__(self, segment: str) -> int:
        self[segment] = found = self.of(segment)
        return found


@cache
def load_transducer(path: str) -> CountingTransducer:
    """The transducer of a model file, compiled once per worker process."""
    return CountingTransducer(read_pieces(path))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row of ``docs``; other columns are not read.

    ``model_path`` must name the same file on every executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(model_path)
        for part, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(x.encode()) for x in texts], pa.int64()),
                 pa.array([transducer.count(x) for x in texts], pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    return (rows.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("id", id_col))

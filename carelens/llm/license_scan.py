"""License notices found by template matching.

A template is a notice in markup: plain words must occur as they stand, ``[words]`` may be
left out and ``{n-m}`` stands for n to m words of any kind, such as a holder's name.  Each
template compiles into an automaton over words; a notice is found where a run of words
takes the automaton to its end, so its mandatory wording matches exactly.  A notice is
either the whole wording of a license or a short one that names it.

Words are runs of digits, letters a-z and characters beyond ASCII, after A-Z are
lower-cased.  Null and empty texts have no words and no notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.blocks import text_blocks
from carelens.llm.license_wording import NAMED, WHOLE

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+")
END = -1


@dataclass(frozen=True)
class Template:
    """A labelled notice.  Phrases are short notices whose every place is counted; a whole
    one holds all that its license must say."""

    label: str
    markup: str
    phrase: bool = False
    whole: bool = False


# Labels and notices of common public licenses.
TEMPLATES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
    *(Template(label, markup, whole=True) for label, markup in WHOLE),
    *(Template(label, markup) for label, markup in NAMED),
)


class Automaton:
    """One template as states that each expect a word, or any word."""

    def __init__(self, template: Template):
        self.template = template
        self.edges: list[tuple[bytes | None, frozenset[int]]] = []
        parts = MARKUP.findall(template.markup)
        self.start = self._compile(parts, frozenset([END]))
        self.longest = self._longest(parts)

    @staticmethod
    def _longest(parts: list[str]) -> int:
        return sum(int(p.strip("{}").split("-")[1]) if p[0] == "{" else p not in "[]"
                   for p in parts)

    def _expect(self, word: bytes | None, then: frozenset[int]) -> frozenset[int]:
        self.edges.append((word, then))
        return frozenset([len(self.edges) - 1])

    def _compile(self, parts: list[str], then: frozenset[int]) -> frozenset[int]:
        """The states in which ``parts`` begin, compiled from their end to their start."""
        optional: list[frozenset[int]] = []
        for part in reversed(parts):
            if part == "]":
                optional.append(then)
            elif part == "[":
                then |= optional.pop()
            elif part[0] == "{":
                least, most = map(int, part.strip("{}").split("-"))
                reached, begins = then, then if least == 0 else frozenset()
                for n in range(1, most + 1):
                    reached = self._expect(None, reached)
                    begins |= reached if n >= least else frozenset()
                then = begins
            else:
                then = self._expect(part.encode(), then)
        return then

    def first_words(self) -> set[bytes]:
        words = {self.edges[s][0] if s != END else None for s in self.start}
        if None in words:
            raise ValueError(f"a template must begin with a word: {self.template.markup}")
        return words

    def match(self, words: list[bytes], at: int) -> int:
        """Words in the longest match that begins at ``at``, or 0."""
        states, longest, k = self.start, 0, at
        while states:
            if END in states:
                longest = k - at
            if k == len(words):
                break
            word = words[k]
            states = frozenset().union(*(
                then for expected, then in (self.edges[s] for s in states if s != END)
                if expected is None or expected == word))
            k += 1
        return longest


class Scanner:
    """All templates, by the words that they can begin with."""

    def __init__(self, templates: tuple[Template, ...]):
        self.by_word: dict[bytes, list[Automaton]] = {}
        for automaton in map(Automaton, templates):
            for word in automaton.first_words():
                self.by_word.setdefault(word, []).append(automaton)

    def scan(self, text: str) -> tuple[int, list[tuple[Template, int, int, float]]]:
        """The number of words, and each notice with its first word, its length and the
        share of its template's longest form that it covers."""
        words = WORDS.findall(text.encode("utf-8", "replace").lower())
        found = []
        for at in [k for k, word in enumerate(words) if word in self.by_word]:
            for automaton in self.by_word[words[at]]:
                if n := automaton.match(words, at):
                    found.append((automaton.template, at, n, n / automaton.longest))
        return len(words), found


@cache
def _scanner(templates: tuple[Template, ...]) -> Scanner:
    return Scanner(templates)


NOTICE_SCHEMA = ("n_words bigint, notices array<struct<label: string, phrase: boolean, "
                 "whole: boolean, first_word: bigint, n_words: bigint, coverage: double>>")


def find_notices(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, notices) for every row of ``docs``; other columns are not read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(templates)
        notice = pa.list_(pa.struct([
            ("label", pa.string()), ("phrase", pa.bool_()), ("whole", pa.bool_()),
            ("first_word", pa.int64()), ("n_words", pa.int64()), ("coverage", pa.float64())]))
        for part, texts in text_blocks(batches):
            scanned = [scanner.scan(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([n for n, _ in scanned], pa.int64()),
                 pa.array([[{"label": t.label, "phrase": t.phrase, "whole": t.whole,
                             "first_word": at, "n_words": n, "coverage": share} for t, at, n, share in found]
                           for _, found in scanned], notice)], ["id", "n_words", "notices"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {id_type}, {NOTICE_SCHEMA}").withColumnRenamed("id", id_col)

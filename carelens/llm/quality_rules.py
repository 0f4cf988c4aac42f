"""Quality rules combined by weak supervision.

Each rule looks at a few counts of a text and votes good, votes bad or abstains.  How
far a rule can be trusted is not set by hand: expectation-maximisation over the votes
of all documents estimates each rule's accuracy and the share of good documents, and a
document is judged by the posterior probability that follows from its votes.

Everything that touches documents is a DataFrame expression.  The estimation itself
works on the table of distinct vote patterns, which has at most 3 ** (number of rules)
rows however many documents there are.

A null text counts as a text without words: every count is 0, so it fails the base
rules.  Repeated rows are judged alike.  Input columns keep their names and values; the
counts live in one struct column of the caller's naming.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.joins import broadcast_if_small, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WINDOW = 5
# Column that tells texts apart.
TEXT_KEY = "_text_key"
GOOD, BAD, ABSTAIN = 1, -1, 0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than space, tab, LF, VT, FF and CR; null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t\n\x0B\f\r]+"))


def _covered_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more in ``windows``."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(
        h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda x, k: F.coalesce(
            (F.get(pairs, k - 1)["h"] == x["h"]) | (F.get(pairs, k + 1)["h"] == x["h"]),
            F.get(pairs, k - 1)["h"] == x["h"], F.get(pairs, k + 1)["h"] == x["h"],
            F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(ordered, lambda pairs: _let(repeated(pairs), covered))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the same text.

    Windows are compared by 64-bit hash.  Most texts repeat none, which one pass over
    the hashes tells; only the others sort them.
    """
    def of_hashes(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    found = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: _let(of_hashes(hashes), lambda windows: F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
            .otherwise(_covered_words(windows))))
    return F.when(F.size(words) < WINDOW + 1, F.lit(0).cast("long")).otherwise(found)


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules look at."""
    full = F.coalesce(text, F.lit(""))
    has_word = lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(full, "\n"), has_word)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(full, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length(full) - F.length(F.translate(full, SYMBOLS, ""))).cast("long")
            .alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
            .alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            (F.length(full) - F.length(F.translate(full, MARKS, ""))).cast("long")
            .alias("n_marks"),
            F.regexp_count(full, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))

    return _let(words_of(full), counts)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes(c: Column) -> dict[str, Column]:
    """One vote column per rule over the counts ``c``, by rule name.

    Rules overlap on purpose: a rule's accuracy shows only in how it agrees with others.
    """
    words, chars = c["n_words"], c["word_chars"]
    return {
        "symbols": _vote(c["n_symbols"] * 5 > words, c["n_symbols"] * 50 <= words),
        "marks": _vote((c["n_marks"] * 12 > chars) & (words >= 40),
                        c["n_marks"] * 20 <= chars),
        "capitals": _vote((c["n_capitals"] * 2 > chars) & (words >= 5),
                          c["n_capitals"] * 8 < chars),
        "repeats": _vote(c["n_repeat_words"] * 10 > words,
                         (c["n_repeat_words"] * 50 <= words) & (words >= 50)),
        "lines": _vote(c["n_dup_lines"] * 50 > words,
                       (c["n_dup_lines"] == 0) & (words >= 50)),
        "word_length": _vote((chars < words * 2) | (chars > words * 15),
                             (chars >= words * 3) & (chars <= words * 10)),
    }


def fails_base(c: Column) -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (c["n_words"] < 10) | (c["n_repeat_words"] * 100 > c["n_words"] * 20)


@dataclass(frozen=True)
class RuleModel:
    """What estimation learned: the share of good documents, and for each rule how often
    its vote is right on good and on bad documents."""

    good_share: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]

    def weights(self, name: str) -> tuple[float, float]:
        """What a good and a bad vote of a rule add to the log odds of a good document."""
        on_good, on_bad = self.right_on_good[name], self.right_on_bad[name]
        return math.log(on_good / (1 - on_bad)), math.log((1 - on_good) / on_bad)

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for name, vote in votes.items():
            good, bad = self.weights(name)
            odds = odds + F.when(vote == GOOD, good).when(vote == BAD, bad).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def estimate(patterns: list[tuple[tuple[int, ...], int]], names: list[str],
             rounds: int = 50) -> RuleModel:
    """Expectation-maximisation over (votes, number of documents) patterns.

    Rules are taken to err independently of each other, and to vote good on good
    documents and bad on bad ones more readily than the other way round, which fixes
    what "good" means.  Abstentions say nothing.  Without documents the starting values
    come back.
    """
    model = RuleModel(0.8, dict.fromkeys(names, 0.95), dict.fromkeys(names, 0.6))
    for _ in range(rounds if patterns else 0):
        total = good_total = 1e-9
        # (votes that were right, votes cast), each with a few imagined votes.
        on_good = {n: [9.5, 10.0] for n in names}
        on_bad = {n: [6.0, 10.0] for n in names}
        for votes, n in patterns:
            odds = math.log(model.good_share / (1 - model.good_share)) + sum(
                model.weights(name)[vote == BAD]
                for name, vote in zip(names, votes) if vote != ABSTAIN)
            p = 1 / (1 + math.exp(-odds))
            total, good_total = total + n, good_total + n * p
            for name, vote in zip(names, votes):
                if vote != ABSTAIN:
                    on_good[name][0] += n * p * (vote == GOOD)
                    on_good[name][1] += n * p
                    on_bad[name][0] += n * (1 - p) * (vote == BAD)
                    on_bad[name][1] += n * (1 - p)
        right_on_good = {k: min(0.999, max(0.5, r / v)) for k, (r, v) in on_good.items()}
        model = RuleModel(
            min(0.99, max(0.01, good_total / total)), right_on_good,
            {k: min(0.999, max(1.001 - right_on_good[k], r / v))
             for k, (r, v) in on_bad.items()})
    return model


def fit_rules(docs: DataFrame, counts: Column) -> RuleModel:
    """Estimate the rules' accuracies from the votes on every row of ``docs``."""
    names = list(rule_votes(counts))
    votes = _let(counts, lambda c: F.struct(*[v.alias(n) for n, v in rule_votes(c).items()]))
    rows = docs.select(votes.alias("votes")).groupBy("votes").count().collect()
    # That is at most 3 ** len(names) rows.
    return estimate([(tuple(r["votes"]), r["count"]) for r in rows], names)


def judge(counts: Column, model: RuleModel) -> Column:
    """True for documents that pass the base rules and are more likely good than not."""
    return _let(counts, lambda c: ~fails_base(c) & (model.posterior(rule_votes(c)) >= 0.5))


def keep_good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that the rules reject.

    The counts of every text are stored by a hash of the text, so that fitting and judging
    the rules do not each go over the texts, and no copy of the documents is written.
    """
    text = F.col(f"`{text_col}`")
    key = F.xxhash64(text, F.length(text))
    counted = stored(docs.select(key.alias(TEXT_KEY), text_counts(text).alias("counts")),
                     "quality-counts")
    counts = F.col("counts")
    rejected = stored(counted.where(~judge(counts, fit_rules(counted, counts)))
                      .select(TEXT_KEY).distinct(), "rejected-texts")
    return docs.withColumn(TEXT_KEY, key).join(
        broadcast_if_small(rejected), TEXT_KEY, "left_anti").select(
            *[F.col(f"`{c}`") for c in docs.columns])

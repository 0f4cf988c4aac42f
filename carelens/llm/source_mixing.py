"""Sampling documents so that their tokens meet target shares.

Targets give the share of tokens for values of several columns, such as source, language
and topic; values without a target share what is left, so targets that add up to 1 leave
them out.  Iterative proportional fitting
scales the tokens of every combination of values until all targets hold together, never
above what is there.  A document is then drawn with the probability of its combination,
by a hash of the row, so a rerun draws the same documents.

The table of combinations has at most one row per combination of *named* values, whatever
the data hold.  Null values count as unnamed.  Values that do not occur leave their share
to the others.  Repeated rows are drawn or left together.
"""

from __future__ import annotations

from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.joins import stored

OTHER = "*"
Targets = dict[str, dict[str, float]]


def token_estimate(text: Column) -> Column:
    """Tokens of a text, taken as one per four bytes; 1 at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def topic_of(text: Column, topics: dict[str, str]) -> Column:
    """The first topic whose pattern occurs in ``text``, or null."""
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name))
                        for name, pattern in topics.items()])


def rake(tokens: np.ndarray, targets: list[np.ndarray], share: float,
         rounds: int = 200) -> np.ndarray:
    """How many ``tokens`` of each cell to take so that every axis meets its targets.

    ``targets`` has one vector of shares per axis.  ``share`` is the part of all tokens to
    take.  Cells give no more than they hold, so targets that the data cannot meet are met
    as far as possible.
    """
    wanted = tokens * share
    aims = []
    for axis, aim in enumerate(targets):
        others = tuple(k for k in range(tokens.ndim) if k != axis)
        aim = np.where(tokens.sum(axis=others) > 0, aim, 0.0)
        aims.append((others, aim / max(aim.sum(), 1e-12) * tokens.sum() * share))
    for _ in range(rounds):
        before = wanted
        for axis, (others, aim) in enumerate(aims):
            now = wanted.sum(axis=others)
            factor = np.divide(aim, now, out=np.ones_like(now), where=now > 0)
            shape = [-1 if k == axis else 1 for k in range(tokens.ndim)]
            wanted = np.minimum(wanted * factor.reshape(shape), tokens)
        if np.abs(wanted - before).max(initial=0) <= 1e-6 * max(tokens.sum(), 1):
            break
    return wanted


def limited_targets(docs: DataFrame, column: Column, tokens: Column, limit: float,
                    share: float) -> dict[str, float]:
    """Targets for the values of ``column`` that hold more than ``limit`` of all tokens.

    Each is taken down to ``limit``, or less far where the other values hold too little to
    fill a sample of ``share`` of all tokens.  Nulls get no target.
    """
    held = stored(docs.groupBy(column.alias("value")).agg(F.sum(tokens).alias("tokens")),
                  "held-tokens")
    total = held.agg(F.sum("tokens")).first()[0] or 0
    over = held.where(F.col("value").isNotNull() & (F.col("tokens") > limit * total))
    parts = sorted((row["tokens"] / total, row["value"])
                   for row in over.collect())  # fewer than 1 / limit rows
    others = 1 - sum(part for part, _ in parts)
    left = max(limit * len(parts), 1 - others / share)
    targets = {}
    for k, (part, value) in enumerate(parts):
        targets[value] = min(part / share, left / (len(parts) - k))
        left -= targets[value]
    return targets


def draw_probability(docs: DataFrame, columns: dict[str, Column], targets: Targets,
                     tokens: Column, share: float) -> Column:
    """The probability with which each row of ``docs`` is to be drawn.

    ``columns`` gives the column expression for each name in ``targets``.
    """
    names = list(targets)
    values = {n: [*targets[n], OTHER] for n in names}
    place = {n: F.coalesce(*[F.when(columns[n] == v, F.lit(k)) for k, v in enumerate(targets[n])],
                           F.lit(len(targets[n]))) for n in names}
    shape = tuple(len(values[n]) for n in names)
    cell = F.lit(0)
    for name, size in zip(names, shape):
        cell = cell * size + place[name]
    held = np.zeros(prod(shape))
    for row in docs.select(cell.alias("cell"), tokens.alias("tokens")).groupBy("cell").agg(
            F.sum("tokens").alias("tokens")).collect():  # at most prod(shape) rows
        held[row["cell"]] = row["tokens"] or 0
    held = held.reshape(shape)
    aims = [np.array([*targets[n].values(), max(0.0, 1 - sum(targets[n].values()))])
            for n in names]
    wanted = rake(held, aims, share)
    chance = np.divide(wanted, held, out=np.zeros_like(held), where=held > 0).ravel()
    return F.get(F.array(*[F.lit(float(p)) for p in chance]), cell)


def is_drawn(docs: DataFrame, probability: Column, seed: int = 0) -> Column:
    """Whether a row is drawn: a hash of all its columns, read as a number below 1."""
    number = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns]),
                    F.lit(1 << 40))
    return number / F.lit(float(1 << 40)) < probability

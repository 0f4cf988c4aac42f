"""A text quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its byte n-grams.  Each n-gram is scaled by the log ratio of how
often good and bad texts hold it, and a linear model with hinge loss is fitted to the
scaled, normalised indicators by dual coordinate descent.  A logistic curve fitted to
margins of rows kept out of that fit turns margins into probabilities.

Null texts are read as empty; an empty text has no n-grams and gets the score of a zero
margin.  Without labels of both kinds every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.blocks import text_blocks
from carelens.llm.ngrams import BUCKETS, ngram_counts, one_text_per_id, profiles, rows_with

SIZES = (1, 2, 3)
EVIDENCE = 30.0


def _bytes(text: str) -> np.ndarray:
    """The text's bytes, with a word that repeats the one before it read as a mark."""
    words = text.split(" ")
    text = " ".join(["\x01" if a == b else b for a, b in zip(["", *words], words)])
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray        # log-count ratio of each bucket
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str) -> float:
        held = np.flatnonzero(ngram_counts(_bytes(text), SIZES))
        margin = _normalised(self.ratios[held]) @ self.weights[held]
        return float(1 / (1 + np.exp(-self.slope * margin - self.offset)))


def _normalised(scaled: np.ndarray) -> np.ndarray:
    """A row of about unit length; one with little evidence stays shorter."""
    return scaled / np.sqrt((scaled ** 2).sum() + np.float32(EVIDENCE))


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: np.ndarray,
              rounds: int = 20) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent.

    A row is given by the buckets that it uses and its values there.
    """
    weights, duals = np.zeros(BUCKETS, np.float32), np.zeros(len(rows))
    norms = [max(float(values @ values), 1e-9) for _, values in rows]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            buckets, values = rows[k]
            slack = signs[k] * float(values @ weights[buckets]) - 1
            dual = min(max(duals[k] - slack / norms[k], 0.0), cost[k])
            if dual != duals[k]:
                weights[buckets] += np.float32((dual - duals[k]) * signs[k]) * values
                duals[k] = dual
    return weights


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of a good row, by Newton steps."""
    x = np.column_stack([margins, np.ones(len(margins))])
    # Softened targets keep the curve finite when margins separate the rows.
    aim = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (aim - p) - 1e-3 * found)
        found = found + np.clip(step, -5, 5)
    return float(found[0]), float(found[1])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality",
                max_rows: int = 3000) -> QualityModel:
    """Learn from documents with a label of 0 or 1.

    The fit uses at most ``max_rows`` labelled rows, taken by a hash of the id, and one label
    and text of each id.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found, counts = profiles(one_text_per_id(texts, chosen, "label"), _bytes, SIZES, "label")
    good = np.array(found, int) == 1
    if not good.any() or good.all():
        share = good.mean() if len(good) else 0.5
        share = min(max(share, 0.01), 0.99)
        zero = np.zeros(BUCKETS, np.float32)
        return QualityModel(zero, zero, 0.0, float(np.log(share / (1 - share))))

    def of_class(of: np.ndarray) -> np.ndarray:
        total = rows_with([counts[k] for k in np.flatnonzero(of)]) + 1
        return total / total.sum()

    ratios = np.log(of_class(good) / of_class(~good)).astype(np.float32)
    rows = [(buckets, _normalised(ratios[buckets])) for buckets, _ in counts]
    signs = np.where(good, 1.0, -1.0)
    cost = np.where(good, 0.5 / good.mean(), 0.5 / (~good).mean())
    kept_out = np.arange(len(good)) % 4 == 0
    trial = fit_hinge([rows[k] for k in np.flatnonzero(~kept_out)], signs[~kept_out],
                      cost[~kept_out])
    margins = np.array([values @ trial[buckets] for buckets, values in rows[::4]])
    slope, offset = fit_logistic(margins, good[kept_out])
    return QualityModel(ratios, fit_hinge(rows, signs, cost), slope, offset)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``; no other column is read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"),
                 pa.array([shared.value.score(text) for text in texts], pa.float64())],
                ["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)

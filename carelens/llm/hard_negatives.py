"""Hard negatives for contrastive training: rows of another label that score close below a positive.

An anchor's positives are its best-scoring rows of the same label.  Each opens a window of
scores, given in percent of its own, and takes the best rows of other labels inside it.

Every shard of the rows is first reduced to what can be a result: its best positives of each
anchor, then, once the positives are known, its best rows in each of their windows.  What is
left is shuffled by anchor and sorted by (anchor, descending score, id).  An iterator then
reads each anchor's rows as a stream: a positive opens its window, and every negative goes to
the windows that it lies in, until they are full.  No anchor is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.vector_shards import as_matrix, one_per_id, scan_shards

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score long, negative_score long")


class _Shard:
    """Scores of one shard's rows, which are in order of id."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.weights = as_matrix(rows["weights"])

    def ranked(self, anchors: pa.Table, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor the ids and scores of other rows, best first.

        With ``same`` these are the rows of its label, else those of all others.
        """
        vectors = as_matrix(anchors["weights"])
        width = min(vectors.shape[1], self.weights.shape[1])
        for anchor, label, vector in zip(anchors["id"].to_numpy(), anchors["label"].to_numpy(),
                                         vectors):
            wanted = np.flatnonzero(((self.labels == label) == same) & (self.ids != anchor))
            scores = (self.weights[:, :width] @ vector[:width])[wanted]
            order = np.argsort(-scores, kind="stable")
            yield self.ids[wanted[order]], scores[order]


def _rows(anchors: pa.Table, found: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    return {"anchor_id": np.repeat(anchors["id"].to_numpy(), [len(ids) for ids, _ in found]),
            "id": np.concatenate([ids for ids, _ in found]),
            "score": np.concatenate([scores for _, scores in found])}


@dataclass
class _Window:
    """The scores that a positive's negatives may have, and how many it has got."""
    positive_id: int
    score: int
    taken: int = field(default=0)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5,
                        negatives: int = 10, least_percent: int = 30,
                        most_percent: int = 90) -> DataFrame:
    """For each anchor and positive, the best negatives in the positive's window.

    Both tables hold (id, label, weights) with whole numbers; a score is the inner product of
    the weights, and a hundred times as much must fit into 64 bits.  Higher scores come first,
    ties go to the smaller id.  A negative's score lies between ``least_percent`` and ``most_percent`` of the
    positive's, both included; below a negative positive score there is no such number.
    Anchors with fewer positives or negatives return all; those without any return nothing.
    Rows with a null take no part.  Rows that share the anchor's id are neither positives nor
    negatives; otherwise repeated rows count each, and of anchors that share an id one is used.
    An empty table gives no rows.
    """
    columns = ["id", "label", "weights"]
    rows = rows.select(*columns).dropna()
    anchors = one_per_id(anchors.select(*columns).dropna())
    pair = "anchor_id long, id long, score long"

    def best_positives(shard_rows: pa.Table):
        shard = _Shard(shard_rows)
        return lambda asked: _rows(asked, [(ids[:positives], scores[:positives]) for ids, scores
                                           in shard.ranked(asked, same=True)])

    def best_in_windows(shard_rows: pa.Table):
        shard = _Shard(shard_rows)

        def answer(asked: pa.Table) -> dict:
            found = []
            for (ids, scores), tops in zip(shard.ranked(asked, same=False),
                                           asked["tops"].to_pylist()):
                taken = np.zeros(len(ids), bool)
                for top in tops:
                    start = np.searchsorted(-100 * scores, -most_percent * top)
                    end = np.searchsorted(-100 * scores, -least_percent * top, side="right")
                    taken[start:min(end, start + negatives)] = True
                found.append((ids[taken], scores[taken]))
            return _rows(asked, found)
        return answer

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    # The few positives are checkpointed, as the windows and the stream both need them.
    found = (scan_shards(rows, anchors, pair, best_positives)
             .withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= positives).drop("place").checkpoint())
    tops = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("tops"))
    below = scan_shards(rows, anchors.join(tops, "id"), pair, best_in_windows)
    stream = (found.withColumn("negative", F.lit(False))
              .unionByName(below.withColumn("negative", F.lit(True)))
              .repartition("anchor_id")
              .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id"))

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, row_id, score, negative in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append(_Window(row_id, score))
                    continue
                for window in windows:
                    if (window.taken < negatives and
                            least_percent * window.score <= 100 * score
                            <= most_percent * window.score):
                        window.taken += 1
                        out.append((anchor, window.positive_id, window.taken, row_id,
                                    window.score, score))
            names = [column.split()[0] for column in RESULT.split(", ")]
            types = [pa.int32() if name == "rank" else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)], names)

    return stream.select("anchor_id", "id", "score", "negative").mapInArrow(open_windows, RESULT)

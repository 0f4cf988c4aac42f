"""Exact top-k search by inner product with MaxScore.

Components are terms, and a term's postings are the rows where it is not zero.  What a term
can add to a query's score is bounded by its greatest or smallest weight.  The terms of a
query with the largest bounds are essential: a row in none of their postings cannot reach the
k-th best score known so far.  Their postings are traversed; the remaining terms are only
probed for rows that can still compete.  Every shard of the index gives its k best rows,
which are then merged.

The search is exact.  Dense vectors stand in the postings of every term, so there the saving
is only in the probes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.vector_shards import as_matrix, one_per_id, scan_shards

# Rows of a shard that are scored in full for a first k-th best score.
SEED_ROWS = 512


class Postings:
    """The postings of one shard, whose rows are in order of id."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.rows, self.values = [], []
        for column in weights.T:
            rows = np.flatnonzero(column)
            self.values.append(column[rows])
            self.rows.append(slice(None) if len(rows) == len(ids) else rows)
        self.highest = np.array([v.max(initial=0) for v in self.values], np.int64)
        self.lowest = np.array([v.min(initial=0) for v in self.values], np.int64)

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but those with the query's own id."""
        query = query[:len(self.rows)]
        bounds = np.maximum(query * self.highest[:len(query)], query * self.lowest[:len(query)])
        terms = np.argsort(-bounds, kind="stable")
        terms = terms[query[terms] != 0]
        # What the terms from each place on can add together.
        rest = np.concatenate((np.cumsum(bounds[terms][::-1])[::-1], [0]))
        least = self._seed(own_id, query, k)
        essential = len(terms) if least is None else int(np.sum(rest[:-1] >= least))
        score = np.zeros(len(self.ids), np.int64)
        met = np.zeros(len(self.ids), bool)
        for term in terms[:essential]:
            score[self.rows[term]] += query[term] * self.values[term]
            met[self.rows[term]] = True
        if least is None or least <= 0:
            met[:] = True  # a row without any term of the query scores 0
        met &= self.ids != own_id
        at = np.flatnonzero(met)
        score = score[at]
        for place in range(essential, len(terms)):
            competes = score + rest[place] >= least
            at, score = at[competes], score[competes]
            score = score + query[terms[place]] * self.weights[at, terms[place]]
        if len(at) > k:
            kth = np.partition(score, len(score) - k)[len(score) - k]
            at, score = at[score >= kth], score[score >= kth]
        best = np.argsort(-score, kind="stable")[:k]
        return self.ids[at[best]], score[best]

    def _seed(self, own_id: int, query: np.ndarray, k: int) -> int | None:
        """The k-th best score among the first rows, or None if there are fewer."""
        scores = self.weights[:SEED_ROWS, :len(query)] @ query
        scores = scores[self.ids[:SEED_ROWS] != own_id]
        return int(np.partition(scores, len(scores) - k)[len(scores) - k]) \
            if len(scores) >= k else None


def search_top_k(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``index`` with the greatest inner product.

    Both tables hold (id, weights) with whole numbers as weights, whose products must fit into
    64 bits.  Ties go to the smaller id.  Rows with a query's own id are not among its results,
    and fewer than ``k`` others are all returned.  Rows without an id or weights take no part.
    Repeated index rows are results of their own; of queries that share an id, one is answered.
    Vectors of different length are compared as if the shorter one ended in zeros.  An empty
    table gives no rows.
    """
    given = F.col("id").isNotNull() & F.col("weights").isNotNull()
    queries = one_per_id(queries.where(given).select("id", "weights"))

    def scan(shard: pa.Table):
        postings = Postings(shard["id"].to_numpy(), as_matrix(shard["weights"]))

        def answer(asked: pa.Table) -> dict:
            own_ids = asked["id"].to_numpy()
            found = [postings.search(own_id, query, k)
                     for own_id, query in zip(own_ids, as_matrix(asked["weights"]))]
            return {"query_id": np.repeat(own_ids, [len(ids) for ids, _ in found]),
                    "id": np.concatenate([ids for ids, _ in found]),
                    "score": np.concatenate([scores for _, scores in found])}
        return answer

    found = scan_shards(index.where(given).select("id", "weights"), queries,
                        "query_id long, id long, score long", scan)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))

"""Exact nearest-neighbour search against a brute-force scan, on small built rows."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from carelens.operators import knn
from carelens.operators.knn import approx_knn, exact_knn, within_limit


def brute_force(queries, candidates, k, exclude_self=False):
    """Best k (distance, key) per query by squared L2, ties to the smaller key."""
    out = {}
    for qk, qv in queries:
        if qv is None or any(x is None or math.isnan(x) for x in qv):
            continue
        scored = []
        for ck, cv in candidates:
            if cv is None or len(cv) != len(qv) or any(x is None or math.isnan(x) for x in cv):
                continue
            if exclude_self and ck == qk:
                continue
            scored.append((sum((a - b) ** 2 for a, b in zip(qv, cv)), ck))
        scored.sort()
        if scored:
            out[qk] = scored[:k]
    return out


def as_table(df, key, ckey):
    got = {}
    for r in df.orderBy(key, "rank").collect():
        got.setdefault(r[key], []).append((r["distance"], r[ckey]))
    return got


def assert_same_hits(got, want):
    assert set(got) == set(want)
    for qk in want:
        assert [c for _, c in got[qk]] == [c for _, c in want[qk]], qk
        for (gd, _), (wd, _) in zip(got[qk], want[qk]):
            assert math.isclose(gd, wd, rel_tol=1e-9, abs_tol=1e-9)


def _vectors(n, dim, seed):
    rng = random.Random(seed)
    return [[rng.choice([-1.0, 0.0, 0.5, 1.0]) for _ in range(dim)] for _ in range(n)]


ODD_CANDIDATES = [
    (1, [0.0, 0.0, 0.0]),
    (2, [1.0, 0.0, 0.0]),
    (3, [1.0, 0.0, 0.0]),           # a tie with 2: the smaller key ranks first
    (4, None),                      # no vector: never a hit
    (5, [float("nan"), 0.0, 0.0]),  # NaN element: never a hit
    (6, [0.0, 1.0]),                # another dimension: never compared with 3-d queries
    (7, [0.0, 0.0, 2.0]),
]
ODD_QUERIES = [(10, [1.0, 0.0, 0.0]), (11, [0.0, 1.0]), (12, None), (13, [0.0, 0.0, 1.0])]


@pytest.mark.parametrize("broadcast_bytes", [0, 64 * 1024 * 1024])
def test_odd_rows_match_brute_force(spark, broadcast_bytes):
    q = spark.createDataFrame(ODD_QUERIES, "qid long, embedding array<double>")
    c = spark.createDataFrame(ODD_CANDIDATES, "cid long, embedding array<double>")
    got = as_table(exact_knn(q, c, "qid", ["cid"], k=3, block_rows=2,
                             broadcast_bytes=broadcast_bytes), "qid", "cid")
    assert_same_hits(got, brute_force(ODD_QUERIES, ODD_CANDIDATES, 3))


@pytest.mark.parametrize("broadcast_bytes", [0, 64 * 1024 * 1024])
def test_self_join_matches_brute_force(spark, broadcast_bytes):
    rows = list(enumerate(_vectors(120, 6, seed=3)))
    q = spark.createDataFrame(rows, "qid long, embedding array<double>")
    c = spark.createDataFrame(rows, "cid long, embedding array<double>")
    got = as_table(exact_knn(q, c, "qid", ["cid"], k=5, block_rows=16, exclude_self=True,
                             broadcast_bytes=broadcast_bytes), "qid", "cid")
    assert_same_hits(got, brute_force(rows, rows, 5, exclude_self=True))


def test_every_pair_of_blocks_meets_on_separate_partitions(spark):
    rows = list(enumerate(_vectors(120, 6, seed=9)))
    q = spark.createDataFrame(rows, "qid long, embedding array<double>")
    c = spark.createDataFrame(rows, "cid long, embedding array<double>")
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    # Adaptive execution would bring a table this small together in one partition.
    spark.conf.set(adaptive, "false")
    try:
        got = as_table(exact_knn(q, c, "qid", ["cid"], block_rows=16, exclude_self=True,
                                 broadcast_bytes=0), "qid", "cid")
    finally:
        spark.conf.set(adaptive, before)
    assert_same_hits(got, brute_force(rows, rows, 5, exclude_self=True))


def test_candidates_pass_held_queries_in_portions(monkeypatch):
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((3000, 8)).astype(np.float32)
    rows[1500:1600] = rows[:100]
    keys = pa.array(np.arange(len(rows)))
    batches = [pa.record_batch({"cid": keys[s:s + 100], "_v": pa.array(list(rows[s:s + 100]))})
               for s in range(0, len(rows), 100)]
    sizes, top_k = [], knn.tiled_top_k
    monkeypatch.setattr(knn, "PORTION_VALUES", 8 * 250)
    monkeypatch.setattr(knn, "tiled_top_k",
                        lambda *args: sizes.append(len(args[3])) or top_k(*args))
    best = knn._nearest_passing(keys, rows, iter(batches), ["cid"], 5, 64, "cid")
    assert max(sizes) == 300
    got = best["cid"].to_numpy().reshape(len(rows), 5)
    for q in range(0, len(rows), 50):
        distance = ((rows.astype(np.float64) - rows[q]) ** 2).sum(1)
        distance[q] = np.inf
        assert list(got[q]) == list(np.lexsort((np.arange(len(rows)), distance))[:5])


def test_fewer_candidates_than_k(spark):
    q = spark.createDataFrame([(1, [0.0, 0.0])], "qid long, embedding array<double>")
    c = spark.createDataFrame([(5, [1.0, 1.0]), (6, [0.5, 0.0])], "cid long, embedding array<double>")
    hits = exact_knn(q, c, "qid", ["cid"], k=5).orderBy("rank").collect()
    assert [(h.rank, h.cid) for h in hits] == [(1, 6), (2, 5)]


def test_limit_keeps_exact_bound(spark):
    q = spark.createDataFrame([(1, [0.0])], "qid long, embedding array<double>")
    c = spark.createDataFrame([(5, [1.8 ** 0.5]), (6, [1.5])], "cid long, embedding array<double>")
    hits = within_limit(exact_knn(q, c, "qid", ["cid"], k=5), 1.8000000001).collect()
    assert [h.cid for h in hits] == [5]


def test_approximate_search_recall(spark):
    rows = list(enumerate(_vectors(1500, 8, seed=11)))
    df = spark.createDataFrame(rows, "id long, embedding array<double>")
    want = brute_force(rows, rows, 5, exclude_self=True)
    got = as_table(approx_knn(df, "id", k=5, block_rows=64), "id", "neighbor")
    hits = sum(len({c for _, c in got.get(q, [])} & {c for _, c in want[q]}) for q in want)
    # Equal distances make several neighbour sets correct; count a hit by distance too.
    by_distance = sum(
        sum(1 for d, _ in got.get(q, []) if d <= want[q][-1][0] + 1e-12) for q in want)
    assert max(hits, by_distance) / (5 * len(want)) >= 0.8
    for q, found in got.items():
        assert len(found) <= 5 and all(c != q for _, c in found)


def test_approximate_search_measures_its_recall(spark):
    """Vectors around a few centres, enough of them that blocks are smaller than the table."""
    rng = random.Random(5)
    centres = _vectors(40, 16, seed=6)
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, embedding array<double>")
    exact = exact_knn(df, df.withColumnRenamed("id", "neighbor"), "id", ["neighbor"],
                      exclude_self=True).select("id", "neighbor")
    found = approx_knn(df, "id").select("id", "neighbor")
    assert found.join(exact, ["id", "neighbor"]).count() >= 0.9 * exact.count()


@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e20])
def test_only_near_pairs_are_measured_exactly(monkeypatch, scale):
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((3000, 16)) * scale
    rows[7, 3] = np.inf
    rows[20:30] = rows[19]
    keys, measured = np.arange(len(rows)), []
    exact = knn._squared_distances
    monkeypatch.setattr(knn, "_squared_distances",
                        lambda Q, C, qi, ci: measured.append(len(qi)) or exact(Q, C, qi, ci))
    query, found, _ = knn.tiled_top_k(keys, rows, [keys], rows, 5, keys, tile=500)
    for q in range(0, len(rows), 7):
        distance = ((rows - rows[q]) ** 2).sum(1) if q != 7 else np.full(len(rows), np.inf)
        distance[[q, 7]] = np.inf
        want = np.lexsort((keys, distance))[:5] if q != 7 else []
        assert list(found[query == q]) == list(want)
    if scale == 1.0:
        # With six tiles of candidates, 5 in each would make 30 a query.
        assert sum(measured) < 20 * len(rows)


def test_approximate_search_without_clusters_compares_few_pairs(spark, monkeypatch):
    rng = np.random.default_rng(12)
    rows = rng.standard_normal((4000, 16))
    rows[::10] = rows[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)],
                               "id long, embedding array<double>")
    asked, exact = [], knn.exact_knn
    monkeypatch.setattr(knn, "exact_knn",
                        lambda q, *args, **kw: asked.append(q.count()) or exact(q, *args, **kw))
    monkeypatch.setattr(knn, "DEFAULT_BLOCK_ROWS", 64)
    monkeypatch.setattr(knn, "ROWS_PER_COPY", 0, raising=False)
    got = as_table(approx_knn(df, "id"), "id", "neighbor")
    assert max(asked) <= knn.RECALL_SAMPLE
    found = 0
    for q in range(len(rows)):
        distance = ((rows - rows[q]) ** 2).sum(1)
        distance[q] = np.inf
        want = list(np.lexsort((np.arange(len(rows)), distance))[:5])
        ids = [c for _, c in got[q]]
        assert q % 10 or ids == want
        found += len(set(ids) & set(want))
    assert found >= 0.9 * 5 * len(rows)


def test_search_holds_no_second_copy_of_the_queries():
    rng = np.random.default_rng(3)
    queries = rng.standard_normal((40_000, 256), dtype=np.float32)
    rows = queries[:300].copy()
    tracemalloc.start()
    try:
        found = knn.tiled_top_k(np.arange(len(queries)), queries, [np.arange(len(rows))], rows, 1,
                                tile=256)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(found[1][:300]) == list(range(300))
    assert peak < queries.nbytes

"""Top-k search and hard negatives against brute force."""

import random

import pytest

from carelens.llm import hard_negatives, max_score, vector_shards

SCHEMA = "id bigint, label bigint, weights array<bigint>, query_id string, score string"


def made_up_vectors(n, width, spread, zeros):
    random.seed(n)
    return [(k, random.randrange(3), [0 if random.random() < zeros else random.randint(-spread, spread)
                                      for _ in range(width)], "q", None) for k in range(n)]


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(vector_shards, "SHARD_ROWS", 90)
    monkeypatch.setattr(max_score, "SEED_ROWS", 20)


@pytest.mark.parametrize("width, spread, zeros", [(8, 3, 0.0), (30, 40, 0.9), (3, 1, 0.5)])
def test_top_k_equals_brute_force(spark, small_shards, width, spread, zeros):
    rows = made_up_vectors(400, width, spread, zeros)
    odd = [(None, 0, [1] * width, "", ""), (500, None, None, "", ""), (501, 0, [9], "", ""),
           (502, 0, [], "", ""), rows[1], rows[1]]
    index = spark.createDataFrame(rows + odd, SCHEMA)
    found = max_score.search_top_k(index, index.where("id % 20 = 0 or id = 501"), 7).collect()
    usable = [r for r in rows + odd if r[0] is not None and r[2] is not None]
    expected = set()
    for query in usable:
        if query[0] % 20 == 0 or query[0] == 501:
            best = sorted((-product(query[2], r[2]), r[0]) for r in usable if r[0] != query[0])
            expected |= {(query[0], rank, i, -s) for rank, (s, i) in enumerate(best[:7], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_top_k_of_few_rows(spark):
    index = spark.createDataFrame(made_up_vectors(3, 2, 5, 0), SCHEMA)
    assert max_score.search_top_k(index, index, 20).count() == 6
    assert max_score.search_top_k(index, index.limit(0), 20).collect() == []
    assert max_score.search_top_k(index.limit(0), index, 20).collect() == []


def brute_force_negatives(rows, anchors):
    found = set()
    for a_id, a_label, a_weights, *_ in anchors:
        ranked = sorted((-product(a_weights, r[2]), r[0], r[1]) for r in rows if r[0] != a_id)
        for s, positive, _ in [r for r in ranked if r[2] == a_label][:5]:
            inside = [(i, -t) for t, i, label in ranked
                      if label != a_label and 30 * -s <= 100 * -t <= 90 * -s]
            found |= {(a_id, positive, rank, i, -s, t)
                      for rank, (i, t) in enumerate(inside[:10], 1)}
    return found


@pytest.mark.parametrize("width, spread", [(8, 3), (20, 200), (2, 1)])
def test_hard_negatives_equal_brute_force(spark, small_shards, width, spread):
    rows = made_up_vectors(500, width, spread, 0.1)
    odd = [(None, 0, [1] * width, "", ""), (900, None, [1] * width, "", ""), (901, 0, None, "", "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, table.where("id % 25 = 0")).collect()
    expected = brute_force_negatives(rows, [r for r in rows if r[0] % 25 == 0])
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_hard_negatives_of_few_or_repeated_rows(spark):
    rows = [(1, 0, [1], "", ""), (2, 0, [10], "", ""), (2, 0, [10], "", ""), (3, 1, [5], "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, table.where("id = 1")).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 10, 5)] * 2
    assert hard_negatives.mine_hard_negatives(table, table.limit(0)).collect() == []
    assert hard_negatives.mine_hard_negatives(table.limit(0), table).collect() == []

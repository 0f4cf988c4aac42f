"""Exact copies, near copies and recurring lines against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from carelens.llm import exact_dedup, jaccard_join, line_templates
from carelens.llm.components import connected_components
from carelens.llm.set_sketches import may_link, sketches
from tests.llm.odd_rows import TEXTS, no_documents, odd_documents


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_exact_duplicates_of_odd_rows(spark, keep, best):
    docs = odd_documents(spark).repartition(5)
    ids = {}
    for row in docs.collect():
        ids.setdefault(row["text"] or "", []).append(row["doc_id"])
    found = exact_dedup.exact_duplicates(docs, keep=keep, fan_in=2).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        same = ids[(TEXTS[row["doc_id"]] if row["doc_id"] is not None else "") or ""]
        keep_id = best(i for i in same if i is not None)
        assert (row["keep_id"], row["group_size"]) == (keep_id, len(same))
        assert row["doc_id"] == keep_id or not row["kept"]
    # Also of repeated rows one stays.
    kept = [row["text_sha256"] for row in found if row["kept"]]
    assert len(kept) == len(set(kept)) == len(ids)
    assert exact_dedup.exact_duplicates(no_documents(spark)).collect() == []


def test_a_text_of_a_third_of_all_rows_is_dealt_over_tasks(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 == 0, "the same").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_dedup.exact_duplicates(docs.repartition(6), fan_in=2)
    sizes = found.where("group_size = 1000").groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in sizes) == 1000
    assert found.where("kept").count() == 2001
    assert found.where("group_size = 1000 and keep_id = 2997").count() == 1000


def test_lines_that_share_only_their_layout_do_not_meet():
    rng = np.random.default_rng(3)
    tokens = np.tile(np.arange(13, dtype=np.uint64), (500, 1))  # 8 constant words, 5 own ones
    tokens[:, 8:] = 100 + np.arange(2500).reshape(500, 5)
    counts = np.bincount(tokens.ravel().astype(np.int64), minlength=line_templates.BUCKETS)
    keys = line_templates.rare_keys(tokens, counts)
    assert len(np.unique(keys)) == keys.size
    # Any line with three other words still shares a key with the one that it comes from.
    for row in tokens[:50]:
        changed = row.copy()
        changed[rng.choice(13, 3, replace=False)] += np.uint64(5000)
        one, other = line_templates.rare_keys(np.stack([row, changed]), counts)
        assert set(one) & set(other)


def brute_force_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        n = min(size, len(words)) or 1
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)})
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("size, percent, block", [(5, 80, 1024), (3, 90, 1024), (2, 60, 6)])
def test_similar_groups_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    base = [f"w{k * 7 % 83}" for k in range(90)]
    texts = list(TEXTS[:6])
    for k in range(40):  # chains of small edits, each text one edit from some others
        words = list(base)
        for step in range(k % 9):
            words[(11 * step + k) % 90] = f"new{(step + k) % 13}"
        texts.append(" ".join(words[: 90 - k % 4]))
    texts += ["a b c", "a b c", "A b  c", "a b", "a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in jaccard_join.similar_groups(docs, size, percent).collect()}
    assert found == brute_force_groups(texts, size, percent)


def test_similar_groups_of_odd_rows(spark):
    found = jaccard_join.similar_groups(odd_documents(spark)).collect()
    assert len(found) == len(TEXTS) + 2
    assert {r["component_id"] for r in found if r["doc_id"] in (0, 7, 8)} == {0}
    assert {(r["doc_id"], r["component_id"]) for r in found if r["n_shingles"] == 0} == {
        (1, 1), (2, 2), (3, 3), (13, 13), (None, None)}
    assert jaccard_join.similar_groups(no_documents(spark)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(99, 98), (5, 5)],
                                  "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 98: 98, 99: 98}


def test_recurring_lines_go_from_all_but_the_first_text(spark):
    common = "All content of this page may change without any further notice to its many readers"
    rows = [(1, f"first of its kind here\n{common}"), (2, f"{common}\nsecond text has other words"),
            (3, "Page 3 of 10 was printed here\nthird text stands alone too"),
            (4, "Page 4 of 12 was printed here\nfourth text stands alone as well"),
            (5, f"short line\n{common.replace('many', 'few')}"), (6, "short line\nsixth is fine by me"),
            (7, "a copy of a whole text\nstays as it is"), (8, "a copy of a whole text\nstays as it is"),
            (9, None), (10, "")]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows],
                                 "doc_id bigint, text string, places string, text_key int")
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(
        docs, count_into="n_dropped").collect()}
    assert {k: r["text"] for k, r in found.items()} == {
        **dict(rows), 2: "second text has other words", 4: "fourth text stands alone as well",
        5: "short line"}
    assert [found[k]["n_dropped"] for k in range(1, 11)] == [0, 1, 0, 1, 1, 0, 0, 0, 0, 0]
    assert all((r["places"], r["text_key"]) == ("x", 7) for r in found.values())


def dropped_lines(spark, lines):
    docs = spark.createDataFrame(
        [(k, f"{line}\nown{k}") for k, line in enumerate(lines)], "doc_id bigint, text string")
    return {r["doc_id"] for r in line_templates.drop_recurring_lines(
        docs, count_into="n_dropped").collect() if r["n_dropped"]}


def test_long_lines_recur_with_a_quarter_of_their_words_changed(spark):
    words = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(63)]

    def changed(n, by):
        return " ".join(f"{w}{by}" if 3 <= k < 3 + n else w for k, w in enumerate(words))

    lines = [" ".join(words), changed(3, "x"), changed(15, "y"), changed(16, "z")]
    assert dropped_lines(spark, lines) == {1, 2}


def test_more_documents_never_reduce_what_is_dropped(spark):
    lines = [f"This page was written by {name} for the {topic} desk of our paper" for name, topic in
             [("Anna", "sports"), ("Bob", "news"), ("Anna", "news"), ("Bob", "sports")]]
    for n in range(1, 5):
        assert dropped_lines(spark, lines[:n]) == set(range(1, n))


def test_recurring_lines_equal_brute_force(spark):
    # Lines of one leaf that agree with some earlier ones, often not with the first.
    rng = random.Random(5)
    lines = [" ".join(["one", "two", "three", *(rng.choice("abc") for _ in range(9))])
             for _ in range(150)]
    expected = {k for k, line in enumerate(lines) if any(
        sum(a != b for a, b in zip(line.split(), other.split())) <= 2 for other in lines[:k])}
    assert 0 < len(expected) < 149
    assert dropped_lines(spark, lines) == expected


def test_lines_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert line_templates.drop_recurring_lines(docs).exceptAll(docs).count() == 0
    assert line_templates.drop_recurring_lines(no_documents(spark)).collect() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_sketches_rule_out_no_link(percent):
    rng = np.random.default_rng(percent)
    base = rng.integers(0, 1 << 63, 400, np.uint64)
    sets = []
    for _ in range(60):
        kept = base[rng.random(400) < rng.choice([0.5, 0.9, 0.97])]
        sets.append(np.unique(np.append(kept, rng.integers(0, 1 << 63, 9, np.uint64))))
    sets.sort(key=len)
    sizes = np.array([len(s) for s in sets])
    bits, words = sketches(np.concatenate(sets), sizes)
    found = [part.tobytes() for part in np.split(bits, np.cumsum(words)[:-1])]
    group = may_link(found, sizes, percent)
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            overlap = len(np.intersect1d(one, other))
            if 100 * overlap >= percent * (len(one) + len(other) - overlap):
                assert group[i] == group[j]
    assert len(set(group)) > 1

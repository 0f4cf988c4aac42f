"""Phrase mining against a plain count."""

import random
import re
from collections import Counter

import pytest

from carelens.llm import phrase_mining
from tests.llm.odd_rows import TEXTS, no_documents, odd_documents

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_phrases(rows, max_words, min_count, inside_percent, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[k:k + size]))
                              for k in range(len(words) - size + 1))
    candidates = {key: f for key, f in counts.items() if len(key[1]) > 1 and f >= min_count}
    around = Counter()
    for (lang, words), f in candidates.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                inner = lang, words[k:k + size]
                around[inner] = max(around[inner], f)
    found = {}
    for (lang, words), a in candidates.items():
        if 100 * around[lang, words] >= inside_percent * a:
            continue
        score, _, left, right = min(
            (1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
             counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        found.setdefault(lang, []).append(
            (-score, -a, " ".join(words).encode(), left, right, totals[lang]))
    return {(lang, rank, phrase.decode(), -a, left, right, n, -score)
            for lang, rows in found.items()
            for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("max_words, top", [(3, 2000), (2, 5), (4, 40)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, max_words, top):
    monkeypatch.setattr(phrase_mining, "COUNT_BYTES", 3_000)
    monkeypatch.setattr(phrase_mining, "HOT_SHARE", 1 / 30)
    random.seed(7)
    vocabulary = ["the", "The", "of", "new", "york", "éà", "中文", "city", "tax", "a\x00b", "x" * 300]
    rows = [(None, None), (None, ""), ("en", "  \t\n"), ("und", "new york. new\tyork  city"), ("", "a b")]
    passage = "the new york city tax office of the city, of the new york state tax board"
    for k in range(150):
        words = random.choices(vocabulary, [30, 5, 20, 8, 8, 5, 4, 6, 5, 2, 1], k=random.randrange(1, 60))
        text = "".join(w + random.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in words)
        rows.append((random.choice(["en", "en", "fr", None, "und"]), text + passage * (k % 3 == 0)))
    rows += [rows[-1]] * 12 + [("en", "of " * 5_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = phrase_mining.mine_phrases(docs, max_words, 10, 50, top).select(*COLUMNS).collect()
    expected = plain_phrases(rows, max_words, 10, 50, top)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_phrases_of_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("id", "lang")
    found = {r["phrase"]: r["a"] for r in phrase_mining.mine_phrases(docs, min_count=2).collect()}
    assert found["the cat sat"] == 4 and found["word number word"] == 39_999
    assert phrase_mining.mine_phrases(
        no_documents(spark).withColumnRenamed("id", "lang")).collect() == []


def test_equal_passages_become_equal_chunks():
    passage = "one two three four five six seven eight nine ten eleven twelve " * 20
    _, chunks, _ = phrase_mining.chunk_texts([f"{start} {passage}" for start in TEXTS if start], 2)
    assert len(set(chunks.to_pylist())) < len(chunks) / 4

"""Quality rules, classifiers, license notices and source mixing."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import (language_id, license_scan, license_wording, ngrams, quality_classifier,
                          quality_rules, queries, source_mixing)
from tests.llm.odd_rows import TEXTS, no_documents, odd_documents


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    times = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}))


def test_text_counts_equal_plain_python(spark):
    texts = [*TEXTS, "a b c d e f a b c d e", "a a a a a a a", "x #1 <b>\nx #1 <b>\n \n \n",
             "a b c d e " * 3 + "q " * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in docs.select("doc_id", quality_rules.text_counts(F.col("text")).alias("c")).collect():
        assert tuple(row["c"])[:5] == counts_by_hand(texts[row["doc_id"]]), texts[row["doc_id"]][:50]


def test_rules_learn_to_reject_junk(spark):
    prose = "The weather was fine and {} people went for a walk along the river, as one does. " * 6
    junk = "BUY!!! ### NOW $$$ {} *** WOW!!! %%% " * 12
    docs = spark.createDataFrame(
        [(k, (junk if k % 5 == 0 else prose).format(*[f"p{k}x{j}" for j in range(12)]))
         for k in range(100)], "doc_id int, text string")
    counts = quality_rules.text_counts(F.col("text"))
    model = quality_rules.fit_rules(docs, counts)
    kept = {r["doc_id"] for r in docs.where(quality_rules.judge(counts, model)).collect()}
    assert all(k % 5 for k in kept)
    assert quality_rules.fit_rules(no_documents(spark), counts).good_share == 0.8


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_language_of_held_out_documents(spark, documents):
    held_out = language_id.id_remainder("doc_id", 4) == 2
    model = language_id.fit_languages(documents.where(~held_out))
    found = language_id.identify_languages(documents.where(held_out), model)
    right = found.join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.93
    odd = {r["doc_id"]: r for r in language_id.identify_languages(odd_documents(spark), model).collect()}
    assert all(odd[k]["lang_pred"] == "und" for k in (None, 1, 2, 3, 6, 12))
    assert not odd[9]["accepted"]
    empty = language_id.fit_languages(documents.where("false"))
    assert {r["lang_pred"] for r in language_id.identify_languages(
        odd_documents(spark), empty).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, documents):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    held_out = language_id.id_remainder("doc_id", 5) == 0
    model = quality_classifier.fit_quality(documents, labels.where(~held_out))
    found = quality_classifier.score_quality(documents, model).join(labels.where(held_out), "doc_id")
    right = found.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.9
    scores = [r["score"] for r in quality_classifier.score_quality(odd_documents(spark), model).collect()]
    assert len(scores) == len(TEXTS) + 2 and all(0 <= s <= 1 for s in scores)
    unlabelled = quality_classifier.fit_quality(documents, labels.where("false"))
    assert unlabelled.score("any text") == pytest.approx(0.5)


def test_license_notices(spark):
    texts = ["Released UNDER the MIT License.", "Apache License, Version 2.0", "cc-by-nc CC BY\nNC",
             "GNU General Public License, version 3", "under the new mit license",
             "Copyright (c) 2020 Jane Doe. All rights reserved", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r for r in license_scan.find_notices(docs).collect()}
    notices = [[(n["label"], n["first_word"]) for n in found[k]["notices"] if n["phrase"]]
               for k in range(8)]
    assert notices == [[("mit", 1)], [("apache-2", 0)], [("cc-by-nc", 0), ("cc-by-nc", 3)],
                       [], [], [], [], []]
    assert [n["label"] for k in (3, 5) for n in found[k]["notices"]] == ["gpl-3", "all-rights-reserved"]
    assert found[0]["n_words"] == 5 and found[6]["n_words"] == 0
    assert license_scan.find_notices(odd_documents(spark)).count() == len(TEXTS) + 2


def found_labels(text):
    found = license_scan.Scanner(license_scan.TEMPLATES).scan(text)[1]
    return {(t.label, t.whole) for t, *_ in found}


def test_a_license_is_found_by_its_whole_wording_only():
    for label, markup in license_wording.WHOLE:
        text = re.sub(r"\{\d+-\d+\}", "Jane Doe", markup.replace("[", "").replace("]", ""))
        assert (label, True) in found_labels(text)
        words = text.split()
        words[-3] = "altered"
        assert (label, True) not in found_labels(" ".join(words))
    assert not found_labels("Permission is hereby granted, free of charge, to any person "
                            "obtaining a copy, to read it on Sundays")


def test_names_of_license_variants():
    for text, label in {
            "Creative Commons Attribution 4.0 International License": "cc-by",
            "Creative Commons Attribution-NonCommercial License": "cc-by-nc",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License":
                "cc-by-nc-sa",
            "Attribution-ShareAlike 4.0 International License": "cc-by-sa",
            "Attribution-NonCommercial-NoDerivs 3.0 Unported License": "cc-by-nc-nd",
            "GNU Lesser General Public License, version 2.1": "lgpl-2.1",
            "GNU Affero General Public License version 3": "agpl-3",
            "Mozilla Public License, v. 2.0": "mpl-2"}.items():
        assert {found for found, _ in found_labels(text)} == {label}, text


def test_optional_and_replaceable_words():
    automaton = license_scan.Automaton(license_scan.Template("x", "by [the] {1-2} inc"))
    match = lambda text: automaton.match([w.encode() for w in text.split()], 0)
    assert [match(t) for t in ("by the acme inc", "by acme inc", "by inc", "by the big acme inc",
                               "by the very big acme inc")] == [4, 3, 0, 5, 0]


def test_raking_meets_all_targets():
    tokens = np.array([[500.0, 100.0], [200.0, 300.0]])
    taken = source_mixing.rake(tokens, [np.array([0.4, 0.6]), np.array([0.5, 0.5])], 0.5)
    assert taken.sum(axis=1) == pytest.approx([220, 330], rel=1e-3)
    assert taken.sum(axis=0) == pytest.approx([275, 275], rel=1e-3)
    assert (taken <= tokens + 1e-9).all()


def test_drawn_tokens_follow_the_targets(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "case when id % 3 = 0 then 'hot' when id % 7 = 0 then null else 'rest' end source",
        "if(id % 2 = 0, 'en', 'de') lang")
    chance = source_mixing.draw_probability(
        docs, {c: F.col(c) for c in ("source", "lang")},
        {"source": {"hot": 0.1}, "lang": {"en": 0.6, "de": 0.4}}, F.lit(5), 0.3)
    drawn = docs.where(source_mixing.is_drawn(docs, chance))
    n = drawn.count()
    assert n == pytest.approx(6_000, rel=0.05)
    assert drawn.where("source = 'hot'").count() == pytest.approx(n * 0.1, rel=0.15)
    assert drawn.where("lang = 'en'").count() == pytest.approx(n * 0.6, rel=0.06)
    nothing = docs.where("false")
    none = source_mixing.draw_probability(nothing, {"lang": F.col("lang")}, {"lang": {"en": 1.0}},
                                          F.lit(1), 0.5)
    assert nothing.where(source_mixing.is_drawn(nothing, none)).count() == 0


def test_mixture_holds_every_language_and_limits_any_hot_source(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'blog', concat('site', id % 37)) source",
        "get(array('en', 'en', 'en', 'de', 'fr', 'es', 'it', null), cast(hash(id) & 7 as int)) lang",
        "'some words of plain text' text")
    drawn = docs.where(source_mixing.is_drawn(docs, queries.chance_in_mixture(docs)))
    n = drawn.count()
    assert n == pytest.approx(10_000, rel=0.15)
    assert drawn.where("source = 'blog'").count() == pytest.approx(n * 0.1, rel=0.15)
    assert drawn.where("lang = 'it'").count() > 50 and drawn.where("lang is null").count() > 50


def test_limited_sources_still_fill_the_sample(spark):
    docs = spark.range(1000).selectExpr("case when id < 600 then 'a' when id < 960 then 'b' "
                                        "when id < 980 then 'c' end source")
    found = source_mixing.limited_targets(docs, F.col("source"), F.lit(1), 0.1, 0.5)
    assert found == pytest.approx({"a": 0.46, "b": 0.46})
    assert source_mixing.limited_targets(docs.where("false"), F.col("source"), F.lit(1), 0.1, 0.5) == {}


def test_a_repeated_id_gives_one_row_of_the_sample(spark):
    same = spark.createDataFrame([(7, f"some text {k}", "en", 1) for k in range(300)],
                                 "doc_id bigint, text string, lang string, quality int")
    chosen = same.select(F.col("doc_id").alias("id"), "lang")
    texts = same.select(F.col("doc_id").alias("id"), "text")
    assert ngrams.one_text_per_id(texts, chosen, "lang").count() == 1
    model = language_id.fit_languages(same)
    assert model.languages == ["en"]
    assert [model.predict(text)[0] for text in ("² ½ Ⅷ ①", "ª", None, "some")] == [
        "und", "en", "und", "en"]

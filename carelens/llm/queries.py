"""The operators of this package applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet`` (and
``labels.parquet``), and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import (byte_bpe, exact_dedup, hard_negatives, jaccard_join, language_id,
                          license_scan, line_templates, max_score, mixture, phrase_mining,
                          piece_counts, quality_classifier, quality_rules, source_mixing)
from carelens.llm.vector_shards import is_finite, whole_weights
from carelens.session import new_run_dir
from carelens.sources.tables import read_table

DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules.

    The counts are written once to the shared run folder: estimation and judgement read
    them there instead of going over the texts twice.
    """
    docs = read_table(spark, tables_dir, DOCUMENTS)
    path = new_run_dir(spark, "quality-counts")
    docs.select("doc_id", quality_rules.text_counts(F.col("text")).alias("counts")) \
        .write.parquet(path)
    counted, counts = spark.read.parquet(path), F.col("counts")
    model = quality_rules.fit_rules(counted, counts)
    return counted.select(
        "doc_id", *[counts[c].alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality_rules.fails_base(counts).alias("base_failed"),
        quality_rules.judge(counts, model).alias("kept"),
        model.posterior(quality_rules.rule_votes(counts)).alias("p_good"))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each distinct text: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, DOCUMENTS))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    held_out = language_id.id_remainder("doc_id", 4) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def scan_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = license_scan.find_notices(read_table(spark, tables_dir, DOCUMENTS))
    phrases = F.filter("notices", lambda x: x["phrase"])
    starts = F.transform(phrases, lambda x: x["first_word"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(notices, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["coverage"])), F.lit(0.0))
        .alias("score"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, DOCUMENTS),
                                       tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    held_out = language_id.id_remainder("doc_id", 5) == 0
    model = quality_classifier.fit_quality(
        docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it is over the limit."""
    counted = piece_counts.count_tokens(
        read_table(spark, tables_dir, DOCUMENTS), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 90 %."""
    return jaccard_join.similar_groups(
        read_table(spark, tables_dir, DOCUMENTS), words=3, percent=90)


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur in other documents."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, count_into="n_dropped")


def chance_in_mixture(docs: DataFrame) -> Column:
    """The probability of each document in the training mixture."""
    columns = {"source": F.col("source"), "lang": F.col("lang"),
               "topic": source_mixing.topic_of(F.col("text"), mixture.TOPICS)}
    tokens = source_mixing.token_estimate(F.col("text"))
    sources = source_mixing.limited_targets(
        docs, columns["source"], tokens, mixture.SOURCE_LIMIT, mixture.SHARE)
    return source_mixing.draw_probability(
        docs, columns, {"source": sources} | mixture.TARGETS, tokens, mixture.SHARE)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is in the training mixture, with its probability and size."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    chance = chance_in_mixture(docs)
    return docs.select(
        "doc_id", "source", "lang",
        source_mixing.topic_of(F.col("text"), mixture.TOPICS).alias("topic"),
        source_mixing.token_estimate(F.col("text")).alias("n_tokens"),
        chance.alias("probability"), source_mixing.is_drawn(docs, chance).alias("drawn"))


def mine_document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrase_mining.mine_phrases(read_table(spark, tables_dir, DOCUMENTS))


def search_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the greatest inner product."""
    vectors = (read_table(spark, tables_dir, EMBEDDINGS).where(is_finite("embedding"))
               .select(F.col("vec_id").alias("id"),
                       whole_weights("embedding", 64).alias("weights")))
    found = max_score.search_top_k(vectors, vectors.where(F.col("id") % 20 == 0), 20)
    return found.withColumnRenamed("id", "vec_id")


def mine_training_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for the positives of every hundredth vector.

    Every seventh vector moves to the next label, as labels would otherwise tell nothing that
    the vectors do not.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (read_table(spark, tables_dir, EMBEDDINGS).where(is_finite("embedding"))
               .select(F.col("vec_id").alias("id"), label.cast("long").alias("label"),
                       whole_weights("embedding", 256).alias("weights")))
    return hard_negatives.mine_hard_negatives(vectors, vectors.where(F.col("id") % 100 == 0))

"""Training-set preparation from visit payloads, and corpus token jobs.

``prepare_training`` joins cleaned visits to cleaned customers, orders the rows by a
seeded hash, splits them 95/5 with exact sizes, fits a first-appearance vocabulary
on the training texts and encodes both splits as token ids.

Repeated rows.  Rows that agree on the visit id and payload produce identical
output, so they are collapsed to one row with a copy count before ordering and
encoding, and expanded back to positions only at the end.  A group of copies larger
than ``MAX_COPIES_PER_PIECE`` is cut into pieces with their own hash, so a payload
repeated across a third of the table still spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.cleaning import clean_customers, clean_visits, require_columns
from carelens.operators.ranking import floor_fraction, seeded_positions
from carelens.operators.vocabulary import (build_vocabulary, encode_keyed_texts, encode_texts,
                                           tokenized)
from carelens.plans.layout import Store, run_store
from carelens.plans.retrieval import build_kb_index
from carelens.sources.tables import CUSTOMERS, VISITS, read_table, spread
from carelens.session import use_utc

SEED = 42
TRAIN_FRACTION = 0.95
# Copies of a row are numbered in two steps, so no array holds more than this many.
COPIES_PER_STEP = 10_000
ROWS_PER_BUCKET = 1_000_000


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Hash buckets for exact positions: enough that each holds about a million rows."""
    floor = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(floor, math.ceil(rows / ROWS_PER_BUCKET))


def enrich_visits(raw_visits: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Cleaned visits left-joined to cleaned customers on the exact customer id text.

    Processing times keep their full text here.  A duplicated customer id multiplies
    its visits; a visit without customer stays once with null customer columns.
    """
    visits = clean_visits(raw_visits, cut_processing_date=False)
    customers = clean_customers(raw_customers)
    return visits.join(customers, "id_cliente", "left").select(
        "id_atencion", "id_cliente", "documento_cliente", "fecha_atencion", "fecha_proceso",
        "valor_facturado", "estado", "codigo_cups", "canal_ingreso", "json_detalle",
        "documento", "fecha_registro", "segmento", "ciudad", "score_crediticio")


def prepare_training(spark: SparkSession, rows: DataFrame, store: Store, seed: int = SEED,
                     train_fraction: float = TRAIN_FRACTION, id_col: str = "id_atencion",
                     text_col: str = "json_detalle",
                     expected_rows: int | None = None) -> dict[str, object]:
    """Split, fit and encode ``rows``; write the vocabulary and the encoded splits.

    ``expected_rows`` is a rough size of ``rows`` used only to size the position
    buckets (the order and the positions do not depend on it); without it ``rows``
    is counted first.  Returns the output frames and sizes: ``encoded``
    (``split, position, id, token_ids``), ``vocabulary``, ``train_rows``,
    ``val_rows`` and ``vocab_size``.
    """
    require_columns(rows, [id_col, text_col], "training input")
    copies = rows.groupBy(id_col, text_col).agg(F.count(F.lit(1)).alias("_copies"))
    pieces = (copies
              .withColumn("_piece", F.explode(F.sequence(
                  F.lit(0), F.ceil(F.col("_copies") / COPIES_PER_STEP).cast("bigint") - 1)))
              .withColumn("_first", F.col("_piece") * COPIES_PER_STEP)
              # Every copy gets a hash of its own and so a place of its own in the order.
              .withColumn("_piece", F.explode(F.sequence("_first", F.least(
                  F.col("_first") + COPIES_PER_STEP, "_copies") - 1)))
              .withColumn("_w", F.lit(1).cast("bigint")).drop("_copies", "_first"))
    if expected_rows is None:
        expected_rows = pieces.agg(F.sum("_w")).first()[0] or 0
    placed = seeded_positions(pieces, seed, [id_col, text_col, "_piece"],
                              bucket_count(spark, expected_rows), weight=F.col("_w"),
                              position_col="_start").checkpoint(eager=True)
    total = placed.agg(F.sum("_w")).first()[0] or 0
    n_train = floor_fraction(total, train_fraction)

    # The vocabulary reads training texts in position order; a piece's first copy
    # sits at its start, so pieces starting inside the training range suffice.
    train_pieces = placed.where(F.col("_start") < n_train)
    vocabulary = build_vocabulary(train_pieces, "_start", text_col).checkpoint(eager=True)
    vocabulary.select("token", "token_id").write.mode("overwrite").parquet(store.vocabulary)

    encoded_pieces = encode_keyed_texts(placed, "_start", ["_w", id_col], text_col, vocabulary,
                                        F.col("_start") < n_train)
    expanded = (encoded_pieces
                .withColumn("_pos", F.explode(F.sequence(
                    F.col("_start"), F.col("_start") + F.col("_w") - 1)))
                .select(F.when(F.col("_pos") < n_train, F.lit("train")).otherwise(F.lit("val"))
                        .alias("split"),
                        F.when(F.col("_pos") < n_train, F.col("_pos"))
                        .otherwise(F.col("_pos") - n_train).alias("position"),
                        id_col, "token_ids"))
    expanded.write.mode("overwrite").partitionBy("split").parquet(store.encoded)
    encoded = spark.read.parquet(store.encoded).select("split", "position", id_col, "token_ids")
    vocab_size = spark.read.parquet(store.vocabulary).count()
    return {"encoded": encoded, "vocabulary": spark.read.parquet(store.vocabulary),
            "train_rows": n_train, "val_rows": total - n_train, "vocab_size": vocab_size}


# -- registered jobs over a folder of input tables -----------------------------------

def enrich_visits_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned visits with their cleaned customer record (left join)."""
    return enrich_visits(read_table(spark, tables_dir, VISITS),
                         read_table(spark, tables_dir, CUSTOMERS))


def prepare_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded train and validation rows of the visit payloads, written to a fresh store."""
    use_utc(spark)
    store = run_store(spark, "prepare_training_set")
    rows = enrich_visits_with_customers(spark, tables_dir)
    # The raw row count comes from Parquet metadata; it only sizes the buckets.
    expected = read_table(spark, tables_dir, VISITS).count()
    return prepare_training(spark, rows, store, expected_rows=expected)["encoded"]


def shuffle_split_documents(spark: SparkSession, tables_dir: str, seed: int = SEED,
                            train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Seeded 95/5 split of the document corpus with exact sizes and dense positions."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    total = docs.count()
    n_train = floor_fraction(total, train_fraction)
    placed = seeded_positions(docs, seed, ["doc_id"], bucket_count(spark, total))
    is_train = F.col("position") < n_train
    return placed.select(
        "doc_id",
        F.when(is_train, F.lit("train")).otherwise(F.lit("val")).alias("split"),
        F.when(is_train, F.col("position")).otherwise(F.col("position") - n_train)
        .alias("position"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case Unicode word tokens of every document."""
    return tokenized(spread(read_table(spark, tables_dir, "documents")), ["doc_id"], "text")


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of the corpus read in ascending doc_id, with frequencies."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return build_vocabulary(docs, "doc_id", "text")


def build_vocabulary_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense first-appearance vocabulary over the corpus, ``<unk>`` as 0."""
    return corpus_vocabulary(spark, tables_dir).select("token", "token_id")


def encode_benchmark_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark texts as token ids of the corpus vocabulary, unknown tokens as 0."""
    vocabulary = corpus_vocabulary(spark, tables_dir).checkpoint(eager=True)
    bench = read_table(spark, tables_dir, "benchmark")
    return encode_texts(bench, ["item_id"], "text", vocabulary)


def training_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of one training preparation and one knowledge-base index run."""
    use_utc(spark)
    store = run_store(spark, "training_run_summary")
    prepared = prepare_training(spark, enrich_visits_with_customers(spark, tables_dir), store,
                                expected_rows=read_table(spark, tables_dir, VISITS).count())
    index = build_kb_index(spark, read_table(spark, tables_dir, "kb_files"), store)
    sizes = index.agg(F.count(F.lit(1)).alias("chunks"),
                      F.count("embedding").alias("vectors")).first()
    row = (prepared["train_rows"], prepared["val_rows"], prepared["vocab_size"],
           sizes["chunks"], sizes["vectors"])
    return spark.createDataFrame(
        [row], "train_rows bigint, val_rows bigint, vocab_size bigint, chunks bigint, vectors bigint")

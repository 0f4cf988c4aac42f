"""Chunk store, vector store, audit log and graph store."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.operators.answers import CITATION_TYPE, empty_graph
from carelens.operators.encoders import Encoder

KB_CHUNK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("archivo", T.StringType()),
    T.StructField("fragmento", T.IntegerType()),
    T.StructField("texto", T.StringType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("pregunta", T.StringType()),
    T.StructField("citas", CITATION_TYPE),
    T.StructField("respuesta_preview", T.StringType()),
])


class EncoderMismatch(ValueError):
    """The vector store was built by another encoder or dimension."""


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


# -- chunk store (JSON lines) ----------------------------------------------------------

def write_chunk_store(chunks: DataFrame, path: str) -> None:
    chunks.write.mode("overwrite").json(path)


def read_chunk_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KB_CHUNK_SCHEMA).json(path)


# -- vector store ------------------------------------------------------------------------

def write_vector_store(spark: SparkSession, vectors: DataFrame, path: str,
                       encoder: Encoder) -> None:
    """Replace the store with ``vectors`` and tag it with the encoder's name and dimension."""
    vectors.write.mode("overwrite").parquet(f"{path}/vectors")
    tag = spark.createDataFrame([(encoder.name, encoder.dim)],
                                "encoder_name string, encoder_dim int")
    tag.coalesce(1).write.mode("overwrite").parquet(f"{path}/encoder")


def check_encoder(spark: SparkSession, path: str, encoder: Encoder) -> None:
    """Refuse a store without a tag, or tagged with another encoder name or dimension."""
    try:
        tag = spark.read.parquet(f"{path}/encoder").first()
    except AnalysisException as err:
        raise EncoderMismatch(f"vector store at {path} has no encoder tag") from err
    if tag is None or tag["encoder_name"] != encoder.name or tag["encoder_dim"] != encoder.dim:
        found = None if tag is None else (tag["encoder_name"], tag["encoder_dim"])
        raise EncoderMismatch(
            f"vector store at {path} was built by {found}, not ({encoder.name}, {encoder.dim})")


def read_vector_store(spark: SparkSession, path: str, encoder: Encoder) -> DataFrame:
    """The stored vectors, after checking the encoder tag."""
    check_encoder(spark, path, encoder)
    return spark.read.parquet(f"{path}/vectors")


# -- audit log: one JSON-lines folder per answering run ----------------------------------

def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Every audit record of every run under the audit-log folder."""
    return spark.read.schema(AUDIT_SCHEMA).json(path).select(*AUDIT_SCHEMA.fieldNames())


# -- graph store -------------------------------------------------------------------------

def write_graphs(graphs: DataFrame, path: str, tag: str) -> None:
    """Store a run's graphs, one per question, in a folder of its own named by ``tag``.

    Other runs' files stay untouched; repeating a tag replaces that run's graphs.
    """
    (graphs.withColumn("stored_at", F.current_timestamp())
     .write.mode("overwrite").parquet(f"{path}/run={tag}"))


def read_graphs(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored graph of every question: ``question_id, graph``."""
    return (spark.read.parquet(path).groupBy("question_id")
            .agg(F.max_by("graph", "stored_at").alias("graph")))


def graph_for(spark: SparkSession, path: str, question_ids: DataFrame) -> DataFrame:
    """The stored graph of each question id, or the empty graph when it has none."""
    stored = read_graphs(spark, path) if exists(spark, path) else None
    if stored is None:
        return question_ids.select("question_id", empty_graph().alias("graph"))
    return (question_ids.select("question_id").join(stored, "question_id", "left")
            .select("question_id", F.coalesce("graph", empty_graph()).alias("graph")))

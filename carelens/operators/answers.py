"""Question validation, answer assembly, audit records and citation graphs.

Answers are extracts: the texts of the nearest chunks joined in rank order, with
their citations.  Every per-question structure here is built with array functions
on at most ``k`` hits per question, so nothing groups more than ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.gauge import utc_seconds_text
from carelens.functions.text import prefix, shorten

# Reply given when no chunk lies within the distance limit.
NO_ANSWER = "No encontré información precisa en los manuales para tu pregunta."
QUESTION_MIN_CHARS = 1
QUESTION_MAX_CHARS = 2000
AUDIT_QUESTION_CHARS = 500
AUDIT_PREVIEW_CHARS = 300
GRAPH_LABEL_CHARS = 40
QUERY_NODE_SIZE = 50
FILE_NODE_SIZE = 30
GRAPH_CATEGORIES = ("Pregunta", "Documento")

CITATION_TYPE = T.ArrayType(T.StructType([
    T.StructField("archivo", T.StringType()),
    T.StructField("fragmento", T.IntegerType()),
]))


def is_valid_question(text: Column) -> Column:
    """1 to 2000 code points as written; null is invalid, white space counts."""
    return F.coalesce(F.length(text).between(QUESTION_MIN_CHARS, QUESTION_MAX_CHARS),
                      F.lit(False))


def validate_questions(questions: DataFrame, text_col: str = "pregunta") -> DataFrame:
    """Every question with ``is_valid``."""
    return questions.withColumn("is_valid", is_valid_question(F.col(text_col)))


def assemble_answers(accepted: DataFrame, hits: DataFrame, key: str = "question_id",
                     cite_cols: tuple[str, str] = ("archivo", "fragmento"),
                     no_answer: str = NO_ANSWER) -> DataFrame:
    """One answer per accepted question from its ranked hits.

    ``hits`` has ``key, rank, texto`` and the two citation columns.  With hits,
    ``respuesta`` is their texts in ascending rank joined by a blank line and
    ``citas`` their citations in the same order; without, the ``no_answer`` text
    and no citations.
    """
    a, b = cite_cols
    ranked = (hits.groupBy(key)
              .agg(F.array_sort(F.collect_list(F.struct("rank", a, b, "texto"))).alias("_hits")))
    cite_type = T.ArrayType(T.StructType([
        T.StructField(a, hits.schema[a].dataType), T.StructField(b, hits.schema[b].dataType)]))
    joined = accepted.select(key).join(ranked, key, "left")
    return joined.select(
        key,
        F.when(F.col("_hits").isNull(), F.lit(no_answer))
        .otherwise(F.array_join(F.transform("_hits", lambda h: h["texto"]), "\n\n"))
        .alias("respuesta"),
        F.coalesce(F.transform("_hits", lambda h: F.struct(h[a].alias(a), h[b].alias(b))),
                   F.array().cast(cite_type)).alias("citas"),
    )


def audit_records(answered: DataFrame) -> DataFrame:
    """Audit record per answer: UTC time, question and answer prefixes, citations.

    ``answered`` has ``question_id, asked_at, pregunta, respuesta, citas``.
    """
    return answered.select(
        "question_id",
        utc_seconds_text(F.col("asked_at")).alias("ts"),
        prefix(F.col("pregunta"), AUDIT_QUESTION_CHARS).alias("pregunta"),
        "citas",
        F.coalesce(prefix(F.col("respuesta"), AUDIT_PREVIEW_CHARS), F.lit(""))
        .alias("respuesta_preview"),
    )


def citation_frequency(audit: DataFrame) -> DataFrame:
    """Citations and distinct question texts per cited chunk, over audit records."""
    cited = audit.select("pregunta", F.explode("citas").alias("c"))
    return (cited.groupBy(F.col("c.archivo").alias("archivo"),
                          F.col("c.fragmento").alias("fragmento"))
            .agg(F.count(F.lit(1)).alias("citations"),
                 F.count_distinct("pregunta").alias("questions")))


def unanswered_by_day(audit: DataFrame) -> DataFrame:
    """Records, records without citations and their share, per day of ``ts``."""
    return (audit.groupBy(F.substring("ts", 1, 10).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.size(F.coalesce("citas", F.array())) == 0).alias("unanswered"))
            .withColumn("unanswered_share", F.col("unanswered") / F.col("records"))
            .orderBy("day"))


def _query_node_id(question_id: Column) -> Column:
    return F.concat(F.lit("query_"), question_id.cast("string"))


def _kept_citations(citas: Column) -> Column:
    return F.filter(citas, lambda c: c["archivo"].isNotNull() & (c["archivo"] != F.lit("")))


def graph_arrays(answered: DataFrame) -> DataFrame:
    """Per question, its graph's ``nodes`` and ``links`` as ordered arrays.

    Node 0 is the question (label cut to 40 code points plus an ellipsis); then one
    node per distinct cited file in order of first citation.  Links go from the
    question to the file of every kept citation, repeats included.
    """
    qid = F.col("question_id")
    kept = _kept_citations(F.col("citas"))
    files = F.array_distinct(F.transform(kept, lambda c: c["archivo"]))
    query_node = F.struct(_query_node_id(qid).alias("id"),
                          shorten(F.col("pregunta"), GRAPH_LABEL_CHARS).alias("name"),
                          F.lit(QUERY_NODE_SIZE).alias("symbolSize"),
                          F.lit(0).alias("category"))
    file_nodes = F.transform(files, lambda f: F.struct(
        f.alias("id"), f.alias("name"), F.lit(FILE_NODE_SIZE).alias("symbolSize"),
        F.lit(1).alias("category")))
    links = F.transform(kept, lambda c: F.struct(_query_node_id(qid).alias("source"),
                                                  c["archivo"].alias("target")))
    return answered.select("question_id",
                           F.concat(F.array(query_node), file_nodes).alias("nodes"),
                           links.alias("links"))


def graph_nodes(answered: DataFrame) -> DataFrame:
    """One row per graph node: ``question_id, node_order, id, name, symbolSize, category``."""
    return (graph_arrays(answered)
            .select("question_id", F.posexplode("nodes").alias("node_order", "n"))
            .select("question_id", F.col("node_order").cast("int"), "n.id", "n.name",
                    F.col("n.symbolSize").cast("int").alias("symbolSize"),
                    F.col("n.category").cast("int").alias("category")))


def graph_edges(answered: DataFrame) -> DataFrame:
    """One row per graph link: ``question_id, link_order, source, target``."""
    return (graph_arrays(answered)
            .select("question_id", F.posexplode("links").alias("_pos", "l"))
            .select("question_id", (F.col("_pos") + 1).cast("int").alias("link_order"),
                    "l.source", "l.target"))


def graph_documents(answered: DataFrame) -> DataFrame:
    """One JSON graph per question: nodes, links and the two categories."""
    categories = F.array(*[F.struct(F.lit(c).alias("name")) for c in GRAPH_CATEGORIES])
    arrays = graph_arrays(answered)
    return arrays.select(
        "question_id",
        F.to_json(F.struct("nodes", "links", categories.alias("categories"))).alias("graph"))


def empty_graph() -> Column:
    """The graph read for a question that has none."""
    categories = ",".join('{"name":"%s"}' % c for c in GRAPH_CATEGORIES)
    return F.lit('{"nodes":[],"links":[],"categories":[%s]}' % categories)

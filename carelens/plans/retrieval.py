"""Knowledge-base indexing and batch question answering.

Indexing reads the Markdown files, cuts them into chunks, writes the chunk store,
embeds every chunk and replaces the encoder-tagged vector store.  Answering takes a
table of questions: invalid ones are set aside, each distinct valid text is
embedded and searched once (so equal questions get equal answers and a question
asked many times costs one search), hits beyond the distance limit are dropped, and
each question gets an extract with citations, an audit record and a citation graph.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import answers as ans
from carelens.operators.chunking import corpus_chunks, kb_chunks, markdown_files
from carelens.operators.encoders import DEFAULT_ENCODER, Encoder
from carelens.operators.knn import DEFAULT_K, MAX_DISTANCE, approx_knn, exact_knn, within_limit
from carelens.plans.layout import Store, run_store
from carelens.sources import stores
from carelens.sources.tables import KB_FILES, QUESTIONS, read_table, spread
from carelens.session import use_utc

TEXT_KEY = "text_key"


# -- indexing ------------------------------------------------------------------------

def build_kb_index(spark: SparkSession, kb_files: DataFrame, store: Store,
                   encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Rebuild the knowledge-base index in ``store``; returns the stored chunks with vectors.

    When no Markdown file yields a chunk the result is empty and the previous vector
    store is left as it was.
    """
    stores.write_chunk_store(kb_chunks(markdown_files(kb_files)), store.kb_chunks)
    chunks = stores.read_chunk_store(spark, store.kb_chunks)
    if chunks.isEmpty():
        return chunks.withColumn("embedding", F.lit(None).cast("array<float>")).limit(0)
    vectors = spread(chunks).withColumn("embedding", encoder.embed(F.col("texto")))
    stores.write_vector_store(spark, vectors, store.kb_vectors, encoder)
    return stores.read_vector_store(spark, store.kb_vectors, encoder)


def refresh_kb_index(spark: SparkSession, kb_files: DataFrame, store: Store,
                     encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Bring the vector store up to date with ``kb_files`` by merging per path.

    Files are matched by path.  Removed files lose their chunks, new files add
    theirs, a changed file is re-chunked whole (no stale chunk number survives), and
    unchanged files keep their stored vectors without being embedded again.  A store
    of another encoder is refused.  The result equals a full rebuild.
    """
    stored = stores.read_vector_store(spark, store.kb_vectors, encoder)
    new_chunks = kb_chunks(markdown_files(kb_files))
    # A path changed when any chunk number is new, gone or holds other text; chunks
    # are a function of the text, so unchanged chunk sets need no new embedding.
    old_side = stored.select("path", "fragmento", F.col("texto").alias("_old"))
    new_side = new_chunks.select("path", "fragmento", F.col("texto").alias("_new"))
    changed = (old_side.join(new_side, ["path", "fragmento"], "full_outer")
               .where(~F.col("_old").eqNullSafe(F.col("_new")))
               .select("path").distinct())
    kept = stored.join(changed, "path", "left_anti")
    fresh = (new_chunks.join(changed, "path", "left_semi")
             .withColumn("embedding", encoder.embed(F.col("texto"))))
    merged = kept.select(*fresh.columns).unionByName(fresh).checkpoint(eager=True)
    stores.write_chunk_store(merged.drop("embedding"), store.kb_chunks)
    stores.write_vector_store(spark, merged, store.kb_vectors, encoder)
    return stores.read_vector_store(spark, store.kb_vectors, encoder)


def index_freshness(stored: DataFrame, kb_files: DataFrame) -> DataFrame:
    """Per path, whether its stored chunks are those of its current text.

    Covers every path with a stored chunk and every current Markdown file; ``path`` is
    unique in ``kb_files``.  Returns ``path, stored_chunks, current_chunks, is_fresh``.
    """
    current = markdown_files(kb_files)
    old = stored.select("path", "fragmento", F.col("texto").alias("_old"))
    new = kb_chunks(current).select("path", "fragmento", F.col("texto").alias("_new"))
    chunks = (old.join(new, ["path", "fragmento"], "full_outer").groupBy("path")
              .agg(F.count("_old").alias("_stored"), F.count("_new").alias("_current"),
                   F.every(F.col("_old").eqNullSafe(F.col("_new"))).alias("_equal")))
    # A blank file has no chunk on either side and is fresh.
    return (current.select("path").join(chunks, "path", "full_outer")
            .select("path", F.coalesce("_stored", F.lit(0)).alias("stored_chunks"),
                    F.coalesce("_current", F.lit(0)).alias("current_chunks"),
                    F.coalesce("_equal", F.lit(True)).alias("is_fresh")))


def build_corpus_index(spark: SparkSession, documents: DataFrame, store: Store,
                       encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Chunk and embed every corpus document into the corpus vector store."""
    vectors = (corpus_chunks(spread(documents))
               .withColumn("embedding", encoder.embed(F.col("texto"))))
    stores.write_vector_store(spark, vectors, store.corpus_vectors, encoder)
    return stores.read_vector_store(spark, store.corpus_vectors, encoder)


# -- answering -----------------------------------------------------------------------

def text_hits(texts: DataFrame, index: DataFrame, encoder: Encoder,
              chunk_keys: tuple[str, str], k: int = DEFAULT_K,
              max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Ranked hits within the limit for distinct texts (``text_key, text``).

    Returns ``text_key, rank, <chunk keys>, distance, texto``; k is at most the
    number of chunks.
    """
    vectors = texts.select(TEXT_KEY, encoder.embed(F.col("text")).alias("embedding"))
    hits = within_limit(exact_knn(vectors, index, TEXT_KEY, list(chunk_keys), k=k),
                        max_distance)
    return hits.join(index.drop("embedding"), list(chunk_keys))


def keyed_texts(questions: DataFrame, text_col: str) -> DataFrame:
    return questions.withColumn(TEXT_KEY, F.sha2(F.col(text_col), 256))


def run_tag() -> str:
    """A unique, time-ordered name for one answering run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def accepted_questions(spark: SparkSession, questions: DataFrame, store: Store,
                       tag: str) -> DataFrame:
    """Valid questions; the rejected ones are written aside under the run's tag."""
    validated = ans.validate_questions(questions)
    validated.where(~F.col("is_valid")).drop("is_valid").write.mode("overwrite").parquet(
        store.path("rejected_questions", f"run={tag}"))
    return validated.where(F.col("is_valid")).drop("is_valid")


def question_hit_table(spark: SparkSession, accepted: DataFrame, index: DataFrame,
                       encoder: Encoder, k: int = DEFAULT_K,
                       max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Per accepted question its ranked hits: ``question_id, rank, archivo, fragmento, texto``."""
    keyed = keyed_texts(accepted, "pregunta")
    texts = keyed.select(TEXT_KEY, F.col("pregunta").alias("text")).dropDuplicates([TEXT_KEY])
    hits = text_hits(texts, index, encoder, ("path", "fragmento"), k, max_distance)
    return keyed.select("question_id", TEXT_KEY).join(hits, TEXT_KEY).select(
        "question_id", "rank", "archivo", "fragmento", "texto")


def answer_batch(spark: SparkSession, questions: DataFrame, store: Store,
                 encoder: Encoder = DEFAULT_ENCODER, k: int = DEFAULT_K,
                 max_distance: float = MAX_DISTANCE, no_answer: str = ans.NO_ANSWER,
                 tag: str | None = None) -> DataFrame:
    """Answer a batch of questions against the store's knowledge-base index.

    Rejected questions are set aside, every accepted question gets an answer, one
    audit record per answer is added to the audit log and its citation graph is
    stored.  Each run writes its answers, rejects and audit records in folders named
    by ``tag``: a new tag appends a run, and repeating a tag (a replayed stream
    batch) replaces that run's output instead of duplicating it.  Returns
    ``question_id, respuesta, citas`` read back from the stored answers.
    """
    use_utc(spark)
    tag = tag or run_tag()
    index = stores.read_vector_store(spark, store.kb_vectors, encoder)
    accepted = accepted_questions(spark, questions, store, tag)
    keyed = keyed_texts(accepted, "pregunta")
    texts = keyed.select(TEXT_KEY, F.col("pregunta").alias("text")).dropDuplicates([TEXT_KEY])
    hits = text_hits(texts, index, encoder, ("path", "fragmento"), k, max_distance)
    per_text = ans.assemble_answers(texts, hits, key=TEXT_KEY, no_answer=no_answer)
    answered = keyed.join(per_text, TEXT_KEY).select(
        "question_id", "pregunta", "asked_at", "respuesta", "citas")
    answers_path = store.path("answers", f"run={tag}")
    answered.write.mode("overwrite").parquet(answers_path)
    saved = spark.read.parquet(answers_path)
    ans.audit_records(saved).write.mode("overwrite").json(
        store.path("audit", "ask", f"run={tag}"))
    stores.write_graphs(ans.graph_documents(saved), store.graphs, tag)
    return saved.select("question_id", "respuesta", "citas")


def answered_with_questions(spark: SparkSession, store: Store) -> DataFrame:
    """Every stored answer with its question, over all runs."""
    return spark.read.parquet(store.answers).select(
        "question_id", "pregunta", "asked_at", "respuesta", "citas")


def hit_rate(judged: DataFrame, index: DataFrame, encoder: Encoder,
             k: int = DEFAULT_K) -> DataFrame:
    """Share of judged questions with a relevant path among their ``k`` cited chunks.

    Counts questions of valid length that name at least one relevant path in
    ``rutas_relevantes``.  Returns one row: ``encoder, items, hits, hit_rate``.
    """
    counted = ans.validate_questions(judged).where(
        F.col("is_valid") & F.exists("rutas_relevantes", lambda p: p.isNotNull()))
    keyed = keyed_texts(counted, "pregunta")
    texts = keyed.select(TEXT_KEY, F.col("pregunta").alias("text")).dropDuplicates([TEXT_KEY])
    cited = (text_hits(texts, index, encoder, ("path", "fragmento"), k)
             .groupBy(TEXT_KEY).agg(F.collect_set("path").alias("_cited")))
    return (keyed.join(cited, TEXT_KEY, "left")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if(F.arrays_overlap("_cited", "rutas_relevantes")).alias("hits"))
            .select(F.lit(encoder.name).alias("encoder"), "items", "hits",
                    F.try_divide(F.col("hits").cast("double"), "items").alias("hit_rate")))


# -- registered jobs over a folder of input tables -----------------------------------

def read_markdown_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown files of the knowledge base: path, base name and normalised text."""
    return markdown_files(read_table(spark, tables_dir, KB_FILES))


def chunk_kb_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of the Markdown files, written to a fresh chunk store and read back."""
    store = run_store(spark, "chunk_kb_files")
    stores.write_chunk_store(kb_chunks(read_markdown_files(spark, tables_dir)), store.kb_chunks)
    return stores.read_chunk_store(spark, store.kb_chunks)


def chunk_corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of every corpus document."""
    return corpus_chunks(spread(read_table(spark, tables_dir, "documents")))


def embed_chunks(spark: SparkSession, tables_dir: str,
                 encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Vector of every knowledge-base chunk."""
    chunks = spread(kb_chunks(read_markdown_files(spark, tables_dir)))
    return chunks.select("path", "fragmento", encoder.embed(F.col("texto")).alias("embedding"))


def validate_question_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every question; rejected ones are written aside in a fresh store."""
    store = run_store(spark, "validate_questions")
    validated = ans.validate_questions(read_table(spark, tables_dir, QUESTIONS))
    validated.where(~F.col("is_valid")).drop("is_valid").write.mode("overwrite").parquet(
        store.rejected_questions)
    return validated.select("question_id", "is_valid")


def embed_questions(spark: SparkSession, tables_dir: str,
                    encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Vector of every valid question, with the chunks' encoder."""
    questions = read_table(spark, tables_dir, QUESTIONS)
    valid = questions.where(ans.is_valid_question(F.col("pregunta")))
    return valid.select("question_id", encoder.embed(F.col("pregunta")).alias("embedding"))


def index_knowledge_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the knowledge-base index in a fresh store."""
    store = run_store(spark, "index_knowledge_base")
    return build_kb_index(spark, read_table(spark, tables_dir, KB_FILES), store)


def _answered_store(spark: SparkSession, tables_dir: str, job: str) -> Store:
    store = run_store(spark, job)
    build_kb_index(spark, read_table(spark, tables_dir, KB_FILES), store)
    answer_batch(spark, read_table(spark, tables_dir, QUESTIONS), store)
    return store


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the knowledge base and answer every question, with audit and graphs."""
    store = run_store(spark, "answer_questions")
    build_kb_index(spark, read_table(spark, tables_dir, KB_FILES), store)
    return answer_batch(spark, read_table(spark, tables_dir, QUESTIONS), store)


def assemble_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers assembled from a per-question hit table of the nearest-chunk search."""
    store = run_store(spark, "assemble_answers")
    index = build_kb_index(spark, read_table(spark, tables_dir, KB_FILES), store)
    accepted = read_table(spark, tables_dir, QUESTIONS).where(
        ans.is_valid_question(F.col("pregunta")))
    hits = question_hit_table(spark, accepted, index, DEFAULT_ENCODER)
    return ans.assemble_answers(accepted.select("question_id"), hits)


def ask_audit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit records appended by answering every question once."""
    store = _answered_store(spark, tables_dir, "ask_audit_records")
    return stores.read_audit(spark, store.audit_log)


def citation_graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of each answered question's citation graph."""
    store = _answered_store(spark, tables_dir, "citation_graph_nodes")
    return ans.graph_nodes(answered_with_questions(spark, store))


def citation_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each answered question's citation graph."""
    store = _answered_store(spark, tables_dir, "citation_graph_edges")
    return ans.graph_edges(answered_with_questions(spark, store))


def citation_graph_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored JSON graph of each answered question."""
    store = _answered_store(spark, tables_dir, "citation_graph_snapshot")
    ids = answered_with_questions(spark, store).select("question_id")
    return stores.graph_for(spark, store.graphs, ids)


def audit_citation_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each chunk is cited across the audit log."""
    store = _answered_store(spark, tables_dir, "audit_citation_frequency")
    return ans.citation_frequency(stores.read_audit(spark, store.audit_log))


def audit_unanswered_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, audited questions that got the no-answer reply."""
    store = _answered_store(spark, tables_dir, "audit_unanswered_by_day")
    return ans.unanswered_by_day(stores.read_audit(spark, store.audit_log))


def index_corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk and embed the whole document corpus into a fresh vector store."""
    store = run_store(spark, "index_corpus_documents")
    return build_corpus_index(spark, read_table(spark, tables_dir, "documents"), store)


def answer_benchmark_questions(spark: SparkSession, tables_dir: str,
                               encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Answer the benchmark texts from the document corpus with cited extracts."""
    store = run_store(spark, "answer_benchmark_questions")
    index = build_corpus_index(spark, read_table(spark, tables_dir, "documents"), store, encoder)
    bench = (read_table(spark, tables_dir, "benchmark")
             .where(ans.is_valid_question(F.col("text"))))
    keyed = keyed_texts(bench, "text")
    texts = keyed.select(TEXT_KEY, "text").dropDuplicates([TEXT_KEY])
    hits = text_hits(texts, index, encoder, ("doc_id", "fragmento"))
    per_text = ans.assemble_answers(texts, hits, key=TEXT_KEY, cite_cols=("doc_id", "fragmento"))
    return keyed.select("item_id", TEXT_KEY).join(per_text, TEXT_KEY).select(
        "item_id", "respuesta", "citas")


# -- nearest neighbours among stored vectors ---------------------------------------------

def _vector_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    vectors = read_table(spark, tables_dir, "embeddings")
    queries = vectors.select(F.col("vec_id").alias("query_id"), "embedding")
    candidates = vectors.select(F.col("vec_id").alias("neighbor_id"), "embedding")
    return queries, candidates


def knn_exact_embeddings(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """For every vector its ``k`` nearest other vectors, exactly."""
    queries, candidates = _vector_sides(spark, tables_dir)
    return exact_knn(queries, candidates, "query_id", ["neighbor_id"], k=k, exclude_self=True)


def knn_hits_within_limit(spark: SparkSession, tables_dir: str,
                          max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Exact nearest-neighbour hits within the distance limit, with the neighbour's label."""
    labels = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("neighbor_id"), F.col("label").alias("neighbor_label"))
    hits = within_limit(knn_exact_embeddings(spark, tables_dir), max_distance)
    return hits.join(labels, "neighbor_id", "left").select(
        "query_id", "rank", "neighbor_id", "distance", "neighbor_label")


def approx_knn_embeddings(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Approximate ``k`` nearest other vectors per vector, with exact distances."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = approx_knn(vectors, "vec_id", "embedding", k=k)
    return found.select(F.col("vec_id").alias("query_id"), "rank",
                        F.col("neighbor").alias("neighbor_id"), "distance")


def kb_index_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the earlier knowledge base, then compare that store with the current files."""
    store = run_store(spark, "kb_index_freshness")
    stored = build_kb_index(spark, read_table(spark, tables_dir, "kb_files_before"), store)
    return index_freshness(stored, read_table(spark, tables_dir, KB_FILES))


def retrieval_hit_rate_at_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                            encoders: tuple[Encoder, ...] = (DEFAULT_ENCODER,)) -> DataFrame:
    """Hit rate of each encoder over the judged questions, one row per encoder."""
    judged = read_table(spark, tables_dir, "judged_questions")
    kb_files = read_table(spark, tables_dir, KB_FILES)
    rates = [hit_rate(judged, build_kb_index(spark, kb_files,
                                             run_store(spark, "retrieval_hit_rate"), encoder),
                      encoder, k) for encoder in encoders]
    return reduce(DataFrame.unionByName, rates)

"""Structured Streaming loads, KPIs and question answering.

Sources are file streams over the input tables, read in arrival (file) order with
an optional cap on files per micro-batch.  Every sink is exactly once across a stop
and restart from the checkpoint:

* the event load writes each batch to partitions named by the batch, below those of the
  day, in the same table that the batch load fills;
* the KPI streams keep their aggregation state in the checkpoint and overwrite a
  result table with the complete, current KPI after each batch;
* question answering writes each batch's answers, rejects and audit records in
  folders named by the batch id, so a replayed batch replaces its own output.

No watermark is used: late rows must still count, so no state is dropped.  The
aggregation state is the pre-aggregated key space (platform and event name, one
row per endpoint, one row per customer and day), not the raw rows.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.operators import kpi, latency
from carelens.operators.cleaning import clean_visits
from carelens.operators.conform import map_app_events, type_visits
from carelens.operators.encoders import DEFAULT_ENCODER, Encoder
from carelens.plans.layout import Store, run_store
from carelens.plans.retrieval import answer_batch, build_kb_index
from carelens.sources.tables import (
    API_REQUESTS, APP_EVENTS, KB_FILES, QUESTIONS, VISITS, append_day_batch, read_table,
    table_path, without_day,
)
from carelens.session import use_utc


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over input table ``name``, stored as one file or as a folder of files."""
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, which matches this name alone: a plain path would have to be a folder.
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# -- app events ------------------------------------------------------------------------

def start_event_load(events: DataFrame, store: Store, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Add mapped events to the events table that the batch load also writes.

    Each micro-batch has partitions of its own, named for the stream's checkpoint and the
    batch, so a batch repeated after a stop replaces itself.
    """
    stream = sha256(checkpoint.encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        append_day_batch(batch, store.app_events, "fecha_evento", ["event_name", "id_cliente"],
                         f"{stream}-{batch_id:09d}")

    writer = (map_app_events(events).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_platform_latency(events: DataFrame, result_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the platform latency KPI current in ``result_path``."""
    agg = (map_app_events(events).groupBy("plataforma", "event_name")
           .agg(F.avg("latencia_ms").alias("latencia_promedio"),
                F.count(F.lit(1)).alias("volumen_eventos")))
    writer = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(result_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_recurrence(visits: DataFrame, result_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the daily recurrence KPI current in ``result_path``.

    State holds visits per (customer, day).  After each batch the KPI is recomputed
    from that state, so a late visit updates its own day and the 30 days after it.
    """
    typed = type_visits(clean_visits(visits))
    counts = kpi.customer_day_counts(typed)

    def write(batch: DataFrame, batch_id: int) -> None:
        trailing = kpi.trailing_counts(batch)
        result = (trailing.where(F.col("window_visits") >= kpi.RECURRENCE_MIN_VISITS)
                  .groupBy("day").agg(F.count(F.lit(1)).alias("clientes_recurrentes_30d"))
                  .select(F.col("day").cast("timestamp").alias("fecha_proceso"),
                          "clientes_recurrentes_30d"))
        result.write.mode("overwrite").parquet(result_path)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_request_gauge(requests: DataFrame, result_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the per-endpoint latency gauge current in ``result_path``.

    The state per endpoint is the greatest (start time, request id, latency) seen,
    so a row logged late with an older start never replaces a newer one.
    """
    latest = requests.groupBy("endpoint").agg(*latency.latest_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        latency.latest_gauge(batch).write.mode("overwrite").parquet(result_path)

    writer = (latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_answering(spark: SparkSession, questions: DataFrame, store: Store, checkpoint: str,
                    encoder: Encoder = DEFAULT_ENCODER,
                    available_now: bool = True) -> StreamingQuery:
    """Answer questions as they arrive against the store's fixed index.

    Each micro-batch is answered, audited and graphed under a tag made from its
    batch id, so a batch replayed after a failure overwrites its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        answer_batch(spark, batch, store, encoder, tag=f"batch-{batch_id:012d}")

    writer = (questions.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- registered jobs over a folder of input tables -----------------------------------

def stream_load_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the app events into a fresh store's events table; return the table."""
    use_utc(spark)
    store = run_store(spark, "stream_load_app_events")
    _run(start_event_load(stream_table(spark, tables_dir, APP_EVENTS), store,
                          store.path("checkpoints", "event_load")))
    return without_day(spark.read.parquet(store.app_events))


def stream_platform_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform latency KPI kept by a stream over the app events."""
    use_utc(spark)
    store = run_store(spark, "stream_platform_latency")
    result = store.path("results", "platform_latency")
    _run(start_platform_latency(stream_table(spark, tables_dir, APP_EVENTS), result,
                                store.path("checkpoints", "platform_latency")))
    return spark.read.parquet(result).orderBy(
        F.desc_nulls_last("latencia_promedio"), F.asc_nulls_first("plataforma"),
        F.asc_nulls_first("event_name"))


def stream_recurrence_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily recurrence KPI kept by a stream over the visit rows."""
    use_utc(spark)
    store = run_store(spark, "stream_recurrence_30d")
    result = store.path("results", "recurrence_30d")
    _run(start_recurrence(stream_table(spark, tables_dir, VISITS), result,
                          store.path("checkpoints", "recurrence_30d")))
    return spark.read.parquet(result).orderBy("fecha_proceso")


def stream_request_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-endpoint latency gauge kept by a stream over the request log."""
    use_utc(spark)
    store = run_store(spark, "stream_request_gauge")
    result = store.path("results", "request_gauge")
    _run(start_request_gauge(stream_table(spark, tables_dir, API_REQUESTS), result,
                             store.path("checkpoints", "request_gauge")))
    return spark.read.parquet(result).orderBy("endpoint")


def stream_answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers of questions streamed against a fixed knowledge-base index."""
    use_utc(spark)
    store = run_store(spark, "stream_answer_questions")
    build_kb_index(spark, read_table(spark, tables_dir, KB_FILES), store)
    _run(start_answering(spark, stream_table(spark, tables_dir, QUESTIONS), store,
                         store.path("checkpoints", "answers")))
    return spark.read.parquet(store.answers).select("question_id", "respuesta", "citas")

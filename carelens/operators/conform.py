"""Typing of cleaned exports and mapping of raw telemetry to the load schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.parse import (
    lenient_timestamp, parse_number, parse_whole_number, strict_timestamp,
)

VISITS_SCHEMA = T.StructType([
    T.StructField("id_atencion", T.StringType()),
    T.StructField("id_cliente", T.StringType()),
    T.StructField("documento_cliente", T.StringType()),
    T.StructField("fecha_atencion", T.TimestampType()),
    T.StructField("fecha_proceso", T.TimestampType()),
    T.StructField("valor_facturado", T.DoubleType()),
    T.StructField("estado", T.StringType()),
    T.StructField("codigo_cups", T.StringType()),
    T.StructField("canal_ingreso", T.StringType()),
    T.StructField("json_detalle", T.StringType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("id_cliente", T.StringType()),
    T.StructField("documento", T.StringType()),
    T.StructField("fecha_registro", T.TimestampType()),
    T.StructField("segmento", T.StringType()),
    T.StructField("ciudad", T.StringType()),
    T.StructField("score_crediticio", T.LongType()),
])

APP_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("id_cliente", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("plataforma", T.StringType()),
    T.StructField("fecha_evento", T.TimestampType()),
    T.StructField("version_app", T.StringType()),
    T.StructField("ip_origen", T.StringType()),
    T.StructField("latencia_ms", T.DoubleType()),
])


def type_visits(cleaned: DataFrame, whole_processing_time: bool = False) -> DataFrame:
    """Typed visits from cleaned visit text.

    The processing time is that of its date, or with ``whole_processing_time`` the exact time
    of a text that was not cut.  Visit times parse strictly and fail the job when they do not parse; amounts parse
    leniently to null.  Ids, status, code, channel and payload stay exact text.
    """
    processed = (strict_timestamp(F.col("fecha_proceso"), "fecha_proceso")
                 if whole_processing_time
                 else F.to_timestamp(F.substring(F.col("fecha_proceso"), 1, 10), "yyyy-MM-dd"))
    return cleaned.select(
        F.col("id_atencion"),
        F.col("id_cliente"),
        F.col("documento_cliente"),
        strict_timestamp(F.col("fecha_atencion"), "fecha_atencion").alias("fecha_atencion"),
        processed.alias("fecha_proceso"),
        parse_number(F.col("valor_facturado")).alias("valor_facturado"),
        F.col("estado"),
        F.col("codigo_cups"),
        F.col("canal_ingreso"),
        F.col("json_detalle"),
    )


def type_customers(cleaned: DataFrame) -> DataFrame:
    """Typed customers: strict sign-up time, whole-number credit score or null."""
    return cleaned.select(
        F.col("id_cliente"),
        F.col("documento"),
        strict_timestamp(F.col("fecha_registro"), "fecha_registro").alias("fecha_registro"),
        F.col("segmento"),
        F.col("ciudad"),
        parse_whole_number(F.col("score_crediticio")).alias("score_crediticio"),
    )


def _text_or_empty(df: DataFrame, name: str):
    """A raw text field, or empty text for every row when the input lacks the column."""
    return F.col(name).cast("string") if name in df.columns else F.lit("")


def _metadata_ip(df: DataFrame):
    fields = {f.name: f.dataType for f in df.schema.fields}
    meta = fields.get("metadata")
    if isinstance(meta, T.StructType) and "ip" in meta.fieldNames():
        return F.col("metadata.ip").cast("string")
    if "metadata.ip" in fields:
        return F.col("`metadata.ip`").cast("string")
    return F.lit("")


def map_app_events(raw_events: DataFrame) -> DataFrame:
    """Map raw telemetry records to the eight event columns, one row per record.

    The event name is ``tipo_evento``; the older ``event_name`` field is read only
    when the input has no ``tipo_evento`` column at all.  A text column absent from
    the input becomes empty text, an absent time or latency null.  Times must read
    ``YYYY-MM-DDTHH:MM:SSZ`` and name a real instant, else null; latencies are
    parsed leniently.  Nothing is cleaned or deduplicated.
    """
    if "tipo_evento" in raw_events.columns:
        name = F.col("tipo_evento").cast("string")
    else:
        name = _text_or_empty(raw_events, "event_name")
    when_text = (lenient_timestamp(F.col("timestamp").cast("string"))
                 if "timestamp" in raw_events.columns else F.lit(None).cast("timestamp"))
    latency = (parse_number(F.col("latencia_ms").cast("string"))
               if "latencia_ms" in raw_events.columns else F.lit(None).cast("double"))
    return raw_events.select(
        _text_or_empty(raw_events, "id_evento").alias("event_id"),
        _text_or_empty(raw_events, "id_cliente").alias("id_cliente"),
        name.alias("event_name"),
        _text_or_empty(raw_events, "plataforma").alias("plataforma"),
        when_text.alias("fecha_evento"),
        _text_or_empty(raw_events, "version_app").alias("version_app"),
        _metadata_ip(raw_events).alias("ip_origen"),
        latency.alias("latencia_ms"),
    )


def flatten_struct_columns(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested struct columns into dotted top-level names, by schema."""
    def walk(dtype: T.StructType, prefix: list[str]):
        out = []
        for f in dtype.fields:
            path = [*prefix, f.name]
            if isinstance(f.dataType, T.StructType):
                out.extend(walk(f.dataType, path))
            else:
                ref = F.col(".".join(f"`{p}`" for p in path))
                out.append(ref.alias(sep.join(path)))
        return out
    return df.select(walk(df.schema, []))


def payload_text(df: DataFrame, name: str) -> Column:
    """A payload column of any type as JSON text that the visits table can hold.

    Objects and lists become JSON text with every member, level and number kept; null
    becomes ``{}``; text stays exactly as it is, valid JSON or not.  A variant column may
    mix nested values with text.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.coalesce(F.to_json(F.col(name)), F.lit("{}"))
    return F.coalesce(F.col(name).cast("string"), F.lit("{}"))

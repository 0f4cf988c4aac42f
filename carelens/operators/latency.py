"""Request-latency reports: latest request, gauge bands, per-endpoint gauge.

"Latest" means greatest start time, ties broken by greatest request id, so a row
logged late never wins by file position.  (start time, request id) is packed into
one fixed-width decimal that orders like the pair, so finding the latest row is a
map-side combined hash aggregation (``max`` and ``max_by``), with no sort of the
request log.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.gauge import gauge_value, latency_band, utc_seconds_text

# Request ids stay within +-10**19, so micros * 10**20 + id orders like (time, id).
_ID_SLOTS = 10 ** 20


def latest_key():
    """(start time, request id) as one decimal(38,0) with the same order."""
    return (F.unix_micros("started_at").cast("decimal(38,0)")
            * F.lit(Decimal(_ID_SLOTS)).cast("decimal(38,0)")
            + F.col("request_id")).cast("decimal(38,0)")


def latest_aggregates() -> list:
    """Aggregates giving the latest request's start time (``ts``) and latency (``lat``)."""
    key = latest_key()
    return [F.max(key).alias("_key"), F.max_by("latency_ms", key).alias("lat")]


def _latest_time():
    return F.timestamp_micros(F.expr(f"CAST(_key DIV {_ID_SLOTS} AS BIGINT)"))


def latest_latency(requests: DataFrame) -> DataFrame:
    """One row: the latest request's latency to 2 decimals and its UTC time.

    With no request the row is ``last_latency_ms = 0`` and ``updated_at = null``.
    """
    latest = requests.agg(*latest_aggregates(), F.count(F.lit(1)).alias("n"))
    return latest.select(
        F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.round("lat", 2))
        .alias("last_latency_ms"),
        utc_seconds_text(_latest_time()).alias("updated_at"))


def latency_bands(requests: DataFrame) -> DataFrame:
    """Every request's gauge value and band."""
    return requests.select("request_id", gauge_value(F.col("latency_ms")).alias("gauge_ms"),
                           latency_band(F.col("latency_ms")).alias("band"))


def gauge_by_endpoint(requests: DataFrame) -> DataFrame:
    """Per endpoint, the latest request's latency, time, gauge value and band."""
    return latest_gauge(requests.groupBy("endpoint").agg(*latest_aggregates()))


def latest_gauge(latest: DataFrame) -> DataFrame:
    """Gauge columns from per-endpoint latest aggregates (``endpoint, _key, lat``)."""
    lat = F.col("lat")
    return latest.select(
        "endpoint",
        F.round(lat, 2).alias("last_latency_ms"),
        utc_seconds_text(_latest_time()).alias("updated_at"),
        gauge_value(lat).alias("gauge_ms"),
        latency_band(lat).alias("band"),
    ).orderBy("endpoint")

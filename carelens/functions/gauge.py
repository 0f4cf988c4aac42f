"""Latency gauge: clamping, banding and rounding of request latencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard gauge range and band limits, in milliseconds.
GAUGE_MIN_MS = 0.0
GAUGE_MAX_MS = 2000.0
EXCELLENT_MAX_MS = 300.0
ACCEPTABLE_MAX_MS = 800.0

UTC_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def clamped_latency(latency_ms: Column) -> Column:
    """Latency with null taken as 0, clamped to the gauge range."""
    value = F.coalesce(latency_ms.cast("double"), F.lit(0.0))
    return F.least(F.greatest(value, F.lit(GAUGE_MIN_MS)), F.lit(GAUGE_MAX_MS))


def gauge_value(latency_ms: Column) -> Column:
    """Clamped latency rounded half away from zero to one decimal."""
    return F.round(clamped_latency(latency_ms), 1)


def latency_band(latency_ms: Column) -> Column:
    """``excellent`` up to 300 ms, ``acceptable`` up to 800 ms, else ``critical``.

    The band is taken from the clamped value before rounding.
    """
    clamped = clamped_latency(latency_ms)
    return (F.when(clamped <= EXCELLENT_MAX_MS, F.lit("excellent"))
            .when(clamped <= ACCEPTABLE_MAX_MS, F.lit("acceptable"))
            .otherwise(F.lit("critical")))


def utc_seconds_text(ts: Column) -> Column:
    """A time as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, fractions dropped."""
    return F.date_format(ts, UTC_SECONDS_FORMAT)

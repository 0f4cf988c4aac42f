"""Billed revenue per day, segment and city, each visit under its customer's segment of then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.joins import join_evenly
from carelens.operators.kpi import is_completed


def customer_spans(customers: DataFrame) -> DataFrame:
    """(id_cliente, segmento, ciudad, desde, hasta): when each registration of a customer held.

    A registration holds until the next one; the first also holds for all time before it, and
    the last has no end.  Of several at one time the greatest (segmento, ciudad) counts.
    """
    times = (customers.groupBy("id_cliente", "fecha_registro")
             .agg(F.max(F.struct("segmento", "ciudad")).alias("row")))
    in_time = Window.partitionBy("id_cliente").orderBy("fecha_registro")
    return times.select(
        "id_cliente", "row.segmento", "row.ciudad",
        F.when(F.row_number().over(in_time) > 1, F.col("fecha_registro")).alias("desde"),
        F.lead("fecha_registro").over(in_time).alias("hasta"))


def daily_revenue(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed visits of known customers and their billed total per day, segment and city."""
    completed = visits.where(is_completed(F.col("estado"))).select(
        "id_cliente", "fecha_atencion", "valor_facturado")
    then = F.col("fecha_atencion")
    held = ((F.col("desde").isNull() | (F.col("desde") <= then))
            & (F.col("hasta").isNull() | (then < F.col("hasta"))))
    return (join_evenly(completed, customer_spans(customers), "id_cliente", "inner").where(held)
            .groupBy(F.to_date("fecha_atencion").alias("dia"), "segmento", "ciudad")
            .agg(F.count("*").alias("atenciones"), F.sum("valor_facturado").alias("total_facturado")))

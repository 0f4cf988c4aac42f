"""Finding the customer of a visit or event whose customer id is written differently."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.operators.joins import join_evenly


def plain_id(value: Column) -> Column:
    """An id without one final ``.0`` and without leading zeros."""
    return F.regexp_replace(F.regexp_replace(value, r"\.0\z", ""), r"\A0+", "")


def digits(value: Column) -> Column:
    """The digits 0-9 of an identity document."""
    return F.regexp_replace(value, "[^0-9]", "")


# Name, column of the visit, column of the customer and what both are compared by, in the
# order in which the rules are tried.
ID_RULES: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("id", "id_cliente", "id_cliente", lambda value: value),
    ("id_normalizado", "id_cliente", "id_cliente", plain_id),
)
ALL_RULES = (*ID_RULES, ("documento", "documento_cliente", "documento", digits))


def match_customers(rows: DataFrame, customers: DataFrame, rules=ALL_RULES) -> DataFrame:
    """(each column that the rules use, regla, low, high) for the distinct values in them.

    ``regla`` is the first rule that finds any customer.  ``low`` and ``high`` are the smallest
    and greatest customer id that it finds, equal unless there are several.  All three are
    null when no rule finds one.  Values that a rule leaves empty match nothing.
    """
    used = list(dict.fromkeys(column for _, column, _, _ in rules))
    found = rows.select(*used).distinct()
    for name, own, theirs, form in rules:
        known = (customers.select(form(F.col(theirs)).alias("_form"), F.col("id_cliente"))
                 .where(F.col("_form") != "").groupBy("_form")
                 .agg(F.struct(F.lit(name).alias("regla"), F.min("id_cliente").alias("low"),
                               F.max("id_cliente").alias("high")).alias(f"_{name}")))
        found = found.withColumn("_form", form(F.col(own))).join(known, "_form", "left").drop("_form")
    first = F.coalesce(*[F.col(f"_{name}") for name, *_ in rules])
    return found.select(*used, first.alias("first")).select(*used, "first.*")


def repair_customer_ids(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Each visit with the customer id that the first successful rule finds for it.

    ``id_maestro`` is null when that rule finds several ids, as the visit is ambiguous, and
    when no rule finds one; ``regla`` names the rule.
    """
    matches = match_customers(visits, customers).select(
        F.struct("id_cliente", "documento_cliente").alias("_written"), "regla",
        F.when(F.col("low") == F.col("high"), F.col("low")).alias("id_maestro"))
    written = visits.select("id_atencion", "id_cliente",
                            F.struct("id_cliente", "documento_cliente").alias("_written"))
    return join_evenly(written, matches, "_written").select(
        "id_atencion", "id_cliente", "id_maestro", "regla")


def written_for(rows: DataFrame, customers: DataFrame, ids: DataFrame, rules=ALL_RULES) -> DataFrame:
    """(written, id_cliente): how ``rows`` write each of the ``ids``, alone or among others.

    ``written`` is a struct of the columns that the rules use.  As in :func:`match_customers`,
    only the first rule that finds any customer decides.
    """
    used = list(dict.fromkeys(column for _, column, _, _ in rules))
    decided = match_customers(rows, customers, rules).where("regla is not null").checkpoint()
    wanted = customers.join(ids.select("id_cliente").distinct(), "id_cliente", "left_semi")
    found = []
    for name, own, theirs, form in rules:
        forms = wanted.select(form(F.col(theirs)).alias("_form"), "id_cliente").where(
            "_form <> ''").distinct()
        found.append(decided.where(F.col("regla") == name)
                     .select(F.struct(*used).alias("written"), form(F.col(own)).alias("_form"))
                     .join(forms, "_form").select("written", "id_cliente"))
    return reduce(DataFrame.unionByName, found)

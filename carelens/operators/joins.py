"""Joins that stay even when a few keys have a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 100
PARTS = 64


def join_evenly(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                hot_keys: int = HOT_KEYS, parts: int = PARTS) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, with the most frequent keys of ``left`` split.

    The rows of the ``hot_keys`` most frequent keys are dealt over ``parts`` tasks, each of
    which gets a copy of the few matching rows of ``right``.  ``how`` is ``left`` or
    ``inner``; the result is that of a plain join.
    """
    hot = (left.where(F.col(key).isNotNull()).groupBy(key).count()
           .orderBy(F.desc("count"), key).limit(hot_keys)
           .select(key, F.lit(parts).alias("_parts")).checkpoint())
    n = F.coalesce("_parts", F.lit(1))
    # Rows without a key match nothing, so they may go anywhere.
    tasks = F.when(F.col(key).isNull(), parts).otherwise(n)
    dealt = (left.join(F.broadcast(hot), key, "left")
             .withColumn("_part", F.pmod(F.monotonically_increasing_id(), tasks).cast("int")))
    copied = (right.join(F.broadcast(hot), key, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts"))
    return dealt.drop("_parts").join(copied, [key, "_part"], how).drop("_part")

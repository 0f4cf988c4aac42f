"""Token vocabularies and token-id encoding.

Vocabulary ids follow first appearance: texts are read in a given order and every
new token takes the next id, ``<unk>`` being 0.  First appearances come from one
aggregation per token (map-side combined, so frequent tokens cost nothing extra);
dense ids then come from the bucketed global positions of
:mod:`carelens.operators.ranking`, with buckets cut at quantiles of the first
positions so that each bucket holds a similar share of the vocabulary.

Encoding joins every token occurrence to its id.  Frequent tokens would make that
join skewed (one token can occur in every text), so the tokens whose frequency is
above a share of all occurrences are joined from a broadcast table - there can be
only so many of them, which bounds its size - and only the rest is joined through
a shuffle.  Texts with a unique key are encoded where they are read, and only the rare
tokens and the texts that have one are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.text import tokenize
from carelens.operators.ranking import ordered_positions

UNKNOWN_TOKEN = "<unk>"
UNKNOWN_ID = 0
MAX_HOT_TOKENS = 10_000
# Most tokens that every task looks up by itself.
LOOKED_UP_TOKENS = 50_000


def tokenized(df: DataFrame, key_cols: Sequence[str], text_col: str) -> DataFrame:
    """Key columns plus ``tokens``: lower-case Unicode word tokens in order."""
    return df.select(*key_cols, tokenize(F.col(text_col)).alias("tokens"))


def token_occurrences(df: DataFrame, key_cols: Sequence[str], text_col: str,
                      outer: bool = False) -> DataFrame:
    """One row per token occurrence: key columns, ``tpos`` and ``token``."""
    explode = F.posexplode_outer if outer else F.posexplode
    return df.select(*key_cols, explode(tokenize(F.col(text_col))).alias("tpos", "token"))


def _quantile_bucket(pos_col: str, bounds: list[int]):
    """Index of the quantile range holding ``pos_col``; order agrees with position."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(pos_col)))


# Token positions inside one text stay below this, so (text position, token
# position) packs into one fixed-width decimal that orders like the pair.
_TOKEN_SLOTS = 10 ** 12


def first_appearance_key(position: str, token_position: str):
    """(text position, token position) as one decimal(38,0) with the same order.

    A fixed-width key keeps the per-token ``min`` a hash aggregation; a struct
    would force a sort of every token occurrence.
    """
    return (F.col(position).cast("decimal(38,0)") * F.lit(_TOKEN_SLOTS).cast("decimal(38,0)")
            + F.col(token_position)).cast("decimal(38,0)")


def build_vocabulary(texts: DataFrame, order_col: str, text_col: str,
                     num_buckets: int = 64) -> DataFrame:
    """Vocabulary ``token, token_id, frequency`` by first appearance, ``<unk>`` as 0.

    ``order_col`` gives the reading order of the texts (distinct per text); inside a
    text tokens are read in order.  Ids are dense from 1 with no frequency cut.  The
    per-token first appearances are checkpointed once, since both the quantile pass
    and the ranking read them.
    """
    occ = token_occurrences(texts, [order_col], text_col)
    first = (occ.groupBy("token")
             .agg(F.min(first_appearance_key(order_col, "tpos")).alias("_k"),
                  F.count(F.lit(1)).alias("frequency"))
             .withColumn("_p", F.expr(f"CAST(_k DIV {_TOKEN_SLOTS} AS BIGINT)"))
             .checkpoint(eager=True))
    fractions = [i / num_buckets for i in range(1, num_buckets)]
    bounds_row = first.agg(F.percentile_approx("_p", fractions, 10_000).alias("b")).first()
    bounds = sorted(set(int(b) for b in (bounds_row["b"] or [])))
    ranked = ordered_positions(first, ["_k"], _quantile_bucket("_p", bounds))
    ids = ranked.select("token", (F.col("position") + 1).alias("token_id"), "frequency")
    unknown = texts.sparkSession.createDataFrame(
        [(UNKNOWN_TOKEN, UNKNOWN_ID, 0)], "token string, token_id bigint, frequency bigint")
    return unknown.unionByName(ids)


def encode_texts(texts: DataFrame, key_cols: Sequence[str], text_col: str,
                 vocabulary: DataFrame, max_hot_tokens: int = MAX_HOT_TOKENS) -> DataFrame:
    """Key columns plus ``token_ids``: each token's id in order, 0 when unknown, [] without tokens.

    ``vocabulary`` needs ``token, token_id`` and may carry ``frequency``; tokens
    occurring more than ``1 / max_hot_tokens`` of all vocabulary occurrences are
    joined by broadcast (at most ``max_hot_tokens`` rows), the rest by shuffle.
    """
    keys = list(key_cols)
    occ = token_occurrences(texts, keys, text_col, outer=True)
    vocab = vocabulary.select("token", "token_id",
                              *(["frequency"] if "frequency" in vocabulary.columns else []))
    if "frequency" in vocab.columns:
        total = vocab.agg(F.sum("frequency")).first()[0] or 0
        threshold = max(1, total // max_hot_tokens + 1)
        hot = vocab.where(F.col("frequency") >= threshold).select("token", "token_id")
        cold = vocab.where(F.col("frequency") < threshold).select("token", "token_id")
        hot_hits = occ.join(F.broadcast(hot), "token", "inner")
        rest = occ.join(F.broadcast(hot.select("token")), "token", "left_anti")
        coded = hot_hits.unionByName(rest.join(cold, "token", "left"))
    else:
        coded = occ.join(vocab, "token", "left")
    pairs = F.when(F.col("tpos").isNotNull(),
                   F.struct("tpos", F.coalesce("token_id", F.lit(UNKNOWN_ID)).alias("id")))
    return (coded.groupBy(*keys).agg(F.array_sort(F.collect_list(pairs)).alias("_ids"))
            .select(*keys, F.transform("_ids", lambda x: x["id"]).cast("array<bigint>")
                    .alias("token_ids")))


def encode_keyed_texts(texts: DataFrame, key: str, kept_cols: Sequence[str], text_col: str,
                       vocabulary: DataFrame, fitted: Column,
                       looked_up_tokens: int = LOOKED_UP_TOKENS) -> DataFrame:
    """``key``, ``kept_cols`` and ``token_ids`` as of :func:`encode_texts`, for a unique ``key``.

    The ``looked_up_tokens`` most frequent tokens get their ids where the text is read.
    ``fitted`` tells which texts the vocabulary comes from, so has every token of.
    """
    frequent = (vocabulary.orderBy(F.desc("frequency"), "token_id").limit(looked_up_tokens)
                .select("token", "token_id").toArrow().combine_chunks())
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    @F.arrow_udf("array<bigint>")
    def frequent_ids(tokens: pa.Array) -> pa.Array:
        known = shared.value
        places = pc.index_in(tokens.flatten(), value_set=known["token"])
        lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        ids = known["token_id"].take(places)
        return pa.ListArray.from_arrays(
            offsets, ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids)

    # Marked so that the filters below do not run the function a second time.
    lookup = frequent_ids.asNondeterministic()
    has_rare = F.exists("_ids", lambda x: x.isNull())

    def coded(rows: DataFrame) -> DataFrame:
        return tokenized(rows, [key, *kept_cols], text_col).withColumn("_ids", lookup("tokens"))

    whole = coded(texts).where(~has_rare).select(key, *kept_cols, F.col("_ids").alias("token_ids"))
    # When the whole vocabulary is looked up, only other texts can have tokens without an id.
    others = texts.where(~fitted) if len(frequent) < looked_up_tokens else texts
    partly = coded(others).where(has_rare).select(key, *kept_cols, "tokens", "_ids")
    rare = partly.select(key, F.inline(F.filter(
        F.transform("tokens", lambda t, i: F.struct(i.alias("tpos"), t.alias("token"))),
        lambda x: F.get("_ids", x["tpos"]).isNull())))
    found = (rare.join(vocabulary.select("token", "token_id"), "token", "left").groupBy(key)
             .agg(F.collect_list(F.struct("tpos", F.coalesce("token_id", F.lit(UNKNOWN_ID))
                                          .alias("id"))).alias("_found")))
    known = F.filter(F.transform("_ids", lambda x, i: F.struct(i.alias("tpos"), x.alias("id"))),
                     lambda x: x["id"].isNotNull())
    filled = partly.drop("tokens").join(found, key).select(
        key, *kept_cols, F.transform(F.sort_array(F.concat("_found", known)), lambda x: x["id"])
        .alias("token_ids"))
    return whole.unionByName(filled)

"""Nearest-neighbour search by squared Euclidean distance.

Exact search has two plans.  When the query side is small (its vectors fit a
checked byte budget, as for a batch of questions against a large index), the query
matrix is broadcast and every task scores its own candidate rows where they are
read, keeping the best ``k`` per query: the candidates are never shuffled or
counted, and the shuffle carries ``queries x k`` rows per candidate partition.
Otherwise both sides are cut into large hash blocks of bounded size; each (query block,
candidate block) pair is one partition.  Its task holds the queries while the candidates
pass by in portions, which NumPy screens in small tiles, and keeps only the best ``k``
candidates per query, so no task holds a whole candidate block and the last shuffle carries
``queries x candidate blocks x k`` rows, never all pairs.  Either way a final window
keeps the global top ``k`` per query.  Ties are broken by the candidate key columns.

Approximate search divides the rows several times into cells, each time around other
sampled rows, and searches every cell exactly.  The number of divisions follows from the
recall that a sample of queries has, so that it suits vectors with and without clusters.
Tables for which cells would cost more than all pairs are searched exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_K = 5
DEFAULT_BLOCK_ROWS = 2048
# Largest query matrix (float64 bytes) that is broadcast instead of block-shuffled.
# Every task keeps the best hits of all these queries, so it is small.
BROADCAST_QUERY_BYTES = 8 * 1024 * 1024
MAX_DISTANCE = 1.8
_PAIR_CHUNK = 4096
# Vector elements of a query block (held by a task), a candidate block, and the portion of
# it that is scored at a time.
QUERY_VALUES = 1 << 23
CANDIDATE_VALUES = 1 << 25
PORTION_VALUES = 1 << 20
# Approximate search: sampled queries, their least recall, the rows that cells are drawn
# around, and the most divisions into cells.
RECALL_SAMPLE = 256
LEAST_RECALL = 0.94
CENTRE_SAMPLE = 8192
MOST_DIVISIONS = 96
# Handing a row to one more cell takes as long as comparing it with this many others.
ROWS_PER_COPY = 6000
_FOLDS = 16


def usable_vector(vec: Column) -> Column:
    """A vector that can take part: non-null, no null and no NaN element."""
    return vec.isNotNull() & ~F.exists(vec, lambda x: x.isNull() | F.isnan(x))


def _empty(columns: Sequence[str], dtypes: dict[str, object]) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series(dtype=dtypes[c]) for c in columns})


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def _first_k(qi: np.ndarray, distance: np.ndarray, ties: list[np.ndarray], k: int) -> np.ndarray:
    """Positions of the best ``k`` hits per query, by distance then tie keys."""
    order = np.lexsort((*reversed(ties), distance, qi))
    ranked = qi[order]
    starts = np.r_[0, np.flatnonzero(np.diff(ranked)) + 1]
    group_start = np.repeat(starts, np.diff(np.r_[starts, len(ranked)]))
    return order[np.arange(len(ranked)) - group_start < k]


def _own_pairs(q_keys: np.ndarray, c_self: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (query, candidate) pair of one key, ordered by query; null keys have none."""
    codes = pd.factorize(np.concatenate((q_keys, c_self)))[0]
    own, others = codes[:len(q_keys)], codes[len(q_keys):]
    order = np.argsort(others, kind="stable")
    low, high = (np.searchsorted(others[order], own, side) for side in ("left", "right"))
    n = np.where(own < 0, 0, high - low)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.arange(len(own)), n), order[np.repeat(low, n) + place]


def _squared_distances(Q: np.ndarray, C: np.ndarray, qi: np.ndarray,
                       ci: np.ndarray) -> np.ndarray:
    exact = np.empty(len(qi))
    for s in range(0, len(qi), _PAIR_CHUNK):
        d = np.subtract(Q[qi[s:s + _PAIR_CHUNK]], C[ci[s:s + _PAIR_CHUNK]], dtype=np.float64)
        exact[s:s + _PAIR_CHUNK] = (d * d).sum(1)
    return exact


def _with_column(rows: np.ndarray, column: np.ndarray, usable: np.ndarray,
                 dtype: np.dtype) -> np.ndarray:
    """``rows`` with one more column; those that are not usable are zero up to it."""
    out = np.zeros((len(rows), rows.shape[1] + 1), dtype)
    np.copyto(out[:, :-1], rows, casting="same_kind", where=usable[:, None])
    out[:, -1] = column
    return out


def _bound_of_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row a value that at least ``k`` scores do not exceed, close to the ``k``-th smallest."""
    groups = scores.shape[1] // _FOLDS
    if groups >= 4 * k:
        # The k-th smallest of the groups' minima; far fewer values to put in order.
        scores = scores[:, :groups * _FOLDS].reshape(len(scores), _FOLDS, groups).min(axis=1)
    return np.partition(scores, k - 1, axis=1)[:, k - 1]


def tiled_top_k(q_keys: np.ndarray, Q: np.ndarray, c_tie: list[np.ndarray], C: np.ndarray,
                k: int, c_self: np.ndarray | None = None, tile: int = DEFAULT_BLOCK_ROWS,
                within: np.ndarray | None = None):
    """Best ``k`` candidates per query of one block pair.

    Returns (query index, candidate index, exact squared distance) arrays, at most
    ``k`` per query, ordered by distance then by the candidate tie keys.  Tiles of at most
    ``tile**2`` pairs are screened in single precision by half the squared distance less
    that of the query to the origin.  What may be among the best so far, given the largest
    rounding error, is measured exactly, so screening cannot change ranks.  ``within`` gives
    a squared distance per query beyond which candidates are of no interest.
    """
    qn, cn = (np.einsum("ij,ij->i", x, x, dtype=np.float64) for x in (Q, C))
    q_ok, c_ok = np.isfinite(qn), np.isfinite(cn)
    largest = cn[c_ok].max(initial=0.0)
    single = max(largest, qn[q_ok].max(initial=0.0)) < 1e30
    limits = np.finfo(np.float32 if single else np.float64)
    right = _with_column(C, np.where(c_ok, cn / 2, np.inf), c_ok, limits.dtype)
    error = limits.tiny + (Q.shape[1] + 8) * limits.eps * (
        np.sqrt(np.where(q_ok, qn, 0) * largest) + largest)
    own_q, own_c = ((np.zeros(0, np.int64),) * 2 if c_self is None
                    else _own_pairs(q_keys, c_self))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    scores = np.empty((min(tile, len(Q)), min(tile, len(C))), limits.dtype)
    for s in range(0, len(Q), tile):
        n = min(tile, len(Q) - s)
        slack, norms = error[s:s + n], qn[s:s + n]
        left = _with_column(Q[s:s + n], -np.ones(n), q_ok[s:s + n], limits.dtype)
        np.negative(left, out=left)
        bound = np.where(q_ok[s:s + n], np.inf, -np.inf)
        if within is not None:
            bound = np.minimum(bound, (within[s:s + n] - norms) / 2 + slack)
        mine = slice(*np.searchsorted(own_q, (s, s + n)))
        best = found[0]
        for t in range(0, len(C), tile):
            near = np.matmul(left, right[t:t + tile].T,
                             out=scores[:n, :min(tile, len(C) - t)])
            here = (own_c[mine] >= t) & (own_c[mine] < t + tile)
            near[own_q[mine][here] - s, own_c[mine][here] - t] = np.inf
            if near.shape[1] >= k and np.isposinf(bound).any():
                bound = np.minimum(bound, _bound_of_k(near, k) + 2 * slack)
            close = near <= np.minimum(bound, limits.max).astype(limits.dtype)[:, None]
            qi, ci = np.divmod(np.flatnonzero(close), near.shape[1])
            if not len(qi):
                continue
            qi, ci = qi + s, ci + t
            qi, ci, distance = (np.concatenate(x) for x in zip(
                best, (qi, ci, _squared_distances(Q, C, qi, ci))))
            keep = _first_k(qi, distance, [x[ci] for x in c_tie], k)
            best = qi[keep], ci[keep], distance[keep]
            held = np.bincount(best[0] - s, minlength=n)
            full = held == k
            last = best[2][np.cumsum(held)[full] - 1]
            bound[full] = np.minimum(bound[full], (last - norms[full]) / 2 + slack[full])
        found.append(best)
    return tuple(np.concatenate(x) for x in zip(*found))


def _tie_codes(pdf: pd.DataFrame, cols: Sequence[str]) -> list[np.ndarray]:
    """Integer codes that sort like the candidate key values (per block)."""
    return [np.unique(pdf[c].to_numpy(), return_inverse=True)[1].reshape(-1) for c in cols]


def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def exact_knn(queries: DataFrame, candidates: DataFrame, query_key: str,
              candidate_keys: Sequence[str], query_vector: str = "embedding",
              candidate_vector: str = "embedding", k: int = DEFAULT_K,
              block_rows: int = DEFAULT_BLOCK_ROWS, exclude_self: bool = False,
              broadcast_bytes: int = BROADCAST_QUERY_BYTES) -> DataFrame:
    """Top ``k`` candidates per query by squared Euclidean distance, exactly.

    Returns ``query_key, rank, *candidate_keys, distance``; rank runs from 1, ties
    go to the smaller candidate key (in ``candidate_keys`` order).  Only vectors of
    equal length are compared; unusable vectors take no part.  With
    ``exclude_self`` a query never meets the candidate with its own key (the key
    columns must then be the same single column).  Query sides whose float64 matrix
    is at most ``broadcast_bytes`` take the broadcast plan; 0 forces the block plan.
    """
    ckeys = list(candidate_keys)
    q = (queries.where(usable_vector(F.col(query_vector)))
         .select(F.col(query_key), F.col(query_vector).alias("_v")))
    c = (candidates.where(usable_vector(F.col(candidate_vector)))
         .select(*[F.col(x) for x in ckeys], F.col(candidate_vector).alias("_v")))
    q_type = queries.schema[query_key].dataType
    c_types = [candidates.schema[x].dataType for x in ckeys]
    out_cols = [f"_q_{query_key}", *ckeys, "distance"]
    schema = T.StructType([T.StructField(out_cols[0], q_type),
                           *[T.StructField(x, t) for x, t in zip(ckeys, c_types)],
                           T.StructField("distance", T.DoubleType())])
    self_col = ckeys[0] if exclude_self else None

    size = q.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("_v")).alias("cells")).first()
    n_queries, cells = size["n"], size["cells"] or 0
    if cells * 8 <= broadcast_bytes or not cells:
        block_hits = _broadcast_scan(q, c, query_key, ckeys, out_cols, schema, k,
                                     block_rows, self_col)
    else:
        block_hits = _block_pairs(q, c, n_queries, cells // n_queries, query_key, ckeys, out_cols,
                                  schema, k, block_rows, self_col)
    order = Window.partitionBy(out_cols[0]).orderBy("distance", *ckeys)
    return (block_hits.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(F.col(out_cols[0]).alias(query_key), F.col("rank").cast("int"),
                    *ckeys, "distance"))


def _pandas_types(schema: T.StructType) -> dict[str, object]:
    return {f.name: ("float64" if isinstance(f.dataType, T.DoubleType) else object)
            for f in schema.fields}


def _broadcast_scan(q: DataFrame, c: DataFrame, query_key: str, ckeys: list[str],
                    out_cols: list[str], schema: T.StructType, k: int, block_rows: int,
                    self_col: str | None) -> DataFrame:
    """Per candidate partition, the best ``k`` of its rows for every broadcast query.

    The caller has checked that the query matrix fits the broadcast budget.  Each
    task scores ``block_rows`` of its candidates at a time against the queries of the same
    dimension, so one score matrix holds at most ``block_rows**2`` values, and keeps a
    running best ``k`` per query.
    """
    rows = q.select(query_key, "_v").toLocalIterator()
    by_dim: dict[int, tuple[list, list]] = {}
    for r in rows:
        keys, vecs = by_dim.setdefault(len(r["_v"]), ([], []))
        keys.append(r[query_key])
        vecs.append(r["_v"])
    packed = {d: (np.asarray(keys, dtype=object), np.asarray(vecs, dtype=np.float64))
              for d, (keys, vecs) in by_dim.items()}
    shared = q.sparkSession.sparkContext.broadcast(packed)
    types = _pandas_types(schema)

    def best_of(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([out_cols[0], "distance", *ckeys], kind="mergesort")
        return frame.groupby(out_cols[0], sort=False).head(k)

    def scan(batches):
        queries_by_dim = shared.value
        best = _empty(out_cols, types)
        for pdf in batches:
            dims = pdf["_v"].map(len).to_numpy()
            for d in np.unique(dims):
                if int(d) not in queries_by_dim:
                    continue
                q_keys, Q = queries_by_dim[int(d)]
                whole = pdf[dims == d]
                for s in range(0, len(whole), block_rows):
                    part = whole.iloc[s:s + block_rows]
                    c_self = part[self_col].to_numpy() if self_col else None
                    qi, ci, dist = tiled_top_k(q_keys, Q, _tie_codes(part, ckeys),
                                               _stack(part["_v"]), k, c_self, block_rows)
                    out = {out_cols[0]: q_keys[qi]}
                    for x in ckeys:
                        out[x] = part[x].to_numpy()[ci]
                    out["distance"] = dist
                    best = best_of(pd.concat([best, pd.DataFrame(out, columns=out_cols)],
                                             ignore_index=True))
        if len(best):
            yield best

    return c.mapInPandas(scan, schema)


def _block_pairs(q: DataFrame, c: DataFrame, n_queries: int, dim: int, query_key: str,
                 ckeys: list[str], out_cols: list[str], schema: T.StructType, k: int,
                 block_rows: int, self_col: str | None) -> DataFrame:
    """Best ``k`` per query within every (query block, candidate block) pair.

    Blocks are as large as memory allows, as each side is shuffled once for every block of
    the other; smaller tables are cut further, so that all task slots have pairs.
    """
    slots = q.sparkSession.sparkContext.defaultParallelism
    qb, cb = (max(_block_count(n * dim, values),
                  min(_block_count(n, block_rows), math.isqrt(4 * slots)))
              for n, values in ((n_queries, QUERY_VALUES), (c.count(), CANDIDATE_VALUES)))

    def placed(side: DataFrame, keys: Sequence[str], own: int, others: int, own_step: int,
               other_step: int, is_candidate: int) -> DataFrame:
        """Every row once for each block of the other side, with the number of the pair."""
        block = F.pmod(F.xxhash64(*keys), F.lit(own)).cast("int")
        return side.select(
            "*", (F.size("_v") * 2 + is_candidate).alias("_group"),
            F.explode(F.transform(F.sequence(F.lit(0), F.lit(others - 1)),
                                  lambda other: block * own_step + other * other_step))
            .alias("_pair"))

    queries = placed(q, [query_key], qb, cb, cb, 1, 0).withColumnRenamed(query_key, out_cols[0])
    pairs = (queries.unionByName(placed(c, ckeys, cb, qb, 1, cb, 1), allowMissingColumns=True)
             .repartitionById(qb * cb, F.col("_pair")).sortWithinPartitions("_group"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, vectors, length = None, None, None
        for group, parts in groupby(_runs(batches), itemgetter(0)):
            rows = (part for _, part in parts)
            if group % 2 == 0:
                held, length = pa.Table.from_batches(rows), group // 2
                # Only the keys and one copy of the vectors stay.
                keys, vectors = pa.concat_arrays(held[out_cols[0]].chunks), _matrix(held, length)
                del held
            elif length == group // 2:
                hits = _nearest_passing(keys, vectors, rows, ckeys, k, block_rows, self_col)
                hits = hits.append_column(out_cols[0], keys.take(hits["_row"]))
                yield from hits.select(out_cols).to_batches(max_chunksize=_PAIR_CHUNK)

    return pairs.mapInArrow(search, schema)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Stretches of rows that are equal in ``_group``, with its value."""
    for batch in batches:
        group = batch.column("_group").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield int(group[start]), batch.slice(start, end - start)


def _portions(parts: Iterable[pa.RecordBatch], least_rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= least_rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _matrix(rows: pa.Table, length: int) -> np.ndarray:
    chunks = [x.flatten().to_numpy(zero_copy_only=False) for x in rows["_v"].chunks]
    return np.concatenate(chunks).reshape(len(rows), length)


def _key_codes(rows: pa.Table, cols: Sequence[str]) -> list[np.ndarray]:
    """Integer codes that sort like the key values, nulls first."""
    return [pc.rank(rows[c], "ascending", null_placement="at_start", tiebreaker="dense")
            .to_numpy() for c in cols]


def _nearest_passing(keys: pa.Array, Q: np.ndarray, candidates: Iterable[pa.RecordBatch],
                     ckeys: list[str], k: int, tile: int, self_col: str | None) -> pa.Table:
    """Best ``k`` of the passing candidates for every query (``_row``), all of one length."""
    length, q_keys = Q.shape[1], keys.to_numpy(zero_copy_only=False)
    within = np.full(len(Q), np.inf)
    best = None
    for portion in _portions(candidates, max(1, PORTION_VALUES // max(1, length))):
        c_self = portion[self_col].to_numpy() if self_col else None
        row, found, distance = tiled_top_k(q_keys, Q, _key_codes(portion, ckeys),
                                           _matrix(portion, length), k, c_self, tile, within)
        hits = (portion.select(ckeys).take(pa.array(found))
                .append_column("_row", pa.array(row)).append_column("distance", pa.array(distance)))
        best = hits if best is None else pa.concat_tables([best, hits])
        best = best.take(pa.array(_first_k(best["_row"].to_numpy(), best["distance"].to_numpy(),
                                           _key_codes(best, ckeys), k)))
        held = np.bincount(best["_row"].to_numpy(), minlength=len(Q))
        last = np.cumsum(held)[held == k] - 1
        within[held == k] = best["distance"].to_numpy()[last]
    return best


def within_limit(hits: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Hits at most ``max_distance`` away; exactly the limit stays, ranks keep their values."""
    return hits.where(F.col("distance") <= F.lit(max_distance))


def _nearest_centre(M: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = np.einsum("ij,ij->i", centres, centres) / 2
    return np.concatenate([np.argmin(half - M[s:s + 1024] @ centres.T, axis=1)
                           for s in range(0, len(M), 1024)])


def _divisions(centres: np.ndarray, cells: int, seed: int) -> Iterator[np.ndarray]:
    """For one division after another, the rows of ``centres`` that its cells lie around."""
    for division in range(MOST_DIVISIONS):
        drawn = np.random.default_rng([seed, division]).permutation(len(centres))[:cells]
        yield centres[drawn]


def _divisions_for_recall(near: list[tuple[np.ndarray, np.ndarray]],
                          drawn: dict[int, tuple[np.ndarray, int]], seed: int) -> int | None:
    """How many divisions bring enough pairs of near vectors together in a cell.

    ``near`` holds matrices of queries and their neighbours, row by row; ``drawn`` the
    centres and the number of cells by vector length.  None when all are not enough.
    """
    met = [np.full(len(Q), Q.shape[1] not in drawn) for Q, _ in near]
    known = [i for i, (Q, _) in enumerate(near) if Q.shape[1] in drawn]
    steps = zip(*[_divisions(*drawn[near[i][0].shape[1]], seed) for i in known])
    for done, centres in enumerate(steps, 1):
        for i, around in zip(known, centres):
            met[i] |= np.equal(*(_nearest_centre(side, around) for side in near[i]))
        if np.concatenate(met).mean() >= LEAST_RECALL:
            return done
    return None


def _by_length(*sides: Sequence[Sequence[float]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Lists of vectors as matrices, one set for each vector length."""
    lengths = np.array([len(v) for v in sides[0]])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield tuple(np.array([side[i] for i in rows], dtype=np.float64) for side in sides)


def approx_knn(vectors: DataFrame, key: str, vector: str = "embedding", k: int = DEFAULT_K,
               block_rows: int | None = None, seed: int = 17) -> DataFrame:
    """Approximate top ``k`` other rows per row, with exact distances.

    The rows are divided into cells of about ``block_rows`` rows, each row going to the
    nearest of some sampled rows, and each cell is searched exactly.  This is repeated
    around other rows until a sample of ``RECALL_SAMPLE`` queries finds the share
    ``LEAST_RECALL`` of its true neighbours.  Without ``block_rows``, tables for which that
    takes longer than comparing all pairs are searched exactly.  Returns
    ``key, rank, neighbor, distance``.
    """
    base = (vectors.where(usable_vector(F.col(vector)))
            .select(F.col(key), F.col(vector).alias("_v")))
    n = base.count()

    def exact() -> DataFrame:
        return exact_knn(base, base.withColumnRenamed(key, "neighbor"), key, ["neighbor"],
                         "_v", "_v", k, exclude_self=True)

    size = block_rows or max(DEFAULT_BLOCK_ROWS, 4 * n // CENTRE_SAMPLE)
    # Vectors without clusters take some 16 divisions and more.
    if block_rows is None and n <= 16 * (size + ROWS_PER_COPY):
        return exact()

    def sample(rows: int, order: int) -> DataFrame:
        return base.orderBy(F.xxhash64(F.col(key), F.lit(order)), key).limit(rows)

    centres = [r["_v"] for r in sample(CENTRE_SAMPLE, seed).collect()]
    drawn = {M.shape[1]: (np.unique(M, axis=0), max(1, round(n * len(M) / len(centres) / size)))
             for M, in _by_length(centres)}
    asked = sample(RECALL_SAMPLE, seed + 1)
    truth = exact_knn(asked, base.withColumnRenamed(key, "neighbor"), key, ["neighbor"],
                      "_v", "_v", k, exclude_self=True)
    near = (base.select(F.col(key).alias("neighbor"), F.col("_v").alias("_near"))
            .join(F.broadcast(truth.join(asked, key)), "neighbor").select("_v", "_near").collect())
    divisions = _divisions_for_recall(list(_by_length(*zip(*near))), drawn, seed) if near else None
    if divisions is None or block_rows is None and divisions * (size + ROWS_PER_COPY) >= n:
        return exact()

    # Of many equal vectors only those with the k + 1 smallest keys can be neighbours.
    copies = Window.partitionBy(F.xxhash64("_v"), "_v").orderBy(key)
    first = base.withColumn("_copy", F.dense_rank().over(copies)).where(F.col("_copy") <= k + 1)
    shared = base.sparkSession.sparkContext.broadcast(drawn)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def cells(vs: pd.Series) -> pd.Series:
        lengths = vs.map(len).to_numpy()
        out = np.zeros((len(vs), divisions), dtype=np.int32)
        for length in np.intersect1d(lengths, list(shared.value)):
            rows = np.flatnonzero(lengths == length)
            M = _stack(vs.iloc[rows]).astype(np.float64)
            for division, around in zip(range(divisions), _divisions(*shared.value[length], seed)):
                out[rows, division] = _nearest_centre(M, around)
        return pd.Series(list(out))

    key_type = vectors.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField("neighbor", key_type),
                               T.StructField("distance", T.DoubleType())])

    def search(cell: pa.Table) -> pa.Table:
        keys = cell[key].to_numpy()
        M = _matrix(cell, len(cell["_v"][0]))
        row, found, distance = tiled_top_k(keys, M, _key_codes(cell, [key]), M, k, keys)
        return pa.table([cell[key].take(pa.array(row)), cell[key].take(pa.array(found)),
                         pa.array(distance)], names=out_schema.names)

    found = (first.select(key, "_v", F.size("_v").alias("_length"),
                          F.posexplode(cells("_v")).alias("_division", "_cell"))
             .groupBy("_length", "_division", "_cell").applyInArrow(search, out_schema)
             .groupBy(key, "neighbor").agg(F.min("distance").alias("distance")))
    # The other copies have the first ones as neighbours.
    last = first.where(F.col("_copy") == k + 1).select("_v", F.col(key).alias("_last")).distinct()
    others = base.join(last, "_v").where((F.col(key) > F.col("_last"))
                                         & F.forall("_v", lambda x: F.abs(x) < float("inf")))
    copied = (others.join(first.where(F.col("_copy") <= k)
                          .select("_v", F.col(key).alias("neighbor")).distinct(), "_v")
              .select(key, "neighbor", F.lit(0.0).alias("distance")))
    order = Window.partitionBy(key).orderBy("distance", "neighbor")
    return (found.unionByName(copied).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int"), "neighbor", "distance"))

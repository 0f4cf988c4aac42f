"""Text encoders that turn a text column into a dense ``array<float>`` vector.

One encoder must embed both the chunks and the questions.  Any encoder can be
plugged in through :class:`PandasEncoder`, which runs a user function over Arrow
batches, loading its model once per task.  The default :class:`HashingEncoder` is a
signed hashed bag of words (the feature-hashing trick): tokens are hashed inside
the JVM and only the bucket arithmetic runs in NumPy over whole Arrow batches.  It is
lexical, not semantic, and needs no model files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.text import tokenize

VECTOR_TYPE = T.ArrayType(T.FloatType())
# Rows hashed at a time; their sums take several times the memory of the vectors.
HASHED_ROWS = 1024


class Encoder:
    """A named text encoder with a fixed output dimension."""

    name: str
    dim: int

    def embed(self, text: Column) -> Column:
        raise NotImplementedError


def _hashed_vectors(codes: pa.Array, dim: int) -> pa.Array:
    """Unit-length signed bucket counts for each row of token hash codes.

    Works on the Arrow buffers directly: the flat codes become (row, bucket) cells
    summed by one ``bincount``, and the result is handed back as a list array over
    one flat float32 buffer, with no per-row Python objects.  The last bucket is kept
    for rows whose tokens leave nothing (``?``): their unit vector lies at squared
    distance 2 from every vector of tokens.  Null codes give null.
    """
    n = len(codes)
    lengths = pc.fill_null(pc.list_value_length(codes), 0).to_numpy(zero_copy_only=False)
    unsigned = codes.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    cells = rows * dim + (unsigned % np.uint64(dim - 1)).astype(np.int64)
    signs = np.where((unsigned >> np.uint64(40)) & np.uint64(1), 1.0, -1.0)
    out = np.bincount(cells, weights=signs, minlength=n * dim).astype(np.float64).reshape(n, dim)
    norms = np.linalg.norm(out, axis=1)
    present = norms > 0
    out[present] /= norms[present, None]
    out[~present, dim - 1] = 1.0
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * dim)
    values = pa.array(out.astype(np.float32).reshape(-1))
    return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())


class HashingEncoder(Encoder):
    """Signed hashed bag of lower-case word tokens, scaled to unit length."""

    def __init__(self, dim: int = 256):
        self.dim = dim
        self.name = f"hashed-bag-of-words-v2-{dim}"

    def embed(self, text: Column) -> Column:
        dim = self.dim

        @F.arrow_udf(VECTOR_TYPE)
        def hashed(codes: pa.Array) -> pa.Array:
            return pa.concat_arrays([_hashed_vectors(codes.slice(start, HASHED_ROWS), dim)
                                     for start in range(0, max(1, len(codes)), HASHED_ROWS)])

        codes = F.transform(tokenize(text), lambda t: F.xxhash64(t))
        return hashed(codes)


class PandasEncoder(Encoder):
    """Wraps ``load() -> model`` and ``encode(model, texts) -> float[n, dim]``.

    The model is loaded once per task and applied to whole Arrow batches.  Null
    texts give null vectors.
    """

    def __init__(self, name: str, dim: int, load: Callable[[], object],
                 encode: Callable[[object, list[str]], np.ndarray]):
        self.name, self.dim = name, dim
        self._load, self._encode = load, encode

    def embed(self, text: Column) -> Column:
        load, encode, dim = self._load, self._encode, self.dim

        @F.pandas_udf(VECTOR_TYPE)
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load()
            for texts in batches:
                present = texts.notna().to_numpy()
                out = [None] * len(texts)
                if present.any():
                    vectors = np.asarray(encode(model, texts[present].tolist()), dtype=np.float32)
                    if vectors.ndim != 2 or vectors.shape[1] != dim:
                        raise ValueError(f"encoder returned shape {vectors.shape}, wanted (*, {dim})")
                    for i, v in zip(np.flatnonzero(present), vectors):
                        out[i] = v
                yield pd.Series(out, dtype=object)

        return encoded(text)


DEFAULT_ENCODER = HashingEncoder()

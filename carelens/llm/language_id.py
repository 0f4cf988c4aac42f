"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of byte n-grams.  Each language has several
centroids, found by clustering its sample by cosine, since one language holds kinds of
text that differ more than some languages do.  A text gets the language of the most
similar centroid; it is rejected as unlike anything learned when it lies further from
that centroid than almost all of the centroid's own texts.

Texts that are null or hold no letter are ``und``, as is every text of a model that has
learned nothing.  Of equally similar centroids the first one counts, in alphabetical order of
the languages.  Repeated rows are judged alike, and texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.blocks import text_blocks
from carelens.llm.ngrams import BUCKETS, ngram_counts, one_text_per_id, profiles, rows_with

UNDETERMINED = "und"
SIZES = (1, 2, 3)
# ASCII other than letters says little about the language and reads as a space.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]      # one per centroid
    idf: np.ndarray
    centroids: np.ndarray     # unit rows
    least: np.ndarray         # similarity below which a centroid rejects a text

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighed = np.log1p(counts).astype(np.float32) * self.idf
        return weighed / max(np.linalg.norm(weighed), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine similarity, accepted)."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        similar = self.centroids @ self.vector(ngram_counts(_letters(text), SIZES))
        best = int(np.argmax(similar))
        score = float(min(1.0, max(0.0, similar[best])))
        return self.languages[best], score, bool(similar[best] >= self.least[best])


def _cluster(rows: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit ``rows`` by cosine, and the nearest one of each row."""
    centroids = rows[:1]
    while len(centroids) < min(k, len(rows)):
        furthest = int(np.argmin((rows @ centroids.T).max(axis=1)))
        centroids = np.vstack([centroids, rows[furthest]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        sums = np.array([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids, np.argmax(rows @ centroids.T, axis=1)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", rows_per_language: int = 400,
                  clusters: int = 4, max_languages: int = 500,
                  max_rows: int = 40_000) -> LanguageModel:
    """Learn from the labelled rows of ``docs``.

    The fit uses at most ``rows_per_language`` rows of each of the ``max_languages`` most
    frequent languages, and fewer of each where they would pass ``max_rows`` together.  Rows
    are taken by a hash of the id, and one of those that share an id; rows without an id, a
    text or a language are left out.
    """
    order = Window.partitionBy("lang").orderBy("hash", "id")
    labelled = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
                .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                        F.xxhash64(id_col).alias("hash")).where("id is not null"))
    sizes = (labelled.groupBy("lang").agg(F.approx_count_distinct("id").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(max_languages).collect())
    rows_per_language = min(rows_per_language, max_rows // max(1, len(sizes)))
    # The share of hashes let through leaves few rows to rank, however common a language is.
    share = docs.sparkSession.createDataFrame(
        [(row["lang"], 2.0 * rows_per_language / max(1, row["n"])) for row in sizes],
        "lang string, share double")
    chosen = (labelled.join(F.broadcast(share), "lang")
              .where(F.pmod("hash", F.lit(1 << 30)) <= F.col("share") * (1 << 30))
              .select("id", "lang", "hash").distinct()
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= rows_per_language).select("id", "lang"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels, counts = profiles(one_text_per_id(texts, chosen, "lang"), _letters, SIZES, "lang")
    idf = np.log((1 + len(labels)) / (1 + rows_with(counts))).astype(np.float32) + 1
    empty = LanguageModel([], idf, np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.float32))
    names, centroids, least = [], [], []
    for name in sorted(set(labels)):
        members = [row for label, row in zip(labels, counts) if label == name]
        own = np.zeros((len(members), BUCKETS), np.float32)
        for vector, (buckets, times) in zip(own, members):
            vector[buckets] = times
            vector[:] = empty.vector(vector)
        found, nearest = _cluster(own, clusters)
        for k, centroid in enumerate(found):
            names.append(name)
            centroids.append(centroid)
            similar = own[nearest == k] @ centroid
            least.append(np.quantile(similar, 0.01) * 0.8 if len(similar) else 1.0)
    if not names:
        return empty
    return LanguageModel(names, idf, np.array(centroids, np.float32), np.array(least, np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, accepted) for every row of ``docs``; no other column is read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches):
            found = [shared.value.predict(text) for text in texts]
            names, scores, accepted = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], ["id", "lang_pred", "score", "accepted"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        predict, f"id {id_type}, lang_pred string, score double, accepted boolean"
    ).withColumnRenamed("id", id_col)


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split of rows into parts."""
    return F.crc32(F.col(id_col).cast("string")) % divisor

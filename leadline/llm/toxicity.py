"""Toxicity scores from a linear classifier over character n-grams.

A labelled sample shows how much more often each n-gram stands in toxic
documents than in others.  The logarithm of that ratio, as in naive Bayes, is
the value of the n-gram's feature; a logistic regression then learns how far to trust
each.  N-grams cross word borders and need no word list, so endings, spellings
and all languages of the sample count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.shared import stored

#: Shortest and longest n-gram in characters, and the bits of the buckets they are counted in.
SIZES, BITS = (4, 7), 20
#: Characters hashed at once, so that the arrays stay in the processor's cache.
PIECE = 1 << 15
#: Labelled documents that one task counts.
COUNTED = 2500
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of the lower-case ``text``, in parts and with repeats."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(chars), PIECE):
        piece = chars[start:start + PIECE + SIZES[1] - 1].astype(np.uint64)
        ends = min(PIECE, len(chars) - start)
        keys = np.zeros(len(piece), np.uint64)
        for n in range(1, min(SIZES[1], len(piece)) + 1):
            keys = keys[:len(piece) - n + 1] * _FACTORS[0] + piece[n - 1:]
            if n >= SIZES[0]:
                yield ((keys[:ends] ^ (keys[:ends] >> np.uint64(32))) * _FACTORS[1] >> np.uint64(64 - BITS)).astype(np.int32)


def _distinct(parts: Iterator[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.int32), *parts]))


@dataclass(frozen=True)
class Model:
    """Feature buckets with their weights, and the score's logit where a text has none of them."""

    features: np.ndarray
    weights: np.ndarray
    start: float

    def finder(self):
        """A function from a text to the places of its features in ``features``."""
        known = np.zeros(1 << BITS, bool)
        known[self.features] = True
        return lambda text: np.searchsorted(self.features, _distinct(part[known[part]] for part in buckets(text)))


def _counted(sample: DataFrame, tasks: int) -> DataFrame:
    """bucket, toxic and other: in how many documents of each kind its n-grams stand."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                counts[0 if toxic else 1, _distinct(buckets(text.as_py()))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(c[seen]) for c in counts)],
                                         names=["bucket", "toxic", "other"])

    parts = sample.select("text", "toxic").repartition(tasks).mapInArrow(each, "bucket int, toxic long, other long")
    return parts.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def fit(docs: DataFrame, labelled: DataFrame, most_labelled: int = 20_000, most_features: int = 5000) -> Model:
    """Learn from the documents that ``labelled`` (doc_id, toxic) marks 1 or 0.

    At most ``most_labelled`` of them are read, those with the smallest hashed
    doc_id, and the ``most_features`` buckets whose share of documents differs
    most surely between both kinds are kept.  Without documents of both kinds
    every text scores the toxic share of the sample, or zero if it is empty.
    """
    marks = labelled.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    chosen = stored(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled), "labelled")
    sample = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select(
        "text", "toxic"), "toxicity-sample")
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    other, none = n - toxic, np.zeros(0)
    if not toxic or not other:
        return Model(none.astype(np.int32), none, np.inf if toxic else -np.inf)
    shares = (F.col("toxic") / toxic, F.col("other") / other)
    pooled = (F.col("toxic") + F.col("other")) / n
    surely = F.abs(shares[0] - shares[1]) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / other))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    best = _counted(sample, -(-n // COUNTED)).where((F.col("toxic") + F.col("other") >= 3) & (pooled < 1)).select(
        "bucket", ratio.alias("ratio"), surely.alias("surely")).where("surely > 2").orderBy(
        F.desc("surely"), "bucket").limit(most_features).toPandas().sort_values("bucket")
    features, ratios = best["bucket"].to_numpy(np.int32), best["ratio"].to_numpy(float)
    if not len(features):
        return Model(features, ratios, float(np.log(toxic / other)))
    found = Model(features, ratios, 0.0)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = found.finder()
        for batch in batches:
            places = [find(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(places, pa.list_(pa.int32()))], names=["label", "places"])

    vector = F.udf(lambda places: Vectors.sparse(len(ratios), places, ratios[places]), VectorUDT())
    rows = stored(sample.mapInArrow(each, "label int, places array<int>"), "toxicity-features").select(
        F.col("label").cast("double").alias("label"), vector("places").alias("features"))
    model = LogisticRegression(regParam=1 / n, standardization=False, maxIter=100).fit(rows)
    return Model(features, ratios * model.coefficients.toArray(), float(model.intercept))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, from 0 to 1, of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  A NULL text
    counts as empty and scores what a text without known n-grams does.
    Repeated rows each get a row.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = model.finder()
        for batch in batches:
            logits = np.array([model.start + model.weights[find(text.as_py())].sum() for text in batch["text"]])
            with np.errstate(over="ignore"):
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-logits)), pa.float64())],
                                                 names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, score double")


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document is kept out of learning: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))

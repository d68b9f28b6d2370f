"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A fingerprint sums up a text's word shingles in 64 bits.  Bit i carries a
non-zero vector of r + 1 bits; for each of the 2^(r+1) - 1 non-zero vectors v
there is a table that keys fingerprints by the bits whose vector has an odd
overlap with v.  The vectors of any r differing bits leave some v orthogonal to
all of them, so two fingerprints within r bits share a key in some table:
no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.components import components
from leadline.llm.shared import stored

BITS = 64
#: Fingerprints of a bucket that one task compares with each other.
BUCKET = 2000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of UTF-8 ``text``: the bits set in over half of its shingles' hashes."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.dtype(">u8"), n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 16):
        rows = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, text_hash and the fingerprint, as a signed 64-bit integer, of each document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            marks = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(marks, pa.int64())],
                names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, text_hash long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks, as signed 64-bit integers, of which any ``radius`` bits escape at least one."""
    vectors = [i % ((1 << (radius + 1)) - 1) + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)
             for v in range(1, 1 << (radius + 1))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _groups_within(marks: np.ndarray, radius: int) -> np.ndarray:
    """The smallest of ``marks`` reachable from each by steps of at most ``radius`` bits."""
    marks = np.sort(marks)
    near = np.bitwise_count((marks[:, None] ^ marks[None, :]).view(np.uint64)) <= radius
    label = np.arange(len(marks))
    while True:
        least = np.where(near, label[None, :], len(marks)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return np.stack([marks, marks[label]])
        label = least


def _bucket_links(buckets: DataFrame, radius: int) -> DataFrame:
    """Links that connect what lies within ``radius`` in each bucket: one a fingerprint at most."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [_groups_within(np.asarray(x.values, np.int64), radius) for x in batch["marks"]]
            a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return buckets.mapInArrow(each, "a long, b long")


def _crowded_links(marks: DataFrame, radius: int) -> DataFrame:
    """The same for ``marks`` that share buckets too large for one task.

    Two fingerprints lie within ``radius`` bits exactly if some value lies within
    half of that from both; linking each such value's fingerprints to the
    smallest takes a fixed number of rows a fingerprint, however many crowd.
    """
    half = (radius + 1) // 2
    flips = [0]
    for _ in range(half):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    flips = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    table = marks.sparkSession.createDataFrame([(flips,)], "flips array<long>")
    around = marks.crossJoin(F.broadcast(table)).select("mark", F.explode("flips").alias("flip")).select(
        "mark", F.col("mark").bitwiseXOR(F.col("flip")).alias("middle"))
    least = around.groupBy("middle").agg(F.min("mark").alias("b"), F.max("mark").alias("most")).where("b != most")
    # Unexploded, the fingerprints look small enough to broadcast; their many rows are not.
    links = around.join(least.hint("merge"), "middle").select(F.col("mark").alias("a"), "b").where("a != b").distinct()
    return links


def shared_buckets(marks: DataFrame, radius: int) -> DataFrame:
    """Every ``mark`` under each key it shares with others: t, key, mark and the key's ``count``.

    Each fingerprint has 2^(radius + 1) - 1 keys.  Both sides of the join are that
    much larger than ``marks``, so neither may be gathered on the driver.
    """
    keys = F.array(*(F.struct(F.lit(t).alias("t"), F.col("mark").bitwiseAND(F.lit(m)).alias("key"))
                     for t, m in enumerate(covering_masks(radius))))
    keyed = marks.select("mark", F.explode(keys).alias("k")).select("mark", "k.t", "k.key")
    sizes = keyed.groupBy("t", "key").count().where("count > 1")
    return keyed.join(sizes.hint("merge"), ["t", "key"])


def near_links(marks: DataFrame, radius: int) -> DataFrame:
    """Links a, b that connect all distinct ``mark`` values within ``radius`` bits of each other."""
    shared = stored(shared_buckets(marks, radius), "shared-buckets")
    buckets = shared.where(F.col("count") <= BUCKET).groupBy("t", "key").agg(F.collect_list("mark").alias("marks"))
    links = _bucket_links(buckets.select("marks"), radius)
    crowded = shared.where(F.col("count") > BUCKET).select("mark").distinct()
    if crowded.isEmpty():
        return links
    return links.unionByName(_crowded_links(crowded, radius))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Documents whose
    fingerprints differ in at most ``radius`` bits are linked; component_id is
    the smallest doc_id in reach.  A text without words, as a NULL one, has the
    fingerprint zero and is linked like any other; one with fewer words than a
    shingle is a single shingle.  Equal fingerprints are compared once, so
    copies cost nothing.  Repeated rows each get a result row; a NULL doc_id
    never names a group that has others.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    marks = stored(rows.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("doc_id").alias("least_id")), "marks")
    roots = components(near_links(marks.select("mark"), radius))
    placed = marks.join(roots, marks["mark"] == roots["node"], "left").select(
        "mark", "least_id", F.coalesce("root", "mark").alias("root"))
    named = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = placed.join(named, "root").select(F.col("mark").alias("fingerprint"), "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash")

"""Passages that repeat across documents, by a sparse suffix array.

A full suffix array has an entry for every word of the corpus.  This one keeps
only the suffixes that start at minimisers: of the word n-grams in each window
the one with the smallest hash.  Equal windows choose equal places, so every
repeated passage of a window's length shares a kept suffix.  Suffixes are
sorted across the cluster, neighbours compared, and where they part the match
is extended left and right, window by window, to its exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.shared import stored
from leadline.llm.texts import lower_ascii, split_words

#: Stands in for a NULL doc_id while suffixes are compared.
UNNAMED = -(1 << 63)
#: Odd factors of two independent rolling hashes modulo 2^64.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Rolling:
    """Hashes of any run of ``words`` (64-bit hashes themselves) from prefix sums."""

    def __init__(self, words: np.ndarray, factor: int):
        n = len(words)
        powers = np.full(n + 1, factor, np.uint64)
        powers[0] = 1
        self.back = np.full(n + 1, pow(factor, -1, 1 << 64), np.uint64)
        self.back[0] = 1
        powers, self.back = np.cumprod(powers), np.cumprod(self.back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:n])])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return mixed ^ (mixed >> np.uint64(32))


def kept_suffixes(words: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Sort key, content, first window and number of windows of each kept suffix.

    Windows of ``length`` words next to each other mostly share their minimiser;
    they form one entry, whose content is all their words.
    """
    rolling = Rolling(words, FACTORS[0])
    at = np.arange(len(words) - gram + 1)
    grams = rolling.runs(at, at + gram)
    seen = np.lib.stride_tricks.sliding_window_view(grams, length - gram + 1)
    least = np.concatenate([part.argmin(axis=1) for part in np.array_split(seen, len(seen) // 65536 + 1)])
    least = least + np.arange(len(least))
    first = np.flatnonzero(np.diff(least, prepend=-1))
    count = np.diff(np.append(first, len(least)))
    content = rolling.runs(first, first + count + length - 1) + (least[first] - first).astype(np.uint64)
    return grams[least[first]].view(np.int64), content.view(np.int64), first, count


def _hashed(docs: DataFrame, *more: str) -> DataFrame:
    """The hashes of each document's lower-case words."""
    words = F.transform(split_words(lower_ascii(F.col("text"))), lambda w: F.xxhash64(w))
    return docs.select("doc_id", "text_hash", *more, words.alias("words"))


_PLACES = pa.schema([("gram", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()),
                     ("first", pa.int32()), ("windows", pa.int32())])


def _suffixes(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text_hash, words in zip(batch["doc_id"], batch["text_hash"], batch["words"], strict=True):
                if len(words) >= length:
                    found = kept_suffixes(np.asarray(words.values).view(np.uint64), length, gram)
                    n = len(found[0])
                    parts.append([*found[:2], np.full(n, doc_id.as_py()), np.full(n, text_hash.as_py()), *found[2:]])
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), t) for c, t in zip(zip(*parts, strict=True), _PLACES.types, strict=True)],
                    schema=_PLACES)

    return _hashed(docs).mapInArrow(
        each, "gram long, content long, doc_id long, text_hash long, first int, windows int")


def compare_neighbours(gram: np.ndarray, content: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted suffixes, which repeat whole in another document and which need a closer look.

    Suffixes of equal content stand together; if they come from two documents
    all repeat.  Where different contents begin alike, each must be compared
    window by window: one from each of two documents stands for a repeated
    content.  Neighbours of the first and last suffix are out of sight, so
    theirs are compared too.
    """
    n = len(gram)
    new_gram = np.diff(gram, prepend=gram[:1]) != 0
    new_run = new_gram | (np.diff(content, prepend=content[:1]) != 0)
    new_gram[0] = new_run[0] = True
    run, family = np.cumsum(new_run) - 1, np.cumsum(new_gram) - 1
    starts = np.flatnonzero(new_run)
    ends = np.append(starts[1:], n) - 1
    whole = (doc_id[starts] != doc_id[ends])[run]
    contents = np.bincount(family[starts])
    alike = (contents > 1)
    alike[[0, -1]] = True
    stands = np.zeros(n, bool)
    stands[starts] = stands[ends] = True
    return whole, alike[family] & (stands | ~whole)


def _compared(suffixes: DataFrame) -> DataFrame:
    """doc_id, text_hash, first, windows, whole and look of the suffixes that may repeat."""
    schema = pa.schema([*list(_PLACES)[2:], ("whole", pa.bool_()), ("look", pa.bool_())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole, look = compare_neighbours(*(batch[c].to_numpy() for c in ("gram", "content", "doc_id")))
                rows = pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(whole), pa.array(look)], schema=schema)
                yield rows.filter(pa.array(whole | look))

    order = ["gram", "content", "doc_id", "first"]
    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        each, "doc_id long, text_hash long, first int, windows int, whole boolean, look boolean")


def _repeated_windows(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The windows at ``places`` that also stand in another document: doc_id, text_hash, start, stop."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()),
                        ("start", pa.int32())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, firsts, counts, words in zip(*batch.columns, strict=True):
                words = np.asarray(words.values).view(np.uint64)
                at = np.concatenate([np.arange(f, f + n) for f, n in zip(
                    firsts.values.to_numpy(), counts.values.to_numpy(), strict=True)])
                a, b = (Rolling(words, f).runs(at, at + length).view(np.int64) for f in FACTORS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a), pa.array(b), pa.array(np.full(len(at), doc_id.as_py())),
                     pa.array(np.full(len(at), text_hash.as_py())), pa.array(at, pa.int32())], schema=schema)

    marks = places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "windows")).alias("at")).select(
        "doc_id", "text_hash", F.col("at.first").alias("firsts"), F.col("at.windows").alias("counts"))
    marked = _hashed(docs.join(marks, ["doc_id", "text_hash"]), "firsts", "counts")
    windows = stored(marked.mapInArrow(each, "a long, b long, doc_id long, text_hash long, start int"), "windows")
    shared = windows.groupBy("a", "b").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where(
        "low != high").select("a", "b")
    return windows.join(shared, ["a", "b"]).select(
        "doc_id", "text_hash", "start", (F.col("start") + length).alias("stop"))


def _merged(spans: DataFrame) -> DataFrame:
    """Spans of one text that touch or overlap become one."""
    text = Window.partitionBy("doc_id", "text_hash").orderBy("start", "stop")
    reached = F.max("stop").over(text.rowsBetween(Window.unboundedPreceding, -1))
    begins: Column = F.when(F.col("start") <= reached, 0).otherwise(1)
    parted = spans.withColumn("begins", begins).withColumn("part", F.sum("begins").over(text))
    return parted.groupBy("doc_id", "text_hash", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def repeated_passages(docs: DataFrame, length: int = 50, gram: int = 20) -> DataFrame:
    """Every passage of ``length`` or more words that another document has too.

    ``docs`` needs doc_id and text; other columns are ignored.  Words part at
    white space and A-Z count as a-z.  Result: doc_id, text_hash, first_word
    (from 0) and n_words; passages of a document that overlap or touch are one.
    Rows with one doc_id are one document, so that repeated rows alone are no
    repetition; documents without doc_id likewise.  Shorter texts, NULL and
    empty ones have no such passage.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(UNNAMED)).alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"), "text")
    found = stored(_compared(_suffixes(rows, length, gram)), "neighbours")
    whole = found.where("whole").select(
        "doc_id", "text_hash", F.col("first").alias("start"), (F.col("first") + F.col("windows") + length - 1).alias("stop"))
    near = _repeated_windows(rows, found.where("look").select("doc_id", "text_hash", "first", "windows"), length)
    return _merged(whole.unionByName(near)).select(
        F.when(F.col("doc_id") != UNNAMED, F.col("doc_id")).alias("doc_id"), "text_hash",
        F.col("start").cast("long").alias("first_word"), (F.col("stop") - F.col("start")).cast("long").alias("n_words"))

"""Ranked lexical search of many queries at once by dense matrix products.

The terms of all queries form a small vocabulary.  Documents are read once to
count those terms; a second pass multiplies tiles of query weights with tiles of
document impacts.  All numbers are whole and every partial product sum stays below
2^53, where doubles are exact, so the fast floating-point product gives the same
scores as integer arithmetic, and ties are true ties.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.shared import stored

#: Runs of letters, digits and characters beyond ASCII.
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
#: Queries and terms of a tile, and the impacts (terms times documents) held at once.
QUERY_TILE, TERM_TILE, IMPACTS = 256, 1024, 1 << 21
#: Doubles hold every whole number up to here.
EXACT = 1 << 53
#: Stands for a NULL doc_id in arrays.
_NO_ID = np.iinfo(np.int64).min


def terms(text: str | None) -> list[str]:
    """The terms of ``text`` in order, with A-Z in lower case; NULL has none."""
    return _TERM.findall((text or "").translate(_LOWER))


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """doc_id, n (terms of the document), and places in ``vocabulary`` and occurrences of those it has."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(vocabulary)}
        for batch in batches:
            sizes, places, times = [], [], []
            for text in batch["text"]:
                found = Counter(terms(text.as_py()))
                known = sorted((place[t], n) for t, n in found.items() if t in place)
                sizes.append(found.total())
                places.append([p for p, _ in known])
                times.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n", "places", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id long, n long, places array<int>, times array<long>")


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a term are worth in documents of length norm ``norm``: below a million."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def query_tiles(queries: list[list[int]], weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """First query, terms and matrix (queries by terms) of each tile whose products stay exact.

    A tile holds only terms that its queries have, and is cut where a query's
    weights could add up to 2^53 with full impacts.
    """
    tiles = []
    for first in range(0, len(queries), QUERY_TILE):
        counts = [Counter(q) for q in queries[first:first + QUERY_TILE]]
        used = sorted({t for c in counts for t in c if weights[t]})
        whole = np.zeros((len(counts), len(used)))
        column = {t: i for i, t in enumerate(used)}
        for row, c in enumerate(counts):
            for t, n in c.items():
                if t in column:
                    whole[row, column[t]] = n * weights[t]
        start = 0
        while start < len(used):
            size = min(TERM_TILE, len(used) - start)
            while size > 1 and whole[:, start:start + size].sum(axis=1).max() * 1_000_000 >= EXACT:
                size //= 2
            tiles.append((first, np.array(used[start:start + size]), whole[:, start:start + size]))
            start += size
    return tiles


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest positive scores, equal ones by ascending id."""
    if len(scores) > most:
        least = np.partition(scores, len(scores) - most)[-most]
        places = np.flatnonzero((scores >= max(least, 1)))
    else:
        places = np.flatnonzero(scores > 0)
    return places[np.lexsort((ids[places], -scores[places]))][:most]


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for the text of each item: item_id, rank, doc_id, score.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    A term counts by its rarity and, with diminishing returns, by its occurrences in
    a document, less in long ones.  Only scores above zero appear; equal ones
    rank by ascending doc_id.  NULL and empty texts have no terms.  Repeated
    documents each take a rank; of items with one item_id the terms of their distinct texts
    count together.  The items are a stated query set and go to every task; all
    documents are compared with them in tiles, and each task passes on its best per item.
    """
    asked = items.select("item_id", F.col("text").cast("string").alias("text")).distinct().groupBy("item_id").agg(
        F.sort_array(F.collect_list("text")).alias("texts")).orderBy("item_id").collect()
    worded = [[t for text in r["texts"] for t in terms(text)] for r in asked]
    vocabulary = sorted({t for words in worded for t in words})
    place = {t: i for i, t in enumerate(vocabulary)}
    queries = [[place[t] for t in words] for words in worded]
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for r in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        held[r["place"]] = r["count"]
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * held + 1))).astype(np.int64)
    tiles = query_tiles(queries, weights)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        tile = max(1, min(512, IMPACTS // max(1, len(vocabulary))))
        for batch in batches:
            for start in range(0, batch.num_rows, tile):
                part = batch.slice(start, tile)
                ids = part["doc_id"].fill_null(_NO_ID).to_numpy()
                sizes = np.diff(part["places"].offsets.to_numpy())
                doc = np.repeat(np.arange(part.num_rows), sizes)
                term, times = part["places"].flatten().to_numpy(), part["times"].flatten().to_numpy()
                norm = 100 - 25 + 25 * part["n"].to_numpy() * total // length
                impacts = np.zeros((len(vocabulary), part.num_rows))
                impacts[term, doc] = impact(times, norm[doc])
                scores: dict[int, np.ndarray] = {}
                for first, used, matrix in tiles:
                    exact = (matrix @ impacts[used]).astype(np.int64)
                    scores[first] = scores[first] + exact if first in scores else exact
                for first, rows in scores.items():
                    for q, row in enumerate(rows, first):
                        old_scores, old_ids = best[q]
                        if len(old_scores) == most and row.max() < old_scores[-1]:
                            continue
                        top = _best(row, ids, most)
                        both = np.concatenate([old_scores, row[top]]), np.concatenate([old_ids, ids[top]])
                        top = _best(*both, most)
                        best[q] = both[0][top], both[1][top]
        lengths = [len(s) for s, _ in best]
        if sum(lengths):
            ids = np.concatenate([i for _, i in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), lengths)), pa.array(ids, mask=ids == _NO_ID),
                 pa.array(np.concatenate([s for s, _ in best]))], names=["query", "doc_id", "score"])

    found = counted.where(F.size("places") > 0).mapInArrow(each, "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = docs.sparkSession.createDataFrame(
        [(i, r["item_id"]) for i, r in enumerate(asked)],
        f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return found.withColumn("rank", rank).where(F.col("rank") <= most).join(F.broadcast(names), "query").select(
        "item_id", "rank", "doc_id", "score")

"""Ranked search against a plain computation with whole numbers."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from leadline.llm import search


def brute(docs, items, most):
    """(item, rank, doc, score) by the formulas, term by term."""
    split = lambda text: re.findall(r"(?:[0-9a-z]|[^\x00-\x7F])+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    counts = [(i, Counter(split(text))) for i, text in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * total // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("tiles", [(256, 1024, 1 << 21), (2, 3, 64)])
def test_scores_and_ties_equal_the_plain_computation(spark, monkeypatch, tiles):
    for name, size in zip(("QUERY_TILE", "TERM_TILE", "IMPACTS"), tiles, strict=True):
        monkeypatch.setattr(search, name, size)
    draw = random.Random(4)
    words = ["Red", "blue", "GREEN", "ärm", "x1", "42", "the", "İ", "ÀB"]
    # Made-up texts with few words, so that many scores tie.
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 6))) + draw.choice([".", "-", "\n", ""])) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, "red " * 5000), (404, "red"), (404, "red")]
    items = [(1, "red, red; BLUE"), (2, "green 42 à"), (3, None), (4, "absent"), (5, "the the the ärm x1")]
    got = search.search(
        spark.createDataFrame([(*d, 1, "n") for d in docs], "doc_id long, text string, score int, places string").repartition(4),
        spark.createDataFrame([(*i, 0) for i in [*items, items[0]]], "item_id long, text string, rank int"), most=20)
    assert sorted(map(tuple, got.collect())) == brute(docs, items, 20)


def test_tiles_keep_products_exact():
    weights = np.full(3000, 20_000)
    queries = [[t] * 400 for t in range(3000)] + [list(range(3000)) * 500]
    tiles = search.query_tiles(queries, weights)
    assert all(matrix.sum(axis=1).max() * 1_000_000 < search.EXACT for _, _, matrix in tiles)
    assert sum(matrix.sum() for _, _, matrix in tiles) == sum(map(len, queries)) * 20_000


def test_no_documents_or_no_items(spark):
    docs = spark.createDataFrame([(1, "red")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0

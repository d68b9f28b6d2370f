"""Toxicity scores: held-out accuracy on made-up texts, and odd tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from leadline.llm import toxicity


def made_up(n: int):
    """Documents of random syllables; toxic ones hold a word from a made-up list of insults, in other endings too."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices(["ka", "lo", "mi", "ren", "tu", "sa", "vor", "el"], k=draw.randint(1, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(draw.randint(20, 200))], int(i % 4 == 0)
        if toxic:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(["Snorkwit", "blarghead"]) + draw.choice(["", "s", "ish"])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(i, t, "en", 0.5) for i, t, _ in rows], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 400], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    right = [(got[i] >= 0.5) == bool(x) for i, _, x in rows if i >= 400]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in got.values())


def test_buckets_hold_every_ngram_once_per_place(monkeypatch):
    text = "Ärger über alles " * 9
    whole = sorted(np.concatenate(list(toxicity.buckets(text))))
    assert len(whole) == sum(len(text) - n + 1 for n in range(4, 8))
    monkeypatch.setattr(toxicity, "PIECE", 10)
    assert sorted(np.concatenate(list(toxicity.buckets(text)))) == whole
    assert not list(toxicity.buckets("abc")) and not list(toxicity.buckets(None))


@pytest.mark.parametrize(("toxic", "expected"), [([], 0.0), ([1, 1], 1.0), ([0, 0], 0.0), ([0, 1], 0.5), ([None, None], 0.0)])
def test_few_labels_give_the_sample_share(spark, toxic, expected):
    docs = spark.createDataFrame([(0, "one text"), (1, "another text"), (2, None), (None, ""), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    scores = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(scores) == 5 and [r["score"] for r in scores] == pytest.approx([expected] * 5)
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0

"""Mixing documents so that the domains of a corpus reach target shares of its tokens.

No document belongs to one domain for certain: a classifier trained on a
labelled table gives each a probability for every domain.  Rates per document
are then fitted by projected gradient steps on the squared gap between the
expected tokens of each domain and its target.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.shared import stored
from leadline.llm.texts import lower_ascii, split_words


log = logging.getLogger("leadline")


def _worded(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and lower-case words of each document."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       split_words(lower_ascii(F.col("text"))).alias("words"))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: int, most_labelled: int = 20_000,
                      features: int = 1 << 14) -> DataFrame:
    """doc_id, text_hash, tokens (words) and posterior, an array with a probability per domain.

    ``labelled`` has doc_id and domain, an integer from 0 to ``domains`` - 1.  The
    classifier is fitted on at most ``most_labelled`` of its documents, those with
    the smallest hashed doc_id; all documents are classified.  With fewer than
    two domains among them every document has the labelled domains' shares, or
    even ones if nothing is labelled.
    """
    known = labelled.where(F.col("domain").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("domain").cast("double").alias("domain"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled), "labelled")
    rows = _worded(docs)
    sample = stored(rows.join(chosen, "doc_id").select("words", "domain"), "training-rows")
    counts = {int(r["domain"]): r["count"] for r in sample.groupBy("domain").count().collect()}
    if len(counts) < 2:
        total = sum(counts.values())
        shares = [counts.get(d, 0) / total if total else 1 / domains for d in range(domains)]
        return rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("tokens"),
                           F.array(*map(F.lit, shares)).alias("posterior"))
    words = HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True)
    fit = LogisticRegression(labelCol="domain", family="multinomial", regParam=0.01, maxIter=30)
    model = Pipeline(stages=[words, fit]).fit(sample)
    seen = vector_to_array(F.col("probability"))
    return model.transform(rows).select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("tokens"),
        F.array(*(F.coalesce(F.get(seen, F.lit(d)), F.lit(0.0)) for d in range(domains))).alias("posterior"))


def document_rates(rows: DataFrame, targets: list[float], most: float | None = None, steps: int = 60,
                   tolerance: float = 1e-4) -> DataFrame:
    """``rows`` with ``rate``: how often to take each document so that domain tokens meet ``targets``.

    ``rows`` has tokens and posterior and is read once a step; ``targets`` are
    each domain's share of the tokens taken.  Without ``most`` as many tokens
    are taken as there are.  With it no rate exceeds ``most``: the domain with
    the largest target is taken that often and the others in proportion to it,
    or whole where they have less than that.  Rates start at one, never fall
    below zero, and move with each step by what the document's domains lack or
    have too much, until no domain is off by more than ``tolerance`` of all
    tokens.  A domain's gap counts against the tokens that can still move, so
    small domains settle as fast as large ones; without ``most`` the step also
    allows for documents that belong to several domains, by the overlap of each
    two.  A step sends the driver a few sums per domain.  A target still
    unmet after ``steps`` is logged.  Rates are one where there are no tokens.
    """
    n = len(targets)
    share = [f"share_{d}" for d in range(n)]
    slim = rows.select(F.coalesce("tokens", F.lit(0)).alias("tokens"), *(
        F.coalesce(F.get("posterior", F.lit(d)), F.lit(0.0)).alias(c) for d, c in enumerate(share)))
    rate, before = F.lit(1.0), None
    goal: list[float] = []
    for _ in range(steps):
        moved = slim.withColumn("rate", rate)
        loose = (F.col("rate") > 0) & (F.col("rate") <= (most or math.inf))
        total, *sums = moved.agg(
            F.sum("tokens"), *(F.sum(F.col("tokens") * F.col("rate") * F.col(c)) for c in share),
            *(F.sum(F.when(loose, F.col("tokens") * F.col(c))) for c in share),
            *(F.sum(F.when(loose, F.col("tokens") * F.col(a) * F.col(b))) for a in share for b in share)).first()
        if not total:
            gap = [0.0]
            break
        held, movable, overlap = ([(x or 0.0) / total for x in part] for part in (sums[:n], sums[n:2 * n], sums[2 * n:]))
        if not goal:
            goal = [t / sum(targets) for t in targets]
            if most is not None:
                main = max(range(n), key=targets.__getitem__)
                goal = [min(most * h, most * held[main] * t / targets[main]) for h, t in zip(held, targets, strict=True)]
        gap = [g - h for g, h in zip(goal, held, strict=True)]
        if max(map(abs, gap)) < tolerance or (before and math.dist(gap, before) < tolerance / 100):
            break
        before = gap
        if most is None:
            push = np.linalg.lstsq(np.array(overlap).reshape(n, n), gap, rcond=1e-9)[0].tolist()
        else:
            push = [g / max(m, 1e-6) for g, m in zip(gap, movable, strict=True)]
        rate = _moved(rate, [F.col(c) * p for c, p in zip(share, push, strict=True)], most)
    if max(map(abs, gap)) >= tolerance:
        log.warning("domain shares miss their targets by up to %.5f of all tokens", max(map(abs, gap)))
    whole = rows.select(F.struct("*").alias("row"), *(
        F.coalesce(F.get("posterior", F.lit(d)), F.lit(0.0)).alias(c) for d, c in enumerate(share)))
    return whole.select("row.*", rate.alias("rate"))


def _moved(rate: Column, pushes: list[Column], most: float | None) -> Column:
    """``rate`` after all ``pushes``, back in the allowed range."""
    for push in pushes:
        rate = rate + push
    rate = F.greatest(F.lit(0.0), rate)
    return rate if most is None else F.least(F.lit(float(most)), rate)


def taken(rates: DataFrame) -> DataFrame:
    """The rows to take where no rate exceeds one: each with its rate as probability, by a hash of the row."""
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    return rates.where(draw < F.col("rate"))


#: Domains of labelled documents: toxic, of low quality, and good.
TOXIC, LOW, GOOD = range(3)


def label_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain of a table with the 0/1 marks quality and toxic."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, LOW).when(
        F.col("quality") == 1, GOOD).alias("domain"))

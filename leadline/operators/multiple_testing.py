"""Benjamini-Hochberg adjusted p-values for many tests at once.

Testing hundreds of pairs in every regime and at every lag makes some small
p-values appear by chance.  The Benjamini-Hochberg step-up adjustment controls
the false discovery rate within a family of tests: with m tests in the family
and r(v) the number of its p-values <= v, the adjusted value of p is

    p_bh = min(1, min over p' >= p of m * p' / r(p'))

which equals R's ``p.adjust(p, "BH")``; tied p-values share one adjusted value.

A family can hold as many tests as there are pairs, so nothing here sorts a
whole family in one task.  Tests are first collapsed to their distinct
p-values with counts (ties cost one row), the distinct values of a family are
placed in value buckets at approximate quantiles (any edges give the exact
answer; quantiles only balance the buckets), and each bucket ranks its own
values.  The counts before a bucket and the minima of the buckets after it
come from per-bucket tables with one row per family and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.operators.partitioning import fan_out_partitions

_BEFORE = Window.unboundedPreceding


def bh_adjust(tests: DataFrame, family: Sequence[str], p: str = "p", out: str = "p_bh",
              buckets: int | None = None) -> DataFrame:
    """``tests`` with ``out``, the BH-adjusted ``p`` within each ``family`` (NULL where p is NULL)."""
    fam = list(family)
    nb = max(2, buckets or fan_out_partitions(tests))
    values = tests.where(F.col(p).isNotNull()).groupBy(*fam, F.col(p).alias("_p")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    probs = [i / nb for i in range(1, nb)]
    edges = values.groupBy(*fam).agg(
        F.percentile_approx("_p", probs, 10000).alias("_edges"), F.sum("_c").alias("_m")
    )
    placed = values.join(edges, fam).select(
        *fam, "_p", "_c", "_m", F.size(F.filter("_edges", lambda e: e < F.col("_p"))).alias("_b")
    )
    in_bucket = Window.partitionBy(*fam, "_b")
    counted = placed.select(
        "*", F.sum("_c").over(in_bucket.orderBy("_p").rowsBetween(_BEFORE, 0)).alias("_cum")
    )
    by_family = Window.partitionBy(*fam).orderBy("_b")
    offsets = placed.groupBy(*fam, "_b").agg(F.sum("_c").alias("_bc")).select(
        *fam, "_b",
        F.coalesce(F.sum("_bc").over(by_family.rowsBetween(_BEFORE, -1)), F.lit(0)).alias("_before"),
    )
    ranked = counted.join(offsets, [*fam, "_b"]).select(
        *fam, "_b", "_p",
        (F.col("_m") * F.col("_p") / (F.col("_before") + F.col("_cum"))).alias("_ratio"),
    )
    later = Window.partitionBy(*fam).orderBy(F.col("_b").desc())
    after = ranked.groupBy(*fam, "_b").agg(F.min("_ratio").alias("_bmin")).select(
        *fam, "_b", F.min("_bmin").over(later.rowsBetween(_BEFORE, -1)).alias("_after")
    )
    adjusted = ranked.select(
        *fam, "_b", "_p",
        F.min("_ratio").over(in_bucket.orderBy(F.col("_p").desc()).rowsBetween(_BEFORE, 0)).alias("_own"),
    ).join(after, [*fam, "_b"]).select(
        *fam, F.col("_p").alias(p),
        F.least(F.lit(1.0), F.col("_own"), F.coalesce("_after", F.lit(float("inf")))).alias(out),
    )
    known = tests.where(F.col(p).isNotNull()).join(adjusted, [*fam, p], "left")
    unknown = tests.where(F.col(p).isNull()).withColumn(out, F.lit(None).cast("double"))  # would all meet under one key
    return known.unionByName(unknown)

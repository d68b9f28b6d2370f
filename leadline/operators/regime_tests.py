"""Tests that compare regimes with each other or hold a third series fixed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.stats import clamp_unit, normal_upper_tail, pearson_agg, t_test_p
from leadline.operators.correlation import OVERALL, average_rank, with_overall_group
from leadline.operators.panel import DEFAULT_LAGS
from leadline.operators.partitioning import spread_by_key

#: A correlation closer to 1 than this counts as perfect.
PERFECT = 1 - 1e-12


def regime_difference(tests: DataFrame, calm: str) -> DataFrame:
    """Whether each regime's rank correlation differs from the calm months', by Fisher's z.

    ``tests`` has pair_id, regime, lag, n and rho.  One row per pair, lag and
    regime other than ``calm``; the variance of a rank correlation's z is taken
    as 1.06 / (n - 3).  z and p are NULL where a rho is NULL or perfect or
    rests on fewer than four months.
    """
    same = Window.partitionBy("pair_id", "lag")
    of_calm = lambda c: F.max(F.when(F.col("regime") == calm, F.col(c))).over(same).alias(f"calm_{c}")
    both = tests.where(F.col("regime") != OVERALL).select("*", of_calm("n"), of_calm("rho")).where(
        F.col("regime") != calm)
    usable = (F.least("n", "calm_n") >= 4) & (F.abs("rho") <= PERFECT) & (F.abs("calm_rho") <= PERFECT)
    spread = F.sqrt(1.06 / (F.col("n") - 3) + 1.06 / (F.col("calm_n") - 3))
    z = F.when(usable, (F.atanh("rho") - F.atanh("calm_rho")) / spread)
    return both.select(
        "pair_id", "regime", "lag", "n", "rho", "calm_n", "calm_rho",
        (F.col("rho") - F.col("calm_rho")).alias("rho_gap"), z.alias("z")).withColumn(
        "p", F.when(F.col("z").isNotNull(), 2 * normal_upper_tail(F.abs(F.coalesce("z", F.lit(0.0))))))


def partial_spearman(panel: DataFrame, labels: Sequence[str], lags: Sequence[int] = DEFAULT_LAGS) -> DataFrame:
    """Rank correlation of a lagged indicator with prices while the rate is held fixed.

    ``panel`` has indicator_id, price_id, rate_id, regime, prices, rate and the
    indicator's lags.  One row per panel, regime (plus the whole sample) and lag;
    all three series are ranked anew among the months that have all of them.
    """
    ids = ["indicator_id", "price_id", "rate_id"]
    keys = [*ids, "regime", "lag"]
    lagged = F.array(*(F.struct(F.lit(k).alias("lag"), F.col(f"indicator_lag{k}").alias("indicator")) for k in lags))
    long = with_overall_group(spread_by_key(panel, ids).select(*ids, "regime", "prices", "rate", F.inline(lagged)))
    complete = long.dropna(subset=["indicator", "prices", "rate"])
    ranked = complete.select(*keys, *(average_rank(c, keys).alias(c) for c in ("indicator", "prices", "rate")))
    sums = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), pearson_agg("indicator", "prices").alias("a"),
        pearson_agg("indicator", "rate").alias("b"), pearson_agg("prices", "rate").alias("c"))
    grid = panel.select(*ids).distinct().select(
        "*", F.explode(F.array(*map(F.lit, [OVERALL, *labels]))).alias("regime")).select(
        "*", F.explode(F.array(*map(F.lit, lags))).alias("lag"))
    a, b, c = map(F.col, "abc")
    usable = (F.col("n") >= 4) & (F.abs(b) <= PERFECT) & (F.abs(c) <= PERFECT)
    rho = F.when(usable, clamp_unit((a - b * c) / F.sqrt((1 - b * b) * (1 - c * c))))
    return grid.join(sums.withColumn("rho", rho), keys, "left").select(
        *ids, "regime", F.col("lag").cast("int").alias("lag"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rho",
        F.when(F.abs("rho") > PERFECT, 0.0).otherwise(t_test_p("rho", F.coalesce("n", F.lit(0)) - 1)).alias("p"))

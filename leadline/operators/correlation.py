"""Lagged Pearson and Spearman rank tests over many pairs, regimes and lags.

Shape of every test: stack the panel into long rows keyed by
(pair_id, group..., lag) -- one row per panel row, lag and group it belongs to
-- rank each side inside its key with a window, then aggregate.  Spark makes
one exchange on the key; both rank windows and the final aggregate reuse that
partitioning.  A key holds at most one pair's months, so no group can grow
with the number of series.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.functions.periods import period_index
from leadline.functions.stats import (
    clamp_unit,
    edgeworth_spearman_p,
    pearson_agg,
    t_test_p,
)
from leadline.operators.month_arrays import earlier, find_by_key, places, rank_correlations, samples
from leadline.operators.panel import DEFAULT_LAGS, add_row_lags, lag_name
from leadline.operators.partitioning import spread_by_key

OVERALL = "all"


def average_rank(value: str, keys: Sequence[str]) -> Column:
    """Rank of ``value`` within ``keys``, ties sharing their mean position.

    ``rank`` gives the first position a of a tie block; the block's size k comes
    from a RANGE frame over equal values; the average is a + (k-1)/2.  Both use
    the same window ordering, so Spark evaluates them in one sort.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    tie = F.count(F.lit(1)).over(w.rangeBetween(0, 0))
    return F.rank().over(w) + (tie - 1) / 2.0


def tie_size(value: str, keys: Sequence[str]) -> Column:
    w = Window.partitionBy(*keys).orderBy(value)
    return F.count(F.lit(1)).over(w.rangeBetween(0, 0))


def stack_lags(
    df: DataFrame, keys: Sequence[str], lags: Sequence[int], x_of_lag, y: str = "y"
) -> DataFrame:
    """Long rows (keys..., lag, xv, yv, complete) from wide lag columns.

    ``x_of_lag(k)`` names the x column for lag k.  Incomplete rows are kept and
    flagged so that groups without complete pairs still report n = 0.
    """
    items = F.array(
        *[F.struct(F.lit(k).alias("lag"), F.col(x_of_lag(k)).cast("double").alias("xv")) for k in lags]
    )
    return df.select(*keys, F.col(y).cast("double").alias("yv"), F.inline(items)).select(
        *keys, "lag", "xv", "yv",
        (F.col("xv").isNotNull() & F.col("yv").isNotNull()).alias("complete"),
    )


def with_overall_group(df: DataFrame, regime: str = "regime", overall: str = OVERALL) -> DataFrame:
    """Emit each row under its own regime and under the whole-sample label (one scan)."""
    return df.withColumn(regime, F.explode(F.array(F.lit(overall), F.col(regime))))


def rank_stats(
    long: DataFrame, keys: Sequence[str], pearson: bool = False, spearman: bool = True,
    ties: bool = False, s_stat: bool = False, extra_aggs: Sequence[Column] = (), spread: bool = True,
) -> DataFrame:
    """Aggregate long rows per key: n, and Pearson r and/or Spearman rho.

    Ranks are computed among the complete rows of each key only (the
    ``complete`` flag is part of the window partition).  ``long`` is spread
    on ``keys`` first; both rank windows and the aggregate reuse that
    partitioning.  Callers that copy rows many times spread them by some of the
    keys before copying, so that no copies are shuffled, and pass ``spread=False``.
    """
    if spread:
        long = spread_by_key(long, keys)
    part = [*keys, "complete"]
    cols = [F.col(c) for c in long.columns]
    extra = []
    if spearman:
        extra += [average_rank("xv", part).alias("rx"), average_rank("yv", part).alias("ry")]
    if ties:
        extra += [tie_size("xv", part).alias("tx"), tie_size("yv", part).alias("ty")]
    ranked = long.select(*cols, *extra) if extra else long
    c = F.col("complete")
    aggs = [F.count_if(c).alias("n")]
    if pearson:
        aggs.append(pearson_agg(F.when(c, F.col("yv")), F.when(c, F.col("xv"))).alias("r"))
    if spearman:
        aggs.append(pearson_agg(F.when(c, F.col("ry")), F.when(c, F.col("rx"))).alias("rho"))
    if ties:
        aggs.append(
            (F.coalesce(F.max(F.when(c, F.greatest("tx", "ty"))), F.lit(1)) > 1).alias("has_ties")
        )
    if s_stat:
        aggs.append(F.sum(F.when(c, (F.col("rx") - F.col("ry")) ** 2)).alias("s"))
    return ranked.groupBy(*keys).agg(*aggs, *extra_aggs)


def pearson_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    c = F.col("complete")
    return long.groupBy(*keys).agg(
        F.count_if(c).alias("n"),
        pearson_agg(F.when(c, F.col("yv")), F.when(c, F.col("xv"))).alias("r"),
    )


def lagged_pearson(panel: DataFrame, lags: Sequence[int] = (0, *DEFAULT_LAGS)) -> DataFrame:
    """Pearson r of y with x lagged k rows (lag 0 is x itself), per pair and lag."""
    long = stack_lags(panel, ["pair_id"], lags, lambda k: "x" if k == 0 else lag_name(k))
    return pearson_stats(long, ["pair_id", "lag"]).select(
        "pair_id", F.col("lag").cast("int").alias("lag"), F.col("n").cast("bigint").alias("n"), "r"
    )


def same_month_pearson(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pearson r of x and y in the same month per pair; every pair reported, n = 0 if none."""
    stats = rows.groupBy("pair_id").agg(
        F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("n"),
        pearson_agg("y", "x").alias("r"),
    )
    return pairs.select("pair_id").join(stats, "pair_id", "left").select(
        "pair_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r"
    )


def spearman_test(panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS) -> DataFrame:
    """Whole-sample Spearman rho and t-based p per pair and lag."""
    long = stack_lags(panel, ["pair_id"], lags, lag_name)
    stats = rank_stats(long, ["pair_id", "lag"])
    return stats.select(
        "pair_id", F.col("lag").cast("int").alias("lag"), F.col("n").cast("bigint").alias("n"),
        "rho", t_test_p("rho", "n").alias("p"),
    )


@lru_cache(maxsize=None)
def exact_spearman_distribution(n: int) -> tuple[tuple[int, int], ...]:
    """Counts of S = sum of squared rank differences over all n! orderings.

    Dynamic programme over the set of ranks already used; exact integers.
    """
    states: dict[int, dict[int, int]] = {0: {0: 1}}
    for pos in range(1, n + 1):
        nxt: dict[int, dict[int, int]] = {}
        for mask, dist in states.items():
            for r in range(1, n + 1):
                bit = 1 << (r - 1)
                if mask & bit:
                    continue
                d2 = (pos - r) ** 2
                target = nxt.setdefault(mask | bit, {})
                for s, cnt in dist.items():
                    target[s + d2] = target.get(s + d2, 0) + cnt
        states = nxt
    (final,) = states.values()
    return tuple(sorted(final.items()))


def exact_spearman_table(spark: SparkSession, max_n: int = 9) -> DataFrame:
    """(n, s, p) for untied samples of n <= max_n: p = min(1, 2 min(P(S*<=s), P(S*>=s)))."""
    rows = []
    for n in range(1, max_n + 1):
        dist = exact_spearman_distribution(n)
        total = sum(c for _, c in dist)
        below = list(itertools.accumulate(c for _, c in dist))
        for i, (s, _) in enumerate(dist):
            le = below[i] / total
            ge = (total - (below[i - 1] if i else 0)) / total
            rows.append((n, s, min(1.0, 2.0 * min(le, ge))))
    schema = T.StructType(
        [T.StructField("n", T.LongType()), T.StructField("s_int", T.LongType()),
         T.StructField("p_exact", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def spearman_test_auto(panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS) -> DataFrame:
    """Spearman test whose p-value method follows the data.

    Ties or n > 1290: Student's t.  No ties and n <= 9: the exact permutation
    distribution.  Otherwise the Edgeworth series (AS 89).
    """
    spark = panel.sparkSession
    long = stack_lags(panel, ["pair_id"], lags, lag_name)
    stats = rank_stats(long, ["pair_id", "lag"], ties=True, s_stat=True)
    method = (
        F.when(F.col("has_ties") | (F.col("n") > 1290), F.lit("t"))
        .when(F.col("n") <= 9, F.lit("exact"))
        .otherwise(F.lit("edgeworth"))
    )
    exact = F.broadcast(exact_spearman_table(spark))
    staged = stats.withColumn("method", method).withColumn(
        "s_int", F.when(F.col("method") == "exact", F.round("s").cast("bigint"))
    )
    joined = staged.join(exact, ["n", "s_int"], "left")
    p = (
        F.when(F.col("rho").isNull() | (F.col("n") < 3), F.lit(None).cast("double"))
        .when(F.col("method") == "t", t_test_p("rho", "n"))
        .when(F.col("method") == "exact", F.col("p_exact"))
        .otherwise(edgeworth_spearman_p("rho", "n"))
    )
    return joined.select(
        "pair_id", F.col("lag").cast("int").alias("lag"), F.col("n").cast("bigint").alias("n"),
        "rho", p.alias("p"), "method",
    )


def report_grid(pairs: DataFrame, regimes: Sequence[str], lags: Sequence[int]) -> DataFrame:
    """A row for every pair, regime and lag that a report shows, whether it has data or not."""
    return pairs.select("pair_id", F.explode(F.array(*map(F.lit, regimes))).alias("regime")).select(
        "pair_id", "regime", F.explode(F.array(*map(F.lit, lags))).alias("lag"))


def spearman_by_regime(
    panel: DataFrame, pairs: DataFrame, labels: Sequence[str], lags: Sequence[int] = DEFAULT_LAGS,
    overall: str = OVERALL,
) -> DataFrame:
    """rho and t-based p per pair, regime (plus the whole sample) and lag.

    Every pair of ``pairs`` gets a row for every label, the overall group and
    every lag; groups without rows have n = 0.
    """
    long = with_overall_group(
        stack_lags(spread_by_key(panel, ["pair_id"], pairs.count()), ["pair_id", "regime"], lags, lag_name),
        overall=overall
    )
    stats = rank_stats(long, ["pair_id", "regime", "lag"], spread=False)
    return report_grid(pairs, [overall, *labels], lags).join(stats, ["pair_id", "regime", "lag"], "left").select(
        "pair_id", "regime", F.col("lag").cast("int").alias("lag"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "rho", t_test_p("rho", F.coalesce("n", F.lit(0))).alias("p"),
    )


def regime_sizes(panel: DataFrame, pairs_with_rows: DataFrame, labels: Sequence[str],
                 lags: Sequence[int] = DEFAULT_LAGS, overall: str = OVERALL) -> DataFrame:
    """Rows and complete pairs per lag for every pair with rows and every regime."""
    stacked = with_overall_group(panel.select("pair_id", "regime", "y", *[lag_name(k) for k in lags]), overall=overall)
    sizes = stacked.groupBy("pair_id", "regime").agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.count_if(F.col("y").isNotNull() & F.col(lag_name(k)).isNotNull()).alias(f"n{k}")
            for k in lags
        ],
    )
    grid = pairs_with_rows.select(
        "pair_id", F.explode(F.array(*[F.lit(x) for x in [overall, *labels]])).alias("regime")
    )
    return grid.join(sizes, ["pair_id", "regime"], "left").select(
        "pair_id", "regime",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(f"n{k}", F.lit(0)).cast("bigint").alias(f"n{k}") for k in lags],
    )


SCAN_LAGS = tuple(range(0, 25))


def _scan_long(rows: DataFrame, keys: Sequence[str], lags: Sequence[int]) -> DataFrame:
    rows = spread_by_key(rows, ["pair_id"])
    lagged = add_row_lags(rows, "x", ["pair_id"], lags=[k for k in lags if k > 0], prefix="xl")
    return stack_lags(lagged, keys, lags, lambda k: "x" if k == 0 else f"xl{k}")


def lead_lag_scan(rows: DataFrame, lags: Sequence[int] = SCAN_LAGS) -> DataFrame:
    """Pearson r and Spearman rho of y with x lagged k rows, for every k."""
    long = _scan_long(rows, ["pair_id"], lags)
    stats = rank_stats(long, ["pair_id", "lag"], pearson=True, spread=False)
    return stats.select(
        "pair_id", F.col("lag").cast("int").alias("lag"), F.col("n").cast("bigint").alias("n"), "r", "rho"
    )


def _strongest() -> Column:
    """The lag with the largest |rho|; values equal but for rounding errors tie, and the smaller lag wins."""
    return F.max(
        F.when(
            F.col("rho").isNotNull(),
            F.struct(F.round(F.abs("rho"), 10).alias("a"), (-F.col("lag")).alias("neg_lag"), "rho", "n", "lag"),
        )
    ).alias("b")


def best_lead(scan: DataFrame) -> DataFrame:
    """Per pair, the lag with the largest |rho| (ties to the smaller lag)."""
    return scan.groupBy("pair_id").agg(_strongest()).select(
        "pair_id", F.col("b.lag").cast("int").alias("best_lag"), F.col("b.rho").alias("rho"),
        F.col("b.n").cast("bigint").alias("n"),
    )


def lead_scan_by_regime(rows_with_regime: DataFrame, lags: Sequence[int] = SCAN_LAGS,
                        overall: str = OVERALL) -> DataFrame:
    """n and Spearman rho per pair, regime (plus the whole sample) and lag.

    Lags are taken over the whole series first, so a regime's first months
    still see x from before the regime began.  The months of a pair are gathered
    once instead of being copied to every lag and group.
    """

    def each(month: np.ndarray, x: np.ndarray, y: np.ndarray, regime: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(month)
        xs, y, regime = earlier(places(x[order]), lags), places(y[order]), regime[order]
        names, rows = zip(*samples(regime, overall))
        n, rho = zip(*(rank_correlations(xs[:, r], y[r]) for r in rows))
        return [np.repeat(np.array(names, object), len(lags)), np.tile(np.array(lags, np.int32), len(names)),
                np.concatenate(n), np.concatenate(rho)]

    months = rows_with_regime.select("pair_id", period_index("period").alias("month"), *(
        F.col(c).cast("double").alias(c) for c in "xy"), "regime")
    return find_by_key(months, ["pair_id"], months.columns[1:], each, "regime string, lag int, n bigint, rho double")


def best_lead_by_regime(rows_with_regime: DataFrame, lags: Sequence[int] = SCAN_LAGS,
                        overall: str = OVERALL) -> DataFrame:
    """Per pair and regime (plus the whole sample), the lag with the strongest rank correlation."""
    stats = lead_scan_by_regime(rows_with_regime, lags, overall)
    return stats.groupBy("pair_id", "regime").agg(_strongest()).select(
        "pair_id", "regime", F.col("b.lag").cast("int").alias("best_lag"),
        F.col("b.rho").alias("rho"), F.col("b.n").cast("bigint").alias("n"),
    )


def lead_stability(scan: DataFrame, overall: str = OVERALL) -> DataFrame:
    """How each pair's lead in a regime differs from its lead over the whole sample.

    ``scan`` has (pair_id, regime, lag, n, rho) as from :func:`lead_scan_by_regime`.
    One row per pair and regime other than ``overall``: the whole-sample best lag
    and rho, the regime's own best lag, rho and n, ``lag_shift`` = regime best
    lag - whole-sample best lag, the regime's rho at the whole-sample best lag,
    and ``rho_gap`` = that rho - the whole-sample rho (how much the whole-sample
    relation weakens or strengthens inside the regime at the same lead).

    One aggregate per (pair, regime) keeps the best lag and the rho of every
    scanned lag (a map as long as the fixed lag list).  The whole-sample values
    reach the regime rows through a window over pair_id on that small result,
    not a self-join, so the scan itself is computed once.
    """
    per = scan.groupBy("pair_id", "regime").agg(
        _strongest(),
        F.map_from_entries(
            F.collect_list(F.when(F.col("rho").isNotNull(), F.struct(F.col("lag").cast("int"), "rho")))
        ).alias("rhos"),
    )
    by_pair = Window.partitionBy("pair_id")
    is_overall = F.col("regime") == overall
    with_overall = per.select(
        "*",
        F.max(F.when(is_overall, F.col("b.lag"))).over(by_pair).cast("int").alias("overall_lag"),
        F.max(F.when(is_overall, F.col("b.rho"))).over(by_pair).alias("overall_rho"),
    )
    at_overall = F.when(F.col("overall_lag").isNotNull(), F.element_at("rhos", F.col("overall_lag")))
    return with_overall.where(~is_overall).select(
        "pair_id", "regime", "overall_lag", "overall_rho",
        F.col("b.lag").cast("int").alias("best_lag"), F.col("b.rho").alias("rho"),
        F.col("b.n").cast("bigint").alias("n"),
        (F.col("b.lag") - F.col("overall_lag")).cast("int").alias("lag_shift"),
        at_overall.alias("rho_at_overall_lag"),
        (at_overall - F.col("overall_rho")).alias("rho_gap"),
    )

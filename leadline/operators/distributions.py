"""Distribution summaries and diagnostics per series or panel.

Exact quantiles use ``percentile``, which interpolates like R's default
(type 7) and holds one group's values in memory; groups here are monthly
series, bounded by their months.  Very long daily series use
``percentile_approx`` with a stated rank error instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.stats import NORMAL_Q3, normal_quantile
from leadline.operators.month_arrays import find_by_key, local_quadratic


def series_profile(clean: DataFrame, key: str = "series_id") -> DataFrame:
    """Rows, first/last period, missing count, min, max, mean, sample sd per series."""
    v = F.col("value")
    return clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_if(v.isNull()).alias("missing"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("sd_value"),
    ).select(
        key, F.col("rows").cast("bigint").alias("rows"), "first_period", "last_period",
        F.col("missing").cast("bigint").alias("missing"), "min_value", "max_value", "mean_value",
        F.when(F.col("sd_value").isNull() | F.isnan("sd_value"), None).otherwise(F.col("sd_value")).alias("sd_value"),
    )


def quantile_summary(clean: DataFrame, key: str = "series_id") -> DataFrame:
    """Min, interpolated quartiles, median, mean, max and missing count per series."""
    v = F.col("value")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return clean.groupBy(key).agg(
        F.min(v).alias("min_value"),
        q.alias("q"),
        F.avg(v).alias("mean_value"),
        F.max(v).alias("max_value"),
        F.count_if(v.isNull()).alias("missing"),
    ).select(
        key, "min_value",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        "mean_value", F.col("q")[2].alias("q3"), "max_value",
        F.col("missing").cast("bigint").alias("missing"),
    )


def qq_reference_line(clean: DataFrame, key: str = "series_id") -> DataFrame:
    """Slope and intercept of the line through the quartiles (as R's qqline)."""
    qs = quantile_summary(clean, key).where(F.col("q1").isNotNull())
    return qs.select(
        key,
        ((F.col("q3") - F.col("q1")) / (2 * NORMAL_Q3)).alias("slope"),
        ((F.col("q1") + F.col("q3")) / 2).alias("intercept"),
    )


def qq_normal_points(clean: DataFrame, key: str = "series_id") -> DataFrame:
    """Each sorted non-null value with its standard-normal plotting position quantile."""
    vals = clean.where(F.col("value").isNotNull())
    w = Window.partitionBy(key).orderBy("value")
    pos = vals.select(
        key, "value",
        F.row_number().over(w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n"),
    )
    a = F.when(F.col("n") <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    p = (F.col("position") - a) / (F.col("n") + 1 - 2 * a)
    return pos.select(
        key, F.col("position").cast("int").alias("position"), F.col("value").alias("sample"),
        normal_quantile(p).alias("theoretical"),
    )


def histogram_bins(clean: DataFrame, key: str = "series_id", target_bins: int = 20) -> DataFrame:
    """Counts in about ``target_bins`` equal-width, right-closed bins with round edges.

    Width is 1, 2, 5 or 10 times a power of ten; edges are multiples of the
    width covering [min, max]; the first bin also holds its lower edge; empty
    bins are kept.  A constant series gets one bin [v, v].
    """
    vals = clean.where(F.col("value").isNotNull()).select(key, F.col("value").alias("v"))
    rng = vals.groupBy(key).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    c = (F.col("hi") - F.col("lo")) / target_bins
    b = F.pow(F.lit(10.0), F.floor(F.log10(c)))
    width = (
        F.when(c <= b * 1.4, b).when(c <= b * 2.8, b * 2).when(c <= b * 7, b * 5).otherwise(b * 10)
    )
    eps = 1e-7
    spec = rng.select(
        key, "lo", "hi",
        F.when(F.col("hi") > F.col("lo"), width).alias("width"),
    ).select(
        key, "lo", "hi", "width",
        F.floor(F.col("lo") / F.col("width") + eps).cast("bigint").alias("k_lo"),
        F.ceil(F.col("hi") / F.col("width") - eps).cast("bigint").alias("k_hi"),
    ).select(
        key, "lo", "hi", "width", "k_lo",
        F.when(F.col("width").isNull(), F.lit(1)).otherwise(
            F.greatest(F.col("k_hi") - F.col("k_lo"), F.lit(1))
        ).cast("int").alias("nbins"),
    )
    # Map-side: count per (series, bin); the spec is one row per series.
    binned = vals.join(spec, key).select(
        key,
        F.when(F.col("width").isNull(), F.lit(1)).otherwise(
            F.least(
                F.greatest(
                    F.ceil((F.col("v") / F.col("width") - F.col("k_lo")) - eps), F.lit(1)
                ),
                F.col("nbins"),
            )
        ).cast("int").alias("bin"),
    ).groupBy(key, "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spec.select(
        key, "lo", "width", "k_lo",
        F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin"),
    )
    return all_bins.join(binned, [key, "bin"], "left").select(
        key, F.col("bin").cast("int").alias("bin"),
        F.when(F.col("width").isNull(), F.col("lo"))
        .otherwise((F.col("k_lo") + F.col("bin") - 1) * F.col("width")).alias("lower"),
        F.when(F.col("width").isNull(), F.col("lo"))
        .otherwise((F.col("k_lo") + F.col("bin")) * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def loess_fit(points: DataFrame, keys: Sequence[str], span: float = 0.75, grid: int = 80) -> DataFrame:
    """Local quadratic fit (tricube weights, no robustness passes) on an even grid.

    ``points`` has keys and columns x, y (complete pairs).  For every key, 80
    points x0 from min(x) to max(x); h is the floor(span*n)-th smallest
    |x - x0|; the weighted least-squares quadratic, in x scaled to the window's own
    points for the sake of precision, is solved in closed form and its value at
    x0 returned.  NULL when h = 0, floor(span*n)
    = 0 or the window holds fewer than three different x values.

    A key is one pair and sample, bounded by its months: its points are gathered
    into arrays, and all grid points are fitted together, without a copy of the
    points for each.
    """

    def each(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
        point = np.arange(grid, dtype=np.int32)
        x0 = x.min() + (x.max() - x.min()) * point / (grid - 1)
        return point + np.int32(1), x0, local_quadratic(x, y, x0, span)

    doubles = points.select(*keys, F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    return find_by_key(doubles, keys, ["x", "y"], each, "point int, x0 double, fitted double")


def approx_quantile_summary(values: DataFrame, key: str = "series_id", accuracy: int = 10000) -> DataFrame:
    """Exact min/max and approximate quartiles with relative rank error 1/accuracy."""
    v = F.col("value")
    nn = values.where(v.isNotNull())
    q = F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return nn.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min_value"), q.alias("q"), F.max(v).alias("max_value")
    ).select(
        key, F.col("n").cast("bigint").alias("n"), "min_value",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "max_value",
    )

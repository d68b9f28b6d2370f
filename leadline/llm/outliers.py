"""Robust multivariate outliers: minimum-covariance-determinant estimates per group.

Each group's centre and covariance come from the three quarters of its rows
that lie closest together, so the outliers sought cannot widen the estimate.
Every step is an aggregation that combines before it shuffles; a group's
estimate is one row, however many rows the group has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.shared import stored

#: Share of a group's rows that the estimate rests on.
CORE_SHARE = 0.75
#: Concentration steps; the determinant falls with each and settles after a few.
STEPS = 3


def _sum(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts, F.lit(0.0))


def _with_scale(groups: DataFrame, floors: list[float], widen: float) -> DataFrame:
    """``groups`` with w_i_j, the inverse of the covariance's Cholesky factor.

    Each entry is a column of its own, as later entries name earlier ones often.
    """
    for i, floor in enumerate(floors):
        for j in range(i):
            known = _sum([F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)])
            groups = groups.withColumn(f"l_{i}_{j}", (F.col(f"c_{j}_{i}") * widen - known) / F.col(f"l_{j}_{j}"))
        known = _sum([F.col(f"l_{i}_{k}") * F.col(f"l_{i}_{k}") for k in range(i)])
        left = F.greatest(F.col(f"c_{i}_{i}") * widen + floor ** 2 - known, F.lit(floor ** 2))
        groups = groups.withColumn(f"l_{i}_{i}", F.sqrt(left)).withColumn(f"w_{i}_{i}", 1 / F.col(f"l_{i}_{i}"))
        for j in range(i):
            above = _sum([F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)])
            groups = groups.withColumn(f"w_{i}_{j}", -above / F.col(f"l_{i}_{i}"))
    return groups.drop(*(c for c in groups.columns if c[:2] in ("l_", "c_")))


def _squared_distance(values: list[str]) -> Column:
    """Mahalanobis distance squared from the centre m_i by the scale w_i_j."""
    scaled = [_sum([F.col(f"w_{i}_{j}") * (F.col(values[j]) - F.col(f"m_{j}")) for j in range(i + 1)])
              for i in range(len(values))]
    return _sum([F.pow(z, 2) for z in scaled])


def _moments(rows: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """Mean vector and covariance matrix of each group, as columns m_i and c_i_j."""
    n = len(values)
    means = [F.avg(v).alias(f"m_{i}") for i, v in enumerate(values)]
    covs = [F.coalesce(F.covar_pop(values[i], values[j]), F.lit(0.0)).alias(f"c_{i}_{j}")
            for i in range(n) for j in range(i, n)]
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("core_rows"), *means, *covs)


def _with_group(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """Each row with its group's columns; NULL is a group like any other."""
    renamed = groups.select(*(F.col(c).alias(f"group_{c}") if c in by else F.col(c) for c in groups.columns))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in by], F.lit(True))
    return rows.join(renamed, same, "left").drop(*(f"group_{c}" for c in by))


def _first_guess(rows: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """Medians as centre and squared interquartile ranges as a diagonal covariance."""
    n = len(values)
    quartiles = rows.groupBy(*by).agg(
        *(F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, v in enumerate(values)))
    spread = lambda i: (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349
    return quartiles.select(
        *by, *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(n)),
        *((spread(i) * spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
          for i in range(n) for j in range(i, n)))


def _estimate(rows: DataFrame, by: list[str], values: list[str], floors: list[float], widen: float) -> DataFrame:
    """Each group's centre m_i, scale w_i_j and ``core_rows``, the number of rows they rest on."""
    estimate = stored(_with_scale(_first_guess(rows, by, values), floors, 1.0), "first-estimate")
    for _ in range(STEPS):
        placed = _with_group(rows, estimate, by).withColumn("distance", _squared_distance(values)).select(
            *by, *values, "distance")
        limits = placed.groupBy(*by).agg(F.percentile_approx("distance", CORE_SHARE, 10000).alias("limit"))
        core = _with_group(placed, limits, by).where(F.col("distance") <= F.col("limit"))
        estimate = stored(_with_scale(_moments(core, by, values), floors, widen), "estimate")
    return estimate


def _pooled(groups: DataFrame, wider: DataFrame, by: list[str], least_rows: int) -> DataFrame:
    """``groups`` with the estimate of ``wider``, grouped by ``by``, where their own rests on too few rows."""
    measures = [c for c in wider.columns if c not in by]
    both = _with_group(groups, wider.withColumnsRenamed({c: f"wider_{c}" for c in measures}), by)
    own = F.col("core_rows") >= least_rows
    return both.select(*(c for c in groups.columns if c not in measures),
                       *(F.when(own, F.col(c)).otherwise(F.col(f"wider_{c}")).alias(c) for c in measures))


def robust_distances(rows: DataFrame, by: list[str], values: list[str], floors: list[float],
                     widen: float, least_rows: int = 1) -> DataFrame:
    """``rows`` with ``distance``, each row's robust Mahalanobis distance in its group, and ``core_rows``.

    ``floors`` are the least standard deviations of ``values``: a statistic
    that is the same in nearly all rows has no spread to measure by.
    ``widen`` makes the core's covariance that of a whole normal group.
    Where a group's estimate rests on fewer than ``least_rows`` rows, that of
    the next wider group counts, which leaves out the last column of ``by``, and
    in the end that of all rows.  ``core_rows`` counts the rows behind the
    estimate used.  ``rows`` is read several times and should be a stored table
    without NULL values.
    """
    estimate = _estimate(rows, by, values, floors, widen)
    for n in range(len(by) - 1, -1, -1):
        if estimate.where(F.col("core_rows") < least_rows).isEmpty():
            break
        estimate = _pooled(estimate, _estimate(rows, by[:n], values, floors, widen), by[:n], least_rows)
    return _with_group(rows, estimate, by).select(
        *(F.col(c) for c in rows.columns), "core_rows", F.sqrt(_squared_distance(values)).alias("distance"))

"""Circular-shift test of the Spearman rank correlation for autocorrelated series.

The t-based p-value of a rank correlation assumes independent months.  Monthly
economic series are strongly autocorrelated, so that p is optimistic: two
smooth, unrelated series often look significant.  The circular-shift test keeps
each series exactly as it is and only breaks their alignment: y's ranks are
rotated against x's by every shift s in [min_shift, n - min_shift] (months
wrap around from the end to the start), and the p-value is the share of
rotations whose |rho| reaches the observed one:

    p_shift = (1 + #{s : |rho_s| >= |rho|}) / (1 + number of shifts)

Shifts shorter than ``min_shift`` months are left out because a nearly aligned
rotation of an autocorrelated series is not a null alignment.

Ranks are average-tie ranks of the complete rows of each (pair, regime, lag).
The rotated correlations of such a group are one circular cross-correlation,
computed with a fast Fourier transform: O(n log n) for n months.  Spark gathers
the months of a pair once, and its regimes and lags are tested from there, so
the cost of a pair is arithmetic and not one call for each of its groups.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.periods import period_index
from leadline.functions.stats import t_test_p
from leadline.operators.month_arrays import centred_ranks, find_by_key, places, samples
from leadline.operators.panel import DEFAULT_LAGS, lag_name

# The functions travel with each task by value, so Python workers
# need only NumPy and pandas, not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative slack when comparing a rotated |rho| with the observed one, so that
# rotations equal to it up to floating-point rounding count as reaching it.
TIE_SLACK = 1e-10


def shift_counts(rx: np.ndarray, ry: np.ndarray, min_shift: int) -> tuple[float | None, int, int | None]:
    """(rho, admissible shifts, shifts whose |rho_s| reaches |rho|) for ranks in time order."""
    n = len(rx)
    shifts = max(n - 2 * min_shift + 1, 0)
    dx, dy = rx - rx.mean(), ry - ry.mean()
    sxx, syy = float(dx @ dx), float(dy @ dy)
    if n < 3 or sxx <= 0 or syy <= 0:
        return None, shifts, None
    scale = math.sqrt(sxx * syy)
    rho = max(-1.0, min(1.0, float(dx @ dy) / scale))
    if shifts == 0:
        return rho, 0, None
    # cross[s] = sum_i dx[i] * dy[(i + s) mod n]
    cross = np.fft.irfft(np.conj(np.fft.rfft(dx)) * np.fft.rfft(dy), n)
    rotated = np.abs(cross[min_shift : n - min_shift + 1]) / scale
    exceeding = int(np.count_nonzero(rotated >= abs(rho) * (1.0 - TIE_SLACK) - 1e-12))
    return rho, shifts, exceeding


def circular_shift_spearman(panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS,
                            min_shift: int = 12, by_regime: bool = False) -> DataFrame:
    """Spearman rho per pair (and regime) and lag with circular-shift and t-based p-values.

    One row per pair, lag and, with ``by_regime``, regime (plus the whole
    sample as 'all') with at least one complete row: n, rho, the number of
    admissible shifts, p_shift (NULL without shifts or rho) and p_t, the
    two-sided Student-t p-value of the same rho for comparison.  Within a
    regime the rotation runs over that regime's months in time order; the lags
    come from the whole series, as in the other regime tests.
    """
    groups = ["regime"] if by_regime else []

    def each(month: np.ndarray, y: np.ndarray, *rest: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(month)
        xs = np.stack([places(x[order]) for x in rest[:len(lags)]])
        ys = np.broadcast_to(places(y[order]), xs.shape)
        complete = (xs >= 0) & (ys >= 0)
        found = []
        for label, rows in samples(rest[-1][order]) if by_regime else [(None, slice(None))]:
            counted = complete[:, rows]
            for k, known, rx, ry in zip(lags, counted, *(centred_ranks(v[:, rows], counted) for v in (xs, ys))):
                if known.any():
                    found.append((label, k, int(known.sum()), *shift_counts(rx[known], ry[known], min_shift)))
        regime, *numbers = zip(*found) if found else [()] * 6
        types = (np.int32, np.int64, float, np.int64, float)
        return [np.array(regime, object)] * len(groups) + [np.array(c, t) for c, t in zip(numbers, types)]

    months = panel.select(
        F.col("pair_id").cast("bigint").alias("pair_id"), period_index("period").alias("month"),
        *(F.col(c).cast("double").alias(c) for c in ("y", *map(lag_name, lags))), *groups)
    counts = find_by_key(months, ["pair_id"], months.columns[1:], each, ", ".join(
        [*(f"{g} string" for g in groups), "lag int, n bigint, rho double, shifts bigint, exceeding double"]))
    p_shift = F.when(
        F.col("exceeding").isNotNull() & (F.col("shifts") > 0),
        (F.col("exceeding") + 1) / (F.col("shifts") + 1),
    )
    return counts.select(
        "pair_id", *groups, "lag", "n", "rho", "shifts", p_shift.alias("p_shift"), t_test_p("rho", "n").alias("p_t"),
    )

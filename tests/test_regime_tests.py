"""Regime comparison and partial rank correlation against known and independently computed values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from leadline.operators.regime_tests import partial_spearman, regime_difference


def test_difference_from_calm_months(spark):
    rows = [(1, "calm", 3, 262, 0.4), (1, "shock", 3, 36, 0.8), (1, "late", 3, 262, 0.4), (1, "all", 3, 298, 0.9),
            (2, "calm", 3, 36, 0.8), (2, "shock", 3, 262, 0.4), (2, "late", 3, 3, 0.5), (3, "calm", 3, 40, 1.0),
            (3, "shock", 3, 40, 0.5), (3, "late", 3, 0, None)]
    tests = spark.createDataFrame(rows, "pair_id long, regime string, lag int, n long, rho double")
    got = {(r["pair_id"], r["regime"]): (r["rho_gap"], r["z"], r["p"]) for r in regime_difference(tests, "calm").collect()}
    assert len(got) == 6
    assert got[1, "shock"] == pytest.approx((0.4, 3.546849, 0.000390), abs=1e-6)
    assert got[2, "shock"] == pytest.approx((-0.4, -3.546849, 0.000390), abs=1e-6)
    assert got[1, "late"] == (0.0, 0.0, 1.0)
    assert got[2, "late"][1:] == got[3, "shock"][1:] == (None, None)
    assert got[3, "late"] == (None, None, None)


def test_partial_correlation_equals_that_of_regression_residuals(spark):
    noise = np.random.default_rng(5)
    rate = noise.integers(0, 9, 80).astype(float)
    df = pd.DataFrame({"indicator_id": 1, "price_id": 2, "rate_id": 3, "regime": ["calm"] * 60 + ["shock"] * 20,
                       "prices": rate + noise.integers(0, 6, 80), "rate": rate,
                       "indicator_lag3": rate + noise.integers(0, 9, 80)})
    df.loc[:4, "indicator_lag3"] = None
    panel = spark.createDataFrame(df.astype(object).where(df.notna(), None).values.tolist(),
                                  "indicator_id long, price_id long, rate_id long, regime string, "
                                  "prices double, rate double, indicator_lag3 double")
    got = {r["regime"]: r for r in partial_spearman(panel, ["calm", "shock", "unseen"], [3]).collect()}
    assert (got["unseen"]["n"], got["unseen"]["rho"], got["unseen"]["p"]) == (0, None, None)
    for regime in ("all", "calm", "shock"):
        rows = df.dropna() if regime == "all" else df[df["regime"] == regime].dropna()
        ranks = rows[["indicator_lag3", "prices", "rate"]].rank()
        held = np.column_stack([np.ones(len(ranks)), ranks["rate"]])
        left = [ranks[c] - held @ np.linalg.lstsq(held, ranks[c], rcond=None)[0] for c in ("indicator_lag3", "prices")]
        assert got[regime]["n"] == len(rows)
        assert got[regime]["rho"] == pytest.approx(np.corrcoef(*left)[0, 1], abs=1e-9)
        assert 0 < got[regime]["p"] <= 1

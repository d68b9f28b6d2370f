"""Tests that look at a pair's or series' months many times must not copy them for each look."""

from __future__ import annotations

import numpy as np

from leadline.operators import correlation, distributions, shift_test


def months(n: int) -> list[str]:
    return [f"{2000 + i // 12}M{i % 12 + 1:02d}" for i in range(n)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shift_test_calls_python_once_for_many_pairs(spark):
    rows = [(1, p, *(float(i * i % 7),) * 4, "calm") for i, p in enumerate(months(30))]
    panel = spark.createDataFrame(rows, "pair_id long, period string, y double, x_lag3 double, x_lag6 double, x_lag12 double, regime string")
    plan = plan_of(shift_test.circular_shift_spearman(panel, by_regime=True))
    assert "MapInArrow" in plan and "Generate" not in plan and "FlatMapGroups" not in plan


def test_lags_in_regimes_are_scanned_without_copies(spark):
    rows = [(1, p, float(i % 5), float(i % 7), "calm" if i < 20 else "shock") for i, p in enumerate(months(30))]
    panel = spark.createDataFrame(rows, "pair_id long, period string, x double, y double, regime string")
    scan = correlation.lead_scan_by_regime(panel)
    assert "Generate" not in plan_of(scan) and "Window" not in plan_of(scan)
    got = {(r["regime"], r["lag"]): r["n"] for r in scan.collect()}
    assert len(got) == 75 and got["all", 24] == 6 and got["calm", 0] == 20 and got["shock", 24] == 6


def test_best_lead_is_found_without_copies(spark):
    rows = [(1, p, float(i * i % 11), float(max(i - 4, 0) ** 2 % 11), "calm") for i, p in enumerate(months(60))]
    panel = spark.createDataFrame(rows, "pair_id long, period string, x double, y double, regime string")
    best = correlation.best_lead_by_regime(panel)
    assert "Generate" not in plan_of(best)
    assert {r["regime"]: r["best_lag"] for r in best.collect()} == {"all": 4, "calm": 4}


def test_curves_are_fitted_without_a_copy_of_the_points_for_each_grid_point(spark):
    points = spark.createDataFrame([(1, float(x), float(x * x)) for x in range(20)], "k long, x double, y double")
    plan = plan_of(distributions.loess_fit(points, ["k"]))
    assert "Join" not in plan and "Generate" not in plan and plan.count("Exchange") == 1

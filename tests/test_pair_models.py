"""Forecasts, tests as known, break dates, Granger tests and bootstrap intervals against plain computations."""

from __future__ import annotations

import itertools
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadline.functions.stats import f_test_p, t_quantile
from leadline.operators import forecasts
from leadline.plans import queries
from leadline.plans.reference_sql import ANALYSIS_PANEL, REFERENCE_SQL
from leadline.sources.tables import SCHEMAS, table_path

from compare import assert_same_rows
from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def duck(data_dir: str, sql: str, values: str = "") -> pd.DataFrame:
    """``sql`` over the tables; ``values`` narrows the monthly values."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
                    + (values if name == "monthly_values" else ""))
    return con.execute(sql).df()


@pytest.fixture(scope="module")
def pairs(data_dir):
    """The rows of each pair's panel in time order."""
    panel = duck(data_dir, ANALYSIS_PANEL).sort_values("period")
    return {pair: rows.reset_index(drop=True) for pair, rows in panel.groupby("pair_id")}


def labels(data_dir: str) -> list[str]:
    calendar = pd.read_parquet(table_path(data_dir, "regime_calendar")).query("regime_set == 'shocks'")
    return ["all", *set(calendar["label"]) | set(calendar["default_label"])]


def line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    return (0.0, float(y.mean())) if x.min() == x.max() else tuple(np.polyfit(x, y, 1))


def test_forecast_backtest(spark, data_dir, pairs):
    found = {}
    for pair, rows in pairs.items():
        for lag in (3, 6, 12):
            x, y = rows[f"x_lag{lag}"].to_numpy(float), rows["y"].to_numpy(float)
            usable = ~np.isnan(x) & ~np.isnan(y)
            for at in np.flatnonzero(usable):
                past = np.flatnonzero(usable[:max(0, at - lag + 1)])
                if len(past) >= 60:
                    slope, start = line(x[past], y[past])
                    errors = (y[at] - start - slope * x[at]) ** 2, (y[at] - y[past].mean()) ** 2
                    for regime in ("all", rows["regime"][at]):
                        found.setdefault((pair, regime, lag), []).append(errors)
    listed = pd.read_parquet(table_path(data_dir, "series_pairs"))["pair_id"]
    expected = []
    for key in itertools.product(listed, labels(data_dir), (3, 6, 12)):
        errors = np.array(found.get(key, np.empty((0, 2))))
        rmse, base = np.sqrt(errors.mean(axis=0)) if len(errors) else (math.nan, math.nan)
        expected.append((*key, len(errors), rmse, base, 1 - (rmse / base) ** 2 if base >= 1e-9 else math.nan))
    exp = pd.DataFrame(expected, columns=["pair_id", "regime", "lag", "n", "rmse", "baseline_rmse", "skill"])
    assert (exp["n"] > 0).any()
    assert_same_rows(queries.forecast_backtest(spark, data_dir).toPandas(), exp, rel=1e-6, abs_=1e-7)


def made_panel(spark, months: int):
    """A made-up pair whose y follows x by three rows, with a gap in each."""
    x = np.random.default_rng(3).normal(100, 5, 200).round(1)
    rows = [(1, f"{2000 + m // 12}M{m % 12 + 1:02d}", None if m == 9 else float(x[m]),
             None if m == 30 else float(x[m - 3] if m >= 3 else 100) * 0.5 + m % 5, "calm") for m in range(months)]
    df = pd.DataFrame(rows, columns=["pair_id", "period", "x", "y", "regime"])
    for lag in (3, 6, 12):
        df[f"x_lag{lag}"] = df["x"].shift(lag)
    return spark.createDataFrame(df.astype(object).where(df.notna(), None).values.tolist(),
                                 "pair_id long, period string, x double, y double, regime string, "
                                 "x_lag3 double, x_lag6 double, x_lag12 double")


def test_later_values_change_no_earlier_forecast(spark):
    order = ["period", "lag"]
    short = forecasts.forecast_errors(made_panel(spark, 100)).orderBy(*order).collect()
    whole = forecasts.forecast_errors(made_panel(spark, 180)).orderBy(*order).collect()
    assert len(short) > 60 and short == whole[:len(short)]


def test_forecast_of_the_next_year(spark, data_dir, pairs):
    expected = []
    for pair, rows in pairs.items():
        fit = rows.dropna(subset=["x_lag12", "y"])
        x, y, n = fit["x_lag12"].to_numpy(float), fit["y"].to_numpy(float), len(fit)
        for h in range(1, 13):
            at = len(rows) - 1 - 12 + h
            now = rows["x"][at] if at >= 0 else math.nan
            month = (pd.Period(rows["period"].iloc[-1].replace("M", "-"), "M") + h).strftime("%YM%m")
            middle = reach = math.nan
            if n >= 60 and x.min() < x.max() and not np.isnan(now):
                slope, start = line(x, y)
                middle = start + slope * now
                scatter = np.sum((y - start - slope * x) ** 2) / (n - 2)
                freedom = n - 2
                t = 1.959963984540054 + 2.3722712 / freedom + 2.8224986 / freedom ** 2 + 2.5558497 / freedom ** 3
                reach = t * math.sqrt(scatter * (1 + 1 / n + (now - x.mean()) ** 2 / np.sum((x - x.mean()) ** 2)))
            expected.append((pair, h, month, n, now, middle, middle - reach, middle + reach))
    exp = pd.DataFrame(expected, columns=["pair_id", "horizon", "period", "n", "x", "forecast", "low", "high"])
    got = queries.forecast_next_year(spark, data_dir).toPandas()
    assert (got["period"] == pd.to_datetime(got["date"]).dt.strftime("%YM%m")).all()
    assert_same_rows(got.drop(columns="date"), exp, rel=1e-5, abs_=1e-6)


def test_distribution_functions_give_table_values(spark):
    row = spark.range(1).select(
        f_test_p(F.lit(4.9646), F.lit(1), F.lit(10)), f_test_p(F.lit(1.9174), F.lit(12), F.lit(60)),
        t_quantile(0.975, F.lit(60)), t_quantile(0.975, F.lit(120))).first()
    assert tuple(row) == pytest.approx((0.05, 0.05, 2.0002978, 1.9799304), abs=1e-5)


def test_rank_tests_as_known_on_each_date(spark, data_dir):
    """Each date's tests equal the main test over the rows loaded by then."""
    values = pd.read_parquet(table_path(data_dir, "monthly_values"))
    valid = values[values["period"].str.strip().str.upper().str.fullmatch(r"[0-9]{4}M(0[1-9]|1[0-2])", na=False)]
    loads = valid.groupby("series_id")["loaded_at"].agg(set)
    dates: dict = {}
    for p in pd.read_parquet(table_path(data_dir, "series_pairs")).itertuples():
        if p.x_series_id in loads and p.y_series_id in loads:
            x, y = loads[p.x_series_id], loads[p.y_series_id]
            for at in x | y:
                if at >= max(min(x), min(y)):
                    dates.setdefault(at, []).append(p.pair_id)
    parts = []
    for at, known in dates.items():
        tests = duck(data_dir, REFERENCE_SQL["spearman_by_regime_lag"], f" WHERE loaded_at <= TIMESTAMP '{at}'")
        parts.append(tests[tests["pair_id"].isin(known)].assign(known_at=at))
    exp = pd.concat(parts).sort_values("known_at")
    final = exp.groupby(["pair_id", "regime", "lag"]).tail(1).rename(columns={"rho": "final_rho"})
    exp = exp.merge(final[["pair_id", "regime", "lag", "final_rho"]], on=["pair_id", "regime", "lag"])
    got = queries.tests_as_known(spark, data_dir).toPandas()
    assert_same_rows(got, exp[list(got.columns)], rel=1e-7, abs_=1e-9)


def squares(x: np.ndarray, y: np.ndarray) -> float:
    slope, start = line(x, y)
    return float(np.sum((y - start - slope * x) ** 2))


def cheapest(x: np.ndarray, y: np.ndarray, least: int) -> tuple[float, tuple[int, ...]]:
    """Cost and cuts of the best of all divisions, each weighed on its own."""
    n = len(x)
    price = 3 * math.log(n) * squares(x, y) / (n - 2)
    ways = [(0, *cuts, n) for k in range(n // least) for cuts in itertools.combinations(range(least, n - least + 1), k)]
    return min((sum(squares(x[a:b], y[a:b]) for a, b in itertools.pairwise(w)) + price * (len(w) - 1), w)
               for w in ways if all(b - a >= least for a, b in itertools.pairwise(w)))


def test_findings_by_relation(spark, data_dir):
    tests = duck(data_dir, REFERENCE_SQL["spearman_by_regime_lag"])
    gaps = queries.regime_difference_test(spark, data_dir).toPandas()
    relation = pd.read_parquet(table_path(data_dir, "series_pairs")).set_index("pair_id")["relation"]
    rows = tests.merge(gaps[["pair_id", "regime", "lag", "rho_gap"]], on=["pair_id", "regime", "lag"], how="left")
    rows["relation"] = rows["pair_id"].map(relation)
    exp = rows.groupby(["relation", "regime", "lag"], dropna=False).agg(
        pairs=("rho", "count"), significant=("p", lambda p: int((p < 0.05).sum())), median_rho=("rho", "median"),
        median_gap=("rho_gap", "median")).reset_index()
    exp["relation"] = exp["relation"].astype(object).where(exp["relation"].notna(), None)
    assert_same_rows(queries.findings_by_relation(spark, data_dir).toPandas(), exp, rel=1e-7)

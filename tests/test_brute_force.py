"""Jobs without reference SQL, checked against direct pandas / NumPy computations.

Inputs for the brute-force side (clean values, panels) come from the reference
SQL, which tests/test_reference_sql.py checks on its own.
"""

from __future__ import annotations

import glob
import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal
from statistics import NormalDist

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from leadline.plans import jobs, queries
from leadline.plans.reference_sql import ANALYSIS_PANEL, CLEAN_MONTHLY_VALUES, REFERENCE_SQL
from leadline.sources.csv_export import write_csv_with_bom
from leadline.sources.tables import SCHEMAS, table_path
from leadline.store import TableStore

from compare import assert_same_rows
from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).df()


def avg_rank_corr(a: np.ndarray, b: np.ndarray) -> float | None:
    if len(a) < 2:
        return None
    ra, rb = pd.Series(a).rank(method="average"), pd.Series(b).rank(method="average")
    return pearson(ra.to_numpy(), rb.to_numpy())


def pearson(a: np.ndarray, b: np.ndarray) -> float | None:
    if len(a) < 2:
        return None
    da, db = a - a.mean(), b - b.mean()
    sxx, syy = float((da * da).sum()), float((db * db).sum())
    if sxx <= 0 or syy <= 0:
        return None
    return max(-1.0, min(1.0, float((da * db).sum()) / math.sqrt(sxx * syy)))


def pair_rows(data_dir: str) -> pd.DataFrame:
    panel = duck(data_dir, ANALYSIS_PANEL)
    return panel.sort_values(["pair_id", "period"])


def test_lead_lag_scan_and_best_lead(spark, data_dir):
    rows = pair_rows(data_dir)
    expect = []
    for pid, g in rows.groupby("pair_id"):
        x, y = g["x"].to_numpy(dtype=float), g["y"].to_numpy(dtype=float)
        for k in range(25):
            xk = np.concatenate([np.full(min(k, len(x)), np.nan), x[: max(len(x) - k, 0)]])
            ok = ~np.isnan(xk) & ~np.isnan(y)
            expect.append((pid, k, int(ok.sum()), pearson(xk[ok], y[ok]), avg_rank_corr(xk[ok], y[ok])))
    exp = pd.DataFrame(expect, columns=["pair_id", "lag", "n", "r", "rho"])
    got = queries.lead_lag_scan(spark, data_dir).toPandas()
    assert_same_rows(got, exp, rel=1e-7, abs_=1e-9)
    best = []
    for pid, g in exp.groupby("pair_id"):
        g = g[g["rho"].notna()]
        if g.empty:
            best.append((pid, None, None, None))
            continue
        top = g.assign(a=g["rho"].abs().round(10)).sort_values(["a", "lag"], ascending=[False, True]).iloc[0]
        best.append((pid, int(top["lag"]), float(top["rho"]), int(top["n"])))
    got_best = queries.best_lead(spark, data_dir).toPandas()
    exp_best = pd.DataFrame(best, columns=["pair_id", "best_lag", "rho", "n"])
    merged = got_best.merge(exp_best, on="pair_id", suffixes=("", "_e"))
    assert len(merged) == len(exp_best)
    for _, r in merged.iterrows():
        if r["rho_e"] is None or (isinstance(r["rho_e"], float) and math.isnan(r["rho_e"])):
            assert r["best_lag"] is None or math.isnan(r["best_lag"])
        else:
            assert r["best_lag"] == r["best_lag_e"]
            assert abs(r["rho"] - r["rho_e"]) < 1e-9


def _best(g: pd.DataFrame):
    g = g[g["rho"].notna()]
    if g.empty:
        return None
    return g.assign(a=g["rho"].abs().round(10)).sort_values(["a", "lag"], ascending=[False, True]).iloc[0]


def test_lead_stability_report(spark, data_dir):
    rows = pair_rows(data_dir)
    scan = []
    for pid, g in rows.groupby("pair_id"):
        x, y, reg = g["x"].to_numpy(dtype=float), g["y"].to_numpy(dtype=float), g["regime"].to_numpy()
        for k in range(25):
            xk = np.concatenate([np.full(min(k, len(x)), np.nan), x[: max(len(x) - k, 0)]])
            ok = ~np.isnan(xk) & ~np.isnan(y)
            for label in ["all", *sorted(set(reg))]:
                sel = ok & ((reg == label) if label != "all" else True)
                scan.append((pid, label, k, int(sel.sum()), avg_rank_corr(xk[sel], y[sel])))
    scan = pd.DataFrame(scan, columns=["pair_id", "regime", "lag", "n", "rho"])
    got = queries.lead_stability_report(spark, data_dir).toPandas()
    expected_keys = {(p, r) for p, r in zip(scan["pair_id"], scan["regime"]) if r != "all"}
    assert set(zip(got["pair_id"], got["regime"])) == expected_keys
    for _, row in got.iterrows():
        s = scan[scan["pair_id"] == row["pair_id"]]
        whole, own = _best(s[s["regime"] == "all"]), _best(s[s["regime"] == row["regime"]])
        if own is None:
            assert pd.isna(row["best_lag"])
        else:
            assert abs(abs(row["rho"]) - abs(own["rho"])) < 1e-9
        if whole is None:
            assert pd.isna(row["overall_lag"]) and pd.isna(row["rho_gap"])
            continue
        assert abs(abs(row["overall_rho"]) - abs(whole["rho"])) < 1e-9
        at = s[(s["regime"] == row["regime"]) & (s["lag"] == row["overall_lag"])]["rho"].iloc[0]
        if at is None or (isinstance(at, float) and math.isnan(at)):
            assert pd.isna(row["rho_at_overall_lag"])
        else:
            assert math.isclose(row["rho_at_overall_lag"], at, rel_tol=1e-7, abs_tol=1e-9)
            assert math.isclose(row["rho_gap"], at - row["overall_rho"], rel_tol=1e-7, abs_tol=1e-9)
        if own is not None:
            assert row["lag_shift"] == row["best_lag"] - row["overall_lag"]


def brute_shift_tests(rows: pd.DataFrame, by_regime: bool) -> pd.DataFrame:
    expect = []
    for pid, g in rows.groupby("pair_id"):
        labels = ["all", *sorted(set(g["regime"]))] if by_regime else [None]
        for label in labels:
            sub = g if label in (None, "all") else g[g["regime"] == label]
            y = sub["y"].to_numpy(dtype=float)
            for k in (3, 6, 12):
                x = sub[f"x_lag{k}"].to_numpy(dtype=float)
                ok = ~np.isnan(x) & ~np.isnan(y)
                n = int(ok.sum())
                if n == 0:
                    continue
                rx = pd.Series(x[ok]).rank(method="average").to_numpy()
                ry = pd.Series(y[ok]).rank(method="average").to_numpy()
                rho = pearson(rx, ry)
                shifts = max(n - 2 * 12 + 1, 0)
                p_shift = None
                if rho is not None and shifts > 0:
                    rotated = [abs(pearson(rx, np.roll(ry, -s))) for s in range(12, n - 12 + 1)]
                    hits = sum(r >= abs(rho) * (1 - 1e-10) - 1e-12 for r in rotated)
                    p_shift = (1 + hits) / (1 + shifts)
                key = (pid, label, k) if by_regime else (pid, k)
                expect.append((*key, n, rho, shifts, p_shift))
    keys = ["pair_id", "regime", "lag"] if by_regime else ["pair_id", "lag"]
    return pd.DataFrame(expect, columns=[*keys, "n", "rho", "shifts", "p_shift"])


def test_circular_shift_spearman(spark, data_dir):
    exp = brute_shift_tests(pair_rows(data_dir), by_regime=False)
    got = queries.circular_shift_spearman(spark, data_dir).toPandas()
    assert_same_rows(got[list(exp.columns)], exp, rel=1e-7, abs_=1e-9)
    t_based = queries.spearman_test(spark, data_dir).toPandas()
    merged = got.merge(t_based, on=["pair_id", "lag"], suffixes=("", "_t"))
    assert len(merged) == len(got)
    for _, r in merged.iterrows():
        assert (pd.isna(r["p_t"]) and pd.isna(r["p"])) or math.isclose(r["p_t"], r["p"], rel_tol=1e-9, abs_tol=1e-12)


def test_circular_shift_by_regime(spark, data_dir):
    exp = brute_shift_tests(pair_rows(data_dir), by_regime=True)
    got = queries.circular_shift_by_regime(spark, data_dir).toPandas()
    assert_same_rows(got[list(exp.columns)], exp, rel=1e-7, abs_=1e-9)


def loess_point(x: np.ndarray, y: np.ndarray, x0: float, span: float = 0.75) -> float | None:
    q = int(math.floor(span * len(x)))
    if q == 0:
        return None
    d = np.sort(np.abs(x - x0))
    h = d[q - 1]
    if h <= 0:
        return None
    u = (x - x0) / h
    w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
    if len(np.unique(x[w > 0])) < 3:
        return None
    root = np.sqrt(w)
    a = np.vstack([np.ones_like(u), u, u * u]).T * root[:, None]
    return float(np.linalg.lstsq(a, root * y, rcond=1e-15)[0][0])


def nearly_flat(x: np.ndarray, x0: float, span: float = 0.75) -> bool:
    """Whether a fit hangs on points with hardly any weight, so that sums of doubles keep few digits."""
    h = np.sort(np.abs(x - x0))[max(int(math.floor(span * len(x))), 1) - 1]
    if h <= 0:
        return False
    u = (x - x0) / h
    w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
    a = np.vstack([np.ones_like(u), u, u * u]).T
    m = a.T @ (a * w[:, None])
    return abs(np.linalg.det(m)) <= 1e-10 * m[0, 0] ** 3


def test_loess_trend(spark, data_dir):
    panel = pair_rows(data_dir)
    pts = panel[panel["x_lag12"].notna() & panel["y"].notna()]
    stacked = pd.concat([pts.assign(panel="all"), pts.assign(panel=pts["regime"])])
    expect = []
    for (pid, name), g in stacked.groupby(["pair_id", "panel"]):
        x, y = g["x_lag12"].to_numpy(dtype=float), g["y"].to_numpy(dtype=float)
        lo, hi = x.min(), x.max()
        for p in range(1, 81):
            x0 = lo + (hi - lo) * (p - 1) / 79
            expect.append((pid, name, p, x0, loess_point(x, y, x0), nearly_flat(x, x0)))
    exp = pd.DataFrame(expect, columns=["pair_id", "panel", "point", "x0", "fitted", "flat"])
    got = queries.loess_trend(spark, data_dir).toPandas()
    got = got.merge(exp[["pair_id", "panel", "point", "flat"]], on=["pair_id", "panel", "point"])
    assert len(got) == len(exp)
    assert_same_rows(got[~got["flat"]], exp[~exp["flat"]], rel=1e-6, abs_=1e-6)
    assert_same_rows(got[got["flat"]], exp[exp["flat"]], rel=1e-4, abs_=1e-4)


def test_loess_fit_on_odd_keys(spark):
    """Made-up keys: one point, all x equal, heavy ties, a far outlier, a plain line."""
    from leadline.operators import distributions

    rng = np.random.default_rng(7)
    keys = {
        1: [(5.0, 1.0)],
        2: [(2.0, 1.0), (2.0, 3.0), (2.0, 5.0)],
        3: [(float(v), float(i)) for i, v in enumerate([1, 1, 1, 2, 2, 3, 3, 3, 3, 8, 8, 9])],
        4: [(float(x), float(rng.normal())) for x in [*range(20), 500]],
        5: [(float(x), 2.0 * x + 1.0) for x in range(7)],
    }
    rows = [(k, x, y) for k, pts in keys.items() for x, y in pts]
    got = distributions.loess_fit(
        spark.createDataFrame(rows, "k long, x double, y double"), ["k"]
    ).toPandas()
    expect = []
    for k, pts in keys.items():
        x = np.array([p[0] for p in pts])
        y = np.array([p[1] for p in pts])
        lo, hi = x.min(), x.max()
        for p in range(1, 81):
            x0 = lo + (hi - lo) * (p - 1) / 79
            expect.append((k, p, x0, loess_point(x, y, x0)))
    exp = pd.DataFrame(expect, columns=["k", "point", "x0", "fitted"])
    assert_same_rows(got, exp, rel=1e-6, abs_=1e-6)


def bh_numpy(p: np.ndarray) -> np.ndarray:
    """R's p.adjust(p, "BH") on the non-missing values of p."""
    m = len(p)
    order = np.argsort(-p, kind="stable")
    ranks = m - np.arange(m)
    adj = np.minimum.accumulate(np.minimum(1.0, m * p[order] / ranks))
    out = np.empty(m)
    out[order] = adj
    return out


def bh_expected(df: pd.DataFrame, family: list[str]) -> pd.Series:
    out = pd.Series(np.nan, index=df.index)
    for _, g in df[df["p"].notna()].groupby(family):
        out.loc[g.index] = bh_numpy(g["p"].to_numpy(dtype=float))
    return out


@pytest.mark.parametrize("buckets", [2, 3, 16])
def test_bh_adjust_on_odd_rows(spark, buckets):
    """Made-up p-values: ties across buckets, NULLs, 0 and 1, a one-test family, an all-NULL family."""
    from leadline.operators import multiple_testing

    rng = np.random.default_rng(11)
    rows = []
    tid = 0
    for fam in ("a", "b", "c", "d"):
        if fam == "a":
            ps = [0.01, 0.01, 0.01, 0.04, 0.04, 0.2, None, 0.0, 1.0, 0.5, 0.03, 0.03]
        elif fam == "b":
            ps = [float(v) for v in rng.uniform(0, 0.2, 60).round(3)]
        elif fam == "c":
            ps = [0.3]
        else:
            ps = [None, None]
        for v in ps:
            tid += 1
            rows.append((tid, fam, v))
    df = spark.createDataFrame(rows, "test_id long, fam string, p double")
    got = multiple_testing.bh_adjust(df, ["fam"], buckets=buckets).select("test_id", "fam", "p", "p_bh").toPandas()
    pdf = pd.DataFrame(rows, columns=["test_id", "fam", "p"])
    pdf["p_bh"] = bh_expected(pdf, ["fam"])
    assert_same_rows(got, pdf, rel=1e-12, abs_=1e-12)


def test_spearman_fdr(spark, data_dir):
    got = queries.spearman_fdr(spark, data_dir).toPandas()
    tests = queries.spearman_by_regime_lag(spark, data_dir).toPandas()
    tests["p_bh"] = bh_expected(tests, ["regime", "lag"])
    assert len(got) == len(tests)
    assert_same_rows(got, tests[list(got.columns)], rel=1e-9, abs_=1e-12)


def test_histogram_bins(spark, data_dir):
    clean = duck(data_dir, CLEAN_MONTHLY_VALUES)
    expect = []
    for sid, g in clean[clean["value"].notna()].groupby("series_id"):
        v = g["value"].to_numpy(dtype=float)
        lo, hi = v.min(), v.max()
        if hi == lo:
            expect.append((sid, 1, lo, hi, len(v)))
            continue
        c = (hi - lo) / 20
        b = 10 ** math.floor(math.log10(c))
        width = b if c <= 1.4 * b else 2 * b if c <= 2.8 * b else 5 * b if c <= 7 * b else 10 * b
        k_lo, k_hi = math.floor(lo / width + 1e-7), math.ceil(hi / width - 1e-7)
        nb = max(k_hi - k_lo, 1)
        counts = [0] * nb
        for val in v:
            i = min(max(math.ceil(val / width - k_lo - 1e-7), 1), nb)
            counts[i - 1] += 1
        for i in range(1, nb + 1):
            expect.append((sid, i, (k_lo + i - 1) * width, (k_lo + i) * width, counts[i - 1]))
    exp = pd.DataFrame(expect, columns=["series_id", "bin", "lower", "upper", "count"])
    got = queries.histogram_bins(spark, data_dir).toPandas()
    assert_same_rows(got, exp, rel=1e-9, abs_=1e-9)
    sums = got.groupby("series_id")["count"].sum()
    nonnull = clean[clean["value"].notna()].groupby("series_id").size()
    assert (sums.sort_index() == nonnull.sort_index()).all()


def test_qq_normal_points(spark, data_dir):
    clean = duck(data_dir, CLEAN_MONTHLY_VALUES)
    nd = NormalDist()
    expect = []
    for sid, g in clean[clean["value"].notna()].groupby("series_id"):
        v = np.sort(g["value"].to_numpy(dtype=float))
        n = len(v)
        a = 3 / 8 if n <= 10 else 0.5
        for i, val in enumerate(v, start=1):
            expect.append((sid, i, float(val), nd.inv_cdf((i - a) / (n + 1 - 2 * a))))
    exp = pd.DataFrame(expect, columns=["series_id", "position", "sample", "theoretical"])
    got = queries.qq_normal_points(spark, data_dir).toPandas()
    assert_same_rows(got, exp, rel=1e-9, abs_=1e-9)


def _responses(data_dir: str) -> pd.DataFrame:
    lr = pd.read_parquet(table_path(data_dir, "landed_responses"))
    return lr.drop_duplicates("response_id")


def _parse(body):
    if body is None:
        return None
    text = body[1:] if body.startswith("\ufeff") else body
    try:
        return json.loads(text)
    except ValueError:
        return None


def _is_number(s) -> bool:
    import re

    return isinstance(s, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s) is not None


def brute_cube_cells(data_dir: str) -> pd.DataFrame:
    out = []
    for r in _responses(data_dir).itertuples():
        if r.body_format not in ("cube_keyed", "cube_single") or r.http_status != 200:
            continue
        doc = _parse(r.body)
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        for cell in doc["data"]:
            key, vals = cell.get("key") or [], cell.get("values") or []
            raw = vals[0] if vals else None
            if r.body_format == "cube_keyed":
                code, period = (key[0] if key else None), (key[1] if len(key) > 1 else None)
            else:
                code, period = r.contents_code, (key[0] if key else None)
            number = _is_number(raw)
            marker = raw == ".." or (raw == "" and r.body_format == "cube_single")
            out.append((r.response_id, r.fetched_at, code, period, raw, float(raw) if number else None,
                        marker, not number and not marker))
    return pd.DataFrame(out, columns=["response_id", "fetched_at", "series_code", "period", "raw_value",
                                      "value", "is_marker", "is_junk"])


def brute_quarantine(data_dir: str) -> pd.DataFrame:
    out = []
    for r in _responses(data_dir).itertuples():
        cube = r.body_format in ("cube_keyed", "cube_single")
        if not cube and r.body_format != "obs_list":
            continue
        doc = _parse(r.body) if r.body is not None else None
        shaped = isinstance(doc, dict) and isinstance(doc.get("data"), list) if cube else isinstance(doc, list)
        if r.http_status != 200:
            out.append((r.response_id, "http_status", None, None, None))
        elif r.body is None:
            out.append((r.response_id, "no_body", None, None, None))
        elif not shaped:
            out.append((r.response_id, "bad_json", None, None, None))
    cells = brute_cube_cells(data_dir)
    keyed = cells["response_id"].map(_responses(data_dir).set_index("response_id")["body_format"]) == "cube_keyed"
    marker = (cells["raw_value"] == "..") | (~keyed & (cells["raw_value"] == ""))
    number = cells["raw_value"].map(_is_number)
    for c in cells[~marker & ~number].itertuples():
        out.append((c.response_id, "junk_value", c.series_code, c.period, c.raw_value))
    return pd.DataFrame(out, columns=["response_id", "reason", "series_code", "period", "raw_value"])


def _half_up(x: float, places: int) -> str:
    return str(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_significance_table_text(spark, data_dir):
    tests = queries.spearman_by_regime_lag(spark, data_dir).toPandas()
    got = queries.significance_table(spark, data_dir).toPandas()
    merged = got.merge(tests, on=["pair_id", "regime", "lag"])
    assert len(merged) == len(tests) == len(got)
    for r in merged.itertuples():
        if r.rho is None or (isinstance(r.rho, float) and math.isnan(r.rho)):
            assert r.rho_text is None
        else:
            assert r.rho_text.replace("-0.000", "0.000") == _half_up(r.rho, 3).replace("-0.000", "0.000")
        if r.p is None or (isinstance(r.p, float) and math.isnan(r.p)):
            assert r.p_text is None
        else:
            text = _half_up(r.p, 4)
            pr = float(text)
            star = "***" if pr < 0.001 else "**" if pr < 0.01 else "*" if pr < 0.05 else ""
            assert r.p_text == text + star
    first = got.sort_values(["pair_id", "position"]).groupby("pair_id").head(3)
    assert set(first["regime"]) == {"all"}


def test_spearman_auto_branches(spark, data_dir):
    panel = pair_rows(data_dir)
    got = queries.spearman_test_auto(spark, data_dir).toPandas().set_index(["pair_id", "lag"])
    plain = queries.spearman_test(spark, data_dir).toPandas().set_index(["pair_id", "lag"])
    for (pid, lag), r in got.iterrows():
        g = panel[panel["pair_id"] == pid]
        ok = g[g[f"x_lag{lag}"].notna() & g["y"].notna()]
        ties = ok[f"x_lag{lag}"].duplicated().any() or ok["y"].duplicated().any()
        method = "t" if ties or len(ok) > 1290 else "exact" if len(ok) <= 9 else "edgeworth"
        assert r["method"] == method
        assert r["n"] == plain.loc[(pid, lag), "n"]
        if method == "t" and not pd.isna(r["p"]):
            assert r["p"] == pytest.approx(plain.loc[(pid, lag), "p"], abs=1e-12)


def test_calendar_panel_equals_row_panel_without_gaps(spark, data_dir):
    row = queries.analysis_panel(spark, data_dir).toPandas()
    cal = queries.build_calendar_lag_panel(spark, data_dir).toPandas()
    merged = row.merge(cal, on=["pair_id", "period"], suffixes=("", "_c"))
    assert len(merged) == len(row) == len(cal)
    idx = merged["period"].str[:4].astype(int) * 12 + merged["period"].str[5:7].astype(int)
    merged = merged.assign(idx=idx).sort_values(["pair_id", "idx"])
    gapless = merged.groupby("pair_id")["idx"].transform(lambda s: (s.diff().fillna(1) == 1).all())
    same = merged[gapless]
    for k in (3, 6, 12):
        a, b = same[f"x_lag{k}"], same[f"x_lag{k}_c"]
        assert ((a == b) | (a.isna() & b.isna())).all()


def test_export_csv_has_bom_header_and_counts(spark, data_dir, tmp_path):
    """A second export leaves only its own files; a folder of other origin is never replaced."""
    store = TableStore(spark, str(tmp_path))
    jobs.export_monthly_csv(spark, data_dir, store)
    earlier = set(glob.glob(f"{tmp_path}/export-*/*/part-*.csv"))
    got = jobs.export_monthly_csv(spark, data_dir, store).toPandas()
    assert not earlier & set(glob.glob(f"{tmp_path}/export-*/*/part-*.csv"))
    for dataset, key in (("deliveries", "series_id"), ("cubes", "series_code")):
        lines = 0
        for part in glob.glob(f"{tmp_path}/export-*/{dataset}/part-*.csv"):
            raw = open(part, "rb").read()
            if raw:
                assert raw.startswith(b"\xef\xbb\xbf" + f"{key},period,date,value\n".encode())
                lines += raw.count(b"\n") - 1
        assert lines == int(got[got["dataset"] == dataset]["rows"].sum()) > 0
    (tmp_path / "other").mkdir()
    with pytest.raises(AnalysisException):
        write_csv_with_bom(spark.range(1), str(tmp_path / "other"))


def brute_monthly_store(data_dir: str) -> pd.DataFrame:
    """Rows per origin from the single jobs' own brute-force versions."""
    catalog = pd.read_parquet(table_path(data_dir, "series_catalog"))
    ids = catalog.groupby("series_code")["series_id"].min()
    cells = brute_cube_cells(data_dir)
    cells["origin"] = cells["response_id"].map(_responses(data_dir).set_index("response_id")["body_format"]).map(
        {"cube_keyed": "keyed_cube", "cube_single": "single_cube"})
    cells = cells[~cells["is_junk"]].sort_values(["fetched_at", "response_id"])
    coded = cells.groupby(["origin", "series_code", "period"]).tail(1)[["origin", "series_code", "period", "value"]]
    days = [(r.contents_code, e["date"], r.fetched_at, r.response_id, e.get("value")) for r in _responses(data_dir).itertuples()
            if r.body_format == "obs_list" and r.http_status == 200 and isinstance(_parse(r.body), list) for e in _parse(r.body)]
    days = pd.DataFrame(days, columns=["series_code", "date", "at", "id", "value"]).sort_values(["at", "id"])
    days = days.groupby(["series_code", "date"]).tail(1).assign(value=lambda d: d["value"].astype(float))
    days["period"] = days["date"].str[:4] + "M" + days["date"].str[5:7]
    means = days.groupby(["series_code", "period"])["value"].mean().reset_index().assign(origin="rate_api")
    coded = pd.concat([coded, means])
    coded["series_id"] = coded["series_code"].map(ids)
    own = [duck(data_dir, CLEAN_MONTHLY_VALUES).assign(origin="partner"),
           duck(data_dir, REFERENCE_SQL["ingest_rate_deliveries"]).assign(origin="deliveries")]
    rows = pd.concat([coded.dropna(subset=["series_id"]), *own])[["origin", "series_id", "period", "value"]]
    return rows.astype({"series_id": "int64"})


def test_monthly_store_holds_every_source_under_common_ids(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    got = jobs.build_monthly_store(spark, data_dir, store).toPandas()
    assert (got["period"] == pd.to_datetime(got["date"]).dt.strftime("%YM%m")).all()
    assert_same_rows(got.drop(columns="date"), brute_monthly_store(data_dir), rel=1e-9)
    aside = store.read("monthly_by_source").where("NOT known").toPandas()
    known = set(pd.read_parquet(table_path(data_dir, "series_catalog"))["series_code"])
    assert not set(aside["series_code"].dropna()) & known


def test_published_loads_meet_every_expectation(spark, data_dir, tmp_path):
    """Load by load in plain Python: a load that breaks a check changes nothing."""
    rows = duck(data_dir, REFERENCE_SQL["load_typed_tables"])
    checks = pd.read_parquet(table_path(data_dir, "expectations"))
    out, rejected = [], set()
    for series, loads in rows.groupby("series_id"):
        mine, published = checks[checks["series_id"] == series], {}
        for at, load in loads.groupby("loaded_at"):
            values = load.groupby("period")["value"].max()
            now = published | {p: (v, at) for p, v in values.items()}
            holds = [c.period in now and not pd.isna(now[c.period][0]) and abs(now[c.period][0] - c.expected) <= c.tolerance
                     for c in mine.itertuples()]
            if all(holds):
                published = now
            else:
                rejected.add((series, at, tuple(sorted(mine["check_id"][[not h for h in holds]]))))
        out += [(series, p, v, at) for p, (v, at) in published.items()]
    exp = pd.DataFrame(out, columns=["series_id", "period", "value", "loaded_at"])
    store = TableStore(spark, str(tmp_path))
    got = jobs.publish_checked_loads(spark, data_dir, store).toPandas()
    assert_same_rows(got.drop(columns="date"), exp)
    kept = store.read("load_verdicts").where("NOT accepted").collect()
    assert {(r["series_id"], pd.Timestamp(r["loaded_at"]), tuple(r["failed"])) for r in kept} == rejected and rejected


def _land_in_files(spark, data_dir: str, table: str, files: int, folder: str) -> str:
    """Copy one table into ``files`` Parquet files so that a stream reads it in several batches."""
    df = spark.read.parquet(table_path(data_dir, table))
    df.repartition(files).write.parquet(folder)
    return folder

"""Known answers on small rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import types as T

from leadline.functions import periods, stats
from leadline.operators import cleaning, correlation, distributions, panel, quality, regimes
from leadline.sources.tables import SCHEMAS, Tables
from leadline.store import TableStore

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("x_lag3", T.DoubleType()),
        T.StructField("x_lag6", T.DoubleType()),
        T.StructField("x_lag12", T.DoubleType()),
        T.StructField("regime", T.StringType()),
    ]
)


def month(i: int) -> str:
    return f"{2030 + (i // 12)}M{i % 12 + 1:02d}"


def panel_of(spark, xs, ys, pair_id=1, regime="calm"):
    """A one-pair panel whose x_lag3 column holds ``xs`` (the other lags stay empty)."""
    rows = [
        (pair_id, month(i), None, None, float(y), float(x), None, None, regime)
        for i, (x, y) in enumerate(zip(xs, ys))
    ]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def series_of(spark, values, series_id=1):
    rows = [(series_id, month(i), None, v) for i, v in enumerate(values)]
    schema = "series_id bigint, period string, date date, value double"
    return spark.createDataFrame(rows, schema)


def test_average_rank_shares_ties(spark):
    df = series_of(spark, [1.0, 2.0, 2.0, 4.0])
    got = df.select("value", correlation.average_rank("value", ["series_id"]).alias("r")).orderBy("period")
    assert [r["r"] for r in got.collect()] == [1.0, 2.5, 2.5, 4.0]


def test_spearman_with_ties_uses_t_test(spark):
    pnl = panel_of(spark, [1, 2, 2, 4, 5, 6], [2, 1, 4, 4, 3, 7])
    row = correlation.spearman_test(pnl, lags=[3]).collect()[0]
    assert row["n"] == 6
    assert row["rho"] == pytest.approx(0.661765, abs=1e-6)
    assert row["p"] == pytest.approx(0.152257, abs=1e-6)
    auto = correlation.spearman_test_auto(pnl, lags=[3]).collect()[0]
    assert auto["method"] == "t" and auto["p"] == pytest.approx(0.152257, abs=1e-6)


def test_spearman_without_ties_exact_and_t(spark):
    pnl = panel_of(spark, [1, 2, 3, 4, 5], [2, 1, 4, 3, 5])
    t_row = correlation.spearman_test(pnl, lags=[3]).collect()[0]
    assert t_row["rho"] == pytest.approx(0.8)
    assert t_row["p"] == pytest.approx(0.104088, abs=1e-6)
    auto = correlation.spearman_test_auto(pnl, lags=[3]).collect()[0]
    assert auto["method"] == "exact"
    assert auto["p"] == pytest.approx(0.133333, abs=1e-6)


def test_exact_distribution_counts_all_orderings():
    for n in range(1, 8):
        assert sum(c for _, c in correlation.exact_spearman_distribution(n)) == math.factorial(n)


def test_edgeworth_close_to_exact_at_ten(spark):
    n = 10
    dist = correlation.exact_spearman_distribution(n)
    total = math.factorial(n)
    # rho of an untied sample from S: rho = 1 - 6 S / (n^3 - n)
    checks = []
    for s, _ in dist[::7]:
        rho = 1 - 6 * s / (n**3 - n)
        ge = sum(c for s2, c in dist if s2 >= s) / total
        le = sum(c for s2, c in dist if s2 <= s) / total
        checks.append((rho, min(1.0, 2 * min(ge, le))))
    df = spark.createDataFrame([(r, n) for r, _ in checks], "rho double, n long")
    got = [r[0] for r in df.select(stats.edgeworth_spearman_p("rho", "n")).collect()]
    for (rho, exact), approx in zip(checks, got):
        assert approx == pytest.approx(exact, abs=2e-3), rho


def test_pearson_skips_incomplete_and_degenerate(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (2.0, 3.0), (None, 9.0), (3.0, 2.0)], "x double, y double"
    )
    row = df.agg(stats.pearson_agg("y", "x").alias("r")).collect()[0]
    assert row["r"] == pytest.approx(0.5)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(stats.pearson_agg("y", "x")).collect()[0][0] is None
    single = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    assert single.agg(stats.pearson_agg("y", "x")).collect()[0][0] is None


def test_lagged_pearson_direction(spark):
    xs = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0]
    ys = [None, None, None] + xs[:-3]
    rows = spark.createDataFrame(
        [(1, month(i), None, x, y) for i, (x, y) in enumerate(zip(xs, ys))],
        "pair_id bigint, period string, date date, x double, y double",
    )
    lagged = panel.add_row_lags(rows, "x", ["pair_id"], lags=[3, 6, 12], prefix="x_lag")
    out = {r["lag"]: r for r in correlation.lagged_pearson(lagged).collect()}
    assert out[3]["r"] == pytest.approx(1.0)
    assert out[3]["n"] == len(xs) - 3


def test_quantiles_profile_and_qq_line(spark):
    df = series_of(spark, [1.0, 2.0, 4.0, 8.0, None])
    q = distributions.quantile_summary(df).collect()[0]
    assert (q["q1"], q["median"], q["q3"]) == (1.75, 3.0, 5.0)
    assert q["mean_value"] == 3.75 and q["missing"] == 1
    p = distributions.series_profile(df).collect()[0]
    assert p["rows"] == 5 and p["sd_value"] == pytest.approx(3.095696, abs=1e-6)
    line = distributions.qq_reference_line(series_of(spark, [1.0, 2.0, 4.0, 8.0])).collect()[0]
    assert line["slope"] == pytest.approx(2.409229, abs=1e-6)
    assert line["intercept"] == pytest.approx(3.375)


def test_qq_points(spark):
    got = distributions.qq_normal_points(series_of(spark, [8.0, 1.0, 4.0, 2.0])).orderBy("position").collect()
    assert [r["sample"] for r in got] == [1.0, 2.0, 4.0, 8.0]
    expected = [-1.049131, -0.299307, 0.299307, 1.049131]
    assert [r["theoretical"] for r in got] == pytest.approx(expected, abs=1e-6)


def test_histogram_round_width_right_closed(spark):
    got = distributions.histogram_bins(series_of(spark, [0.0, 5.0, 5.1, 10.0, 12.0])).orderBy("bin").collect()
    widths = {round(r["upper"] - r["lower"], 9) for r in got}
    assert widths == {0.5}
    assert sum(r["count"] for r in got) == 5
    by_upper = {round(r["upper"], 6): r["count"] for r in got}
    assert by_upper[0.5] == 1  # the first bin holds its lower edge 0
    assert by_upper[5.0] == 1 and by_upper[5.5] == 1 and by_upper[10.0] == 1 and by_upper[12.0] == 1
    const = distributions.histogram_bins(series_of(spark, [3.0, 3.0])).collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in const] == [(3.0, 3.0, 2)]


def test_loess_reproduces_a_quadratic(spark):
    pts = spark.createDataFrame([(1, float(x), float(x * x)) for x in range(1, 21)], "k long, x double, y double")
    got = distributions.loess_fit(pts, ["k"]).collect()
    assert len(got) == 80
    for r in got:
        assert r["fitted"] == pytest.approx(r["x0"] ** 2, rel=1e-6, abs=1e-6)


def test_spread_keeps_one_exchange_for_rank_tests(spark):
    from leadline.operators.partitioning import fan_out_partitions, spread_by_key

    # Made-up long rows: two keys, ten complete rows each.
    long = spark.createDataFrame(
        [(k, float(i), float((i * 7) % 10), True) for k in (1, 2) for i in range(10)],
        "pair_id long, xv double, yv double, complete boolean",
    )
    assert spread_by_key(long, ["pair_id"]).rdd.getNumPartitions() == fan_out_partitions(long)
    stats = correlation.rank_stats(long, ["pair_id"])
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    got = {r["pair_id"]: (r["n"], r["rho"]) for r in stats.collect()}
    xs = list(range(10))
    ys = [(i * 7) % 10 for i in xs]
    mx, my = sum(xs) / 10, sum(ys) / 10
    r = sum((a - mx) * (b - my) for a, b in zip(xs, ys)) / math.sqrt(
        sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys)
    )
    assert got[1][0] == 10 and got[1][1] == pytest.approx(r)


def test_regime_ranges_are_inclusive_with_default(spark):
    cal = spark.createDataFrame(
        [("s", 1, "2030M03", "2030M05", "shock", "calm")], SCHEMAS["regime_calendar"]
    )
    rs = regimes.load_regime_set(cal, "s")
    df = spark.createDataFrame([("2030M02",), ("2030M03",), ("2030M05",), ("2030M06",), (None,)], "period string")
    got = [r[0] for r in df.select(rs.column("period")).collect()]
    assert got == ["calm", "shock", "shock", "calm", "calm"]


def test_row_and_calendar_lags_differ_across_a_gap(spark):
    df = spark.createDataFrame(
        [(1, "2030M01", 10.0), (1, "2030M02", 20.0), (1, "2030M04", 40.0)],
        "series_id bigint, period string, value double",
    )
    rows = {r["period"]: r for r in panel.add_row_lags(df, "value", ["series_id"], lags=[1]).collect()}
    cal = {r["period"]: r for r in panel.add_calendar_lags(df, "value", ["series_id"], lags=[1]).collect()}
    assert rows["2030M04"]["lag1"] == 20.0
    assert cal["2030M04"]["lag1"] is None and cal["2030M02"]["lag1"] == 10.0


def test_period_codes(spark):
    df = spark.createDataFrame(
        [("1996m01",), (" 1996M01 ",), ("1996M1",), ("1996-01",), ("1996M13",), ("2030M02",)], "p string"
    )
    got = df.select(
        periods.normalise_period("p").alias("n"), periods.lenient_period("p").alias("l"),
        periods.period_to_date(periods.normalise_period("p")).alias("d"),
    ).collect()
    assert [r["n"] for r in got] == ["1996M01", "1996M01", None, None, None, "2030M02"]
    assert [r["l"] for r in got] == ["1996M01", "1996M01", "1996M01", "1996M01", None, "2030M02"]
    assert got[-1]["d"] == dt.date(2030, 2, 1)


def test_report_text_and_stars(spark):
    df = spark.createDataFrame([(0.0009,), (0.00096,), (0.001,), (0.01,), (0.05,), (None,)], "p double")
    got = [r[0] for r in df.select(stats.p_text("p")).collect()]
    assert got == ["0.0009***", "0.0010**", "0.0010**", "0.0100*", "0.0500", None]
    neg = spark.createDataFrame([(-0.3524,), (-0.0001,)], "r double")
    assert [r[0] for r in neg.select(stats.fixed_text("r", 3)).collect()] == ["-0.352", "0.000"]


def test_latest_load_wins(spark):
    t1, t2 = dt.datetime(2030, 1, 1), dt.datetime(2030, 2, 1)
    mv = spark.createDataFrame(
        [
            (1, "2030M01", 5.0, t1), (1, "2030M01", None, t2),          # a later NULL wins
            (1, "2030M02", 1.0, t2), (1, "2030M02", 3.0, t2),           # same load: largest value
            (1, "2030M03", None, t2), (1, "2030M03", 2.0, t2),          # same load: non-null beats NULL
            (1, "2030m04", 7.0, t1), (1, "2030M4", 8.0, t1),            # lower case kept, short month dropped
        ],
        SCHEMAS["monthly_values"],
    )
    got = {r["period"]: r["value"] for r in cleaning.clean_monthly_values(mv).collect()}
    assert got == {"2030M01": None, "2030M02": 3.0, "2030M03": 2.0, "2030M04": 7.0}


def test_reference_value_tolerance(spark):
    t = dt.datetime(2030, 1, 1)
    typed = spark.createDataFrame(
        [(1, "2030M01", None, 1.25, t), (2, "2030M01", None, 1.5, t), (3, "2030M01", None, None, t)],
        "series_id bigint, period string, date date, value double, loaded_at timestamp_ntz",
    )
    rules = spark.createDataFrame(
        [(i, i, "2030M01", 1.0, 0.25, "d", None) for i in (1, 2, 3, 4)], SCHEMAS["expectations"]
    )
    got = {r["check_id"]: r["passed"] for r in quality.reference_value_check(typed, rules).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_circular_shift_known_answers(spark):
    from leadline.operators.shift_test import circular_shift_spearman

    months = [f"{2000 + i // 12}M{i % 12 + 1:02d}" for i in range(60)]
    ramp = [(1, p, float(i), float(i), float(i), float(i)) for i, p in enumerate(months)]
    short = [(2, p, float(i), float(i), float(i), float(-i)) for i, p in enumerate(months[:20])]
    panel = spark.createDataFrame(ramp + short, "pair_id long, period string, x_lag3 double, x_lag6 double, x_lag12 double, y double")
    got = {(r["pair_id"], r["lag"]): r for r in circular_shift_spearman(panel).collect()}
    assert len(got) == 6
    r = got[(1, 12)]
    assert r["n"] == 60 and r["rho"] == 1.0 and r["shifts"] == 37
    assert r["p_shift"] == 1 / 38 and r["p_t"] == 0.0
    s = got[(2, 3)]
    assert s["n"] == 20 and s["rho"] == -1.0 and s["shifts"] == 0 and s["p_shift"] is None


def test_regime_ranges_in_any_number_resolve_by_priority(spark):
    """2,500 made-up ranges that overlap and share priorities, against a plain search."""
    rng = random.Random(8)
    code = lambda m: f"{2000 + m // 12}M{m % 12 + 1:02d}"
    rows = []
    for _ in range(2500):
        start = rng.randrange(200)
        rows.append(("s", rng.randrange(5, 400), code(start), code(start + rng.randrange(3)), rng.choice("abc"), "calm"))
    rs = regimes.load_regime_set(spark.createDataFrame(rows, SCHEMAS["regime_calendar"]), "s")
    months = [code(m) for m in range(215)]
    got = {r[0]: r[1] for r in spark.createDataFrame([(m,) for m in months], "period string").select(
        "period", rs.column("period")).collect()}
    for month in months:
        hits = sorted(r[1:5] for r in rows if r[2] <= month <= r[3])
        assert got[month] == (hits[0][3] if hits else "calm")


def test_a_failed_read_is_no_empty_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.read_appended("log", SCHEMAS["series_pairs"]).isEmpty()
    (tmp_path / "store" / "log").mkdir(parents=True)
    (tmp_path / "store" / "log" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        store.read_appended("log", SCHEMAS["series_pairs"]).collect()


def test_equal_strengths_take_the_smaller_lag(spark):
    scan = spark.createDataFrame(
        [(1, 24, 10, 0.5000000000000001), (1, 1, 10, -0.5), (1, 3, 10, 0.2)], "pair_id long, lag int, n long, rho double")
    assert correlation.best_lead(scan).first()["best_lag"] == 1



def test_periods_lose_all_outer_white_space_without_a_pattern(spark):
    blanks = " \t\n\x0b\f\r"
    rows = spark.createDataFrame([(f"{blanks}1996m01{blanks}",), ("\u00a01996M01",), ("1996 M01",), ("",), (None,)], "raw string")
    found = rows.select(periods.normalise_period("raw").alias("period"))
    assert [r["period"] for r in found.collect()] == ["1996M01", None, None, None, None]
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()

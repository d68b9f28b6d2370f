"""Whole jobs over a folder of landed tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads the landed tables it needs (with declared schemas), composes
operators into one lazy plan and returns it; Spark decides the physical plan.
Jobs that must also replace stored tables take a :class:`TableStore`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.operators import (
    as_known,
    cleaning,
    correlation,
    distributions,
    forecasts,
    multiple_testing,
    panel,
    quality,
    regime_tests,
    regimes,
    reports,
    shift_test,
)
from leadline.sources.tables import Tables
from leadline.store import checkpoint_root

SHOCKS = "shocks"
CYCLES = "cycles"


# ---------------------------------------------------------------- monthly values

def clean_monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of each partner series and month (valid periods, latest load wins)."""
    return cleaning.clean_monthly_values(Tables(spark, data_dir).monthly_values)


def load_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner rows with readable periods, normalised and typed; nothing deduplicated."""
    return cleaning.load_typed(Tables(spark, data_dir).monthly_values)


def period_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed period codes per series and what a lenient reading makes of them."""
    return cleaning.period_code_audit(Tables(spark, data_dir).monthly_values)


def duplicate_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series months loaded more than once, and whether their loads disagree."""
    return cleaning.duplicate_period_report(load_typed_rows(spark, data_dir))


def period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared month of each declared series."""
    return panel.period_spine(Tables(spark, data_dir).coverage_manifest)


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared months that each series lacks."""
    return panel.gap_report(period_spine(spark, data_dir), clean_monthly_values(spark, data_dir))


def time_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.time_positions(clean_monthly_values(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.head_rows(clean_monthly_values(spark, data_dir))


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.tail_rows(clean_monthly_values(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.lag_features(clean_monthly_values(spark, data_dir))


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.lag_features(clean_monthly_values(spark, data_dir), calendar=True)


def regime_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return regimes.regime_labels(cleaning.clean_monthly_values(t.monthly_values), t.regime_calendar)


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-tie ranks of each series' non-null values."""
    clean = clean_monthly_values(spark, data_dir).where(F.col("value").isNotNull())
    return clean.select(
        "series_id", "period", "value", correlation.average_rank("value", ["series_id"]).alias("rank")
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.series_profile(clean_monthly_values(spark, data_dir))


def quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.quantile_summary(clean_monthly_values(spark, data_dir))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram_bins(clean_monthly_values(spark, data_dir))


def qq_normal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.qq_normal_points(clean_monthly_values(spark, data_dir))


def qq_reference_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.qq_reference_line(clean_monthly_values(spark, data_dir))


# ---------------------------------------------------------------- pair panels

def _shock_set(t: Tables) -> regimes.RegimeSet:
    return regimes.load_regime_set(t.regime_calendar, SHOCKS)


def analysis_panel(spark: SparkSession, data_dir: str, regime_set: str = SHOCKS,
                   calendar_lags: bool = False) -> DataFrame:
    """The wide per-pair panel with x lagged 3/6/12 rows (or months) and a regime label."""
    t = Tables(spark, data_dir)
    rs = regimes.load_regime_set(t.regime_calendar, regime_set)
    clean = cleaning.clean_monthly_values(t.monthly_values)
    return panel.analysis_panel(clean, t.series_pairs, rs, calendar_lags=calendar_lags)


def wide_panel(spark: SparkSession, data_dir: str, rs: regimes.RegimeSet | None = None) -> DataFrame:
    """Each indicator with one of its price and one of its rate series, by month."""
    t = Tables(spark, data_dir)
    linked = lambda relation, name: t.series_pairs.where(F.col("relation") == relation).select(
        F.col("x_series_id").alias("indicator"), F.col("y_series_id").alias(name)).distinct()
    panels = linked("indicator_to_prices", "prices").join(linked("indicator_to_rate", "rate"), "indicator")
    wide = panel.wide_panel(cleaning.clean_monthly_values(t.monthly_values), panels, ["indicator", "prices", "rate"])
    return (rs or _shock_set(t)).label(wide).withColumnRenamed("prices_id", "price_id")


def build_calendar_lag_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_panel(spark, data_dir, calendar_lags=True)


def pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return panel.pair_rows(cleaning.clean_monthly_values(t.monthly_values), t.series_pairs)


def align_measures_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return panel.align_outer(cleaning.clean_monthly_values(t.monthly_values), t.series_pairs)


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.unpivot_panel(analysis_panel(spark, data_dir))


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = Tables(spark, data_dir).series_pairs.select("pair_id", "relation")
    return reports.recode(pairs, "relation", reports.RELATION_LABELS, "relation_label")


# ---------------------------------------------------------------- correlation

def same_month_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    values = cleaning.clean_monthly_values(t.monthly_values).where(F.col("value").isNotNull())
    return correlation.same_month_pearson(panel.pair_rows(values, t.series_pairs), t.series_pairs)


def lagged_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.lagged_pearson(analysis_panel(spark, data_dir))


def lagged_pearson_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lagged_pearson_report(lagged_pearson(spark, data_dir))


def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.spearman_test(analysis_panel(spark, data_dir))


def spearman_test_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.spearman_test_auto(analysis_panel(spark, data_dir))


def circular_shift_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-sample rank tests at lags 3/6/12 with p-values that allow for autocorrelation."""
    return shift_test.circular_shift_spearman(analysis_panel(spark, data_dir))


def circular_shift_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shift test per pair, regime (and whole sample) and lag 3/6/12."""
    return shift_test.circular_shift_spearman(analysis_panel(spark, data_dir), by_regime=True)


def _by_regime(spark: SparkSession, data_dir: str, rs: regimes.RegimeSet, calendar_lags: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    clean = cleaning.clean_monthly_values(t.monthly_values)
    pnl = panel.analysis_panel(clean, t.series_pairs, rs, calendar_lags=calendar_lags)
    return correlation.spearman_by_regime(pnl, t.series_pairs, rs.labels)


def spearman_by_regime_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main result: rho and p per pair, regime (and whole sample) and lag 3/6/12."""
    return _by_regime(spark, data_dir, _shock_set(Tables(spark, data_dir)))


def regime_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a pair's rank correlation in each shock differs from that in calm months."""
    rs = _shock_set(Tables(spark, data_dir))
    return regime_tests.regime_difference(_by_regime(spark, data_dir, rs), rs.default_label)


def partial_spearman_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an indicator still leads prices once the rate is held fixed."""
    rs = _shock_set(Tables(spark, data_dir))
    return regime_tests.partial_spearman(wide_panel(spark, data_dir, rs), rs.labels)


def spearman_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main result with Benjamini-Hochberg adjusted p-values.

    One family per regime and lag: all pairs tested in that regime at that lag.
    The adjustment reads the tests several times (values, bucket edges, bucket
    counts and minima, the final join), so the tests are checkpointed once to
    the session's shared checkpoint folder and the rank windows run only once.
    """
    checkpoint_root(spark)
    tests = spearman_by_regime_lag(spark, data_dir).checkpoint()
    adjusted = multiple_testing.bh_adjust(tests, ["regime", "lag"])
    return adjusted.select("pair_id", "regime", "lag", "n", "rho", "p", "p_bh")


def findings_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly x leads y over all pairs of each kind of relation, and how far shocks change that."""
    t = Tables(spark, data_dir)
    rs = _shock_set(t)
    checkpoint_root(spark)
    tests = _by_regime(spark, data_dir, rs).checkpoint()
    gaps = regime_tests.regime_difference(tests, rs.default_label)
    return reports.findings_by_relation(tests, gaps, t.series_pairs)


def tests_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main rank tests as they stood after each load of a pair's data, beside the latest rho."""
    t = Tables(spark, data_dir)
    rs = _shock_set(t)
    values, pairs = as_known.pairs_as_known(cleaning.load_typed(t.monthly_values), t.series_pairs)
    tests = correlation.spearman_by_regime(panel.analysis_panel(values, pairs, rs), pairs, rs.labels)
    return as_known.with_final_rho(tests)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well x forecasts y 3, 6 and 12 rows ahead with past data only, in calm months and in shocks."""
    t = Tables(spark, data_dir)
    rs = _shock_set(t)
    pnl = panel.analysis_panel(cleaning.clean_monthly_values(t.monthly_values), t.series_pairs, rs)
    return forecasts.forecast_backtest(pnl, t.series_pairs, rs.labels)


def forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """y's next twelve months per pair from the x values known already, with a 95 % range."""
    return forecasts.forecast_ahead(analysis_panel(spark, data_dir))


def spearman_by_regime_calendar_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_regime(spark, data_dir, _shock_set(Tables(spark, data_dir)), calendar_lags=True)


def regime_tests_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_regime(spark, data_dir, regimes.load_regime_set(Tables(spark, data_dir).regime_calendar, CYCLES))


def regime_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rs = _shock_set(t)
    pnl = panel.analysis_panel(cleaning.clean_monthly_values(t.monthly_values), t.series_pairs, rs)
    with_rows = pnl.select("pair_id").distinct()
    return correlation.regime_sizes(pnl, with_rows, rs.labels)


def significance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rs = _shock_set(Tables(spark, data_dir))
    return reports.significance_table(_by_regime(spark, data_dir, rs), rs.labels)


def lead_lag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.lead_lag_scan(pair_rows(spark, data_dir))


def best_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.best_lead(lead_lag_scan(spark, data_dir))


def best_lead_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rs = _shock_set(t)
    rows = rs.label(pair_rows(spark, data_dir))
    return correlation.best_lead_by_regime(rows)


def lead_stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and regime: best lead and rho against the whole sample's, with the rho gap."""
    t = Tables(spark, data_dir)
    rs = _shock_set(t)
    rows = rs.label(pair_rows(spark, data_dir))
    return correlation.lead_stability(correlation.lead_scan_by_regime(rows))


def loess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS of y on x lagged 12 rows per pair, for the whole sample and each regime."""
    pnl = analysis_panel(spark, data_dir)
    pts = correlation.with_overall_group(
        pnl.where(F.col("x_lag12").isNotNull() & F.col("y").isNotNull()).select(
            "pair_id", "regime", F.col("x_lag12").alias("x"), "y"
        )
    ).withColumnRenamed("regime", "panel")
    return distributions.loess_fit(pts, ["pair_id", "panel"])


# ---------------------------------------------------------------- landed responses


# ---------------------------------------------------------------- daily deliveries


# ---------------------------------------------------------------- checks

def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.row_count_check(cleaning.clean_monthly_values(t.monthly_values), t.coverage_manifest)


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.coverage_check(cleaning.load_typed(t.monthly_values), t.coverage_manifest)


def reference_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.reference_value_check(cleaning.load_typed(t.monthly_values), t.expectations)


def orphan_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    uses = [
        ("monthly_values", "series_id", t.monthly_values),
        ("obs_deliveries", "series_id", t.obs_deliveries),
        ("series_pairs", "x_series_id", t.series_pairs),
        ("series_pairs", "y_series_id", t.series_pairs),
        ("expectations", "series_id", t.expectations),
        ("coverage_manifest", "series_id", t.coverage_manifest),
    ]
    return quality.orphan_series_report(t.series_catalog, uses)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.table_row_counts(
        [("monthly_values", t.monthly_values), ("obs_deliveries", t.obs_deliveries),
         ("landed_responses", t.landed_responses)]
    )

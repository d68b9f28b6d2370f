"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant is a self-contained statement over the landed tables registered
as views under their own names.  Tests run it in DuckDB and compare the result
with the Spark job of the same name, order-insensitively.  These are
specifications, written for clarity rather than speed.
"""

from __future__ import annotations

# Current value per series month: valid periods only, latest load wins, the
# largest non-null value among disagreeing rows of that load.
_CLEAN = """
typed AS (
  SELECT series_id, p AS period, value, loaded_at,
         make_date(CAST(substr(p, 1, 4) AS INT), CAST(substr(p, 6, 2) AS INT), 1) AS date
  FROM (SELECT series_id, value, loaded_at,
               upper(regexp_replace(period, '^\\s+|\\s+$', '', 'g')) AS p
        FROM monthly_values)
  WHERE regexp_full_match(p, '[0-9]{4}M(0[1-9]|1[0-2])')
),
clean AS (
  SELECT series_id, period, any_value(date) AS date, max(value) AS value
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY series_id, period) AS last_load FROM typed)
  WHERE loaded_at = last_load
  GROUP BY series_id, period
)"""

CLEAN_MONTHLY_VALUES = f"WITH {_CLEAN} SELECT series_id, period, date, value FROM clean"

TYPED_MONTHLY_VALUES = f"""WITH {_CLEAN}
SELECT series_id, period, date, value, loaded_at FROM typed"""

ROW_LAG_FEATURES = f"""WITH {_CLEAN}
SELECT series_id, period, value,
       lag(value, 3) OVER w AS lag3, lag(value, 6) OVER w AS lag6, lag(value, 12) OVER w AS lag12
FROM clean WINDOW w AS (PARTITION BY series_id ORDER BY period)"""

CALENDAR_LAG_FEATURES = f"""WITH {_CLEAN},
idx AS (SELECT *, CAST(substr(period, 1, 4) AS INT) * 12 + CAST(substr(period, 6, 2) AS INT) AS m FROM clean)
SELECT a.series_id, a.period, a.value, b3.value AS lag3, b6.value AS lag6, b12.value AS lag12
FROM idx a
LEFT JOIN idx b3 ON b3.series_id = a.series_id AND b3.m = a.m - 3
LEFT JOIN idx b6 ON b6.series_id = a.series_id AND b6.m = a.m - 6
LEFT JOIN idx b12 ON b12.series_id = a.series_id AND b12.m = a.m - 12"""

TIME_POSITIONS = f"""WITH {_CLEAN}
SELECT series_id, period, value,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY period) AS INT) AS position
FROM clean"""

EARLIEST_FIVE_MONTHS = f"""WITH {_CLEAN},
pos AS (SELECT series_id, period, value,
               CAST(row_number() OVER (PARTITION BY series_id ORDER BY period) AS INT) AS position FROM clean)
SELECT * FROM pos WHERE position <= 5"""

LATEST_FIVE_MONTHS = f"""WITH {_CLEAN},
pos AS (SELECT series_id, period, value,
               CAST(row_number() OVER (PARTITION BY series_id ORDER BY period) AS INT) AS position,
               count(*) OVER (PARTITION BY series_id) AS n FROM clean)
SELECT series_id, period, value, position FROM pos WHERE position > n - 5"""

AVERAGE_RANKS = f"""WITH {_CLEAN}
SELECT series_id, period, value,
       rank() OVER (PARTITION BY series_id ORDER BY value)
         + (count(*) OVER (PARTITION BY series_id, value) - 1) / 2.0 AS rank
FROM clean WHERE value IS NOT NULL"""

SERIES_PROFILE = f"""WITH {_CLEAN}
SELECT series_id, count(*) AS rows, min(period) AS first_period, max(period) AS last_period,
       count(*) FILTER (WHERE value IS NULL) AS missing, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS sd_value
FROM clean GROUP BY series_id"""

QUANTILE_SUMMARY = f"""WITH {_CLEAN}
SELECT series_id, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, avg(value) AS mean_value,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
       count(*) FILTER (WHERE value IS NULL) AS missing
FROM clean GROUP BY series_id"""

QQ_REFERENCE_LINE = f"""WITH {_CLEAN}
SELECT series_id,
       (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / (2 * 0.6744897501960817) AS slope,
       (quantile_cont(value, 0.25) + quantile_cont(value, 0.75)) / 2 AS intercept
FROM clean GROUP BY series_id HAVING count(value) > 0"""

PERIOD_SPINE = """
WITH m AS (
  SELECT series_id,
         CAST(substr(first_period, 1, 4) AS INT) * 12 + CAST(substr(first_period, 6, 2) AS INT) - 1 AS a,
         CAST(substr(last_period, 1, 4) AS INT) * 12 + CAST(substr(last_period, 6, 2) AS INT) - 1 AS b
  FROM coverage_manifest
), s AS (
  SELECT series_id, a, unnest(range(a, b + 1)) AS i FROM m WHERE a <= b
)
SELECT series_id,
       lpad(CAST(i // 12 AS VARCHAR), 4, '0') || 'M' || lpad(CAST(i % 12 + 1 AS VARCHAR), 2, '0') AS period,
       make_date(CAST(i // 12 AS INT), CAST(i % 12 + 1 AS INT), 1) AS date,
       CAST(i - a + 1 AS INT) AS position
FROM s"""

GAP_REPORT = f"""WITH {_CLEAN}, spine AS ({PERIOD_SPINE})
SELECT s.series_id, s.period, s.date FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.series_id = s.series_id AND c.period = s.period)"""

ROW_COUNT_CHECK = f"""WITH {_CLEAN}
SELECT m.series_id,
       CAST(12 * (CAST(substr(last_period, 1, 4) AS INT) - CAST(substr(first_period, 1, 4) AS INT) + 1) AS BIGINT) AS expected,
       count(c.period) AS actual,
       count(c.period) = 12 * (CAST(substr(last_period, 1, 4) AS INT) - CAST(substr(first_period, 1, 4) AS INT) + 1) AS ok
FROM coverage_manifest m LEFT JOIN clean c ON c.series_id = m.series_id
GROUP BY m.series_id, m.first_period, m.last_period"""

COVERAGE_CHECK = f"""WITH {_CLEAN},
s AS (SELECT series_id, count(*) AS n, count(DISTINCT period) AS d, min(period) AS f, max(period) AS l
      FROM typed GROUP BY series_id)
SELECT m.series_id, coalesce(s.n, 0) > 0 AS exists, coalesce(s.n, 0) AS actual_rows,
       coalesce(s.d, 0) AS distinct_periods, s.f AS actual_first, s.l AS actual_last,
       coalesce(s.n, 0) > 0 AND s.n = m.expected_rows AND s.f = m.first_period AND s.l = m.last_period
         IS TRUE AS passed
FROM coverage_manifest m LEFT JOIN s USING (series_id)"""

REFERENCE_VALUE_CHECK = f"""WITH {_CLEAN}
SELECT e.check_id, e.series_id, e.period, e.expected,
       (SELECT t.value FROM typed t WHERE t.series_id = e.series_id AND t.period = e.period
        ORDER BY t.loaded_at DESC, t.value IS NULL, t.value LIMIT 1) AS actual,
       (SELECT count(*) FROM typed t WHERE t.series_id = e.series_id AND t.period = e.period) AS matches,
       coalesce((SELECT count(*) > 0 AND bool_and(t.value IS NOT NULL AND abs(t.value - e.expected) <= e.tolerance)
                 FROM typed t WHERE t.series_id = e.series_id AND t.period = e.period), false) AS passed
FROM expectations e"""

DUPLICATE_PERIOD_REPORT = f"""WITH {_CLEAN}
SELECT series_id, period, count(*) AS rows, count(DISTINCT loaded_at) AS loads,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM typed GROUP BY series_id, period HAVING count(*) > 1"""

_SHOCK_LABEL = """coalesce(
    (SELECT r.label FROM regime_calendar r
     WHERE r.regime_set = '{set}' AND {period} BETWEEN r.start_period AND r.end_period
     ORDER BY r.priority LIMIT 1),
    (SELECT min(r.default_label) FROM regime_calendar r WHERE r.regime_set = '{set}'))"""

_PANEL = f"""
pairrows AS (
  SELECT sp.pair_id, x.period, x.date, x.value AS x, y.value AS y
  FROM series_pairs sp JOIN clean x ON x.series_id = sp.x_series_id
  LEFT JOIN clean y ON y.series_id = sp.y_series_id AND y.period = x.period
),
panel AS (
  SELECT pair_id, period, date, x, y,
         lag(x, 3) OVER w AS x_lag3, lag(x, 6) OVER w AS x_lag6, lag(x, 12) OVER w AS x_lag12,
         {_SHOCK_LABEL.format(set='shocks', period='pairrows.period')} AS regime
  FROM pairrows WINDOW w AS (PARTITION BY pair_id ORDER BY period)
)"""

ANALYSIS_PANEL = f"WITH {_CLEAN}, {_PANEL} SELECT * FROM panel"

WIDE_PANEL = f"""WITH {_CLEAN},
lagged AS (
  SELECT *, lag(value, 3) OVER w AS lag3, lag(value, 6) OVER w AS lag6, lag(value, 12) OVER w AS lag12
  FROM clean WINDOW w AS (PARTITION BY series_id ORDER BY period)
),
panels AS (
  SELECT DISTINCT a.x_series_id AS indicator_id, a.y_series_id AS price_id, b.y_series_id AS rate_id
  FROM series_pairs a JOIN series_pairs b ON a.x_series_id = b.x_series_id
  WHERE a.relation = 'indicator_to_prices' AND b.relation = 'indicator_to_rate'
)
SELECT n.indicator_id, n.price_id, n.rate_id, i.period, i.date, i.value AS indicator, p.value AS prices,
       r.value AS rate, i.lag3 AS indicator_lag3, i.lag6 AS indicator_lag6, i.lag12 AS indicator_lag12,
       {_SHOCK_LABEL.format(set='shocks', period='i.period')} AS regime
FROM panels n JOIN lagged i ON i.series_id = n.indicator_id
LEFT JOIN clean p ON p.series_id = n.price_id AND p.period = i.period
LEFT JOIN clean r ON r.series_id = n.rate_id AND r.period = i.period"""

REGIME_LABELS = f"""WITH {_CLEAN}, sets AS (SELECT DISTINCT regime_set FROM regime_calendar)
SELECT c.series_id, c.period, s.regime_set,
       coalesce((SELECT r.label FROM regime_calendar r WHERE r.regime_set = s.regime_set
                   AND c.period BETWEEN r.start_period AND r.end_period ORDER BY r.priority LIMIT 1),
                (SELECT min(r.default_label) FROM regime_calendar r WHERE r.regime_set = s.regime_set)) AS regime
FROM clean c, sets s"""

ALIGN_MEASURES_OUTER = f"""WITH {_CLEAN},
xs AS (SELECT sp.pair_id, c.period, c.value AS x FROM series_pairs sp JOIN clean c ON c.series_id = sp.x_series_id),
ys AS (SELECT sp.pair_id, c.period, c.value AS y FROM series_pairs sp JOIN clean c ON c.series_id = sp.y_series_id)
SELECT coalesce(xs.pair_id, ys.pair_id) AS pair_id, coalesce(xs.period, ys.period) AS period,
       make_date(CAST(substr(coalesce(xs.period, ys.period), 1, 4) AS INT),
                 CAST(substr(coalesce(xs.period, ys.period), 6, 2) AS INT), 1) AS date,
       xs.x, ys.y
FROM xs FULL OUTER JOIN ys ON xs.pair_id = ys.pair_id AND xs.period = ys.period"""

UNPIVOT_PANEL = f"""WITH {_CLEAN}, {_PANEL}
SELECT pair_id, date, variable, value FROM panel
UNPIVOT INCLUDE NULLS (value FOR variable IN (x, y, x_lag3, x_lag6, x_lag12))"""

RELATION_LABELS = """
SELECT pair_id, relation,
       CASE relation WHEN 'indicator_to_prices' THEN 'Indicator leads prices'
                     WHEN 'indicator_to_rate' THEN 'Indicator leads rate'
                     WHEN 'rate_to_prices' THEN 'Rate leads prices'
                     WHEN 'control' THEN 'Control pair'
                     ELSE relation END AS relation_label
FROM series_pairs"""

# Pearson r of complete pairs, NULL for n < 2 or a constant side, clamped to [-1, 1].
_R = """CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
        THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"""

SAME_MONTH_PEARSON = f"""WITH {_CLEAN},
j AS (SELECT sp.pair_id, x.value AS x, y.value AS y FROM series_pairs sp
      JOIN clean x ON x.series_id = sp.x_series_id
      JOIN clean y ON y.series_id = sp.y_series_id AND y.period = x.period)
SELECT sp.pair_id, count(j.x + j.y) AS n, {_R.format(x='j.x', y='j.y')} AS r
FROM series_pairs sp LEFT JOIN j ON j.pair_id = sp.pair_id GROUP BY sp.pair_id"""

LAGGED_PEARSON = f"""WITH {_CLEAN}, {_PANEL},
long AS (
  SELECT pair_id, 0 AS lag, x AS xv, y FROM panel UNION ALL
  SELECT pair_id, 3, x_lag3, y FROM panel UNION ALL
  SELECT pair_id, 6, x_lag6, y FROM panel UNION ALL
  SELECT pair_id, 12, x_lag12, y FROM panel
)
SELECT pair_id, CAST(lag AS INT) AS lag, count(xv + y) AS n, {_R.format(x='xv', y='y')} AS r
FROM long GROUP BY pair_id, lag"""

REGIME_SIZES = f"""WITH {_CLEAN}, {_PANEL},
labels AS (SELECT 'all' AS regime UNION SELECT label FROM regime_calendar WHERE regime_set = 'shocks'
           UNION SELECT default_label FROM regime_calendar WHERE regime_set = 'shocks'),
grid AS (SELECT DISTINCT p.pair_id, l.regime FROM panel p, labels l)
SELECT g.pair_id, g.regime, count(p.pair_id) AS rows,
       count(p.x_lag3 + p.y) AS n3, count(p.x_lag6 + p.y) AS n6, count(p.x_lag12 + p.y) AS n12
FROM grid g LEFT JOIN panel p ON p.pair_id = g.pair_id AND (g.regime = 'all' OR p.regime = g.regime)
GROUP BY g.pair_id, g.regime"""

# Two-sided t-test p of a correlation through the incomplete-beta series in
# closed form (lgamma only), exact to double precision for the n seen here.
_T_P = """CASE WHEN n < 3 OR rho IS NULL THEN NULL
     WHEN abs(rho) >= 1 THEN 0.0
     WHEN n % 2 = 0 THEN greatest(0.0, least(1.0, 1 - abs(rho) * coalesce(list_sum(
         [exp(lgamma(k + 0.5) - lgamma(k + 1) - lgamma(0.5)) * pow(1 - rho * rho, k)
          for k in range(0, CAST((n - 2) // 2 AS BIGINT))]), 0)))
     ELSE greatest(0.0, least(1.0, 1 - (2 / pi()) * (asin(abs(rho)) + abs(rho) * coalesce(list_sum(
         [exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)) * pow(1 - rho * rho, k + 0.5)
          for k in range(0, CAST((n - 3) // 2 AS BIGINT))]), 0))))
END"""

_RANKED_LONG = """
long AS (
  SELECT pair_id, {groups} 3 AS lag, x_lag3 AS xv, y FROM panel {explode} UNION ALL
  SELECT pair_id, {groups} 6, x_lag6, y FROM panel {explode} UNION ALL
  SELECT pair_id, {groups} 12, x_lag12, y FROM panel {explode}
),
complete AS (SELECT * FROM long WHERE xv IS NOT NULL AND y IS NOT NULL),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY pair_id, {groups} lag ORDER BY xv)
      + (count(*) OVER (PARTITION BY pair_id, {groups} lag, xv) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY pair_id, {groups} lag ORDER BY y)
      + (count(*) OVER (PARTITION BY pair_id, {groups} lag, y) - 1) / 2.0 AS ry
  FROM complete
),
stats AS (
  SELECT pair_id, {groups} lag, count(*) AS n, {r} AS rho FROM ranked GROUP BY pair_id, {groups} lag
)"""

SPEARMAN_TEST = f"""WITH {_CLEAN}, {_PANEL}, {_RANKED_LONG.format(groups='', explode='', r=_R.format(x='rx', y='ry'))},
grid AS (SELECT DISTINCT pair_id, l AS lag FROM panel, (VALUES (3), (6), (12)) t(l))
SELECT g.pair_id, CAST(g.lag AS INT) AS lag, coalesce(s.n, 0) AS n, s.rho,
       (SELECT {_T_P} FROM (SELECT coalesce(s.n, 0) AS n, s.rho AS rho)) AS p
FROM grid g LEFT JOIN stats s ON s.pair_id = g.pair_id AND s.lag = g.lag"""

_BY_REGIME = """WITH {clean}, {panel},
expanded AS (SELECT pair_id, 'all' AS grp, x_lag3, x_lag6, x_lag12, y FROM panel
             UNION ALL SELECT pair_id, regime, x_lag3, x_lag6, x_lag12, y FROM panel),
{ranked},
labels AS (SELECT 'all' AS grp UNION SELECT label FROM regime_calendar WHERE regime_set = '{set}'
           UNION SELECT default_label FROM regime_calendar WHERE regime_set = '{set}'),
grid AS (SELECT sp.pair_id, l.grp, t.lag FROM series_pairs sp, labels l, (VALUES (3), (6), (12)) t(lag))
SELECT g.pair_id, g.grp AS regime, CAST(g.lag AS INT) AS lag, coalesce(s.n, 0) AS n, s.rho,
       (SELECT {tp} FROM (SELECT coalesce(s.n, 0) AS n, s.rho AS rho)) AS p
FROM grid g LEFT JOIN stats s ON s.pair_id = g.pair_id AND s.grp = g.grp AND s.lag = g.lag"""


def _by_regime_sql(regime_set: str) -> str:
    panel = _PANEL.replace("regime_set = 'shocks'", f"regime_set = '{regime_set}'")
    ranked = _RANKED_LONG.format(groups="grp,", explode="", r=_R.format(x="rx", y="ry")).replace(
        "FROM panel", "FROM expanded"
    )
    return _BY_REGIME.format(clean=_CLEAN, panel=panel, ranked=ranked, set=regime_set, tp=_T_P)


SPEARMAN_BY_REGIME_LAG = _by_regime_sql("shocks")
SPEARMAN_BY_CYCLE_LAG = _by_regime_sql("cycles")

BH_ADJUSTED_REGIME_TESTS = f"""WITH tests AS ({SPEARMAN_BY_REGIME_LAG}),
vals AS (SELECT regime, lag, p, count(*) AS c FROM tests WHERE p IS NOT NULL GROUP BY regime, lag, p),
ranked AS (SELECT regime, lag, p, sum(c) OVER (PARTITION BY regime, lag ORDER BY p) AS r,
                  sum(c) OVER (PARTITION BY regime, lag) AS m FROM vals),
adjusted AS (SELECT regime, lag, p,
                    least(1.0, min(m * p / r) OVER (PARTITION BY regime, lag ORDER BY p DESC)) AS p_bh
             FROM ranked)
SELECT t.pair_id, t.regime, t.lag, t.n, t.rho, t.p, a.p_bh
FROM tests t LEFT JOIN adjusted a ON a.regime = t.regime AND a.lag = t.lag AND a.p = t.p"""

OBS_DATE_QUARANTINE = """
SELECT delivery_id, series_id, obs_date, value, fetched_at FROM obs_deliveries
WHERE NOT (regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(obs_date, '%Y-%m-%d') IS NOT NULL)"""

_VALID_OBS = """
valid AS (
  SELECT delivery_id, series_id, CAST(strptime(obs_date, '%Y-%m-%d') AS DATE) AS obs_date, value, fetched_at
  FROM obs_deliveries
  WHERE regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(obs_date, '%Y-%m-%d') IS NOT NULL
)"""

LATEST_OBSERVATIONS = f"""WITH {_VALID_OBS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, delivery_id DESC) AS rn,
         count(DISTINCT delivery_id) OVER (PARTITION BY series_id, obs_date) AS n_deliveries
  FROM valid
)
SELECT series_id, obs_date, value, delivery_id, fetched_at, n_deliveries FROM ranked WHERE rn = 1"""

MONTHLY_MEANS_FROM_DELIVERIES = f"""WITH {_VALID_OBS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, delivery_id DESC) AS rn
  FROM valid
)
SELECT series_id, strftime(date_trunc('month', obs_date), '%YM%m') AS period,
       CAST(date_trunc('month', obs_date) AS DATE) AS date, avg(value) AS value
FROM ranked WHERE rn = 1 GROUP BY series_id, date_trunc('month', obs_date)"""

LATE_DELIVERIES = f"""WITH {_VALID_OBS}
SELECT delivery_id, any_value(series_id) AS series_id, max(fetched_at) AS fetched_at,
       min(obs_date) AS oldest_date, max(obs_date) AS newest_date, count(DISTINCT obs_date) AS rows,
       CAST(date_diff('day', max(obs_date), CAST(max(fetched_at) AS DATE)) AS INT) AS delay_days
FROM valid GROUP BY delivery_id
HAVING max(fetched_at) > CAST(max(obs_date) AS TIMESTAMP) + INTERVAL 30 DAY"""

TABLE_ROW_COUNTS = """
SELECT 'monthly_values' AS table_name, count(*) AS rows FROM monthly_values
UNION ALL SELECT 'obs_deliveries', count(*) FROM obs_deliveries
UNION ALL SELECT 'landed_responses', count(*) FROM landed_responses"""

ORPHAN_SERIES = """
WITH uses AS (
  SELECT 'monthly_values' AS table_name, 'series_id' AS column_name, series_id FROM monthly_values
  UNION ALL SELECT 'obs_deliveries', 'series_id', series_id FROM obs_deliveries
  UNION ALL SELECT 'series_pairs', 'x_series_id', x_series_id FROM series_pairs
  UNION ALL SELECT 'series_pairs', 'y_series_id', y_series_id FROM series_pairs
  UNION ALL SELECT 'expectations', 'series_id', series_id FROM expectations
  UNION ALL SELECT 'coverage_manifest', 'series_id', series_id FROM coverage_manifest
)
SELECT table_name, column_name, series_id, count(*) AS rows FROM uses
WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM series_catalog WHERE series_id IS NOT NULL)
GROUP BY table_name, column_name, series_id"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "clean_monthly_values": CLEAN_MONTHLY_VALUES,
    "load_typed_tables": TYPED_MONTHLY_VALUES,
    "partner_load_merge": CLEAN_MONTHLY_VALUES,
    "lag_features": ROW_LAG_FEATURES,
    "calendar_lag_features": CALENDAR_LAG_FEATURES,
    "time_positions": TIME_POSITIONS,
    "head_rows": EARLIEST_FIVE_MONTHS,
    "tail_rows": LATEST_FIVE_MONTHS,
    "average_ranks": AVERAGE_RANKS,
    "series_profile": SERIES_PROFILE,
    "quantile_summary": QUANTILE_SUMMARY,
    "qq_reference_line": QQ_REFERENCE_LINE,
    "period_spine": PERIOD_SPINE,
    "gap_report": GAP_REPORT,
    "row_count_check": ROW_COUNT_CHECK,
    "coverage_check": COVERAGE_CHECK,
    "reference_value_check": REFERENCE_VALUE_CHECK,
    "duplicate_period_report": DUPLICATE_PERIOD_REPORT,
    "build_analysis_panel": ANALYSIS_PANEL,
    "build_wide_panel": WIDE_PANEL,
    "incremental_panel_refresh": ANALYSIS_PANEL,
    "regime_labels": REGIME_LABELS,
    "align_measures_outer": ALIGN_MEASURES_OUTER,
    "unpivot_long": UNPIVOT_PANEL,
    "recode_labels": RELATION_LABELS,
    "same_month_pearson": SAME_MONTH_PEARSON,
    "lagged_pearson": LAGGED_PEARSON,
    "regime_sizes": REGIME_SIZES,
    "spearman_test": SPEARMAN_TEST,
    "spearman_by_regime_lag": SPEARMAN_BY_REGIME_LAG,
    "spearman_fdr": BH_ADJUSTED_REGIME_TESTS,
    "regime_tests_by_cycle": SPEARMAN_BY_CYCLE_LAG,
    "ingest_rate_deliveries": MONTHLY_MEANS_FROM_DELIVERIES,
    "table_row_counts": TABLE_ROW_COUNTS,
    "orphan_series_report": ORPHAN_SERIES,
}

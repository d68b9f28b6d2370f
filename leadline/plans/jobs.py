"""Jobs that replace or upsert stored tables, quarantine bad input and log reports.

Each job takes ``(spark, data_dir)`` and an optional :class:`TableStore`; by
default the store lives under the session's shared store folder, in a
namespace derived from ``data_dir`` so that different inputs never share state.
The returned DataFrame is read back from the stored table, so it reflects
exactly what was committed.
"""

from __future__ import annotations

import hashlib
import itertools
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.operators import cleaning, correlation, distributions, panel, publishing, quality, regimes, reports
from leadline.plans import queries as Q
from leadline.sources import deliveries as dlv
from leadline.sources import landed
from leadline.sources.csv_export import read_csv_with_bom, write_csv_with_bom
from leadline.sources.monthly_csv import read_monthly_csv
from leadline.sources.tables import Tables
from leadline.store import TableStore, new_run, run_scoped_store, store_root

log = logging.getLogger("leadline")


def dataset_store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    """A persistent store for one job over one input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{store_root(spark)}/{job}/{tag}")


def _profile_and_warn(current: DataFrame, key: str, label: str) -> DataFrame:
    """Profile each series and warn when its row count is not 12 per year of its span."""
    prof = distributions.series_profile(current, key).withColumn(
        "expected_rows",
        (F.substring("last_period", 1, 4).cast("int") - F.substring("first_period", 1, 4).cast("int") + 1) * 12,
    )
    flagged = prof.where(F.col("rows") != F.col("expected_rows")).count()
    if flagged:
        log.warning("%s: %d series do not have 12 rows per year of their span", label, flagged)
    return prof


# ---------------------------------------------------------------- loads and panels

def load_typed_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Reload partner monthly values into the declared typed table; quarantine bad periods."""
    store = store or dataset_store(spark, data_dir, "typed_tables")
    mv = Tables(spark, data_dir).monthly_values
    typed = store.replace("monthly_values_typed", cleaning.load_typed(mv))
    unread = store.replace("monthly_values_quarantine", cleaning.invalid_period_rows(mv))
    counts = quality.table_row_counts([("monthly_values_typed", typed), ("monthly_values_quarantine", unread)])
    for row in counts.collect():
        log.info("loaded %s: %d rows", row["table_name"], row["rows"])
    return typed


def load_monthly_csv(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Reload the typed monthly table from a folder of CSV files; set aside what does not read."""
    store = store or dataset_store(spark, folder, "monthly_csv")
    rows, unread = read_monthly_csv(spark, folder)
    typed = store.replace("monthly_csv", cleaning.load_typed(rows))
    store.replace("monthly_csv_unread_lines", unread)
    store.replace("monthly_csv_invalid_periods", cleaning.invalid_period_rows(rows))
    log.info("loaded monthly_csv: %d rows", typed.count())
    return typed


def build_analysis_panel(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                         preview_rows: int = 15) -> DataFrame:
    """Replace the stored analysis panel (ordered by pair and date) and log a preview."""
    store = store or dataset_store(spark, data_dir, "analysis_panel")
    pnl = Q.analysis_panel(spark, data_dir)
    stored = store.replace(
        "analysis_panel", pnl.repartitionByRange("pair_id", "date"), sort_by=["pair_id", "date"]
    )
    preview = stored.orderBy("pair_id", "date").limit(preview_rows).collect()
    log.info("analysis panel preview (%d rows):\n%s", len(preview),
             "\n".join(" | ".join(str(v) for v in row) for row in preview))
    return stored


def build_wide_panel(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stored wide panel: each indicator with one of its price and one of its rate series."""
    store = store or dataset_store(spark, data_dir, "wide_panel")
    return store.replace("wide_panel", Q.wide_panel(spark, data_dir),
                         sort_by=["indicator_id", "price_id", "rate_id", "period"])


def build_version_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stored history of cube cells: each value with the time during which it was known."""
    store = store or dataset_store(spark, data_dir, "version_history")
    cells = landed.counted_cells(landed.delivered_cells(Tables(spark, data_dir).landed_responses))
    return store.replace("cell_versions", landed.version_history(cells), sort_by=["series_code", "period", "version"])


def build_monthly_store(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stored monthly values of all sources under common series ids.

    The stored table is partitioned by ``known`` and ``origin``: rows whose
    series code the catalog lacks lie in its partition known=false, set aside
    with their code.  Row counts per origin are logged.
    """
    store = store or dataset_store(spark, data_dir, "monthly_store")
    stored = store.replace("monthly_by_source", Q.monthly_by_source(spark, data_dir), partition_by=["known", "origin"])
    for row in stored.groupBy("origin", "known").count().orderBy("origin", "known").collect():
        log.info("monthly store: %d rows from %s%s", row["count"], row["origin"],
                 "" if row["known"] else " set aside, as the catalog lacks their series code")
    return stored.where("known").select("origin", "series_id", "period", "date", "value")


def publish_checked_loads(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the published monthly values, leaving out loads that break a known reference value.

    The verdict on every checked load is stored beside them, rejected ones with the checks they failed.
    """
    store = store or dataset_store(spark, data_dir, "checked_loads")
    t = Tables(spark, data_dir)
    months = publishing.load_months(cleaning.load_typed(t.monthly_values))
    verdicts = store.replace("load_verdicts", publishing.judge_loads(months, t.expectations))
    log.info("%d loads rejected", verdicts.where(~F.col("accepted")).count())
    return store.replace("published_months", publishing.published_months(months, verdicts), sort_by=["series_id", "period"])


_VALUES_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("load", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("valid", T.BooleanType()),
    ]
)


#: Rows of the loads that are merged in one step: each step has fixed costs, however small its loads.
STEP_ROWS = 5_000_000


def _load_name() -> Column:
    loaded_at = F.col("loaded_at").cast("timestamp_ntz")
    return F.coalesce(F.date_format(loaded_at, "yyyyMMdd'T'HHmmss.SSSSSS"), F.lit("-undated"))


class _PartnerLoads:
    """Partner loads and the stored table that takes them in, in arrival order.

    A load is the rows that share loaded_at.  Its series months and, set aside,
    its rows with an invalid period are written together as partitions of a
    step, which holds one load or many; their presence records that it was applied.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore):
        self.rows = Tables(spark, data_dir).monthly_values.withColumn("load", _load_name())
        self.store = store

    def steps(self, done: DataFrame, loads_at_once: int | None) -> list[list[str]]:
        """Names of the loads not in ``done``, in arrival order, dealt into steps.

        A step takes ``loads_at_once`` loads or, without that, as many as begin within ``STEP_ROWS`` rows.
        """
        sizes = self.rows.groupBy("load").count().join(done, "load", "left_anti").orderBy("load").collect()
        before = itertools.accumulate((r["count"] for r in sizes), initial=0)
        place = [i // loads_at_once if loads_at_once else n // STEP_ROWS for i, n in zip(range(len(sizes)), before)]
        return [[r["load"] for _, r in step] for _, step in itertools.groupby(zip(place, sizes), key=lambda x: x[0])]

    def among(self, rows: DataFrame, loads: list[str]) -> DataFrame:
        """Those of ``rows`` that belong to ``loads``."""
        names = self.store.spark.createDataFrame([(load,) for load in loads], "load string")
        return rows.join(F.broadcast(names), "load", "left_semi")

    def stored(self) -> DataFrame:
        return self.store.read_appended("partner_values", _VALUES_SCHEMA)

    def apply(self, loads: list[str]) -> None:
        """Upsert these loads: of rows of one load and series month the largest value counts."""
        rows = self.among(self.rows, loads)
        valid = cleaning.load_typed(rows).withColumn("valid", F.lit(True))
        months = valid.groupBy("series_id", "period", "loaded_at", "valid").agg(F.max("value").alias("value"))
        bad = cleaning.invalid_period_rows(rows).withColumn("valid", F.lit(False))
        both = months.unionByName(bad.select(*months.columns)).withColumns({"load": _load_name(), "step": F.lit(new_run())})
        self.store.append("partner_values", both.select(*_VALUES_SCHEMA.fieldNames()).hint("rebalance", "valid"),
                          partition_by=["step", "valid"])

    def current(self) -> DataFrame:
        """The current monthly table: of each series month the latest load's value."""
        return cleaning.clean_monthly_values(self.stored().where("valid"))


def partner_load_merge(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                       loads_at_once: int | None = None) -> DataFrame:
    """Merge new partner loads into the stored monthly table; return what is current.

    Loads are applied in arrival order, ``loads_at_once`` in a step or, without
    that, as many as have about ``STEP_ROWS`` rows; a run after a stop goes on behind the last finished step, and one without new loads
    writes nothing.  Only the loads' own series months are written, and readers
    take each month's latest.  Rows with an invalid period lie in the
    partitions valid=false.
    """
    loads = _PartnerLoads(spark, data_dir, store or dataset_store(spark, data_dir, "partner_load_merge"))
    for step in loads.steps(loads.stored().select("load").distinct(), loads_at_once):
        loads.apply(step)
    log.info("%d rows set aside for their period", loads.stored().where("NOT valid").count())
    return loads.current()


_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("x_series_id", T.LongType()),
        T.StructField("y_series_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("date", T.DateType()),
        *(T.StructField(c, T.DoubleType()) for c in ("x", "y", "x_lag3", "x_lag6", "x_lag12")),
        T.StructField("refresh", T.StringType()),
    ]
)
_COVERED_SCHEMA = T.StructType([T.StructField("load", T.StringType()), T.StructField("refresh", T.StringType())])


def incremental_panel_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                              loads_at_once: int | None = None) -> DataFrame:
    """Keep the stored panel current as loads arrive, computing only the pairs they touch.

    After each step of loads, as in :func:`partner_load_merge`, the rows of every pair
    whose series got rows are written anew, as are pairs that are new or name
    other series than before.  A refresh counts as done once its loads are noted,
    so a run after a stop resumes behind the last finished step.  Readers take
    each pair's newest refresh; regimes are labelled on reading, so a
    changed calendar shows at once.
    """
    store = store or dataset_store(spark, data_dir, "incremental_panel")
    t = Tables(spark, data_dir)
    loads = _PartnerLoads(spark, data_dir, store)
    key = ["pair_id", "x_series_id", "y_series_id"]
    pairs = t.series_pairs.select(*key).distinct()
    covered = store.read_appended("panel_loads", _COVERED_SCHEMA)

    def finished() -> DataFrame:
        done = store.read_appended("panel_loads", _COVERED_SCHEMA).select("refresh").distinct()
        return store.read_appended("panel_pairs", _PANEL_SCHEMA).join(done, "refresh", "left_semi")

    changed = pairs.join(finished().select(*key).distinct(), key, "left_anti")
    in_store = {r[0] for r in loads.stored().select("load").distinct().collect()}
    for step in loads.steps(covered.select("load"), loads_at_once) or [[]]:
        if new := [load for load in step if load not in in_store]:
            loads.apply(new)
        touched = loads.among(loads.stored().where("valid"), step).select("series_id").distinct()
        for side in ("x_series_id", "y_series_id"):
            changed = changed.unionByName(pairs.join(touched, pairs[side] == touched["series_id"], "left_semi"))
        changed = changed.distinct()
        rows = panel.add_row_lags(panel.pair_rows(loads.current(), changed), "x", ["pair_id"], prefix="x_lag")
        refresh = new_run()
        store.append("panel_pairs", rows.join(changed, "pair_id").withColumn("refresh", F.lit(refresh)).select(
            *_PANEL_SCHEMA.fieldNames()), partition_by=["refresh"])
        store.append("panel_loads", spark.createDataFrame([(load, refresh) for load in step or [None]], _COVERED_SCHEMA))
        changed = pairs.limit(0)
    newest = finished().groupBy(*key).agg(F.max("refresh").alias("refresh")).join(pairs, key, "left_semi")
    current = finished().join(newest, [*key, "refresh"], "left_semi")
    return regimes.load_regime_set(t.regime_calendar, Q.SHOCKS).label(current).select(
        "pair_id", "period", "date", "x", "y", "x_lag3", "x_lag6", "x_lag12", "regime")


# ---------------------------------------------------------------- ingestion

def _ingest(spark: SparkSession, data_dir: str, store: TableStore, name: str, current: DataFrame,
            key: str, quarantine: DataFrame | None) -> DataFrame:
    if quarantine is not None:
        store.replace(f"{name}_quarantine", quarantine)
    stored = store.replace(name, current, sort_by=[key, "period"])
    _profile_and_warn(stored, key, name)
    return stored


def ingest_indicator_cube(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Keyed cube responses to the current monthly table of every series they carry."""
    store = store or dataset_store(spark, data_dir, "ingest")
    lr = Tables(spark, data_dir).landed_responses
    quarantine = landed.cube_quarantine(lr.where(F.col("body_format") == "cube_keyed"))
    return _ingest(spark, data_dir, store, "indicator_cube", landed.ingest_cube(lr, "cube_keyed"),
                   "series_code", quarantine)


def ingest_price_cube(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Single-key cube responses to the current monthly table of each measure code."""
    store = store or dataset_store(spark, data_dir, "ingest")
    lr = Tables(spark, data_dir).landed_responses
    quarantine = landed.cube_quarantine(lr.where(F.col("body_format") == "cube_single"))
    return _ingest(spark, data_dir, store, "price_cube", landed.ingest_cube(lr, "cube_single"),
                   "series_code", quarantine)


def ingest_rate_api(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Daily observation lists to monthly means per series (nulls kept until the mean)."""
    store = store or dataset_store(spark, data_dir, "ingest")
    lr = Tables(spark, data_dir).landed_responses
    quarantine = landed.cube_quarantine(lr.where(F.col("body_format") == "obs_list"))
    return _ingest(spark, data_dir, store, "rate_api", landed.ingest_rate_api(lr), "series_code", quarantine)


def ingest_rate_deliveries(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Delivered daily observations to monthly means from the latest revision of each day."""
    store = store or dataset_store(spark, data_dir, "ingest")
    od = Tables(spark, data_dir).obs_deliveries
    return _ingest(spark, data_dir, store, "rate_deliveries", dlv.ingest_rate_deliveries(od),
                   "series_id", dlv.obs_date_quarantine(od))


# ---------------------------------------------------------------- validation and export

def validate_monthly_data(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Coverage checks, then (only if all pass) reference-value checks, and one verdict.

    One result row per check is written; failures are reported, never raised.
    """
    store = store or dataset_store(spark, data_dir, "validation")
    t = Tables(spark, data_dir)
    typed = cleaning.load_typed(t.monthly_values)
    coverage = store.replace("coverage_results", quality.coverage_check(typed, t.coverage_manifest))
    failed = coverage.where(~F.col("passed")).count()
    checks = quality.reference_value_check(typed, t.expectations)
    if failed:
        log.warning("%d coverage checks failed; reference-value checks skipped", failed)
        checks = checks.where(F.lit(False))
    reference = store.replace("reference_results", checks)
    return store.replace("verdict", quality.validation_summary(coverage, reference))


_EXPORT_SCHEMA = {
    "deliveries": T.StructType([
        T.StructField("series_id", T.LongType()), T.StructField("period", T.StringType()),
        T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
    ]),
    "cubes": T.StructType([
        T.StructField("series_code", T.StringType()), T.StructField("period", T.StringType()),
        T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
    ]),
}


def export_monthly_csv(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the current monthly tables as CSV folders (BOM header, NULL as empty).

    The folders ``deliveries`` and ``cubes`` lie in one named for the Spark
    application.  Each further export of that application replaces their files;
    those of other applications stay.  The files are read back and
    their line counts per series compared with the exported tables.
    """
    store = store or dataset_store(spark, data_dir, "csv_export")
    tables = {
        "deliveries": (Q.ingest_rate_deliveries_rows(spark, data_dir), "series_id"),
        "cubes": (Q.current_cube_values(spark, data_dir), "series_code"),
    }
    results = []
    for dataset, (df, key) in tables.items():
        exported = store.replace(dataset, df)
        path = f"{store.root}/export-{spark.sparkContext.applicationId}/{dataset}"
        write_csv_with_bom(exported.orderBy(key, "period"), path)
        back = read_csv_with_bom(spark, path, _EXPORT_SCHEMA[dataset])
        count = lambda rows: rows.groupBy(F.col(key).cast("string").alias("series")).agg(F.count(F.lit(1)).alias("rows"))
        w, e = count(back).alias("w"), count(exported).alias("e")
        mismatched = w.join(e, F.col("w.series").eqNullSafe(F.col("e.series")), "full").where(
            ~F.col("w.rows").eqNullSafe(F.col("e.rows"))).count()
        if mismatched:
            raise RuntimeError(f"CSV export of {dataset}: {mismatched} series differ after read-back")
        results.append(count(back).select(F.lit(dataset).alias("dataset"), "series", "rows"))
    return results[0].unionByName(results[1])


# ---------------------------------------------------------------- the full analysis run

def regime_significance_report(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Panel, rank tests and the report table, with the diagnostic data written beside it."""
    store = store or run_scoped_store(spark, "significance_report")
    t = Tables(spark, data_dir)
    rs = regimes.load_regime_set(t.regime_calendar, Q.SHOCKS)
    clean = cleaning.clean_monthly_values(t.monthly_values)
    pnl = store.replace("analysis_panel", panel.analysis_panel(clean, t.series_pairs, rs))
    store.replace("quantile_summary", distributions.quantile_summary(clean))
    store.replace("lagged_pearson", reports.lagged_pearson_report(correlation.lagged_pearson(pnl)))
    y_values = pnl.select("pair_id", "period", F.col("y").alias("value"))
    store.replace("histogram_y", distributions.histogram_bins(y_values, "pair_id"))
    store.replace("qq_y", distributions.qq_normal_points(y_values, "pair_id"))
    pts = correlation.with_overall_group(
        pnl.where(F.col("x_lag12").isNotNull() & F.col("y").isNotNull()).select(
            "pair_id", "regime", F.col("x_lag12").alias("x"), "y")
    ).withColumnRenamed("regime", "panel")
    store.replace("loess_y_on_x_lag12", distributions.loess_fit(pts, ["pair_id", "panel"]))
    tests = correlation.spearman_by_regime(pnl, t.series_pairs, rs.labels)
    return store.replace("significance_table", reports.significance_table(tests, rs.labels))

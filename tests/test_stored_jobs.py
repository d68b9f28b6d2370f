"""Stored tables that grow load by load, and the CSV source."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from leadline.operators import as_known, cleaning, correlation, partitioning
from leadline.plans import jobs, queries
from leadline.sources.tables import SCHEMAS
from leadline.store import TableStore


def write_tables(spark, folder, loads, pairs, calendar_end="2020M06"):
    """Made-up inputs: each load gives 30 months of its series, worth the load's number."""
    values = [(s, f"{2018 + m // 12}M{m % 12 + 1:02d}", float(n * 100 + (m * s) % 17), dt.datetime(2024, 1, n))
              for n, series in loads.items() for s in series for m in range(30)]
    values.append((1, "bad", 1.0, dt.datetime(2024, 1, 1)))
    tables = {
        "monthly_values": (values, "series_id long, period string, value double, loaded_at timestamp_ntz"),
        "series_pairs": ([(p, x, y, "indicator_to_prices") for p, x, y in pairs],
                         "pair_id long, x_series_id long, y_series_id long, relation string"),
        "regime_calendar": ([("shocks", "shock", "2020M01", calendar_end, 1, "calm")],
                            "regime_set string, label string, start_period string, end_period string, "
                            "priority int, default_label string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loads_are_stored_one_by_one_and_only_once(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    first = write_tables(spark, tmp_path / "a", {1: [1, 2], 2: [2]}, [(7, 1, 2)])
    for _ in range(2):
        got = jobs.partner_load_merge(spark, first, store)
        assert rows_of(got) == rows_of(queries.clean_monthly_values(spark, first))
        assert store.read_appended("partner_values", jobs._VALUES_SCHEMA).select("load").distinct().count() == 2
        assert len(list((tmp_path / "store/partner_values").glob("step=*"))) == 1
        assert [r["period"] for r in store.read_appended("partner_values", jobs._VALUES_SCHEMA).where("NOT valid").collect()] == ["bad"]
    more = write_tables(spark, tmp_path / "b", {1: [1, 2], 2: [2], 3: [1]}, [(7, 1, 2)])
    assert rows_of(jobs.partner_load_merge(spark, more, store)) == rows_of(queries.clean_monthly_values(spark, more))
    assert store.read_appended("partner_values", jobs._VALUES_SCHEMA).select("load").distinct().count() == 3
    assert len(list((tmp_path / "store/partner_values").glob("step=*"))) == 2


def test_panel_refresh_follows_new_loads_pairs_and_calendars(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    inputs = [
        write_tables(spark, tmp_path / "a", {1: [1, 2, 3]}, [(7, 1, 2), (8, 3, 1)]),
        write_tables(spark, tmp_path / "b", {1: [1, 2, 3], 2: [2]}, [(7, 1, 2), (8, 3, 1)]),
        write_tables(spark, tmp_path / "c", {1: [1, 2, 3], 2: [2]}, [(7, 1, 3), (9, 3, 2)], "2020M03"),
    ]
    for folder in inputs:
        assert rows_of(jobs.incremental_panel_refresh(spark, folder, store)) == rows_of(
            queries.analysis_panel(spark, folder))
    refreshed = store.read_appended("panel_pairs", jobs._PANEL_SCHEMA).groupBy("refresh").agg({"pair_id": "collect_set"})
    assert [sorted(r[1]) for r in sorted(refreshed.collect())] == [[7, 8], [7], [7, 9]]


def test_run_after_a_stop_takes_the_loads_left(spark, tmp_path, monkeypatch):
    store = TableStore(spark, f"{tmp_path}/store")
    folder = write_tables(spark, tmp_path / "a", {1: [1, 2], 2: [1], 3: [2], 4: [1, 2]}, [(7, 1, 2)])
    apply, applied = jobs._PartnerLoads.apply, []

    def stopping(self, loads):
        if len(applied) == 2:
            raise RuntimeError("stopped")
        applied.append(loads)
        apply(self, loads)

    for job in (jobs.partner_load_merge, jobs.incremental_panel_refresh):
        store, applied = TableStore(spark, f"{tmp_path}/{job.__name__}"), []
        with monkeypatch.context() as broken:
            broken.setattr(jobs._PartnerLoads, "apply", stopping)
            with pytest.raises(RuntimeError, match="stopped"):
                job(spark, folder, store, loads_at_once=1)
        with monkeypatch.context() as watched:
            watched.setattr(jobs._PartnerLoads, "apply", lambda self, loads: (applied.append(loads), apply(self, loads)))
            got = job(spark, folder, store, loads_at_once=1)
        assert [load[0][:8] for load in applied] == ["20240101", "20240102", "20240103", "20240104"]
        whole = queries.clean_monthly_values if job is jobs.partner_load_merge else queries.analysis_panel
        assert rows_of(got) == rows_of(whole(spark, folder))


def test_csv_files_load_by_header_and_set_odd_lines_aside(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up files, some lines deliberately wrong.
    (folder / "a.csv").write_text("\ufeffseries_id,period,value,loaded_at\n1, 2020m01 ,1.5,2024-01-01 00:00:00.000001\n"
                                  "x,2020M02,1,2024-01-01 00:00:00\n1,2020M13,,2024-01-01 00:00:00\n1,2020M03\n", "utf-8")
    (folder / "b.csv").write_text("\ufeffloaded_at,value,period,series_id\n,,\"2020M04\",2\n,1,\"a\n\"\"b\",2\n", "utf-8")
    (folder / "c.csv").write_text("no,header,in,here\n", "utf-8")
    store = TableStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        got = jobs.load_monthly_csv(spark, str(folder), store)
    assert rows_of(got) == [
        (1, "2020M01", dt.date(2020, 1, 1), 1.5, dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
        (2, "2020M04", dt.date(2020, 4, 1), None, None)]
    assert store.read("monthly_csv_unread_lines").count() == 3
    assert {r["period"] for r in store.read("monthly_csv_invalid_periods").collect()} == {"2020M13", 'a\n"b'}


def test_lag_scan_shuffles_before_it_copies_rows(spark):
    rows = spark.createDataFrame([(1, f"2020M{m:02d}", float(m), float(m * m % 7)) for m in range(1, 13)],
                                 "pair_id long, period string, x double, y double")
    plan = correlation.lead_lag_scan(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")


@pytest.mark.parametrize("query", ["spearman_by_regime_lag", "significance_table"])
def test_tasks_of_the_rank_tests_do_not_grow_with_the_pairs(spark, tmp_path, monkeypatch, query):
    monkeypatch.setattr(partitioning, "KEYS_A_TASK", 1)
    folder = write_tables(spark, tmp_path / "a", {1: [1, 2]}, [(p, 1, 2) for p in range(23)])
    plan = getattr(queries, query)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(pair_id#\d+L, 23\)", plan)


def test_repeated_months_are_dealt_out_before_they_are_counted(spark):
    typed = spark.createDataFrame([(1, "2020M01", v, dt.datetime(2024, 1, d)) for v, d in ((0.0, 1), (-0.0, 1), (None, 2))],
                                  "series_id long, period string, value double, loaded_at timestamp_ntz")
    report = cleaning.duplicate_period_report(typed)
    assert rows_of(report) == [(1, "2020M01", 3, 2, 2, True)]
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert "Expand" not in plan and plan.rindex("Aggregate") < plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange")


@pytest.mark.parametrize("step", [cleaning.clean_monthly_values, as_known.monthly_versions])
def test_months_are_dealt_out_before_their_loads_are_compared(spark, step):
    typed = cleaning.load_typed(spark.createDataFrame(
        [(1, "2020M01", 1.0, dt.datetime(2024, 1, 1)), (1, "2020M01", 2.0, dt.datetime(2024, 1, 2))], SCHEMAS["monthly_values"]))
    found = step(typed)
    assert max(r["value"] for r in found.collect()) == 2.0
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange")


@pytest.mark.parametrize("query", ["significance_table", "regime_tests_by_cycle", "spearman_by_regime_lag"])
def test_months_are_not_combined_where_they_are_read(spark, tmp_path, monkeypatch, query):
    monkeypatch.setattr(queries, "CYCLES", queries.SHOCKS)  # the made-up calendar has no other set
    folder = write_tables(spark, tmp_path / "a", {1: [1, 2]}, [(1, 1, 2)])
    plan = getattr(queries, query)(spark, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    reads = [i for i, line in enumerate(plan) if "Relation" in line and "loaded_at" in line]
    steps = [next(line for line in reversed(plan[:i]) if "Aggregate" in line or "Repartition" in line) for i in reads]
    assert steps and all("Repartition" in step for step in steps)

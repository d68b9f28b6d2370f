"""Publishing partner loads only where known reference values hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_months(typed: DataFrame) -> DataFrame:
    """The series months of each load; of its rows for one month the largest value counts."""
    return typed.groupBy("series_id", "loaded_at", "period", "date").agg(F.max("value").alias("value"))


def judge_loads(months: DataFrame, expectations: DataFrame) -> DataFrame:
    """Whether each load of a series with expectations is accepted: series_id, loaded_at, accepted, failed.

    Loads are taken in order.  One is accepted if every expectation of its series
    holds once its months have replaced the published ones; else it changes nothing
    and ``failed`` lists the check_ids that spoke against it.  What carries over from load to load is
    one truth value per expectation, so a series is folded as a short array.
    """
    checks = expectations.select("series_id", "check_id", "period", "expected", "tolerance")
    held = F.col("value").isNotNull() & (F.abs(F.col("value") - F.col("expected")) <= F.col("tolerance"))
    told = months.select("series_id", "loaded_at").distinct().join(checks, "series_id").join(
        months.select("series_id", "loaded_at", "period", "value", F.lit(True).alias("delivered")),
        ["series_id", "loaded_at", "period"], "left").select(
        "series_id", "loaded_at", "check_id", F.when(F.col("delivered"), F.coalesce(held, F.lit(False))).alias("holds"))
    loads = told.groupBy("series_id", "loaded_at").agg(
        F.array_sort(F.collect_list(F.struct("check_id", "holds"))).alias("told")).groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("loaded_at", "told"))).alias("loads"))

    def after(state: Column, load: Column) -> Column:
        now = F.zip_with(state["holds"], load["told"], lambda before, check: F.coalesce(check["holds"], before))
        accepted = F.forall(now, lambda holds: holds)
        failed = F.transform(F.filter(F.arrays_zip(load["told"].alias("check"), now.alias("now")), lambda c: ~c["now"]),
                             lambda c: c["check"]["check_id"])
        verdict = F.struct(load["loaded_at"].alias("loaded_at"), accepted.alias("accepted"), failed.alias("failed"))
        return F.struct(F.when(accepted, now).otherwise(state["holds"]).alias("holds"),
                        F.concat(state["verdicts"], F.array(verdict)).alias("verdicts"))

    kinds = {f.name: f.dataType.simpleString() for f in told.schema}
    none = F.array().cast(f"array<struct<loaded_at:{kinds['loaded_at']},accepted:boolean,failed:array<{kinds['check_id']}>>>")
    start = F.struct(F.transform(F.get("loads", F.lit(0))["told"], lambda _: F.lit(False)).alias("holds"), none.alias("verdicts"))
    return loads.select("series_id", F.inline(F.aggregate("loads", start, after, lambda state: state["verdicts"])))


def published_months(months: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each series month with the value of its latest load that was accepted or had nothing to meet."""
    rejected = verdicts.where(~F.col("accepted")).select("series_id", "loaded_at")
    good = months.join(rejected, ["series_id", "loaded_at"], "left_anti")
    return good.groupBy("series_id", "period", "date").agg(F.max(F.struct("loaded_at", "value")).alias("last")).select(
        "series_id", "period", "date", "last.value", "last.loaded_at")

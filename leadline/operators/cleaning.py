"""Load and clean partner monthly values.

Partner loads are messy: some series are loaded again later with revisions,
rows repeat, period codes are sometimes malformed.  ``load_typed`` keeps every
row with a readable period (a load, not a cleaning); ``clean_monthly_values``
reduces that to one current value per series and month.

Rows are dealt out by (series_id, period) before a current value is chosen, so
a task that reads a large file passes its rows on instead of holding them, and
no key can hold more rows than the loads of one series month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.periods import (
    is_strict_period,
    lenient_period,
    normalise_period,
    period_to_date,
)


def load_typed(monthly_values: DataFrame) -> DataFrame:
    """Rows whose trimmed, upper-cased period is a valid ``YYYYMmm`` code.

    Repeated rows and repeated (series_id, period) stay as they are.  Columns:
    series_id, period (normalised), date, value, loaded_at.
    """
    norm = normalise_period("period")
    return (
        monthly_values.select(
            F.col("series_id").cast("bigint").alias("series_id"),
            norm.alias("period"),
            F.col("value").cast("double").alias("value"),
            F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        )
        .where(F.col("period").isNotNull())
        .select("series_id", "period", period_to_date("period").alias("date"), "value", "loaded_at")
    )


def invalid_period_rows(monthly_values: DataFrame) -> DataFrame:
    """Rows set aside by :func:`load_typed` because their period does not read."""
    return monthly_values.where(normalise_period("period").isNull())


def latest_load_value(typed: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the value of the latest ``loaded_at``.

    Rows of the latest load that disagree resolve to the largest non-null value;
    the result is NULL only when all of them are NULL.  An earlier load never
    fills a NULL of a later one.  Struct ordering puts NULL below any number, so
    one ``max`` over (loaded_at, value) expresses the whole rule.

    Few months are loaded twice, so combining rows where they are read would save
    little and sort every month of a file in one task; they are dealt out first.
    """
    return typed.select(*keys, "loaded_at", "value").repartition(*keys).groupBy(*keys).agg(
        F.max(F.struct("loaded_at", "value")).alias("w")
    ).select(*keys, F.col("w.value").alias("value"), F.col("w.loaded_at").alias("loaded_at"))


def clean_monthly_values(monthly_values: DataFrame) -> DataFrame:
    """Current value per (series_id, period): columns series_id, period, date, value."""
    current = latest_load_value(load_typed(monthly_values), ["series_id", "period"])
    return current.select(
        "series_id", "period", period_to_date("period").alias("date"), "value"
    )


def period_code_audit(monthly_values: DataFrame) -> DataFrame:
    """Distinct malformed period codes per series with a lenient reading of each."""
    bad = monthly_values.where(~is_strict_period("period"))
    return (
        bad.groupBy("series_id", F.col("period").alias("raw_period"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "series_id",
            "raw_period",
            "rows",
            lenient_period("raw_period").alias("parsed_period"),
            normalise_period("raw_period").isNotNull().alias("strict_ok"),
        )
    )


def duplicate_period_report(typed: DataFrame) -> DataFrame:
    """Series months loaded more than once, and whether their values disagree.

    ``distinct_values`` counts NULL as one value of its own.  Rows are dealt out by
    series month before they are counted: few repeat, so counting where they are
    read would only hold every month of a file in memory.
    """
    return (
        typed.select("series_id", "period", "loaded_at", (F.col("value") + 0.0).alias("value"))
        .repartition("series_id", "period")
        .groupBy("series_id", "period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.size(F.collect_set("loaded_at")).cast("bigint").alias("loads"),
            (
                F.size(F.collect_set("value"))
                + F.max(F.col("value").isNull().cast("int"))
            ).alias("distinct_values"),
        )
        .where(F.col("rows") > 1)
        .select(
            "series_id",
            "period",
            "rows",
            "loads",
            F.col("distinct_values").cast("bigint").alias("distinct_values"),
            (F.col("distinct_values") > 1).alias("conflicting"),
        )
    )

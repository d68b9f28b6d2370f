"""Data checks that return one row per check instead of printing.

Failures are reported as rows and a verdict, never raised, so a pipeline can
decide what to do with them.  Every check is a join of a rule table to an
aggregate of the data; rule tables (manifest, expectations) are keyed by
series, so all joins are equi-joins on series_id (and period).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_check(clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """Warn when a series lacks 12 rows per calendar year of its declared span."""
    years = (
        F.substring("last_period", 1, 4).cast("int") - F.substring("first_period", 1, 4).cast("int") + 1
    )
    actual = clean.groupBy("series_id").agg(F.count(F.lit(1)).alias("actual"))
    return manifest.select("series_id", (years * 12).cast("bigint").alias("expected")).join(
        actual, "series_id", "left"
    ).select(
        "series_id", "expected", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    ).withColumn("ok", F.col("actual") == F.col("expected"))


def coverage_check(typed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each declared series exists with its declared row count, first and last period."""
    stats = typed.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.count_distinct("period").alias("distinct_periods"),
        F.min("period").alias("actual_first"),
        F.max("period").alias("actual_last"),
    )
    j = manifest.join(stats, "series_id", "left")
    rows = F.coalesce("actual_rows", F.lit(0)).cast("bigint")
    exists = rows > 0
    passed = (
        exists
        & (rows == F.col("expected_rows"))
        & F.coalesce(F.col("actual_first") == F.col("first_period"), F.lit(False))
        & F.coalesce(F.col("actual_last") == F.col("last_period"), F.lit(False))
    )
    return j.select(
        "series_id", exists.alias("exists"), rows.alias("actual_rows"),
        F.coalesce("distinct_periods", F.lit(0)).cast("bigint").alias("distinct_periods"),
        "actual_first", "actual_last", passed.alias("passed"),
    )


def reference_value_check(typed: DataFrame, expectations: DataFrame) -> DataFrame:
    """Known values within an absolute, inclusive tolerance; absent or NULL fails."""
    rules = expectations.select("check_id", "series_id", "period", "expected", "tolerance")
    matches = rules.join(
        typed.select("series_id", "period", "value", "loaded_at"), ["series_id", "period"], "left"
    )
    ok = F.col("value").isNotNull() & (F.abs(F.col("value") - F.col("expected")) <= F.col("tolerance"))
    agg = matches.groupBy("check_id", "series_id", "period", "expected").agg(
        F.count("loaded_at").alias("matches"),
        F.min_by("value", F.struct(
            -F.unix_micros(F.col("loaded_at").cast("timestamp")), F.col("value").isNull(), F.col("value")
        )).alias("actual"),
        F.bool_and(F.coalesce(ok, F.lit(False))).alias("all_ok"),
    )
    return agg.select(
        "check_id", "series_id", "period", "expected",
        F.when(F.col("matches") > 0, F.col("actual")).alias("actual"),
        F.col("matches").cast("bigint").alias("matches"),
        ((F.col("matches") > 0) & F.col("all_ok")).alias("passed"),
    )


def validation_summary(coverage: DataFrame, reference: DataFrame) -> DataFrame:
    """One verdict row; reference checks count only when every coverage check passed."""
    cov = coverage.agg(
        F.count(F.lit(1)).alias("coverage_total"),
        F.count_if(~F.col("passed")).alias("coverage_failed"),
    )
    ref = reference.agg(
        F.count(F.lit(1)).alias("ref_total"),
        F.count_if(F.col("passed")).alias("ref_passed"),
    )
    gate = F.col("coverage_failed") == 0
    joined = cov.withColumn("_k", F.lit(1)).join(ref.withColumn("_k", F.lit(1)), "_k")
    total = F.when(gate, F.col("ref_total")).otherwise(F.lit(0)).cast("bigint")
    passed = F.when(gate, F.col("ref_passed")).otherwise(F.lit(0)).cast("bigint")
    return joined.select(
        F.col("coverage_total").cast("bigint").alias("coverage_total"),
        F.col("coverage_failed").cast("bigint").alias("coverage_failed"),
        total.alias("reference_total"),
        passed.alias("reference_passed"),
        (total - passed).alias("reference_failed"),
        ((F.col("coverage_failed") == 0) & (total - passed == 0)).alias("verdict"),
    )


def orphan_series_report(catalog: DataFrame, uses: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Series ids used in a table column but unknown to the catalog, with row counts."""
    known = catalog.select("series_id").distinct()
    parts = []
    for table, column, df in uses:
        counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("series_id")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(
            counted.join(known, "series_id", "left_anti").select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                "series_id", F.col("rows").cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table with its full row count (repeated rows included)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_code_check(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series codes in landed bodies that the catalog does not list (exact match).

    A cell without a code (a single-key cube response that names no
    ``contents_code``) has no code to look up and is left out, as NULL ids are
    in the orphan report; ``cube_cells`` still shows such cells.
    """
    counted = codes.where(F.col("series_code").isNotNull()).groupBy("series_code").agg(F.count(F.lit(1)).cast("bigint").alias("cells"))
    return counted.join(catalog.select("series_code").distinct(), "series_code", "left_anti")


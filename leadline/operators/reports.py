"""Printable report frames: fixed-decimal text, significance stars, row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.stats import fixed_text, p_text
from leadline.operators.correlation import OVERALL

# Display labels of the pair relation codes used in reports.
RELATION_LABELS: dict[str, str] = {
    "indicator_to_prices": "Indicator leads prices",
    "indicator_to_rate": "Indicator leads rate",
    "rate_to_prices": "Rate leads prices",
    "control": "Control pair",
}


def recode(df: DataFrame, column: str, mapping: Mapping[str, str], out: str) -> DataFrame:
    """Map codes to labels by exact match; unknown codes pass through, NULL stays NULL."""
    expr = None
    for code, label in mapping.items():
        cond = F.col(column) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.col(column) if expr is None else expr.otherwise(F.col(column))
    return df.withColumn(out, expr)


def category_position(column: str, levels: Sequence[str]):
    """1-based position of a label in a declared list, NULL for unlisted labels."""
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(column)), F.lit(0))


def significance_table(tests: DataFrame, labels: Sequence[str], overall: str = OVERALL) -> DataFrame:
    """rho to 3 places, p to 4 with stars of the rounded p, in report order.

    Row order within a pair: the whole sample, the default label, the other
    labels by priority; lags ascending within a regime.
    """
    levels = [overall, *labels]
    order = category_position("regime", levels)
    pos = F.row_number().over(
        Window.partitionBy("pair_id").orderBy(order.asc_nulls_last(), F.col("regime"), F.col("lag"))
    )
    return tests.select(
        "pair_id", "regime", "lag", pos.cast("int").alias("position"), "n",
        fixed_text("rho", 3).alias("rho_text"), p_text("p", 4).alias("p_text"),
    )


def lagged_pearson_report(lagged: DataFrame, lags: Sequence[int] = (0, 3, 6, 12)) -> DataFrame:
    """r to three decimals with the lag's position in the report."""
    return lagged.select(
        "pair_id", "lag", category_position_int("lag", lags).alias("position"), "n",
        fixed_text("r", 3).alias("r_text"),
    )


def category_position_int(column: str, levels: Sequence[int]):
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(column)), F.lit(0)).cast("int")



def findings_by_relation(tests: DataFrame, gaps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Medians over all pairs of a relation, per regime and lag; every pair weighs the same.

    ``tests`` has rho and p, ``gaps`` the rho_gap of regimes other than the calm
    one.  Pairs without a relation form a group of their own.
    """
    key = ["pair_id", "regime", "lag"]
    rows = tests.join(gaps.select(*key, "rho_gap"), key, "left").join(pairs.select("pair_id", "relation"), "pair_id")
    return rows.groupBy("relation", "regime", "lag").agg(
        F.count("rho").alias("pairs"), F.count_if(F.col("p") < 0.05).alias("significant"),
        F.median("rho").alias("median_rho"), F.median("rho_gap").alias("median_gap"))

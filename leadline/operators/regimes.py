"""Regime labels from a calendar of named, prioritised period ranges.

A month gets the label of the matching range with the smallest priority number
(bounds inclusive, compared as text, which orders zero-padded period codes in
time), else the set's default label.

Spark resolves the ranges to one label per month.  That list, which is as long
as the calendar's span however many ranges it has, becomes runs of months with
one label, evaluated as a single ``CASE WHEN`` without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.functions.periods import index_to_period, period_index


@dataclass(frozen=True)
class RegimeSet:
    """Month ranges that do not overlap, the default label, and all range labels by first priority."""

    name: str
    ranges: tuple[tuple[str, str, str], ...]  # (start_period, end_period, label)
    default_label: str
    range_labels: tuple[str, ...] = ()

    @property
    def labels(self) -> list[str]:
        """Default label first, then range labels by first priority, without repeats."""
        return list(dict.fromkeys([self.default_label, *self.range_labels]))

    def column(self, period: Column | str = "period") -> Column:
        """The label of a row's period."""
        p = F.col(period) if isinstance(period, str) else period
        expr = F.when(F.lit(False), F.lit(self.default_label))
        for start, end, label in self.ranges:
            expr = expr.when((p >= F.lit(start)) & (p <= F.lit(end)), F.lit(label))
        return expr.otherwise(F.lit(self.default_label))

    def label(self, df: DataFrame, period: str = "period", out: str = "regime") -> DataFrame:
        """``df`` with column ``out``: the regime of each row's period."""
        return df.withColumn(out, self.column(period))


def load_regime_set(calendar: DataFrame, name: str) -> RegimeSet:
    """Read one regime set from the calendar, in one Spark job.

    Where ranges of one priority overlap, the one that starts first wins, then
    the one that ends first, then the first label.  A range that ends before it
    starts covers no month.
    """
    start, end = period_index("start_period"), period_index("end_period")
    months = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))
    order = F.struct("priority", "start_period", "end_period", "label", "default_label")
    # Besides its months every range has a row without one, from which its label's first place follows.
    cells = calendar.where(F.col("regime_set") == name).select(
        order.alias("range"), F.explode(F.concat(F.array(F.lit(None).cast("int")), months)).alias("idx"))
    found = cells.groupBy("idx", F.when(F.col("idx").isNull(), F.col("range.label")).alias("of")).agg(
        F.min("range").alias("first")).select("idx", index_to_period("idx").alias("period"), "first").collect()
    labels = sorted(tuple(r["first"]) for r in found if r["idx"] is None)
    if not labels:
        raise ValueError(f"regime set {name!r} is not in the calendar")
    runs: list[list] = []
    for month in sorted((r for r in found if r["idx"] is not None), key=lambda r: r["idx"]):
        label = month["first"]["label"]
        if runs and runs[-1][2] == label and runs[-1][3] == month["idx"] - 1:
            runs[-1][1], runs[-1][3] = month["period"], month["idx"]
        else:
            runs.append([month["period"], month["period"], label, month["idx"]])
    return RegimeSet(name, tuple((a, b, label) for a, b, label, _ in runs), labels[0][4], tuple(r[3] for r in labels))


def regime_sets(calendar: DataFrame) -> list[str]:
    names = [r[0] for r in calendar.select("regime_set").distinct().collect()]
    return sorted(names)


def regime_labels(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every series month crossed with each regime set, labelled by that set."""
    sets = [load_regime_set(calendar, name) for name in regime_sets(calendar)]
    if not sets:
        return clean.where(F.lit(False)).select(
            "series_id", "period",
            F.lit(None).cast("string").alias("regime_set"),
            F.lit(None).cast("string").alias("regime"),
        )
    labelled = F.array(*[F.struct(F.lit(s.name).alias("regime_set"), s.column("period").alias("regime")) for s in sets])
    return clean.select("series_id", "period", F.inline(labelled))

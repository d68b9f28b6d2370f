"""Per-pair analysis panels, lags and time-ordered views of monthly series.

A panel row is one month of a pair's leading series x with the lagging series
y joined on the same month.  Row lags count rows of the pair (a gap shifts
them), calendar lags look up the exact earlier month.  All windows are
partitioned by series or pair, so a window partition never holds more than one
series' months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.periods import index_to_period, period_index, period_to_date
from leadline.operators.partitioning import spread_by_key
from leadline.operators.regimes import RegimeSet

DEFAULT_LAGS = (3, 6, 12)


def lag_name(k: int, prefix: str = "x_lag") -> str:
    return f"{prefix}{k}"


def add_row_lags(
    df: DataFrame, value: str, keys: Sequence[str], order: str = "period",
    lags: Sequence[int] = DEFAULT_LAGS, prefix: str = "lag",
) -> DataFrame:
    """Add ``value`` from k rows earlier within ``keys`` ordered by ``order``.

    All lags share one window specification, so Spark sorts once.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return df.select("*", *[F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in lags])


def wide_panel(clean: DataFrame, panels: DataFrame, measures: Sequence[str],
               lags: Sequence[int] = DEFAULT_LAGS) -> DataFrame:
    """Several series side by side: one row per panel and month of its first measure.

    ``panels`` has a column of series ids for each of ``measures``; the result has
    the values under those names and the ids with ``_id`` added.  The first measure's months
    set the rows and its lags count them; they are taken once per series, before
    series are joined to the panels they appear in.
    """
    lead, *others = measures
    ids = panels.select(*(F.col(m).alias(f"{m}_id") for m in measures)).distinct()
    lagged = add_row_lags(clean, "value", ["series_id"], lags=lags, prefix=f"{lead}_lag").withColumnsRenamed(
        {"series_id": f"{lead}_id", "value": lead})
    rows = ids.join(lagged, f"{lead}_id")
    for m in others:
        values = clean.select(F.col("series_id").alias(f"{m}_id"), "period", F.col("value").alias(m))
        rows = rows.join(values, [f"{m}_id", "period"], "left")
    return rows.select(*(f"{m}_id" for m in measures), "period", "date", *measures,
                       *(f"{lead}_lag{k}" for k in lags))


def add_calendar_lags(
    df: DataFrame, value: str, keys: Sequence[str], period: str = "period",
    lags: Sequence[int] = DEFAULT_LAGS, prefix: str = "lag",
) -> DataFrame:
    """Add ``value`` from exactly k calendar months earlier, NULL when that month is absent.

    One equi-join on (keys, month index) against the same rows shifted forward
    by each lag, then a pivot back to columns; no window sees a whole series.
    """
    base = df.withColumn("_idx", period_index(period))
    shifted = base.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("_k"), (F.col("_idx") + k).alias("_tidx")) for k in lags])
        ).alias("_s"),
        F.col(value).alias("_v"),
    ).select(*keys, F.col("_s._k").alias("_k"), F.col("_s._tidx").alias("_idx"), "_v")
    wide = shifted.groupBy(*keys, "_idx").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("_v"))).alias(f"{prefix}{k}") for k in lags]
    )
    return base.join(wide, [*keys, "_idx"], "left").drop("_idx")


def pair_rows(clean: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair, x's months with y left-joined on the month.

    Columns: pair_id, period, date, x, y.  Pairs whose x has no rows give none.
    """
    p = pairs.select("pair_id", "x_series_id", "y_series_id")
    xs = clean.select(
        F.col("series_id").alias("x_series_id"), "period", "date", F.col("value").alias("x")
    )
    ys = clean.select(
        F.col("series_id").alias("y_series_id"), "period", F.col("value").alias("y")
    )
    return (
        p.join(xs, "x_series_id")
        .join(ys, ["y_series_id", "period"], "left")
        .select("pair_id", "period", "date", "x", "y")
    )


def analysis_panel(
    clean: DataFrame, pairs: DataFrame, regimes: RegimeSet, lags: Sequence[int] = DEFAULT_LAGS,
    calendar_lags: bool = False,
) -> DataFrame:
    """The wide panel: pair_id, period, date, x, y, x_lag3/6/12, regime.

    Lags are taken over the whole pair before any regime split; the regime is
    the label of the row's (y's) month.  Rows are dealt out by pair before the
    lags are taken, and tests that copy them many times use the same deal.
    """
    rows = pair_rows(clean, pairs)
    if calendar_lags:
        lagged = add_calendar_lags(rows, "x", ["pair_id"], lags=lags, prefix="x_lag")
    else:
        dealt = spread_by_key(rows, ["pair_id"], pairs.count())
        lagged = add_row_lags(dealt, "x", ["pair_id"], lags=lags, prefix="x_lag")
    return regimes.label(lagged).select(
        "pair_id", "period", "date", "x", "y", *[lag_name(k) for k in lags], "regime",
    )


def lag_features(clean: DataFrame, lags: Sequence[int] = DEFAULT_LAGS, calendar: bool = False) -> DataFrame:
    """Per series month, the value 3, 6 and 12 rows (or calendar months) earlier."""
    base = clean.select("series_id", "period", "value")
    if calendar:
        return add_calendar_lags(base, "value", ["series_id"], lags=lags)
    return add_row_lags(base, "value", ["series_id"], lags=lags)


def align_outer(clean: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both series of each pair on the union of their months (full outer join)."""
    p = pairs.select("pair_id", "x_series_id", "y_series_id")
    xs = p.join(
        clean.select(F.col("series_id").alias("x_series_id"), "period", F.col("value").alias("x")),
        "x_series_id",
    ).select("pair_id", "period", "x")
    ys = p.join(
        clean.select(F.col("series_id").alias("y_series_id"), "period", F.col("value").alias("y")),
        "y_series_id",
    ).select("pair_id", "period", "y")
    return xs.join(ys, ["pair_id", "period"], "full").select(
        "pair_id", "period", period_to_date("period").alias("date"), "x", "y"
    )


def unpivot_panel(panel: DataFrame, variables: Sequence[str] = ("x", "y", "x_lag3", "x_lag6", "x_lag12")) -> DataFrame:
    """Wide panel to (pair_id, date, variable, value), keeping NULL values as rows."""
    return panel.unpivot(["pair_id", "date"], list(variables), "variable", "value")


def time_positions(clean: DataFrame) -> DataFrame:
    """Number each series' months 1, 2, ... in period order, gaps ignored."""
    w = Window.partitionBy("series_id").orderBy("period")
    return clean.select(
        "series_id", "period", "value", F.row_number().over(w).alias("position")
    )


def head_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """The earliest ``n`` months of every series."""
    return time_positions(clean).where(F.col("position") <= n)


def tail_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """The latest ``n`` months of every series; position still counts from the earliest."""
    w = Window.partitionBy("series_id")
    pos = time_positions(clean).withColumn("_rows", F.count(F.lit(1)).over(w))
    return pos.where(F.col("position") > F.col("_rows") - n).drop("_rows")


def period_spine(manifest: DataFrame) -> DataFrame:
    """Every month from first_period to last_period of each declared series."""
    start = period_index("first_period")
    end = period_index("last_period")
    months = manifest.where(start <= end).select(
        "series_id",
        F.posexplode(F.sequence(start, end)).alias("_pos", "_idx"),
    )
    return months.select(
        "series_id",
        index_to_period("_idx").alias("period"),
        period_to_date(index_to_period("_idx")).alias("date"),
        (F.col("_pos") + 1).cast("int").alias("position"),
    )


def gap_report(spine: DataFrame, clean: DataFrame) -> DataFrame:
    """Declared months for which the series has no row (a NULL value is not a gap)."""
    return spine.join(
        clean.select("series_id", "period"), ["series_id", "period"], "left_anti"
    ).select("series_id", "period", "date")

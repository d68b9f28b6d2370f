"""Forecasts of a lagging series from its leading one, with past data only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.functions.periods import index_to_period, period_index, period_to_date
from leadline.functions.stats import t_quantile
from leadline.operators.correlation import OVERALL, report_grid, with_overall_group
from leadline.operators.panel import DEFAULT_LAGS, lag_name

#: Complete rows a regression line needs before it forecasts.
LEAST_ROWS = 60


def forecast_errors(panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS, least_rows: int = LEAST_ROWS) -> DataFrame:
    """Squared errors of each row's forecast of y from x ``lag`` rows before it, and of the mean as forecast.

    A row is forecast by the least-squares line through the complete rows at
    least ``lag`` rows before it: at the time of the forecast, later values of y
    were unknown.  The lines come from moments that run along the pair in one window per
    lag, which all share one sort; no row meets another in a join.  Where all
    training x are equal the forecast is their mean y.
    """
    in_time = Window.partitionBy("pair_id").orderBy("period")
    forecasts = []
    for k in lags:
        past = in_time.rowsBetween(Window.unboundedPreceding, -k)
        complete = F.col(lag_name(k)).isNotNull() & F.col("y").isNotNull()
        x, y = (F.when(complete, F.col(c).cast("double")) for c in (lag_name(k), "y"))
        forecasts.append(F.struct(
            F.lit(k).alias("lag"), x.alias("x"), y.alias("y"), F.count(x).over(past).alias("rows"),
            F.avg(x).over(past).alias("mean_x"), F.avg(y).over(past).alias("mean_y"),
            F.when(F.min(x).over(past) < F.max(x).over(past), F.covar_pop(x, y).over(past)).alias("sxy"),
            F.var_pop(x).over(past).alias("sxx")).alias(f"at_{k}"))
    rows = panel.select("pair_id", "period", "regime", *forecasts).select(
        "pair_id", "period", "regime", F.inline(F.array(*(f"at_{k}" for k in lags))))
    slope = F.coalesce(F.try_divide("sxy", "sxx"), F.lit(0.0))
    made = rows.where(F.col("x").isNotNull() & (F.col("rows") >= least_rows))
    return made.select(
        "pair_id", "period", "regime", "lag",
        F.pow(F.col("y") - F.col("mean_y") - slope * (F.col("x") - F.col("mean_x")), 2).alias("error"),
        F.pow(F.col("y") - F.col("mean_y"), 2).alias("mean_error"))


def forecast_backtest(panel: DataFrame, pairs: DataFrame, labels: Sequence[str],
                      lags: Sequence[int] = DEFAULT_LAGS) -> DataFrame:
    """How well x forecasts y per pair, regime (plus the whole sample) and lag.

    rmse and baseline_rmse are the errors of the forecasts and of the mean; skill
    is the share of the mean's squared error that x removes, negative where x
    misleads and NULL where the mean makes no error.  Groups without
    forecasts have n = 0.
    """
    errors = with_overall_group(forecast_errors(panel, lags))
    sums = errors.groupBy("pair_id", "regime", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg("error")).alias("rmse"),
        F.sqrt(F.avg("mean_error")).alias("baseline_rmse"))
    skill = F.when(F.col("baseline_rmse") >= 1e-9, 1 - F.pow(F.col("rmse") / F.col("baseline_rmse"), 2))
    return report_grid(pairs, [OVERALL, *labels], lags).join(sums, ["pair_id", "regime", "lag"], "left").select(
        "pair_id", "regime", F.col("lag").cast("int").alias("lag"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "rmse", "baseline_rmse", skill.alias("skill"))


def forecast_ahead(panel: DataFrame, horizon: int = 12, least_rows: int = LEAST_ROWS) -> DataFrame:
    """y's next ``horizon`` months per pair from the x values that are known already, with a 95 % range.

    The line of y on x lagged ``horizon`` rows runs through all complete rows.
    The range allows for the line's own uncertainty and the scatter around it.
    forecast, low and high are NULL without x, with fewer than ``least_rows``
    complete rows or where all their x are equal.
    """
    k = lag_name(horizon)
    complete = F.col(k).isNotNull() & F.col("y").isNotNull()
    lx, y = (F.when(complete, F.col(c).cast("double")) for c in (k, "y"))
    ordered = F.array_sort(F.collect_list(F.struct("period", F.col("x").cast("double").alias("x"))))
    fits = panel.groupBy("pair_id").agg(
        F.max("period").alias("last"), F.count(lx).alias("n"), F.avg(lx).alias("mx"), F.avg(y).alias("my"),
        F.when(F.min(lx) < F.max(lx), F.regr_sxx(y, lx)).alias("sxx"), F.regr_syy(y, lx).alias("syy"),
        F.regr_sxy(y, lx).alias("sxy"), ordered.alias("rows"))
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")).withColumn(
        "x", F.get("rows", F.size("rows") - 1 - horizon + F.col("horizon"))["x"])
    month = index_to_period(period_index("last") + F.col("horizon"))
    usable = F.col("x").isNotNull() & (F.col("n") >= least_rows) & F.col("sxx").isNotNull()
    slope = F.try_divide("sxy", "sxx")
    left = F.greatest(F.lit(0.0), F.col("syy") - slope * F.col("sxy"))
    scatter = F.sqrt(left / (F.col("n") - 2) * (1 + 1 / F.col("n") + F.try_divide(F.pow(F.col("x") - F.col("mx"), 2), "sxx")))
    reach = t_quantile(0.975, F.greatest(F.col("n") - 2, F.lit(1))) * scatter
    middle = F.col("my") + slope * (F.col("x") - F.col("mx"))
    return ahead.select(
        "pair_id", F.col("horizon").cast("int").alias("horizon"), month.alias("period"), period_to_date(month).alias("date"),
        F.col("n").cast("bigint").alias("n"), "x", F.when(usable, middle).alias("forecast"),
        F.when(usable, middle - reach).alias("low"), F.when(usable, middle + reach).alias("high"))

"""Panels as they were known on earlier dates, from the loads that had arrived by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_versions(typed: DataFrame) -> DataFrame:
    """Every value a series month has had, from its load until the next one (NULL: still current).

    Rows are dealt out by series month first, so that no task holds all months of a file it reads.
    """
    loads = typed.repartition("series_id", "period").groupBy("series_id", "period", "date", "loaded_at").agg(
        F.max("value").alias("value"))
    in_time = Window.partitionBy("series_id", "period").orderBy("loaded_at")
    return loads.withColumn("replaced_at", F.lead("loaded_at").over(in_time))


def known_dates(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The dates on which a pair's data changed, from the first on which both series have rows: pair columns, known_at."""
    loads = typed.select("series_id", F.col("loaded_at").alias("known_at")).distinct()
    first = loads.groupBy("series_id").agg(F.min("known_at").alias("first"))
    p = pairs.select("pair_id", "x_series_id", "y_series_id")
    for side in ("x", "y"):
        p = p.join(first.select(F.col("series_id").alias(f"{side}_series_id"), F.col("first").alias(f"{side}_first")),
                   f"{side}_series_id")
    sides = [p.join(loads.withColumnRenamed("series_id", f"{side}_series_id"), f"{side}_series_id").select(
        *p.columns, "known_at") for side in ("x", "y")]
    return sides[0].unionByName(sides[1]).where(F.col("known_at") >= F.greatest("x_first", "y_first")).drop(
        "x_first", "y_first").distinct()


def pairs_as_known(typed: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean monthly values and pairs in which each known date of a pair is a pair of its own.

    Ids become structs of the id and known_at, so every panel and test that
    takes values and pairs works on them unchanged.  A series month has one row
    for each date at which a pair needs it: the value then current, found by
    an equality join on the series with the version's time span beside it.
    """
    dated = known_dates(typed, pairs)
    at = lambda name: F.struct(F.col(name).alias("id"), "known_at")
    needed = dated.select(F.explode(F.array("x_series_id", "y_series_id")).alias("series_id"), "known_at").distinct()
    then = needed.join(monthly_versions(typed), "series_id").where(
        (F.col("loaded_at") <= F.col("known_at")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("known_at"))))
    values = then.select(at("series_id").alias("series_id"), "period", "date", "value")
    return values, dated.select(*(at(c).alias(c) for c in ("pair_id", "x_series_id", "y_series_id")))


def with_final_rho(tests: DataFrame) -> DataFrame:
    """Tests per known date of a pair beside the rho of its latest date."""
    same = Window.partitionBy("pair_id.id", "regime", "lag")
    return tests.withColumn("final", F.max(F.struct("pair_id.known_at", "rho")).over(same)).select(
        F.col("pair_id.id").alias("pair_id"), "pair_id.known_at", "regime", "lag", "n", "rho", "p",
        F.col("final.rho").alias("final_rho"))

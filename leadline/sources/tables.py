"""Declared schemas and readers for the landed input tables.

Every input is read with an explicit schema so that a drifting file fails
loudly instead of silently changing types, and so that Spark can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "series_catalog": T.StructType(
        [
            T.StructField("series_id", T.LongType()),
            T.StructField("series_code", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("frequency", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("decimals", T.IntegerType()),
        ]
    ),
    "monthly_values": T.StructType(
        [
            T.StructField("series_id", T.LongType()),
            T.StructField("period", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("loaded_at", T.TimestampNTZType()),
        ]
    ),
    "obs_deliveries": T.StructType(
        [
            T.StructField("delivery_id", T.LongType()),
            T.StructField("series_id", T.LongType()),
            T.StructField("obs_date", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
        ]
    ),
    "landed_responses": T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("request_path", T.StringType()),
            T.StructField("body_format", T.StringType()),
            T.StructField("contents_code", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "series_pairs": T.StructType(
        [
            T.StructField("pair_id", T.LongType()),
            T.StructField("x_series_id", T.LongType()),
            T.StructField("y_series_id", T.LongType()),
            T.StructField("relation", T.StringType()),
        ]
    ),
    "regime_calendar": T.StructType(
        [
            T.StructField("regime_set", T.StringType()),
            T.StructField("priority", T.IntegerType()),
            T.StructField("start_period", T.StringType()),
            T.StructField("end_period", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("default_label", T.StringType()),
        ]
    ),
    "expectations": T.StructType(
        [
            T.StructField("check_id", T.LongType()),
            T.StructField("series_id", T.LongType()),
            T.StructField("period", T.StringType()),
            T.StructField("expected", T.DoubleType()),
            T.StructField("tolerance", T.DoubleType()),
            T.StructField("description", T.StringType()),
            T.StructField("source_note", T.StringType()),
        ]
    ),
    "coverage_manifest": T.StructType(
        [
            T.StructField("series_id", T.LongType()),
            T.StructField("expected_rows", T.LongType()),
            T.StructField("first_period", T.StringType()),
            T.StructField("last_period", T.StringType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one landed table (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

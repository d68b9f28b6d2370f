"""Intermediate tables in the session's shared checkpoint folder.

They cut long lineages: a lost executor costs a re-read, not a recomputation
of everything before.  Each run writes to folders of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadline.store import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Stored tables: ordinary partitioned Parquet tables in the session's shared folder.

Replacing a table writes the partition ``run`` of that moment; readers take the
newest run.  Spark commits a write as a whole, so a job that dies half-way
leaves no run behind and a rerun gives the same result.  Earlier runs stay
until whoever owns the folder removes them: the library deletes no data that
another run has written.

Tables lie under the ``leadline.store.dir`` setting if present, else under
``<spark.checkpoint.dir>/leadline-store``.  Only a local-mode session without
either setting gets a private temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_ROOTS: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key)
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (local mode may fall back to a temp folder)."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; it is unset"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="leadline-")
    root = _LOCAL_ROOTS[app]
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return f"{root}/checkpoints"


def store_root(spark: SparkSession) -> str:
    configured = _conf(spark, "leadline.store.dir")
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/leadline-store"


def new_run() -> str:
    """A name for a write; later ones sort behind earlier ones."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame, sort_by: Sequence[str] = (),
                partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the table's newest run; return the table read back from it."""
        folder = f"{self.path(name)}/run={new_run()}"
        rows = df.sortWithinPartitions(*sort_by) if sort_by else df
        rows.write.partitionBy(*partition_by).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder).select(df.columns)

    def read(self, name: str) -> DataFrame:
        """The table's newest run."""
        runs = self.spark.read.parquet(self.path(name))
        newest = runs.agg(F.max("run")).first()[0]
        return runs.where(F.col("run") == newest).drop("run")

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Add rows to a table that only grows (a log or a quarantine)."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of a table that grows; none where nothing was ever written, while a failed read is an error."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)


def run_scoped_store(spark: SparkSession, job: str) -> TableStore:
    """A store in a fresh folder for one job run, under the session's store root."""
    return TableStore(spark, f"{store_root(spark)}/{job}/run-{new_run()}")

"""Spreading keyed rows over the cluster's task slots before a fan-out.

Several tests multiply their input after the shuffle: a lag scan copies each
panel row to 25 lags and two groups, a rolling window copies it to 60 windows,
a LOESS fit pairs it with 80 grid points, and each copy is then sorted inside
its key.  Adaptive query execution sizes post-shuffle partitions by the bytes
that were shuffled, so it merges the small input into a few partitions and
leaves the multiplied work to a few tasks.  Hash partitioning on the group key
with an explicit partition count (which adaptive execution keeps) spreads
that work over every slot, and because every later window and aggregate is
partitioned by the same key or a superset of it, Spark reuses the partitioning
instead of adding an exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys, each with the months of one series or pair, that a task takes at most on average.
KEYS_A_TASK = 500


def fan_out_partitions(df: DataFrame, n_keys: int = 0) -> int:
    """The session's shuffle partition count, at least the default parallelism and enough for ``n_keys``."""
    spark = df.sparkSession
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        configured = 1
    try:
        slots = spark.sparkContext.defaultParallelism
    except Exception:
        slots = 1
    return max(configured, slots, -(-n_keys // KEYS_A_TASK), 1)


def spread_by_key(df: DataFrame, keys: Sequence[str], n_keys: int = 0) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into :func:`fan_out_partitions` partitions.

    With the number of keys given, a task's share stays the same however many there are.
    """
    return df.repartition(fan_out_partitions(df, n_keys), *keys)


def spread_by_month(daily: DataFrame, key: str) -> DataFrame:
    """Hash-partition daily rows on ``key`` and calendar month, which a new column ``month`` names.

    Days that arrived together mostly lie next to each other.  Kept together they compress far
    better in a shuffle than scattered ones, and steps per day (``key``, ``month``, ``obs_date``)
    and per month share the one exchange.  A key of any size spreads over its months.  Months
    are larger lots than days and so spread less evenly; twice the usual number of partitions
    keeps the largest task small.
    """
    month = F.trunc("obs_date", "month")
    return daily.repartition(2 * fan_out_partitions(daily), key, month).withColumn("month", month)

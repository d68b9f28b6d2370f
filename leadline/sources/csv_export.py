"""CSV sink: header line starting with a byte-order mark, ISO dates, NULL as empty.

Spark's CSV writer rejects the ``utf-8-sig`` encoding, but naming the first
column with a leading U+FEFF makes the header line start with exactly the
bytes of a byte-order mark.  Each part file of the folder carries the header,
as Spark's CSV reader expects with ``header=true``.  NULL is written as an
empty cell and an empty string as ``""``, and outer blanks are kept, so a
read-back gives the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"

#: Folders that this process has written, the only ones it may replace.
_WRITTEN: set[str] = set()


def write_csv_with_bom(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder at ``path``, in place of what this process wrote there before.

    A folder from elsewhere is an error and stays as it is.
    """
    first, *rest = df.columns
    out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode("overwrite" if path in _WRITTEN else "error")
        .option("header", True)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    _WRITTEN.add(path)


def read_csv_with_bom(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv_with_bom` with a declared schema."""
    return spark.read.option("header", True).option("nullValue", "").schema(schema).csv(path)

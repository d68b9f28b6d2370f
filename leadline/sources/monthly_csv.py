"""CSV source of monthly values: a folder of files whose columns may stand in any order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.sources.csv_export import BOM

#: Columns of a file and the types their cells must read as.
COLUMNS = {"series_id": "bigint", "period": "string", "value": "double", "loaded_at": "timestamp_ntz"}


def read_monthly_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows of every CSV file in ``folder``, and the lines that do not fit.

    Each file starts with a header line that names the four columns of
    ``COLUMNS`` in its own order; a byte-order mark before it is ignored.  Cells may be
    quoted and hold line breaks; an empty cell is NULL.  Lines with too few or
    too many cells, or a cell that does not read as its column's type, come
    back as file and cells, as do all lines of a file without such a header.
    """
    cells = [f"c{i}" for i in range(len(COLUMNS))]
    schema = ", ".join(f"{c} string" for c in [*cells, "broken"])
    lines = spark.read.schema(schema).option("multiLine", True).option("escape", '"').option(
        "columnNameOfCorruptRecord", "broken").csv(folder).select(
        F.col("_metadata.file_path").alias("file"), F.array(*cells).alias("cells"), F.col("broken").isNotNull().alias("broken"))
    names = F.transform("cells", lambda c: F.ltrim(c, F.lit(BOM)))
    is_header = F.coalesce(F.sort_array(names) == F.array(*map(F.lit, sorted(COLUMNS))), F.lit(False))
    headers = lines.where(is_header).groupBy("file").agg(F.max(names).alias("names"))
    placed = lines.where(~is_header).join(headers, "file", "left")

    def cell(name: str) -> Column:
        return F.get("cells", (F.array_position("names", F.lit(name)) - 1).cast("int"))

    typed = placed.select("file", "cells", "broken", "names", *(cell(n).try_cast(t).alias(n) for n, t in COLUMNS.items()))
    unread = [cell(n).isNotNull() & F.col(n).isNull() for n in COLUMNS]
    fits = ~reduce(lambda a, b: a | b, unread, F.col("broken") | F.col("names").isNull())
    return typed.where(fits).select(*COLUMNS), typed.where(~fits).select("file", "cells")

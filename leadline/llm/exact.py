"""Exact deduplication through an extendible-hash index on shared files.

Equal texts meet in one index entry: partial groups form where the rows are
read, so a text with millions of copies costs each task one row.  Grouping by
the text itself compares bytes, so texts that share a 64-bit key stay separate
entries, chained under that key.  The directory doubles until no bucket holds
more than a set number of entries; each bucket is a key range that one task
owns and writes as files of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.shared import new_folder, stored
from leadline.llm.texts import lower_ascii


def _slot(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 63 - depth), 1)


def directory(entries: DataFrame, bucket_entries: int) -> tuple[int, DataFrame]:
    """Global depth, and for each directory slot its bucket: slot, bucket, local_depth.

    Starting from the depth that even buckets would need, the directory doubles
    while a slot holds more than ``bucket_entries`` entries.  Neighbouring slots
    share a bucket where their common prefix holds no more than that.
    """
    depth = max(0, math.ceil(math.log2(max(1, entries.count()) / bucket_entries)))
    while True:
        slots = entries.groupBy(_slot(F.col("key"), depth).alias("slot")).count()
        if depth >= 62 or (slots.agg(F.max("count")).first()[0] or 0) <= bucket_entries:
            break
        depth += 1
    slots = stored(slots, "directory-slots")
    prefixes = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("local_depth"))
    prefixes = prefixes.withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - local_depth)"))
    fitting = prefixes.groupBy("local_depth", "prefix").agg(F.sum("count").alias("held")).where(
        (F.col("held") <= bucket_entries) | (F.col("local_depth") == depth))
    chosen = prefixes.join(fitting, ["local_depth", "prefix"]).groupBy("slot").agg(
        F.min(F.struct("local_depth", "prefix")).alias("bucket"))
    return depth, chosen.select(
        "slot", F.concat_ws("-", "bucket.local_depth", "bucket.prefix").alias("bucket"), "bucket.local_depth")


def build_index(docs: DataFrame, bucket_entries: int = 200_000) -> DataFrame:
    """Index of the distinct texts of ``docs``, written by bucket to the shared folder and read back.

    One row per text: bucket, key, chain (its place among entries of that key),
    text_sha256, keep_id (largest doc_id that has the text) and group_size.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    entries = stored(
        docs.select("doc_id", text.alias("text")).groupBy("text").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "distinct-texts")
    depth, slots = directory(entries, bucket_entries)
    chained = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    owned = entries.withColumn("slot", _slot(F.col("key"), depth)).join(slots, "slot").drop("slot").withColumn(
        "chain", F.row_number().over(chained))
    path = new_folder(docs.sparkSession, "exact-index")
    owned.repartition("bucket").sortWithinPartitions("bucket", "key", "chain").write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(owned.schema).parquet(path)


def exact_duplicates(docs: DataFrame, bucket_entries: int = 200_000) -> DataFrame:
    """For every document, which of the documents with its text stays.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts are equal
    when identical after lower-casing A-Z; NULL counts as empty.  Of equal
    texts the one with the largest doc_id stays.  Rows that repeat a doc_id and
    its text are one document and share its verdict.  Where every doc_id of a
    text is NULL, keep_id is NULL and the text is kept.  ``text_hash`` tells
    rows of one doc_id with different texts apart.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text")).select(
        "doc_id", "text_hash", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    index = build_index(docs, bucket_entries).select("key", "text_sha256", "keep_id", "group_size")
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "text_hash")

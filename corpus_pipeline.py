"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as columns of the
documents table, and its own decisions take effect: rejected documents, copies
and near copies go, and the rest is thinned so that the domains of the labelled
table reach their target shares.  The last stage packs what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm import exact, mixing, quality, queries, simhash
from leadline.llm.shared import stored


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are among those ``chosen``."""
    keys = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_hash").alias("chosen_hash"))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["chosen_id"])
                     & (F.xxhash64(docs["text"]) == keys["chosen_hash"]), "left_semi")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or stand out in their language and source."""
    return _only(docs, quality.judge_documents(docs).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of each text; repeated rows become one."""
    kept = _only(docs, exact.exact_duplicates(docs).where("kept"))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each SimHash group."""
    groups = simhash.near_duplicates(docs, shingle=4, radius=4)
    return _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin toxic and poor documents to their target shares; no document is repeated."""
    labels = mixing.label_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = stored(mixing.domain_posteriors(docs, labels, len(queries.DOMAIN_SHARES)), "posteriors")
    rates = mixing.document_rates(rows, queries.DOMAIN_SHARES, most=1.0, tolerance=2e-3)
    return _only(docs, mixing.taken(rates))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of the remaining documents in a training sequence."""
    return queries.pack(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

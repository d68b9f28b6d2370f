"""Corpus jobs of (spark, data_dir) over the documents and pages tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm import (
    exact,
    id_files,
    licenses,
    lines,
    mixing,
    packing,
    passages,
    quality,
    search,
    simhash,
    toxicity,
    warc,
    whitening,
)
from leadline.llm.shared import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, four bits apart."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of those with its text, and their number."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents")).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, the fixed rules' verdict and the final one."""
    judged = quality.judge_documents(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to byte-plane files, read them back and sum each document up."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = id_files.write_corpus(_table(spark, data_dir, "documents"), path, end_id=1)
    return id_files.read_corpus(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into training sequences of 2,048 tokens; one row per piece."""
    return pack(_table(spark, data_dir, "documents"), tokenizer_dir)


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of each piece of ``docs`` in its training sequence, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(docs, path, end_id=0, length=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files, then read all records back through their index."""
    index = warc.write_archives(_table(spark, data_dir, "pages"))
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Target shares of the tokens of toxic, poor and good documents.
DOMAIN_SHARES = [0.01, 0.04, 0.95]


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that toxic, poor and good texts reach their target shares."""
    labels = mixing.label_domains(_table(spark, data_dir, "labels"))
    rows = stored(mixing.domain_posteriors(_table(spark, data_dir, "documents"), labels, len(DOMAIN_SHARES)),
                  "posteriors")
    return mixing.document_rates(rows, DOMAIN_SHARES).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 or more words that stands in more than one document."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"), length=50).drop("text_hash")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its class of lines one or two edits apart, by length, and whether it is the class's first."""
    return lines.line_classes(_table(spark, data_dir, "documents"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases of every document, with the labels that the signature rules add."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight leading principal components, scaled to unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), components=8)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; one in five is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    out = toxicity.held_out(F.col("doc_id"))
    scored = toxicity.score(docs, toxicity.fit(docs.where(~out), labels.where(~out)))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), most=20)

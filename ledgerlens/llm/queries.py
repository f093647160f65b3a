"""The operators of this subpackage applied to whole tables, each ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    block_labeller,
    katz_model,
    language_spans,
    length_packing,
    licence_scan,
    metric_join,
    periodic_runs,
    quality_rules,
    shard_splitters,
    simhash_dedup,
    source_mixture,
    token_files,
    vector_whitening,
)
from ledgerlens.session import new_output_dir
from ledgerlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.score_quality(docs, _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and language spans of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return language_spans.identify_languages(docs, language_spans.fit_languages(docs))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents and their places in training windows."""
    return length_packing.pack_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "step")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture of sources takes from every document."""
    return source_mixture.mixture_sizes(_table(spark, data_dir, "documents")).drop("source")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of close vectors and component of every embedding."""
    return metric_join.link_vectors(_table(spark, data_dir, "embeddings"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of near equal bytes."""
    sharded = shard_splitters.write_shards(_table(spark, data_dir, "documents"))
    return sharded.select(
        "row.doc_id", *shard_splitters.text_digest(F.col("row.text")), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document and the places of the counted phrases."""
    return licence_scan.scan_licences(_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = _table(spark, data_dir, "pages")
    return block_labeller.extract_articles(pages, block_labeller.fit_labeller(pages)).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a backoff model of nine tenths of them."""
    return katz_model.score_documents(_table(spark, data_dir, "documents"))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from the files they are written to."""
    path = f"{new_output_dir(spark, 'document_tokens')}/tokens"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.id_checksums(token_files.read_token_files(spark, path)).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding on the 16 leading components."""
    grid = vector_whitening.on_grid(_table(spark, data_dir, "embeddings"))
    # A deviation beyond the range of a long, possible from some 10**8 distinct vectors on, is null.
    return vector_whitening.whiten(grid).withColumn("deviation", F.col("deviation").try_cast("long"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of every text that repeat one passage: how many, the one with most periods, and digests of all
    runs (``start,length,period`` a line) and of the text without the repeats."""
    found = periodic_runs.drop_repeats(docs)
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    # Runs come by start and period, so the first of equal ones is kept.
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    wide = "decimal(19,0)"
    best = F.aggregate("runs", none, lambda b, r: F.when(
        b.isNull() | (r["length"].cast(wide) * b["period"] > b["length"].cast(wide) * r["period"]), r).otherwise(b))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))

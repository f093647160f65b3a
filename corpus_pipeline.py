"""The corpus pipeline: from raw documents to packed training windows.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it kept
and returns a table; its result is written as Parquet and read again for the next stage. All but
the last stage return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.language_spans import fit_languages, keep_identified
from ledgerlens.llm.length_packing import pack_documents
from ledgerlens.llm.quality_rules import keep_good_documents
from ledgerlens.llm.simhash_dedup import drop_near_duplicates
from ledgerlens.llm.source_mixture import mix_documents
from ledgerlens.llm.storage import stored
from ledgerlens.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or that the isolation forest finds anomalous."""
    return keep_good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found; without any labelled text, keep all."""
    return keep_identified(docs, fit_languages(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources come in their target shares."""
    return mix_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training windows."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixture", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

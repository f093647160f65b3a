"""The queries over whole tables with nulls, repeated rows and repeated keys."""

import pytest

from ledgerlens.llm import queries

COLUMNS = {
    "document_scores": ("documents", "doc_id held_out n_tokens n_known train_tokens base_score score"),
    "document_quality": ("documents", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words "
                                      "base_failed kept"),
    "near_duplicate_vectors": ("embeddings", "vec_id n_links component_id kept"),
    "sharded_documents": ("documents", "doc_id size text_crc32 law shard slot grown_shard"),
    "page_articles": ("pages", "page_id url text n_chars"),
    "document_languages": ("documents", "doc_id held_out lang_pred score"),
    "document_licences": ("documents", "doc_id n_words n_base first_word last_word base_labels labels score"),
    "mixed_documents": ("documents", "doc_id size source_size target taken"),
    "near_duplicate_documents": ("documents", "doc_id fingerprint component_id"),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_row_of_odd_tables_has_a_result(spark, data_root, name):
    table, columns = COLUMNS[name]
    found = getattr(queries, name)(spark, f"{data_root}/odd")
    assert set(columns.split()) <= set(found.columns)
    rows = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
    key = columns.split()[0]
    assert sorted(map(str, found.select(key).collect())) == sorted(map(str, rows.select(key).collect()))


def test_every_odd_document_is_packed(spark, data_root):
    pieces = queries.packed_documents(spark, f"{data_root}/odd")
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert pieces.filter("start = 0").count() == docs.count()

"""Token files: the ids are those of the tokenizer, and readers can take part of them."""

import glob
import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from ledgerlens.llm.storage import BATCH_BYTES
from ledgerlens.llm.token_files import id_checksums, read_token_files, write_token_files

TEXTS = ["Two  words,\n\n\tthen 3 more's .", None, "", " ", "a　b \x1c!\x1c c   ", "漢字かな交じり文", "don't <|endoftext|> x",
         "é́ ñ 12½ \r\n end  ", "same", "same"]


def plain(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_files_hold_the_ids_of_whole_texts_in_order(spark, scratch):
    rows = [(100 - i, t, f"source {i}") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    write_token_files(docs, f"{scratch}/tokens", metadata=["source"])
    found = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, (doc_id, text, source) in zip(found, sorted(rows), strict=True):
        ids = plain(text)
        assert (row["doc_id"], row["source"], row["start"], row["n_tokens"]) == (doc_id, source, start, len(ids))
        assert row["ids"] == ids
        start += len(ids)
    sums = {r["doc_id"]: r["ids_crc32"] for r in id_checksums(read_token_files(spark, f"{scratch}/tokens")).collect()}
    assert sums == {r["doc_id"]: crc32(np.array(r["ids"], "<u4").tobytes()) for r in found}


def test_readers_skip_columns_row_groups_and_pages(spark, scratch, small_dir, capsys):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    write_token_files(docs, f"{scratch}/tokens", row_group_bytes=1 << 16, page_bytes=1 << 12, page_rows=20)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/tokens/*.parquet")]
    assert sum(f.num_row_groups for f in files) > len(files)
    columns = {c.path_in_schema: c for f in files for c in (f.row_group(0).column(i) for i in range(f.num_columns))}
    assert columns["doc_id"].has_column_index and columns["ids.list.element"].has_offset_index
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings

    some = read_token_files(spark, f"{scratch}/tokens", 20, 29)
    assert sorted(r["doc_id"] for r in some.select("doc_id").collect()) == list(range(20, 30))
    some.select("doc_id", "start").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(doc_id,20)" in plan and "ids:array" not in plan


def test_rows_of_odd_tables(spark, scratch, odd_docs):
    write_token_files(odd_docs, f"{scratch}/odd", metadata=["score"])
    found = read_token_files(spark, f"{scratch}/odd")
    assert found.count() == odd_docs.count()
    spans = sorted((r["start"], r["n_tokens"]) for r in found.collect())
    assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
    write_token_files(odd_docs.limit(0), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_many_ids_reach_tasks_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    tokens = spark.range(0, 6000, 1, 1).selectExpr("id AS doc_id", "500L AS n_tokens", "sequence(1, 500) AS ids")
    assert id_checksums(tokens).agg({"n_tokens": "sum"}).first()[0] == 3_000_000

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    found = [r["size"] for r in tokens.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 2 * BATCH_BYTES and max(found) < 1.1 * BATCH_BYTES

"""Token ids of a corpus in Parquet files that can be read in part.

Documents lie in ascending order of ``doc_id``, each as one list of token ids. The ids use dictionary
encoding, the numbers beside them delta encoding. Row groups and pages are small and pages are
indexed, so a reader of some documents, or of their lengths alone, skips the rest.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.storage import bound_batches
from ledgerlens.llm.word_ids import WordIds

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000

# White space beyond ASCII, in UTF-8. The tokenizer's split rule looks past it.
_WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_WORD = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+")
_LETTER = ((tb.LOWER >= 0x61) & (tb.LOWER <= 0x7A))
_SIGN = tb.SPACED & ~_LETTER & (np.arange(256) < 0x80)


class ByteTokenizer:
    """A byte-level tokenizer that encodes each distinct piece of text once.

    Pieces begin where white space follows other text or a sign follows a letter. No token crosses such
    a place, so the ids of a text are those of its pieces.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # The merge table spells bytes that are no visible character by letters from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        self.spelling = str.maketrans({b: 0x100 + i for i, b in enumerate(hidden)})
        self.space = " ".translate(self.spelling)
        self.pieces = WordIds(self._encode)

    def _encode(self, piece: bytes) -> bytes:
        if piece[1:].isalpha() and piece[0] == 0x20:  # of ASCII letters
            return array("i", [t.id for t in self.model.tokenize(self.space + piece[1:].decode())]).tobytes()
        text = piece.decode()
        if _WORD.fullmatch(text):  # one word for the merge table: nothing to split
            ids = [t.id for t in self.model.tokenize(piece.decode("latin1").translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("i", ids).tobytes()

    def encode(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a block, and the number of ids up to each text."""
        if _WIDE_SPACE.search(block.data):
            raw = block.data.tobytes()
            coded = [self._encode(raw[s:e]) for s, e in zip(block.offsets, block.offsets[1:])]
            return np.frombuffer(b"".join(coded), "<i4"), np.cumsum([0, *(len(c) // 4 for c in coded)])
        data = block.data
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (tb.SPACE[data[1:]] & tb.SPACED[data[:-1]]) | (_SIGN[data[1:]] & _LETTER[data[:-1]])
        begins[block.offsets] = True
        edges = np.flatnonzero(begins)
        ids, upto = self.pieces.of(data, edges[:-1], edges[1:])
        return ids, upto[np.searchsorted(edges, block.offsets)]


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a Python worker, with the pieces it knows."""
    return ByteTokenizer(path)


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Add ``ids``, closed by ``end_id``, and ``n_tokens`` in place of each ``text``, and where the
    document begins: in the task's output ``part``, after ``part_start`` ids."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in tb.text_blocks(batch.column("text")):
                first, last = block.first, block.last
                coded = [tokenizer.encode(piece) for piece in tb.pieces(block)]
                offsets = coded[0][1] if len(coded) == 1 else np.array([0, sum(len(ids) for ids, _ in coded)])
                ids = np.insert(np.concatenate([ids for ids, _ in coded]), offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, last - first) for c in kept),
                     pa.array(np.full(last - first, part)), pa.array(start + offsets[:-1]),
                     pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))],
                    names=[*kept, "part", "part_start", "n_tokens", "ids"])
                start += len(ids)

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInArrow(
        run, f"{fields}, part long, part_start long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None,
                      metadata: list[str] | None = None, end_id: int = END_ID,
                      row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES,
                      page_rows: int = PAGE_ROWS) -> None:
    """Write the token ids of all ``docs`` (``doc_id``, ``text`` and columns named in ``metadata``) to
    the new folder ``path``, in ascending order of ``doc_id``.

    A null or empty text is ``end_id`` alone. Null ids come first; rows of equal id follow each other
    by text, each with its own ids. An empty table gives an empty one. A special token's name inside
    a text becomes that token, as the tokenizer file says. ``tokenizer_path`` defaults to
    :data:`TOKENIZER_FILE` in the folder that ``TOKENIZER_DIR`` names.
    """
    bound_batches(docs.sparkSession)
    source = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = docs.select("doc_id", *(metadata or []), "text").repartitionByRange("doc_id")
    ids = tokenise(rows.sortWithinPartitions("doc_id", "text"), source, end_id)
    numbers = ["doc_id", "part", "part_start", "n_tokens"]
    ids.write.options(**{
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": page_rows,
        **{f"parquet.enable.dictionary#{c}": "false" for c in numbers},
    }).parquet(path)


def part_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids before each ``part``: one row for each file that was written."""
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    return parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))


def read_token_files(spark: SparkSession, path: str, first: int | None = None,
                     last: int | None = None) -> DataFrame:
    """The written documents with their ``start``, the number of ids before them in all files.

    ``first`` and ``last`` limit the ``doc_id``; row groups and pages of other documents are skipped,
    and so are columns that are not selected from the result.
    """
    docs = spark.read.parquet(path)
    if first is not None:
        docs = docs.filter(F.col("doc_id") >= first)
    if last is not None:
        docs = docs.filter(F.col("doc_id") <= last)
    kept = [c for c in docs.columns if c not in ("part", "part_start")]
    return docs.join(F.broadcast(part_starts(spark, path)), "part").select(
        *kept, (F.col("before") + F.col("part_start")).alias("start"))


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of the ids as little-endian 32-bit numbers (``ids_crc32``) and
    their count as ``n_tokens``."""
    bound_batches(tokens.sparkSession)
    kept = [c for c in tokens.columns if c not in ("ids", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            cuts, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            sums = [crc32(flat[s:e]) for s, e in zip(cuts.tolist(), cuts[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(cuts).astype(np.int64)),
                 pa.array(sums, pa.int64())], names=[*kept, "n_tokens", "ids_crc32"])

    fields = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept)
    return tokens.select(*kept, "ids").mapInArrow(run, f"{fields}, n_tokens long, ids_crc32 long")

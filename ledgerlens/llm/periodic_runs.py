"""Passages that repeat themselves, found at every scale of period and cut back to one period.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) that is at
least :data:`MIN_WORDS` words and three periods long and that no neighbouring word extends. Texts
of up to one tile are solved where they are read, many in one pass. A longer one is cut into overlapping tiles for each scale of
periods; tasks solve the tiles independently, and the fragments they find are shuffled by text and
period and stitched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.textblocks import mix

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words of the smallest tile. Its periods are up to an eighth of that, so neighbours can overlap
#: by three periods.
TILE_WORDS = 1 << 14
#: Longer texts (in bytes) are cut into tiles.
ONE_TILE_BYTES = 1 << 17

_SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists from slices of bounded size."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + _SLICE_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def word_numbers(text: bytes) -> np.ndarray:
    """A number for every word, equal for equal words of the text."""
    seen: dict[bytes, int] = {}
    parts = [np.array([seen.setdefault(w, len(seen)) for w in words], np.int32) for words in _words(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def repeats(words: np.ndarray, below: int, text: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Stretches in which words repeat with a smallest period under ``below``, as ``(period, first,
    last)``: each word from ``first`` on and before ``last`` equals the one a period later.

    All that span three periods are found. Periods of each octave, ``width`` to ``2 * width``, are
    found together: a long enough stretch holds a block of ``width`` words that starts at a
    multiple of ``width`` and comes again one period later. From the ends of such blocks the common
    prefix and suffix with the text one period later give the exact ends.

    ``words`` may hold several texts, if each ends with a number that comes nowhere else. ``text`` then says
    to which one a word belongs.
    """
    found = []
    block, width = words.astype(np.uint64), 1
    known = np.zeros(len(words) + 1, np.int64)  # how far a shorter period lasts from each word on
    while width < below and MIN_PERIODS * width <= len(words):
        first_blocks = np.repeat(block[::width], width)[:len(block) - width]
        hit = np.flatnonzero(first_blocks == block[width:])
        if text is not None:
            hit = hit[text[hit // width * width] == text[hit + width]]
        start = hit // width * width
        # Where a shorter period lasts, its multiples are no periods of their own.
        fresh = known[start] < hit + 2 * width
        start, period = start[fresh], (hit - start + width)[fresh]
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            apart = np.flatnonzero((np.diff(period) != 0) | (np.diff(start) != width))
            heads, tails = np.append(0, apart + 1), np.append(apart, len(start) - 1)
            for q, first, last in zip(period[heads].tolist(), start[heads].tolist(),
                                      (start[tails] + width).tolist()):
                low = max(0, first - width)
                other = np.flatnonzero(words[low:first] != words[low + q:first + q])
                first = low + int(other[-1]) + 1 if len(other) else low
                after = words[last + q:last + q + width]
                other = np.flatnonzero(words[last:last + len(after)] != after)
                last += int(other[0]) if len(other) else len(after)
                if q < below:
                    found.append((q, first, last))
                known[first] = max(known[first], last + q)
            known = np.maximum.accumulate(known)
        block = mix(block[:-width] * _STEP + block[width:])
        width *= 2
    return found


def long_enough(first, last, period):
    """Whether a stretch of :func:`repeats` is a run."""
    return (last - first + period >= MIN_WORDS) & (last - first >= (MIN_PERIODS - 1) * period)


def tiles(words: np.ndarray, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, np.ndarray]]:
    """Overlapping tiles of a text for each scale of periods: ``(below, offset, words)``. A tile is
    solved for periods from half of ``below``, or from 1 at the smallest scale."""
    size = tile_words
    while size == tile_words or MIN_PERIODS * size // 16 <= len(words):
        overlap = MIN_PERIODS * size // 8
        for offset in range(0, max(1, len(words) - overlap), size - overlap):
            yield size // 8, offset, words[offset:offset + size]
        size *= 2


def _cut(texts: DataFrame, tile_words: int) -> DataFrame:
    """The tiles of all texts (columns ``row, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").cast(pa.binary())):
                for below, offset, words in tiles(word_numbers(text.as_py()), tile_words):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row]), pa.array([below]), pa.array([offset]),
                         pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(words))],
                        names=["row", "below", "first_word", "words"])

    return texts.select("row", "text").mapInArrow(
        run, "row long, below long, first_word long, words array<int>")


def _solve(cut: DataFrame, tile_words: int) -> DataFrame:
    """Fragments ``row, period, first, last`` found in each tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, below, offset, words in zip(*(batch.column(c) for c in range(4))):
                low = 1 if below.as_py() == tile_words // 8 else below.as_py() // 2
                rows += [(row.as_py(), q, first + offset.as_py(), last + offset.as_py())
                         for q, first, last in repeats(words.values.to_numpy(), below.as_py()) if q >= low]
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             names=["row", "period", "first", "last"])

    return cut.mapInArrow(run, "row long, period long, first long, last long")


def stitch(fragments: DataFrame) -> DataFrame:
    """The runs of each ``row``: fragments of one period that touch are one stretch."""
    own = W.partitionBy("row", "period").orderBy("first", "last")
    before = F.max("last").over(own.rowsBetween(W.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= before, 0).otherwise(1)
    whole = fragments.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(own)).groupBy(
        "row", "period", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    runs = whole.filter(long_enough(F.col("first"), F.col("last"), F.col("period")))
    length = F.col("last") - F.col("first") + F.col("period")
    return runs.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct(F.col("first").alias("start"), length.alias("length"), "period"))).alias("runs"))


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text``, joined by one space, without those that any of ``runs`` (``start,
    length, period``) repeats."""
    dropped = sorted((start + period, start + length) for start, length, period in runs)
    kept, number = [], 0
    for words in _words(text):
        keep = np.ones(len(words), bool)
        for first, last in dropped:
            keep[max(0, first - number):max(0, last - number)] = False
        number += len(words)
        if len(words := words if keep.all() else list(compress(words, keep))):
            kept.append(b" ".join(words))
    return b" ".join(kept)


def solve_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and its words without the repeated ones, for many texts in one pass."""
    listed = pc.ascii_split_whitespace(texts)
    flat = listed.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(flat), 0)  # white space at either end gives an empty word
    flat, text = flat.filter(real), text[real.to_numpy(zero_copy_only=False)]
    sizes = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(sizes + 1) - 1
    starts, place = ends - sizes, np.arange(len(text)) + text

    words = np.empty(len(text) + len(texts), np.int32)
    words[place] = flat.dictionary_encode().indices.to_numpy()
    words[ends] = -1 - np.arange(len(texts))
    found = np.array(repeats(words, int(sizes.max()) // MIN_PERIODS + 1, np.repeat(np.arange(len(texts)), sizes + 1)),
                     np.int64).reshape(-1, 3)
    period, first, last = found[long_enough(found[:, 1], found[:, 2], found[:, 0])].T
    order = np.lexsort((period, last, first))
    period, first, last = period[order], first[order], last[order]

    owner = np.searchsorted(ends, first)
    spans = pa.StructArray.from_arrays([pa.array(first - starts[owner]), pa.array(last - first + period),
                                        pa.array(period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(_offsets(owner, len(texts)), spans)
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, first + period, 1)
    np.add.at(repeated, last + period, -1)
    kept = np.cumsum(repeated)[place] == 0
    lists = pa.ListArray.from_arrays(_offsets(text[kept], len(texts)), flat.filter(pa.array(kept)))
    return runs, pc.binary_join(lists, " ")


def _offsets(owner: np.ndarray, owners: int) -> pa.Array:
    return pa.array(np.cumsum([0, *np.bincount(owner, minlength=owners)]), pa.int32())


def _solved(docs: DataFrame) -> DataFrame:
    """Find the runs of texts of up to one tile and drop their repeated words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.string()), "")
            block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
            for first, end in zip(cuts, cuts[1:]):
                if first < end:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, end - first), *solve_texts(texts.slice(first, end - first))],
                        names=["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs {_RUNS}, text string")


def _collapsed(docs: DataFrame) -> DataFrame:
    """Drop the words that the column ``runs`` repeats from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            runs = [[(r["start"], r["length"], r["period"]) for r in found or []]
                    for found in batch.column("runs").to_pylist()]
            cuts = np.cumsum([0, *map(len, runs)])
            columns = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3).T
            spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans),
                 pa.array([collapse(t, r) for t, r in zip(texts, runs)], pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "runs").mapInArrow(run, f"doc_id {kind}, runs {_RUNS}, text string")


def drop_repeats(docs: DataFrame, one_tile_bytes: int = ONE_TILE_BYTES,
                 tile_words: int = TILE_WORDS) -> DataFrame:
    """Find the runs of every text and drop all but the first period of each.

    Returns ``doc_id``, the ``runs`` by start and period (numbers of words from 0) and the kept words
    as ``text``, joined by one space. Words lie between ASCII white space. A null text has no words;
    an empty table gives an empty one; each repeated row has its own result; other columns are left
    out. ``tile_words`` is a power of two. A text of any length works: tasks hold one tile of it, at
    most one number a word, besides the text itself.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    one_tile = _solved(docs.filter(size <= one_tile_bytes))
    longer = stored(docs.filter(size > one_tile_bytes).select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row")), "long_texts")
    spread = _cut(longer, tile_words).repartition("row", "below", "first_word")
    runs = stitch(_solve(spread, tile_words))
    return one_tile.unionByName(_collapsed(longer.join(runs, "row", "left")))

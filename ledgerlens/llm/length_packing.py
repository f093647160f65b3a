"""Packing of tokenised documents into training sequences of several context sizes.

Tasks pack their own documents while they tokenise them. A document fills whole windows first. What is
left of it belongs to the tier of the smallest context that holds it. Each tier, from the longest, opens
sequences with its own pieces and fills their gaps with pieces of the same and shorter tiers, so short
documents train in short contexts and long windows are full.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.storage import stored
from ledgerlens.llm.word_ids import WordIds

WINDOW_TOKENS = 2048
#: Context sizes. A sequence shorter than the longest has exactly one of these sizes.
TIERS = (WINDOW_TOKENS, 1024, 512, 256)
END_ID = 1
STEP_SEQUENCES = 64
TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokens that a task packs together.
PACKED_TOGETHER = 1 << 21

# Character classes that the tokenizer's split rule tells apart.
_OTHER, _LETTER, _DIGIT, _WHOLE = 1, 2, 3, 4


def _kind(point: int) -> int:
    c = chr(point)
    if point < 0x20 or 0x7F <= point <= 0xA0 or c in "'<" or len(c.lower()) > 1:
        return _WHOLE
    return _LETTER if c.isalpha() else _DIGIT if c.isnumeric() else _OTHER


def _class_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class of ASCII characters, and of two-byte characters up to U+024F by both bytes."""
    one = np.full(256, _WHOLE, np.uint8)
    one[:128] = [_kind(i) for i in range(128)]
    two = np.full(1 << 16, _WHOLE, np.uint8)
    for point in range(0x80, 0x250):
        lead, second = chr(point).encode()
        two[lead << 8 | second] = _kind(point)
    return one, two


_ONE, _TWO = _class_tables()
_PLAIN = re.compile("[" + "".join(re.escape(chr(p)) for p in range(0x250) if _kind(p) != _WHOLE) + "]+")


class CachedTokenizer:
    """A word-wise BPE tokenizer that encodes each distinct word once.

    The tokenizer drops white space and splits words into runs of letters, single digits and runs
    of other characters. Runs of common Latin characters go straight to its merge table; any word
    with other characters goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        self.letters = str.maketrans({b: 0x100 + i for i, b in enumerate(hidden)})

        self.words = WordIds(self._encode)

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if _PLAIN.fullmatch(text):
            spelled = text.lower().encode().decode("latin1").translate(self.letters)
            return array("i", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return array("i", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a block, and the number of ids up to each text."""
        data = block.data
        inside = tb.SPACED[data]
        starts, ends, _ = tb.spans(block, inside)
        kind = _ONE[data]
        lead = np.flatnonzero((data >= 0xC2) & (data <= 0xC9))
        lead = lead[lead + 1 < len(data)]
        kind[lead] = kind[lead + 1] = _TWO[data[lead].astype(np.int32) << 8 | data[lead + 1]]
        if len(starts):
            odd = np.add.reduceat(np.append(kind == _WHOLE, False),
                                  np.column_stack([starts, ends]).ravel(), dtype=np.int64)[::2] > 0
            edge = np.zeros(len(data) + 1, np.int8)
            edge[starts[odd]] += 1
            edge[ends[odd]] -= 1
            kind[np.cumsum(edge[:-1], dtype=np.int8) > 0] = _WHOLE
        new = np.zeros(len(data), bool)
        new[1:] = (kind[1:] != kind[:-1]) | ((kind[1:] == _DIGIT) & ((data[1:] & 0xC0) != 0x80))
        new[starts] = True
        starts = np.flatnonzero(new & inside)
        ends = np.append(starts[1:], len(data))
        outside = np.append(~inside, True)
        outside[block.offsets] = True
        stop = np.flatnonzero(outside)
        ends = np.minimum(ends, stop[np.searchsorted(stop, starts, "right")])
        ids, upto = self.words.of(data, starts, ends)
        return ids, upto[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=1)
def cached_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it knows."""
    return CachedTokenizer(path)


class Piece(NamedTuple):
    """Consecutive tokens of a document, from its token ``start`` on."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, first: int, last: int) -> Piece:
        return self._replace(start=self.start + first, ids=self.ids[first:last])


def fill_tiers(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[list[int]], list[int]]:
    """Full sequences for pieces of the given lengths, and the pieces that are in none of them.

    Each tier opens its sequences with its own pieces, the longest first. A gap takes a piece of its
    exact length, or else the longest that fits, from this tier and all shorter ones.
    """
    waiting = defaultdict(list)
    for piece, length in enumerate(lengths):
        waiting[length].append(piece)
    sizes = sorted(waiting)
    full, rest = [], []

    def take(at: int) -> int:
        own = waiting[sizes[at]]
        piece = own.pop()
        if not own:
            del sizes[at]
        return piece

    for tier, shorter in zip(tiers, (*tiers[1:], 0)):
        while (at := bisect_right(sizes, tier) - 1) >= 0 and sizes[at] > shorter:
            gap, pieces = tier, []
            while gap and at >= 0:
                gap -= sizes[at]
                pieces.append(take(at))
                at = bisect_right(sizes, gap) - 1
            if gap:
                rest += pieces
            else:
                full.append(pieces)
    return full, rest


def pack_pieces(pieces: list[Piece]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``pieces``, and less than a window of them that is left. Pieces that no tier
    can place follow one another in long windows and are cut where a window ends."""
    full, rest = fill_tiers([len(p.ids) for p in pieces])
    sequences = [[pieces[i] for i in own] for own in full]
    window, room = [], WINDOW_TOKENS
    for i in rest:
        piece = pieces[i]
        while len(piece.ids) >= room:
            sequences.append([*window, piece.cut(0, room)])
            piece, window, room = piece.cut(room, len(piece.ids)), [], WINDOW_TOKENS
        if len(piece.ids):
            window.append(piece)
            room -= len(piece.ids)
    return sequences, window


def _packed(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """All pieces with their ``place`` among the sequences of the task ``part``, and ``offset`` there."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = cached_tokenizer(tokenizer_path), np.array([END_ID], np.int32)
        part, done, pieces, size, id_type = TaskContext.get().partitionId(), 0, [], 0, None

        def out(sequences: list[list[Piece]]) -> pa.RecordBatch:
            flat = [p for own in sequences for p in own]
            length = np.array([len(p.ids) for p in flat], np.int64)
            cuts = np.append(0, np.cumsum(length))
            first = np.cumsum([0, *map(len, sequences)])
            place = np.repeat(np.arange(len(sequences)), np.diff(first))
            ids = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate([p.ids for p in flat])))
            return pa.RecordBatch.from_arrays(
                [pa.array([p.doc_id for p in flat], id_type), pa.array([p.start for p in flat], pa.int64()),
                 pa.array(length), pa.array([p.doc_tokens for p in flat], pa.int64()), ids, _checksums(ids),
                 pa.array(np.full(len(flat), part)), pa.array(done + place), pa.array(cuts[:-1] - cuts[first[place]])],
                names=["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "part", "place", "offset"])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for block in tb.text_blocks(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(block.first, block.last - block.first).to_pylist()
                coded = [tokenizer.encode(piece) for piece in tb.pieces(block)]
                ids, offsets = coded[0] if len(coded) == 1 else (
                    np.concatenate([c for c, _ in coded]), np.array([0, sum(len(c) for c, _ in coded)]))
                for doc_id, first, last in zip(doc_ids, offsets.tolist(), offsets[1:].tolist()):
                    own = np.concatenate([ids[first:last], end])
                    whole = Piece(doc_id, 0, len(own), own)
                    pieces += [whole.cut(at, at + WINDOW_TOKENS) for at in range(0, len(own), WINDOW_TOKENS)]
                    size += len(own)
                if size >= PACKED_TOGETHER:
                    sequences, pieces = pack_pieces(pieces)
                    yield out(sequences)
                    done, size = done + len(sequences), sum(len(p.ids) for p in pieces)
        sequences, pieces = pack_pieces(pieces)
        if sequences := sequences + [pieces] * bool(pieces):
            yield out(sequences)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, ids array<int>, ids_crc32 long, "
        "part long, place long, offset long")


def _checksums(ids: pa.ListArray) -> pa.Array:
    """CRC-32 of the token ids of every piece, as little-endian 32-bit numbers."""
    cuts, flat = ids.offsets.to_pylist(), ids.values.to_numpy()
    return pa.array([crc32(flat[s:e]) for s, e in zip(cuts, cuts[1:])], pa.int64())


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Place all documents in sequences of the context sizes :data:`TIERS`.

    Returns one row per piece: ``doc_id, start, length, doc_tokens``, its token ``ids`` and their
    ``ids_crc32``, its ``sequence_id`` (from 0, without gaps) and ``offset`` there, and the ``step`` that
    trains on the sequence. All sequences are full but the last of each task. Sequences are dealt to steps
    in turn, so each step has its share of every tier. A null or empty text is its end token
    alone. Repeated rows are packed each, and an empty table gives an empty one. Long texts are
    tokenised in parts cut at white space. ``tokenizer_path`` defaults to :data:`TOKENIZER_FILE` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = stored(_packed(docs, path), "packed_pieces")
    parts = packed.groupBy("part").agg((F.max("place") + 1).alias("sequences"))
    before = F.sum("sequences").over(W.orderBy("part")) - F.col("sequences")
    # One row for each task that packed documents.
    numbered = packed.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    total = parts.agg(F.sum("sequences")).first()[0] or 0
    steps = max(1, -(-total // STEP_SEQUENCES))
    sequence = F.col("before") + F.col("place")
    return numbered.select("doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32",
                           sequence.alias("sequence_id"), "offset", (sequence % steps).alias("step"))

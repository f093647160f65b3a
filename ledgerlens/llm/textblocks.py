"""Vectorised word access for Arrow text columns.

Texts arrive in tasks as Arrow string arrays. Their bytes are read in place as numpy arrays, in
blocks of whole texts, so that words are found and hashed without a Python object per word.
White space and ASCII letters never occur inside a multi-byte UTF-8 character, so work on bytes
gives the same words as work on characters. A null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Words between white space: ``[^\x20\x09-\x0D]+``.
SPACED = ~SPACE
#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | (
    (_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)

_STEP = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class Block:
    """Whole texts ``first`` to ``last`` (exclusive) of an array: their bytes, end to end."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return span_sums(flags, self.offsets)


def span_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``offsets``; an empty span sums to zero."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of consecutive texts of about ``limit`` bytes; a longer text is one block."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def pieces(block: Block, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """``block`` itself, or a longer text cut into pieces of about ``limit`` bytes, each but the first
    beginning with white space that follows a word."""
    start, size = 0, len(block.data)
    while size - start > 2 * limit:
        at = start + limit
        while at < size:
            near = block.data[at - 1:at + limit]
            found = np.flatnonzero(SPACED[near[:-1]] & SPACE[near[1:]])
            if len(found):
                at += int(found[0])
                break
            at += limit
        at = min(at, size)
        yield Block(block.first, block.last, block.data[start:at], np.array([0, at - start]))
        start = at
    if start < size or not size:
        offsets = block.offsets if start == 0 else np.array([0, size - start])
        yield Block(block.first, block.last, block.data[start:], offsets)


def spans(block: Block, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes marked in ``inside``, which never cross texts, and
    the offsets of each text's runs among them."""
    n = len(block.data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(block.offsets), np.int64)
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's odd multiplier and of its inverse modulo 2**64."""
    step, inverse = np.full(n, _STEP, np.uint64), np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)
    step[:1] = inverse[:1] = 1
    return np.multiply.accumulate(step), np.multiply.accumulate(inverse)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings between ``starts`` and ``ends``.

    Equal strings have equal hashes in every task. Different ones collide about once in
    2**64 pairs.
    """
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(_STEP) + hashes[i:i + n]
    return mix(out)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """For each item the number of the text it belongs to, from the texts' item offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the keys that occur twice or more, and of those equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later

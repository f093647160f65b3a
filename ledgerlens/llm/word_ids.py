"""Token ids of words, looked up once for each distinct word of a block of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from ledgerlens.llm import textblocks as tb

KEPT_WORDS = 400_000


class WordIds:
    """Keeps the token ids that ``encode`` gives for words, as bytes of 32-bit numbers.

    Words are known by their 64-bit hashes. When :data:`KEPT_WORDS` are kept, all are forgotten.
    """

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode
        self.known: dict[int, bytes] = {}

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words of ``data`` between ``starts`` and ``ends``, one after another, and
        the number of ids up to each word."""
        word, keys = pd.factorize(tb.span_hashes(data, starts, ends))
        first = np.empty(len(keys), np.int64)
        first[word[::-1]] = np.arange(len(word) - 1, -1, -1)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        keys = keys.tolist()
        coded = list(map(self.known.get, keys))
        new = [i for i, ids in enumerate(coded) if ids is None]
        raw = data.tobytes() if new else b""
        for i, start, end in zip(new, starts[first[new]].tolist(), ends[first[new]].tolist()):
            coded[i] = self.known[keys[i]] = self.encode(raw[start:end])
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat = np.frombuffer(b"".join(coded), "<i4")
        size = sizes[word]
        upto = np.append(0, np.cumsum(size))
        place = np.arange(upto[-1]) + np.repeat((np.cumsum(sizes) - sizes)[word] - upto[:-1], size)
        return flat[place], upto

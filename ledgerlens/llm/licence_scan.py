"""Licence notices found with a positional index of rare words.

The index holds, for every notice, its words with the highest inverse document frequency and their
positions. A file's occurrences of these words propose places where a notice may stand; places that
several rare words agree on are kept, and the notice's key phrase must then stand there word by
word. Frequencies are counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm import textblocks as tb

#: Phrases whose places are counted, by label.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Usual notices by label, in the words of their licences; the key phrase stands in brackets.
NOTICES = [
    ("mit", "[permission is hereby granted free of charge to any person obtaining a copy of this "
            "software] and associated documentation files"),
    ("apache-2", "[licensed under the apache license version 2 0] the license you may not use this "
                 "file except in compliance with the license"),
    ("bsd", "[redistributions of source code must retain the above copyright notice] this list of "
            "conditions and the following disclaimer"),
    ("isc", "[permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted]"),
    ("gpl", "it under the terms of the [gnu general public license] as published by the free "
            "software foundation"),
    ("lgpl", "it under the terms of the [gnu lesser general public license] as published by the "
             "free software foundation"),
    ("agpl", "it under the terms of the [gnu affero general public license] as published by the "
             "free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the [mozilla public license v 2 0]"),
    ("cc-by", "this work is licensed under a [creative commons attribution 4 0 international] license"),
    ("cc-by-sa", "this work is licensed under a [creative commons attribution sharealike 4 0 "
                 "international] license"),
    ("cc-by-nc", "this work is licensed under a [creative commons attribution noncommercial 4 0 "
                 "international] license"),
    ("cc0", "to the extent possible under law the person who associated [cc0 with this work has "
            "waived all copyright] and related or neighboring rights"),
    ("unlicense", "[this is free and unencumbered software released into the public domain]"),
]
RARE_WORDS = 3


@dataclass
class Notice:
    """A notice as word hashes; its key phrase is ``first`` to ``last`` (exclusive)."""

    label: str
    counted: bool
    words: np.ndarray
    first: int
    last: int
    rare: list[int] = field(default_factory=list)


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    return tb.span_hashes(data, np.append(0, ends[:-1] + 1), ends)


def notices(phrases: dict[str, str] = PHRASES, texts: list[tuple[str, str]] = NOTICES) -> list[Notice]:
    """All notices that the index holds; the counted phrases are notices of their own."""
    found = []
    for label, text in phrases.items():
        words = text.split()
        found.append(Notice(label, True, _hashes(words), 0, len(words)))
    for label, text in texts:
        words = text.split()
        first = next(i for i, w in enumerate(words) if w.startswith("["))
        last = next(i for i, w in enumerate(words) if w.endswith("]")) + 1
        found.append(Notice(label, False, _hashes([w.strip("[]") for w in words]), first, last))
    return found


def _words(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, offsets = tb.spans(block, tb.ALPHANUMERIC[block.data])
    return tb.span_hashes(tb.LOWER[block.data], starts, ends), offsets


def _known(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number of each word in the sorted ``vocabulary``, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Number of documents with each word of ``vocabulary``, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in tb.text_blocks(batch.column(0)):
                hashes, offsets = _words(block)
                word = _known(vocabulary, hashes)
                seen = word >= 0
                pairs = np.unique(tb.row_of(offsets)[seen] * len(vocabulary) + word[seen])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(vocabulary))), pa.array(total)], names=["word", "documents"])

    out = np.zeros(len(vocabulary), np.int64)
    counted = docs.select("text").mapInArrow(count, "word long, documents long")
    for row in counted.groupBy("word").sum("documents").collect():
        out[row[0]] = row[1]
    return out


def build_index(docs: DataFrame, known: list[Notice] | None = None) -> list[Notice]:
    """Choose the rare words of every key phrase by their frequency in ``docs``."""
    known = known or notices()
    vocabulary = np.unique(np.concatenate([n.words for n in known]))
    frequency = document_frequencies(docs, vocabulary)
    for n in known:
        places = range(n.first, n.last)
        n.rare = sorted(places, key=lambda i: (
            frequency[np.searchsorted(vocabulary, n.words[i])], i))[:RARE_WORDS]
    return known


def _places(hashes: np.ndarray, row: np.ndarray, at: dict[int, np.ndarray], n: Notice) -> np.ndarray:
    """Starts of the key phrase of ``n``: rare words agree on them, then all words are compared."""
    starts = None
    for place in n.rare:
        proposed = at[int(n.words[place])] - (place - n.first)
        starts = proposed if starts is None else np.intersect1d(starts, proposed, assume_unique=True)
        if len(starts) == 0:
            return starts
    length = n.last - n.first
    starts = starts[(starts >= 0) & (starts + length <= len(hashes))]
    starts = starts[row[starts] == row[starts + length - 1]]
    same = hashes[starts[:, None] + np.arange(length)] == n.words[n.first:n.last]
    return np.sort(starts[same.all(1)])


def _likeness(hashes: np.ndarray, row: np.ndarray, starts: np.ndarray, n: Notice) -> np.ndarray:
    """Share of the whole notice that stands around each place of its key phrase."""
    at = starts[:, None] - n.first + np.arange(len(n.words))
    there = (at >= 0) & (at < len(hashes))
    at = np.clip(at, 0, len(hashes) - 1)
    return ((hashes[at] == n.words) & (row[at] == row[starts][:, None]) & there).mean(1)


def scan_texts(texts: pa.Array, index: list[Notice]) -> dict[str, list]:
    """For each text its words, places of counted phrases, labels and the best likeness."""
    out: dict[str, list] = {k: [] for k in ("n_words", "n_base", "first_word", "last_word",
                                            "base_labels", "labels", "score")}
    rare = np.unique(np.concatenate([n.words[n.rare] for n in index]))
    for block in tb.text_blocks(texts):
        hashes, offsets = _words(block)
        size, row = len(offsets) - 1, tb.row_of(offsets)
        word = _known(rare, hashes)
        hits = np.flatnonzero(word >= 0)
        at = {int(h): hits[word[hits] == i] for i, h in enumerate(rare)}
        count, score = np.zeros(size, np.int64), np.zeros(size)
        first, last = np.full(size, len(hashes)), np.full(size, -1)
        base: dict[int, set] = {}
        every: dict[int, set] = {}
        for n in index:
            starts = _places(hashes, row, at, n)
            if len(starts) == 0:
                continue
            owner = row[starts]
            np.maximum.at(score, owner, _likeness(hashes, row, starts, n))
            for r in np.unique(owner).tolist():
                every.setdefault(r, set()).add(n.label)
                if n.counted:
                    base.setdefault(r, set()).add(n.label)
            if n.counted:
                np.add.at(count, owner, 1)
                np.minimum.at(first, owner, starts - offsets[owner])
                np.maximum.at(last, owner, starts - offsets[owner])
        out["n_words"] += np.diff(offsets).tolist()
        out["n_base"] += count.tolist()
        out["first_word"] += [f if c else None for f, c in zip(first.tolist(), count.tolist())]
        out["last_word"] += [x if c else None for x, c in zip(last.tolist(), count.tolist())]
        out["base_labels"] += [",".join(sorted(base.get(r, ()))) for r in range(size)]
        out["labels"] += [",".join(sorted(every.get(r, ()))) for r in range(size)]
        out["score"] += score.tolist()
    return out


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence labels of every row of ``docs`` and the places of the counted phrases.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``. Words
    are counted from 0. A null or empty text has no words, no places, empty labels and score 0.
    """
    index = build_index(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scan_texts(batch.column("text"), index)
            kinds = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, kinds.get(k, pa.int64()))
                                           for k, v in found.items())],
                names=["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double")

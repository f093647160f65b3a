"""Language identification of whole texts, also where languages alternate.

The script of a word's letters narrows its languages to those that were seen in that script. A
character trigram model scores the word in each of them, and a Viterbi search with a penalty for
every switch labels the text in spans. The language of most letters names the text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb

#: First code point of each range and the script of its letters; letters of ranges with 0 have a
#: script of their own.
SCRIPTS = [
    (0x00, 0), (0xAA, 1), (0xAB, 0), (0xB5, 1), (0xB6, 0), (0xBA, 1), (0xBB, 0), (0xC0, 1),
    (0xD7, 0), (0xD8, 1), (0xF7, 0), (0xF8, 1), (0x2B0, 0), (0x370, 2), (0x400, 3), (0x530, 4),
    (0x590, 5), (0x600, 6), (0x900, 7), (0x980, 8), (0xE00, 9), (0xE80, 10), (0x10A0, 11),
    (0x1100, 12), (0x1200, 13), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x2C00, 1), (0x2E00, 0),
    (0x3040, 14), (0x3100, 15), (0x3130, 12), (0x3190, 0), (0x3400, 15), (0xA000, 16),
    (0xAC00, 12), (0xD7C0, 0), (0xF900, 15), (0xFB00, 6), (0xFE20, 0), (0xFF21, 1), (0xFF5B, 0), (0x20000, 15), (0x32400, 0),
]
N_SCRIPTS = 18
UNKNOWN = "und"
#: Labelled texts per language that the model learns from, and its hashed trigram counters.
SAMPLE_TEXTS, BUCKETS = 1500, 1 << 16
SWITCH_PENALTY = 12.0
#: Share of a script's words from which a language counts as written in it.
SCRIPT_SHARE = 0.01
FOREIGN = -1e4
BATCH_WORDS = 1 << 19


def _script_table() -> np.ndarray:
    """Script of every code point: 0 for all that are no letters in Unicode."""
    firsts, scripts = (np.array(x) for x in zip(*SCRIPTS))
    script = np.repeat(scripts, np.diff(firsts, append=sys.maxunicode + 1)).astype(np.uint8)
    letter = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return np.where(letter, np.where(script == 0, N_SCRIPTS - 1, script), 0).astype(np.uint8)


_SCRIPT = _script_table()


def _code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Code points of the characters beyond ASCII that begin at ``lead``."""
    first = data[lead].astype(np.int32)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    point = first & (0x7F >> size)
    for i in range(1, 4):
        later = data[np.minimum(lead + i, len(data) - 1)].astype(np.int32) & 0x3F
        point = np.where(i < size, point << 6 | later, point)
    return point


_LETTER = ((np.arange(256) | 0x20) >= 0x61) & ((np.arange(256) | 0x20) <= 0x7A)


class _Words:
    """Runs of letters of a block, with the trigram counter of every byte in them."""

    def __init__(self, block: tb.Block):
        data = block.data
        letter = _LETTER[data] | (data >= 0x80)
        self.starts, self.ends, self.offsets = tb.spans(block, letter)
        script = _LETTER[data].astype(np.uint8)
        lead = np.flatnonzero(data >= 0xC2)
        script[lead] = _SCRIPT[_code_points(data, lead)]
        self.script = (np.maximum.reduceat(script, self.starts) if len(self.starts)
                       else np.zeros(0, np.uint8))
        low = np.where(letter, tb.LOWER[data], 0).astype(np.uint32)
        before, second = np.zeros_like(low), np.zeros_like(low)
        before[1:], second[2:] = low[:-1], low[:-2]
        before[self.starts] = second[self.starts] = 0
        inner = self.starts + 1
        second[inner[inner < self.ends]] = 0
        self.counter = ((low * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77)
                         ^ second * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(16)
        self.letters = tb.span_sums(script > 0, np.append(self.starts, len(data))) if len(
            self.starts) else np.zeros(0, np.int64)


class LanguageModel:
    """Trigram log-odds and scripts of each language."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        counts = np.full((len(self.languages), BUCKETS), 0.5)
        scripts = np.zeros((N_SCRIPTS, len(self.languages)))
        for i, name in enumerate(self.languages):
            own = pa.array([t for t, k in zip(texts, languages) if k == name], pa.string())
            for block in tb.text_blocks(own):
                words = _Words(block)
                letter = _LETTER[block.data] | (block.data >= 0x80)
                counts[i] += np.bincount(words.counter[letter], minlength=BUCKETS)
                scripts[:, i] += np.bincount(words.script, minlength=N_SCRIPTS)
        log = np.log(counts / counts.sum(1, keepdims=True)).T
        self.scores = (log - log.mean(1, keepdims=True)).astype(np.float32) if len(
            self.languages) else log.astype(np.float32)
        written = scripts / np.maximum(scripts.sum(0), 1) >= SCRIPT_SHARE
        # A script that no language was seen in says nothing.
        self.narrow = np.where(written | ~written.any(1, keepdims=True), 0, FOREIGN).astype(
            np.float32)
        # Signs such as dashes, quotes and emoji are no script: any language may use them.
        self.narrow[0] = 0

    def word_scores(self, words: _Words) -> np.ndarray:
        """Log-odds of every word in every language."""
        if len(words.starts) == 0:
            return np.zeros((0, len(self.languages)), np.float32)
        cuts = np.column_stack([words.starts, words.ends]).ravel()
        scores = np.empty((len(words.starts), len(self.languages)), np.float32)
        for i in range(len(self.languages)):
            of_bytes = np.append(self.scores[:, i][words.counter], np.float32(0))
            scores[:, i] = np.add.reduceat(of_bytes, cuts)[::2]
        scores[words.script == 0] = 0
        return scores + self.narrow[words.script]


def best_path(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word on the best path of each text; all texts advance together."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    labels = np.zeros(len(scores), np.int16)
    longest = int(lengths[0]) if len(lengths) else 0
    if longest == 0:
        return labels
    stays = np.zeros(scores.shape, bool)
    tops = np.zeros(len(scores), np.int16)
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    total = scores[starts[:active[0]]].copy()
    for step in range(1, longest):
        total, at = total[:active[step]], starts[:active[step]] + step
        top = total.argmax(1)
        switched = total[np.arange(len(total)), top][:, None] - penalty
        stay = total >= switched
        stays[at], tops[at] = stay, top
        total = np.where(stay, total, switched) + scores[at]
        done = active[step + 1] if step + 1 < longest else 0
        labels[at[done:]] = total[done:].argmax(1)
    labels[starts[active[1] if longest > 1 else 0:active[0]]] = scores[
        starts[active[1] if longest > 1 else 0:active[0]]].argmax(1)
    for step in range(longest - 1, 0, -1):
        at = starts[:active[step]] + step
        label = labels[at]
        labels[at - 1] = np.where(stays[at, label], label, tops[at])
    return labels


def label_texts(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, pa.Array]:
    """Language, its share of the letters, and the spans of every text."""
    names, shares, spans = [], [], []
    names_of = np.array([*model.languages, UNKNOWN], object)
    for block in tb.text_blocks(texts):
        words, n = _Words(block), len(block.offsets) - 1
        if not model.languages or not len(words.starts):
            names += [UNKNOWN] * n
            shares.append(np.zeros(n))
            spans += [[]] * n
            continue
        labels = best_path(model.word_scores(words), words.offsets, SWITCH_PENALTY)
        row = tb.row_of(words.offsets)
        k = len(model.languages)
        letters = np.bincount(row * k + labels, words.letters, n * k).reshape(n, k)
        whole = letters.sum(1)
        names += names_of[np.where(whole > 0, letters.argmax(1), k)].tolist()
        shares.append(letters.max(1) / np.maximum(whole, 1))
        new = np.ones(len(labels), bool)
        new[1:] = (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        ends = np.append(first[1:], len(labels))
        own = [[] for _ in range(n)]
        for r, s, e, name in zip(row[first].tolist(), first.tolist(), ends.tolist(),
                                 names_of[labels[first]].tolist()):
            base = int(words.offsets[r])
            own[r].append({"first_word": s - base, "last_word": e - base - 1, "lang": name})
        spans += own
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()),
                               ("lang", pa.string())]))
    return names, np.concatenate(shares) if shares else np.zeros(0), pa.array(spans, kind)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept away from learning: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from about ``sample_texts`` labelled texts of each language, chosen by a hash."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()
                        & F.col("doc_id").isNotNull() & ~held_out())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, sample_texts / n)))
    order = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / float(1 << 20)
    rows = known.filter(order < share[F.col("lang")]).select("lang", "text").toPandas()
    return LanguageModel(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and the labelled ``spans`` of each row.

    Null texts and texts without a letter of Unicode are ``und`` with score 0 and no spans. Words in
    spans are runs of letters, counted from 0. Of languages with equally many letters the first by name
    is taken. Repeated rows are labelled each; an empty table gives an empty one. A very long text is
    labelled as a whole, in time proportional to its words.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares, spans = label_texts(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()),
                 pa.array(shares), spans],
                names=["doc_id", "held_out", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        label, f"doc_id {kind}, held_out boolean, lang_pred string, score double, "
        "spans array<struct<first_word: long, last_word: long, lang: string>>")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose letters are covered by labelled spans, in however many languages.

    Only texts without a letter have none. A model without languages can tell nothing: all rows stay.
    """
    if not model.languages:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _, _ = label_texts(batch.column("text"), model)
            yield batch.filter(pa.array(np.array(names, object) != UNKNOWN, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

"""Quality rules: an isolation forest over rule statistics finds anomalous documents.

One pass over the texts takes the rule statistics of every document. Random trees are grown on
small subsamples, as isolation forests are; a document that random splits isolate after few
steps is anomalous. Statistics are not rounded; a tree only stops splitting where documents differ by
no more than good ones do. The threshold comes from all labelled documents: it is the one that
separates the labels best among those that keep nearly all good documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.storage import stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_shouts"]
WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: Rows from which the trees draw their subsamples, trees, rows of a tree.
SAMPLE_ROWS, TREES, TREE_ROWS = 20_000, 200, 256
#: Share of well-labelled documents that the threshold keeps at least.
KEEP_GOOD = 0.995
BINS = 2000
#: Share of good documents outside the ordinary range of a statistic, at each end.
TAIL = 0.001

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_SHOUT = np.isin(np.arange(256), list(b"!?"))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for each text; a null or empty text has zeros."""
    parts = [_block_counts(b) for b in tb.text_blocks(texts)]
    return {name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0, np.int64)
            for name in COUNTS}


def _block_counts(block: tb.Block) -> dict[str, np.ndarray]:
    data, texts = block.data, len(block.offsets) - 1
    inside = tb.SPACED[data]
    starts, ends, offsets = tb.spans(block, inside)
    n_words = np.diff(offsets)

    row = tb.row_of(offsets)
    hashes = tb.span_hashes(data, starts, ends)
    windows = tb.window_hashes(hashes, WINDOW)
    whole = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:]) if len(windows) else row[:0]
    keys = tb.mix(windows[whole] + row[whole].astype(np.uint64))
    found = whole[tb.repeated(keys)[0]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0

    lines, stops, line_offsets = tb.spans(block, data != 0x0A)
    line_row = tb.row_of(line_offsets)
    worded = np.searchsorted(starts, stops) > np.searchsorted(starts, lines)
    lines, stops, line_row = lines[worded], stops[worded], line_row[worded]
    later = tb.repeated(tb.mix(tb.span_hashes(data, lines, stops) + line_row.astype(np.uint64)))[1]
    return {
        "n_words": n_words,
        "word_chars": block.sums(inside & _FIRST_BYTE[data]),
        "n_symbols": block.sums(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_row[later], minlength=texts),
        "n_repeat_words": tb.span_sums(covered, offsets),
        "n_lines": np.bincount(line_row, minlength=texts),
        "n_capitals": block.sums(_CAPITAL[data]),
        "n_shouts": block.sums(_SHOUT[data]),
    }


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Rule statistics independent of length, one row per document.

    Symbols and capitals per character, exclamations and repeated words per word, repeated lines per
    line, characters per word.
    """
    c = {k: np.asarray(v, np.float64) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        c["n_symbols"] / chars, c["n_capitals"] / chars, c["n_shouts"] / words,
        c["n_repeat_words"] / words, c["n_dup_lines"] / lines, c["word_chars"] / words,
    ])


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fixed rules: too few words, or too many of them in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


class IsolationForest:
    """Random binary trees, stored as arrays so that a batch of rows descends at once.

    Rows that differ by at most ``ordinary`` in every column are not split any further, so that
    ordinary documents have long paths.
    """

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS,
                 seed: int = 7, ordinary: np.ndarray | float = 0.0):
        rng = np.random.default_rng(seed)
        self.ordinary = ordinary
        self.size = min(tree_rows, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(2, self.size)))))
        nodes = 2 ** (self.depth + 1)
        self.feature = np.zeros((trees, nodes), np.int16)
        self.cut = np.full((trees, nodes), np.inf)
        self.length = np.zeros((trees, nodes))
        for t in range(trees):
            own = rows[rng.choice(len(rows), self.size, replace=False)] if len(rows) else rows
            self._grow(t, 1, own, 0, rng)

    def _grow(self, tree: int, node: int, rows: np.ndarray, depth: int, rng) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(rows.shape[1]),) * 2
        split = np.flatnonzero(high - low > self.ordinary)
        if depth == self.depth or len(split) == 0:
            # All rows that reach an unsplit node follow its left children to the last level.
            length = depth + _mean_path(len(rows))
            while node < self.feature.shape[1]:
                self.length[tree, node] = length
                node *= 2
            return
        f = int(rng.choice(split))
        cut = rng.uniform(low[f], high[f])
        self.feature[tree, node], self.cut[tree, node] = f, cut
        left = rows[:, f] <= cut
        self._grow(tree, 2 * node, rows[left], depth + 1, rng)
        self._grow(tree, 2 * node + 1, rows[~left], depth + 1, rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores between 0 and 1; short paths score high."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for feature, cut, length in zip(self.feature, self.cut, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[at, feature[node]] > cut[node])
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / max(_mean_path(self.size), 1e-9))


def _mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random tree of ``n`` rows."""
    if n < 2:
        return 0.0
    return 2.0 * (np.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n if n > 2 else 1.0


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts of :data:`COUNTS` for every row of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = rule_counts(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                names=["doc_id", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def _drawn_features(statistics: DataFrame, sample_rows: int) -> np.ndarray:
    """Features of about ``sample_rows`` documents, drawn by a hash."""
    draw = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(1 << 30)) / float(1 << 30)
    share = sample_rows / max(1, statistics.count())
    rows = statistics.filter(draw < share).select(*COUNTS).toPandas().sort_values(COUNTS)
    return features({c: rows[c].to_numpy() for c in COUNTS})


def fit_forest(statistics: DataFrame, labels: DataFrame,
               sample_rows: int = SAMPLE_ROWS) -> IsolationForest:
    """Grow the forest on a sample of all documents; those labelled good say what is ordinary.

    Documents that fail the fixed rules are left out, as the forest judges only the others.
    """
    passed = statistics.filter(
        (F.col("n_words") >= MIN_WORDS)
        & (100 * F.col("n_repeat_words") <= MAX_REPEAT_PERCENT * F.col("n_words")))
    good = _drawn_features(passed.join(labels.filter("quality = 1").select("doc_id"), "doc_id",
                                       "left_semi"), sample_rows)
    ordinary = (np.ptp(np.quantile(good, [TAIL, 1 - TAIL], axis=0), axis=0) if len(good)
                else np.zeros(good.shape[1]))
    return IsolationForest(_drawn_features(passed, sample_rows), ordinary=ordinary)


def judge(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add ``base_failed`` and the anomaly ``score`` to the rule statistics."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {c: batch.column(c).to_numpy() for c in COUNTS}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base_failed(counts)),
                 pa.array(forest.scores(features(counts)))],
                names=[*batch.schema.names, "base_failed", "score"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in statistics.schema)
    return statistics.mapInArrow(score, f"{fields}, base_failed boolean, score double")


def calibrate(judged: DataFrame, labels: DataFrame, keep_good: float = KEEP_GOOD) -> float:
    """Score from which documents are rejected, from all labelled rows of ``judged``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored). Scores are
    counted in fixed bins, so the driver gets a bounded table. Without a label of each kind
    nothing is rejected by score.
    """
    labelled = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    rows = (judged.filter("not base_failed").join(labelled, "doc_id")
            .groupBy(F.floor(F.col("score") * BINS).cast("int").alias("bin"), "quality")
            .count().collect())
    counts = np.zeros((2, BINS + 1))
    for r in rows:
        counts[r["quality"], min(r["bin"], BINS)] += r["count"]
    bad, good = counts
    if not good.sum() or not bad.sum():
        return float("inf")
    kept = np.concatenate([[0], np.cumsum(good)])[:-1] / good.sum()
    caught = 1 - np.concatenate([[0], np.cumsum(bad)])[:-1] / bad.sum()
    gain = np.where(kept >= keep_good, kept + caught, -1)
    return float(np.argmax(gain)) / BINS if gain.max() > 0 else float("inf")


def fit_rules(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, IsolationForest, float]:
    """Judged statistics of all documents, the forest and its calibrated threshold."""
    statistics = stored(rule_statistics(docs), "rule_statistics")
    forest = fit_forest(statistics, labels)
    judged = judge(statistics, forest)
    return judged, forest, calibrate(judged, labels)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's rule counts, ``base_failed``, anomaly ``score`` and verdict ``kept``.

    A null or empty text has zero words and fails the fixed rules. Repeated rows are judged each.
    """
    judged, _, threshold = fit_rules(docs, labels)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") < F.lit(threshold)))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns as they are."""
    _, forest, threshold = fit_rules(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = rule_counts(batch.column("text"))
            good = ~base_failed(counts) & (forest.scores(features(counts)) < threshold)
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)

"""Katz backoff language model: counted, normalised and applied in partitioned tables.

Texts are turned into blocks of token numbers once. Each block sends its distinct words, then its
distinct word pairs, to the partition that counts them, and gets back what scoring its own tokens
needs. So no task holds the vocabulary, and what is shuffled are distinct entries of a block, not
tokens.

A pair that training has seen ``n`` times after a word has probability ``d(n) * n / count(word)``,
where ``d`` is the Good-Turing discount of small counts. What the discounts free goes to unseen
followers in proportion to their own probability, found in the same way one level down: a word's
share of all tokens, discounted for the one class of unknown words. The probabilities after every
word sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.storage import stored

#: Counts up to this one are discounted.
LARGEST = 5
BLOCK_TOKENS = BUCKET_TOKENS = 1 << 21
#: Words with a larger share of all tokens have their followers spread over all partitions.
COMMON_SHARE = 1 / 4096
END = np.uint64(0)


def pack(values: np.ndarray) -> bytes:
    """Non-negative whole numbers, byte by byte of their places, compressed."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or int(values.max(initial=0)) < 1 << 8 * w)
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given; 64-bit hashes stay unsigned."""
    width = packed[0]
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[1:]), np.uint8)
    values = np.ascontiguousarray(planes.reshape(width, -1).T).view(f"<u{width}").ravel()
    return values if width == 8 else values.astype(np.int64)


def _joined(column: pa.ChunkedArray, kind=np.int64) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a packed column, end to end, and the offsets of its rows."""
    parts = [unpack(x).astype(kind) for x in column.to_pylist()]
    return (np.concatenate([np.zeros(0, kind), *parts]),
            np.cumsum([0, *(len(p) for p in parts)]))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept away from learning: a tenth of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 10 == 0, F.lit(False))


def token_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents as numbers of their distinct words, which are sorted by hash.

    A text's tokens are its lower-case words and one end. ``trained`` counts each word in the
    documents that are not held out.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for part in tb.text_blocks(batch.column("text")):
                starts, ends, offsets = tb.spans(part, tb.SPACED[part.data])
                hashes = tb.span_hashes(tb.LOWER[part.data], starts, ends)
                held.append((np.insert(hashes, offsets[1:], END), np.diff(offsets) + 1,
                             batch.select(["doc_id", "held_out"]).slice(
                                 part.first, part.last - part.first)))
                if sum(len(h[0]) for h in held) >= BLOCK_TOKENS:
                    yield _numbered(block, held)
                    block, held = block + 1, []
        if held:
            yield _numbered(block, held)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        number, f"block long, size long, doc_id array<{kind}>, held_out array<boolean>, "
        "lengths binary, tokens binary, words binary, trained binary")


def _numbered(block: int, held: list) -> pa.RecordBatch:
    hashes, lengths = (np.concatenate([h[i] for h in held]) for i in (0, 1))
    out = pa.concat_arrays([h[2].column("held_out") for h in held])
    words, tokens = np.unique(hashes, return_inverse=True)
    learned = np.repeat(~out.to_numpy(zero_copy_only=False), lengths)
    whole = pa.array([0, len(lengths)], pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([block]), pa.array([len(tokens)]),
        pa.ListArray.from_arrays(whole, pa.concat_arrays([h[2].column("doc_id") for h in held])),
        pa.ListArray.from_arrays(whole, out), pa.array([pack(lengths)]), pa.array([pack(tokens)]),
        pa.array([pack(words)]), pa.array([pack(np.bincount(tokens[learned], minlength=len(words)))]),
    ], names=["block", "size", "doc_id", "held_out", "lengths", "tokens", "words", "trained"])


@dataclass
class Discounts:
    """Good-Turing discounts ``d(1)`` to ``d(LARGEST)`` from the numbers of entries that were seen
    once, twice, and so on; absolute discounts where these numbers are too small for them."""

    factors: np.ndarray

    @classmethod
    def of(cls, seen: np.ndarray) -> Discounts:
        r = np.arange(1, LARGEST + 1)
        n = np.asarray(seen, np.float64)[:LARGEST + 1]
        if (n > 0).all():
            common = (LARGEST + 1) * n[LARGEST] / n[0]
            factors = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common) if common < 1 else 0 * r
            if ((factors > 0) & (factors < 1)).all():
                return cls(factors)
        share = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
        return cls(1 - share / r)

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        table = np.concatenate([[0], self.factors * np.arange(1, LARGEST + 1)])
        return np.where(counts <= LARGEST, table[np.minimum(counts, LARGEST)], counts)

    def freed(self, seen: np.ndarray) -> np.ndarray:
        """What the discounts take from ``seen[..., r - 1]`` entries of each small count ``r``."""
        return seen[..., :LARGEST] @ ((1 - self.factors) * np.arange(1, LARGEST + 1))


@dataclass
class WordShares:
    """Probabilities of single words by their count in training."""

    tokens: int
    types: int
    discounts: Discounts
    unknown: float
    scale: float

    @classmethod
    def of(cls, tokens: int, types: int, seen: np.ndarray) -> WordShares:
        discounts = Discounts.of(seen)
        freed = float(discounts.freed(np.asarray(seen, np.float64)))
        if freed > 0:
            return cls(tokens, types, discounts, freed / tokens, 1 / tokens)
        # No small count frees anything: unknown words get the weight of one more token.
        return cls(tokens, types, discounts, 1 / (tokens + 1), 1 / (tokens + 1))

    def share(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounts.kept(counts) * self.scale, self.unknown)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Base-10 logarithms of the words' additively smoothed shares."""
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.types + 1)))


def _tally(counts: np.ndarray) -> list[int]:
    """Entries seen once to ``LARGEST + 1`` times, all tokens, all types."""
    return [*np.bincount(np.minimum(counts, LARGEST + 2), minlength=LARGEST + 3)[1:LARGEST + 2].tolist(),
            int(counts.sum()), int((counts > 0).sum())]


def _summed(table: DataFrame) -> list[int]:
    row = table.filter("tally is not null").agg(
        *(F.sum(F.col("tally")[i]) for i in range(LARGEST + 3))).first()
    return [x or 0 for x in row]


def count_words(blocks: DataFrame, buckets: int) -> DataFrame:
    """Table of word counts, partitioned by hash, with the answers to every block.

    Answers give the ``ids`` and ``counts`` of the block's words in the bucket, in their order. Ids
    are small for frequent words.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed, trained in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words, trained = unpack(packed).astype(np.uint64), unpack(trained)
                bucket = ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(int)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                own = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(own), pa.array(np.full(len(own), block)),
                    pa.array([pack(words[cuts[i]:cuts[i + 1]]) for i in own], pa.binary()),
                    pa.array([pack(trained[cuts[i]:cuts[i + 1]]) for i in own], pa.binary())],
                    names=["bucket", "block", "words", "trained"])

    def count(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        words, cuts = _joined(rows["words"], np.uint64)
        distinct, word = np.unique(words, return_inverse=True)
        counts = np.bincount(word, _joined(rows["trained"])[0], len(distinct)).astype(np.int64)
        ids = np.empty(len(distinct), np.int64)
        ids[np.argsort(-counts, kind="stable")] = np.arange(len(distinct)) * buckets + bucket
        parts = [word[a:b] for a, b in zip(cuts, cuts[1:])]
        n = len(parts) + 1
        return pa.table(dict(
            bucket=pa.array([bucket] * n, pa.int64()),
            block=pa.array([*rows["block"].to_pylist(), None], pa.int64()),
            words=pa.array([None] * len(parts) + [pack(distinct)], pa.binary()),
            ids=pa.array([pack(ids[p]) for p in parts] + [pack(ids)], pa.binary()),
            counts=pa.array([pack(counts[p]) for p in parts] + [pack(counts)], pa.binary()),
            tally=pa.array([None] * len(parts) + [_tally(counts)], pa.list_(pa.int64()))))

    sent = blocks.select("block", "words", "trained").mapInArrow(
        send, "bucket long, block long, words binary, trained binary")
    return sent.groupBy("bucket").applyInArrow(
        count, "bucket long, block long, words binary, ids binary, counts binary, tally array<long>")


@dataclass
class _Pairs:
    """Distinct neighbouring words of a block, grouped by the bucket that counts them."""

    pair: np.ndarray
    at: np.ndarray
    first: np.ndarray
    second: np.ndarray
    bucket: np.ndarray
    trained: np.ndarray

    @classmethod
    def of(cls, block: dict, ids: np.ndarray, common: np.ndarray, buckets: int) -> _Pairs:
        tokens, lengths = unpack(block["tokens"]), unpack(block["lengths"])
        later = np.ones(len(tokens), bool)
        later[np.cumsum(lengths) - lengths] = False
        at = np.flatnonzero(later)
        keys, pair = np.unique(tokens[at - 1] * len(ids) + tokens[at], return_inverse=True)
        first, second = np.divmod(keys, max(1, len(ids)))
        bucket = np.where(common[first], ids[second], ids[first]) % buckets
        order = np.argsort(bucket, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        learned = np.repeat(~np.array(block["held_out"], bool), lengths)[at]
        pair = place[pair]
        return cls(pair, at, first[order], second[order], bucket[order],
                   np.bincount(pair[learned], minlength=len(keys)))


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal neighbours."""
    if len(keys[0]) == 0:
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], 0)]))


def _answers(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    rows = rows.sort_by("bucket")
    return [_joined(rows[c])[0] for c in columns]


def count_pairs(blocks: DataFrame, words: DataFrame, shares: WordShares, buckets: int) -> DataFrame:
    """Table of pair counts, partitioned by their first word, with the answers to every block.

    Answers give the ``counts`` of the block's pairs. For first words with an unseen pair they
    also give how many followers were seen once, twice and so on (``seen``) and the followers'
    joint share of all tokens (``taken``). Common first words have these sums in rows of their own.
    """
    limit = shares.tokens * COMMON_SHARE

    def send(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, counts = _answers(answers, "ids", "counts")
        pairs = _Pairs.of(block.to_pylist()[0], ids, counts > limit, buckets)
        cuts = np.searchsorted(pairs.bucket, np.arange(buckets + 1))
        own = np.flatnonzero(np.diff(cuts)).tolist()
        parts = [slice(cuts[i], cuts[i + 1]) for i in own]
        runs = [_runs(pairs.first[p]) for p in parts]
        columns = {
            "first": [ids[pairs.first[p][r]] for p, r in zip(parts, runs)],
            "common": [counts[pairs.first[p][r]] > limit for p, r in zip(parts, runs)],
            "followers": [np.diff(np.append(r, p.stop - p.start)) for p, r in zip(parts, runs)],
            "second": [ids[pairs.second[p]] for p in parts],
            "second_count": [counts[pairs.second[p]] for p in parts],
            "trained": [pairs.trained[p] for p in parts],
        }
        return pa.table(dict(bucket=pa.array(own, pa.int64()),
                      block=pa.array([block["block"][0].as_py()] * len(own), pa.int64()),
                      **{k: pa.array([pack(x) for x in v], pa.binary()) for k, v in columns.items()}))

    def count(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        runs, run_cuts = _joined(rows["first"])
        size = _joined(rows["followers"])[0]
        second, cuts = _joined(rows["second"])
        words, word_of_run = np.unique(runs, return_inverse=True)
        first = np.repeat(word_of_run, size)
        seconds, code = np.unique(second, return_inverse=True)
        keys, place, pair = np.unique(first * len(seconds) + code, return_index=True,
                                      return_inverse=True)
        counts = np.bincount(pair, _joined(rows["trained"])[0], len(keys)).astype(np.int64)
        owner, known = first[place], counts > 0
        share = shares.share(_joined(rows["second_count"])[0][place])
        taken = np.bincount(owner[known], share[known], len(words))
        small = known & (counts <= LARGEST)
        seen = np.bincount(owner[small] * LARGEST + counts[small] - 1,
                           minlength=len(words) * LARGEST).reshape(-1, LARGEST)
        common = np.zeros(len(words), bool)
        common[word_of_run] = _joined(rows["common"])[0] > 0

        answers = []
        run_start = np.cumsum(size) - size
        for a, b, c, d in zip(cuts, cuts[1:], run_cuts, run_cuts[1:]):
            found = counts[pair[a:b]]
            asked = word_of_run[c:d][np.minimum.reduceat(found, run_start[c:d] - a) == 0]
            full = ~seen[word_of_run[c:d]].any(1)
            answers.append((pack(found), pack(seen[asked].ravel()), taken[asked].tobytes(), pack(full)))
        hot = np.flatnonzero(common).tolist()
        n, m = len(answers), len(hot)
        own = _runs(owner[known])
        table = [pack(x) for x in (words[owner[known][own]], np.diff(np.append(own, known.sum())),
                                   seconds[keys[known] % max(1, len(seconds))], counts[known])]
        blank = [None] * m
        return pa.table(dict(
            bucket=pa.array([bucket] * (n + 1 + m), pa.int64()),
            block=pa.array([*rows["block"].to_pylist(), None, *blank], pa.int64()),
            counts=pa.array([*(a[0] for a in answers), table[3], *blank], pa.binary()),
            seen=pa.array([*(a[1] for a in answers), None, *blank], pa.binary()),
            taken=pa.array([*(a[2] for a in answers), None, *blank], pa.binary()),
            full=pa.array([*(a[3] for a in answers), None, *blank], pa.binary()),
            first=pa.array([None] * n + [table[0], *blank], pa.binary()),
            followers=pa.array([None] * n + [table[1], *blank], pa.binary()),
            second=pa.array([None] * n + [table[2], *blank], pa.binary()),
            tally=pa.array([None] * n + [_tally(counts), *blank], pa.list_(pa.int64())),
            common=pa.array([None] * (n + 1) + [int(words[i]) for i in hot], pa.int64()),
            sums=pa.array([None] * (n + 1) + [[*map(float, seen[i]), float(taken[i])] for i in hot],
                          pa.list_(pa.float64()))))

    sent = blocks.select("block", "lengths", "tokens", "held_out").groupBy("block").cogroup(
        words.filter("block is not null").select("block", "bucket", "ids", "counts").groupBy("block")
    ).applyInArrow(send, "bucket long, block long, first binary, common binary, followers binary, "
                   "second binary, second_count binary, trained binary")
    return sent.groupBy("bucket").applyInArrow(
        count, "bucket long, block long, counts binary, seen binary, taken binary, full binary, "
        "first binary, followers binary, second binary, tally array<long>, common long, "
        "sums array<double>")


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with a model learned from those that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score`` and ``score``, the
    base-10 logarithm of the text's probability. A null or empty text is its end alone. Rows
    without an id are learned from.
    """
    blocks = stored(token_blocks(docs), "token_blocks")
    buckets = max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_TOKENS))
    words = stored(count_words(blocks, buckets), "word_counts")
    *seen, tokens, types = _summed(words)
    shares = WordShares.of(tokens, types, np.array(seen))
    pairs = stored(count_pairs(blocks, words, shares, buckets), "pair_counts")
    discounts = Discounts.of(np.array(_summed(pairs)[:LARGEST + 1]))
    sums = pairs.filter("common is not null").groupBy("common").agg(
        F.array(*(F.sum(F.col("sums")[i]) for i in range(LARGEST + 1))).alias("sums")).collect()
    common = {r["common"]: np.array(r["sums"]) for r in sums}
    limit = tokens * COMMON_SHARE

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.select(["tokens", "lengths", "held_out"]).to_pylist()[0]
        of_words = answers.filter(pc.is_valid(answers["ids"]))
        ids, counts = _answers(of_words, "ids", "counts")
        often = counts > limit
        pairs = _Pairs.of(row, ids, often, buckets)
        of_pairs = answers.filter(pc.is_valid(answers["seen"])).sort_by("bucket")
        found, small, full_runs = (_joined(of_pairs[c])[0] for c in ("counts", "seen", "full"))
        taken = np.frombuffer(b"".join(of_pairs["taken"].to_pylist()), np.float64)

        single = np.log10(shares.share(counts))
        runs = _runs(pairs.bucket, pairs.first)
        run = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(found))))
        word = pairs.first[runs]
        asked = np.minimum.reduceat(found, runs) == 0 if len(runs) else np.zeros(0, bool)
        seen = np.zeros((len(runs), LARGEST))
        seen[asked] = small.reshape(-1, LARGEST)
        joint = np.zeros(len(runs))
        joint[asked] = taken
        full = full_runs > 0
        for i in np.flatnonzero(often[word]).tolist():
            own = common[int(ids[word[i]])]
            seen[i], joint[i], full[i] = own[:LARGEST], own[LARGEST], not own[:LARGEST].any()

        # A word whose followers were all seen often frees the weight of one more token.
        whole = counts[word] + full
        freed = np.where(full, 1, discounts.freed(seen)) / np.maximum(whole, 1)
        with np.errstate(divide="ignore"):
            back = np.where(counts[word] > 0, np.log10(freed / (1 - joint)), 0)
            known = np.log10(discounts.kept(found) / np.maximum(whole, 1)[run])
        of_pair = np.where(found > 0, known, back[run] + single[pairs.second])

        token, lengths = unpack(row["tokens"]), unpack(row["lengths"])
        of_token = single[token]
        of_token[pairs.at] = of_pair[pairs.pair]
        first = np.cumsum(lengths) - lengths
        return pa.table(dict(
            doc_id=block["doc_id"].combine_chunks().flatten(),
            held_out=block["held_out"].combine_chunks().flatten(), n_tokens=pa.array(lengths),
            n_known=pa.array(np.add.reduceat((counts > 0)[token].astype(np.int64), first)),
            train_tokens=pa.array(np.full(len(lengths), tokens)),
            base_score=pa.array(np.add.reduceat(shares.base(counts)[token], first)),
            score=pa.array(np.add.reduceat(of_token, first))))

    back = words.filter("block is not null").select("block", "bucket", "ids", "counts").unionByName(
        pairs.filter("block is not null").select("block", "bucket", "counts", "seen", "taken", "full"),
        allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.select("block", "doc_id", "held_out", "lengths", "tokens").groupBy("block").cogroup(
        back.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")

"""SimHash near-duplicates found with a hierarchical index in Gray order.

Fingerprints that differ in at most ``d`` bits agree in one of ``d + 1`` blocks of bits. Every
distinct fingerprint goes, once per block, to the task that holds its block value. There the
fingerprints are sorted by Gray rank, which puts those with few differences side by side. An upper
node holds the bits that all fingerprints below it share; a search adds up the differences on its
way down and leaves a whole group as soon as they exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm import textblocks as tb
from ledgerlens.llm.components import connected_components, local_roots
from ledgerlens.llm.storage import stored

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 2, 42
FANOUT = 8
QUERIES = 1 << 14


def fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text over its lower-case word shingles, repeats included.

    A text with fewer words is one shingle; a text without words has fingerprint zero.
    """
    parts = [_block_fingerprints(b, shingle) for b in tb.text_blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _block_fingerprints(block: tb.Block, shingle: int) -> np.ndarray:
    inside = tb.SPACED[block.data]
    starts, ends, offsets = tb.spans(block, inside)
    out = np.zeros(len(offsets) - 1, np.uint64)
    if len(starts) == 0:
        return out
    # Keep the words and one space behind each: shingles are then slices.
    keep = inside.copy()
    keep[ends[ends < len(keep)]] = True
    place = np.cumsum(keep) - 1
    joined = np.where(inside, tb.LOWER[block.data], np.uint8(0x20))[keep].tobytes()
    starts, ends = place[starts], place[ends - 1] + 1

    words = np.diff(offsets)
    counts = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    filled = np.flatnonzero(counts)
    first = np.concatenate([[0], np.cumsum(counts[filled])])
    at = np.arange(first[-1]) + np.repeat(offsets[filled] - first[:-1], counts[filled])
    last = np.minimum(at + shingle, np.repeat(offsets[filled + 1], counts[filled])) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], SEED) for s, e in zip(starts[at].tolist(), ends[last].tolist())),
        np.uint64, len(at))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    ones = np.add.reduceat(bits, first[:-1], axis=0, dtype=np.int32)
    majority = 2 * ones > counts[filled][:, None]
    out[filled] = np.packbits(majority, axis=1).view(">u8")[:, 0].astype(np.uint64)
    return out


def fingerprint_rows(docs: DataFrame, text_col: str = "text",
                     shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``fingerprint`` and a unique ``row_no``.

    Row numbers depend on the partitioning: store the result before using them twice.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            marks = fingerprints(batch.column("row").field(text_col), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(marks.view(np.int64)),
                 pa.array(np.arange(number, number + batch.num_rows))],
                names=["row", "fingerprint", "row_no"])
            number += batch.num_rows

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    schema = T.StructType([*rows.schema.fields, T.StructField("fingerprint", T.LongType()),
                           T.StructField("row_no", T.LongType())])
    return rows.mapInArrow(add, schema)


def _rotated(fingerprint, bits: int):
    if bits == 0:
        return fingerprint
    return F.shiftleft(fingerprint, bits).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - bits))


def _gray_rank(value):
    """Position of a bit pattern in the Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def linked_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a - b`` that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` has one column, ``fingerprint``. Within a task a component of k fingerprints
    comes out as k - 1 links, not as all its pairs.
    """
    width = 64 // (distance + 1)
    turned = distinct.select(F.explode(F.array(*(
        F.struct(F.lit(b).alias("block"), _rotated(F.col("fingerprint"), b * width).alias("bits"))
        for b in range(distance + 1)))).alias("t")).select("t.*")
    shared = F.shiftrightunsigned("bits", 64 - width)
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (turned.repartition(parts, "block", shared)
                   .withColumn("rank", _gray_rank(F.col("bits")))
                   .sortWithinPartitions("block", "rank").select("block", "bits"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, bits in _whole_runs(batches, width):
            a, b = find_links(bits, bits >> np.uint64(64 - width) | block << np.uint64(width),
                              distance)
            root = local_roots(len(bits), a, b)
            linked = np.flatnonzero(root != np.arange(len(bits)))
            turn = block * np.uint64(width)
            back = (bits >> turn) | np.where(turn > 0, bits << (np.uint64(64) - turn), 0).astype(
                np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(back[i].view(np.int64)) for i in (linked, root[linked])],
                names=["a", "b"])

    return sorted_rows.mapInArrow(search, "a long, b long")


def _whole_runs(batches: Iterator[pa.RecordBatch], width: int):
    """Regroup sorted batches so that rows with equal block values stay together."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        block = batch.column(0).to_numpy().astype(np.uint64)
        bits = batch.column(1).to_numpy().view(np.uint64)
        if len(bits) == 0:
            continue
        key = bits >> np.uint64(64 - width)
        new = np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1
        if held:
            last_block, last_bits = held[-1][0][-1], held[-1][1][-1]
            if last_block != block[0] or last_bits >> np.uint64(64 - width) != key[0]:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held = []
        if len(new):
            held.append((block[:new[-1]], bits[:new[-1]]))
            yield tuple(np.concatenate(x) for x in zip(*held))
            held = [(block[new[-1]:], bits[new[-1]:])]
        else:
            held.append((block, bits))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def find_links(bits: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions ``i < j`` with equal ``group`` and at most ``distance`` different bits.

    ``bits`` is in Gray order and rows of one group are neighbours.
    """
    n = len(bits)
    masks, patterns = [np.full(n, ~np.uint64(0))], [bits]
    while len(masks[-1]) > FANOUT:
        first = np.arange(0, len(masks[-1]), FANOUT)
        lead = np.repeat(patterns[-1][first], FANOUT)[:len(masks[-1])]
        differ = np.bitwise_or.reduceat(lead ^ patterns[-1], first)
        mask = np.bitwise_and.reduceat(masks[-1], first) & ~differ
        patterns.append(patterns[-1][first] & mask)
        masks.append(mask)
    # Each node tests only the bits that its parent has not tested.
    own = [m & ~np.repeat(up, FANOUT)[:len(m)] for m, up in zip(masks, masks[1:])] + [masks[-1]]
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if n else group
    stop = np.append(edge[1:], n)[np.searchsorted(edge, np.arange(n), side="right") - 1]

    found_a, found_b = [], []
    seekers = np.flatnonzero(stop > np.arange(n) + 1)
    for at in range(0, len(seekers), QUERIES):
        query = seekers[at:at + QUERIES]
        level = len(masks) - 1
        node = np.tile(np.arange(len(masks[level])), len(query))
        query = np.repeat(query, len(masks[level]))
        differences = np.zeros(len(query), np.uint8)
        while True:
            span = FANOUT ** level
            near = (node * span < stop[query]) & ((node + 1) * span > query + 1)
            query, node, differences = query[near], node[near], differences[near]
            differences = differences + np.bitwise_count(
                (bits[query] ^ patterns[level][node]) & own[level][node])
            near = differences <= distance
            query, node, differences = query[near], node[near], differences[near]
            if level == 0:
                break
            level -= 1
            node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            query, differences = np.repeat(query, FANOUT), np.repeat(differences, FANOUT)
            there = node < len(masks[level])
            query, node, differences = query[there], node[there], differences[there]
        found_a.append(query)
        found_b.append(node)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def group_fingerprints(rows: DataFrame, id_col: str, distance: int = MAX_DISTANCE) -> DataFrame:
    """For every fingerprint that has company: the smallest id and the first row of its group.

    ``rows`` has ``fingerprint``, ``row_no`` and ``id_col``. Rows without an id come last.
    """
    distinct = stored(rows.groupBy("fingerprint").agg(
        F.count("*").alias("n"), F.min(id_col).alias("least_id"),
        F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                       "row_no")).alias("first")), "fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").filter(
        "n > 1 or root is not null").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least_id", "first")
    groups = members.groupBy("root").agg(F.min("least_id").alias("component_id"),
                                         F.min("first").alias("keeper"))
    return members.select("fingerprint", "root").join(groups, "root").select(
        F.col("fingerprint").alias("member"), "component_id",
        F.col("keeper.row_no").alias("keeper"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    The component is named by the smallest id that links of at most :data:`MAX_DISTANCE` bits
    reach. Null and empty texts have fingerprint zero and link like any other. Rows without an id
    take the group's id, which is null if no row of the group has one.
    """
    rows = stored(fingerprint_rows(docs.select(id_col, text_col), text_col).select(
        F.col(f"row.{id_col}").alias("doc_id"), "fingerprint", "row_no"), "fingerprint_rows")
    groups = group_fingerprints(rows, "doc_id")
    return rows.join(groups, rows["fingerprint"] == groups["member"], "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id, as it was."""
    rows = stored(fingerprint_rows(docs, text_col), "fingerprint_rows")
    groups = group_fingerprints(rows.select(F.col(f"row.{id_col}").alias("_id"), "fingerprint",
                                            "row_no"), "_id")
    return rows.join(groups, rows["fingerprint"] == groups["member"], "left").filter(
        F.col("keeper").isNull() | (F.col("keeper") == F.col("row_no"))).select("row.*")

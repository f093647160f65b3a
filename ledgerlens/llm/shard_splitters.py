"""Shards of near equal size by sampled splitters.

Rows are ordered by a hash of their text, so that equal texts are neighbours. Samples weighted by
size give the quantile boundaries of many small ranges. Ranges that turn out overfull are
subdivided: first by boundaries from samples of their own, then, where one text alone fills them,
by a hash of the row's id. Whole ranges are then dealt to the shards, largest first, and the rows
follow with all their columns.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.session import new_output_dir

SHARDS = 8
#: Ranges for each shard, samples for each range, and times the mean from which one is overfull.
RANGES, SAMPLES, OVERFULL = 32, 32, 2.0
ROUNDS = 4
TEXT_KEY, ID_KEY = "text_key", "id_key"


@dataclass
class Range:
    """Rows with keys from ``low`` up to the next range; ``parts`` subdivides a single text."""

    low: int
    size: int = 0
    rows: int = 0
    texts: int = 0
    parts: int = 1


def text_digest(text: Column) -> list[Column]:
    """``size`` and ``text_crc32`` of a text. A null text has size 1."""
    text = F.coalesce(text, F.lit(""))
    return [(F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32")]


def sized_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32``, the whole ``row``, and the hashes that order the rows."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", *text_digest(F.col("text")), F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        F.xxhash64(text).alias(TEXT_KEY), F.xxhash64(F.lit("part"), "doc_id").alias(ID_KEY))


def _range_of(lows: list[int]) -> Column:
    """Number of the range that a row's text hash falls in."""
    bounds = F.array(*(F.lit(x) for x in lows[1:])).cast("array<bigint>")
    return F.size(F.filter(bounds, lambda low: low <= F.col(TEXT_KEY)))


def _samples(rows: DataFrame, mean: float, key: Column) -> list[int]:
    """Hashes of rows drawn with a chance in proportion to their size, in order.

    A row of ``mean`` bytes is drawn once on average; larger rows count several times.
    """
    draw = F.pmod(F.xxhash64(F.lit("sample"), TEXT_KEY, ID_KEY), F.lit(1 << 30)) / float(1 << 30)
    times = F.floor(F.col("size") / mean + draw)
    drawn = rows.select(key.alias("key"), times.alias("times")).filter("times > 0")
    return sorted(k for r in drawn.groupBy("key").agg(F.sum("times").alias("n")).collect()
                  for k in [r["key"]] * int(r["n"]))


def find_ranges(rows: DataFrame, wanted: int) -> list[Range]:
    """About ``wanted`` ranges of similar size that cover all rows; single texts stay whole.

    Only samples and one row per range reach the driver.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return [Range(-(1 << 63))]
    mean = total / wanted
    keys = _samples(rows, mean / SAMPLES, F.col(TEXT_KEY))
    lows = sorted({-(1 << 63), *keys[SAMPLES::SAMPLES]})
    for _ in range(ROUNDS):
        counts = {r["range"]: r for r in rows.groupBy(_range_of(lows).alias("range")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"),
            F.min(TEXT_KEY).alias("least"), F.max(TEXT_KEY).alias("most")).collect()}
        ranges = [Range(low, *((c["size"], c["rows"], 1 + (c["least"] < c["most"]))
                               if (c := counts.get(i)) else ())) for i, low in enumerate(lows)]
        full = [i for i, r in enumerate(ranges) if r.size > OVERFULL * mean and r.texts > 1]
        if not full:
            break
        inside = rows.filter(_range_of(lows).isin(full))
        more = _samples(inside, mean / SAMPLES, F.col(TEXT_KEY))
        heavy = {k for k, n in Counter(more).items() if n >= SAMPLES // 2}
        # A text that fills half a range gets one of its own.
        added = {*more[SAMPLES // 2::SAMPLES // 2], *heavy, *(k + 1 for k in heavy if k + 1 < 1 << 63)}
        if added <= set(lows):
            break
        lows = sorted({*lows, *added})
    for r in ranges:
        r.parts = max(1, round(r.size / mean)) if r.size > OVERFULL * mean else 1
    return ranges


def deal(ranges: list[Range], shards: int) -> list[tuple[int, int, int]]:
    """``(range, part, shard)`` for all parts of all ranges: largest first, to the emptiest shard.

    The parts of a text stay together unless it alone is larger than an even share.
    """
    share = sum(r.size for r in ranges) / shards
    units = []
    for i, r in enumerate(ranges):
        if r.parts > 1 and r.size > share:
            units += [(r.size / r.parts, i, [p]) for p in range(r.parts)]
        else:
            units.append((r.size, i, list(range(r.parts))))
    filled, dealt = [0.0] * shards, []
    for size, i, parts in sorted(units, key=lambda u: (-u[0], u[1], u[2])):
        shard = min(range(shards), key=lambda s: (filled[s], s))
        filled[shard] += size
        dealt += [(i, p, shard) for p in parts]
    return dealt


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and the row's gapless ``slot`` in it to the result of :func:`sized_rows`.

    Shards have near equal bytes and equal texts share a shard, unless they alone are larger than
    an even share. Repeated rows each get a slot. An empty table stays empty.
    """
    keys = stored(rows.select("size", TEXT_KEY, ID_KEY), "shard_keys")
    ranges = find_ranges(keys, shards * RANGES)
    parts = F.element_at(F.array(*(F.lit(r.parts) for r in ranges)), F.col("range") + 1)

    def ranged(df: DataFrame) -> DataFrame:
        return df.withColumn("range", _range_of([r.low for r in ranges])).withColumn(
            "part", F.pmod(F.col(ID_KEY), parts).cast("int"))

    homes = rows.sparkSession.createDataFrame(
        deal(ranges, shards), "range int, part int, shard int")
    counts = ranged(keys).groupBy("range", "part").agg(F.count("*").alias("n")).join(
        homes, ["range", "part"])
    before = stored(counts.withColumn("before", F.sum("n").over(
        W.partitionBy("shard").orderBy("range", "part")) - F.col("n")).drop("n"), "shard_starts")
    # Partitioned and ordered like this, the rows of a shard already lie in the order of their slots.
    order = W.partitionBy("shard", "range", "part").orderBy(TEXT_KEY, ID_KEY, "doc_id")
    return ranged(rows).join(F.broadcast(before), ["range", "part"]).repartitionByRange(
        "shard", "range", "part").withColumn(
        "slot", (F.col("before") + F.row_number().over(order) - 1).cast("long")).drop(
        "range", "part", "before", TEXT_KEY, ID_KEY)


def write_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Write every ``row`` with its ``slot`` to a new table partitioned by ``shard``; return it.

    The rows of each file are in the order of their slots.
    """
    placed = assign_shards(sized_rows(docs), shards).select("row", "slot", "shard")
    path = new_output_dir(docs.sparkSession, "shards")
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)

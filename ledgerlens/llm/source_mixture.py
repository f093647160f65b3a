"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations only.

Each source has a target size, and so a rate: target over size. Every document is taken as often
as the whole part of the rate says. For the rest, documents are ranked by their random odds divided
by the odds of inclusion, and taken in this order while they fit into what the target leaves.
Ranks are first counted in bins, so that no source is ordered as a whole: only the documents of
the one bin in which its target is reached are looked at singly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

WEIGHTS = (5, 2, 1)
SHARE, MOST_COPIES = 1.5, 2.0
#: Documents of a source that share a bin of ranks, on average.
BIN_DOCUMENTS = 256
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _draw(identifier: Column, text: Column) -> Column:
    """A document's random number, the same in every run."""
    return F.xxhash64(F.lit("mixture"), identifier, text)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size``.

    Sources take the weights in turn, by code point and null last, and share ``share`` times the
    whole size. No target exceeds ``most`` times its source: the excess goes to the others by
    weight. Sources in the order of their size per weight reach this limit one after the other.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")).withColumn(
        "limit", most * F.col("source_size"))
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = W.partitionBy()
    before = F.sum("limit").over(order) - F.col("limit")
    rest = F.sum("weight").over(whole) - F.sum("weight").over(order) + F.col("weight")
    level = (share * F.sum("source_size").over(whole) - before) / rest
    leveled = weighted.withColumn("level", level)
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit") * (1 + 1e-12),
                          F.struct((F.col("limit") / F.col("weight")).alias("at"), "level"))).over(
        whole)["level"]
    return leveled.withColumn("common", common).select(
        *sizes.columns, F.least("limit", F.col("common") * F.col("weight")).alias("target"))


def _rank(draw: Column, chance: Column) -> Column:
    """Random odds divided by inclusion odds, brought from 0..infinity to 0..1."""
    uniform = (F.shiftrightunsigned(draw, 12).cast("double") + 0.5) / float(1 << 52)
    low, high = uniform * (1 - chance), (1 - uniform) * chance
    return low / (low + high)


def plan_mixture(sized: DataFrame) -> DataFrame:
    """One row per source: its ``target``, whole ``copies``, and which ranks get one more copy.

    ``sized`` has ``source, size, draw``. One more copy goes to documents in bins below ``edge``,
    and in this bin to those whose draw is in ``chosen``.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.count("*").alias("documents"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sizes).withColumn("rate", rate).select(
        "source", "source_size", "target", F.floor("rate").alias("copies"),
        (F.col("rate") - F.floor("rate")).alias("chance"),
        F.ceil(F.col("documents") / BIN_DOCUMENTS).alias("bins")), "source_targets")

    ranked = _with_ranks(sized, targets).filter("chance > 0")
    up_to = W.partitionBy("source").orderBy("bin")
    missing = F.col("target") - F.col("copies") * F.col("source_size")
    edges = (ranked.groupBy("source", "bin").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"),
        F.first("copies").alias("copies"), F.first("source_size").alias("source_size"))
        .withColumn("before", F.sum("size").over(up_to) - F.col("size"))
        .filter(F.col("before") <= missing)
        .groupBy("source").agg(F.max(F.struct("bin", (missing - F.col("before")).alias("gap")))
                               .alias("edge")).select("source", "edge.*"))
    edges = stored(edges, "mixture_edges")

    near = ranked.alias("r").join(edges.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source"))
                                  & (F.col("r.bin") == F.col("e.bin")))
    tied = near.groupBy("r.source", "e.gap", "rank", "draw").agg(F.sum("size").alias("size"))
    queue = tied.groupBy("source", "gap").agg(
        F.sort_array(F.collect_list(F.struct("rank", "draw", "size"))).alias("queue"))
    start = F.struct(F.col("gap").alias("gap"), F.array().cast("array<bigint>").alias("chosen"))
    fits = F.aggregate("queue", start, lambda had, doc: F.when(
        doc["size"] <= had["gap"], F.struct((had["gap"] - doc["size"]).alias("gap"),
                                            F.array_append(had["chosen"], doc["draw"]).alias("chosen"))
    ).otherwise(had))["chosen"]
    chosen = queue.select("source", fits.alias("chosen"))
    extra = edges.join(chosen, edges["source"].eqNullSafe(chosen["source"]), "left").select(
        edges["source"].alias("edge_source"), edges["bin"].alias("edge"), "chosen")
    return stored(targets.join(extra, F.col("source").eqNullSafe(F.col("edge_source")), "left")
                  .drop("edge_source"), "mixture_plan")


def _with_ranks(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join every document with the row of its source and find its bin of ranks."""
    own = plan.withColumnRenamed("source", "plan_source")
    joined = sized.join(own, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    return joined.withColumn("rank", _rank(F.col("draw"), F.col("chance"))).withColumn(
        "bin", F.floor(F.col("rank") * F.col("bins")))


def _taken_copies() -> Column:
    more = (F.col("bin") < F.col("edge")) | (
        (F.col("bin") == F.col("edge")) & F.array_contains("chosen", F.col("draw")))
    return F.col("copies") + F.coalesce((F.col("chance") > 0) & more, F.lit(False)).cast("long")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       _draw(F.col("doc_id"), F.col("text")).alias("draw"))


def mixture_sizes(docs: DataFrame) -> DataFrame:
    """How much of every document the mixture takes, in words.

    Returns ``doc_id, source, size, source_size, target, copies`` and ``taken``. Null texts have
    size 0. A null source is a source. Rows equal in id and text are taken equally often.
    """
    sized = stored(_sized(docs), "document_sizes")
    return _with_ranks(sized, plan_mixture(sized)).select(
        "doc_id", "source", "size", "source_size", "target", _taken_copies().alias("copies"),
        (_taken_copies() * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mixture: each row of ``docs`` as often as it is taken, as it was."""
    plan = plan_mixture(stored(_sized(docs), "document_sizes"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row")).select(
        "row", F.col("row.source").alias("source"),
        _draw(F.col("row.doc_id"), F.col("row.text")).alias("draw"))
    copies = F.array_repeat(F.lit(0), _taken_copies().cast("int"))
    return _with_ranks(rows, plan).select("row", F.explode(copies)).select("row.*")

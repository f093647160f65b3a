"""Near-duplicate vectors by an exact metric range join.

Vectors of one label are compared by cosine, which on unit vectors is a distance. Sampled pivots
divide the vectors of a label into cells. By the triangle inequality only vectors near the border
of two cells can have a partner across it; they are copied to the other cell. Every cell is then
joined on its own, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, local_roots
from ledgerlens.llm.storage import stored

LEAST_COSINE = 0.98
#: Distinct vectors for each pivot, pivots in all at most, vectors of a block at most.
CELL_VECTORS, MOST_PIVOTS, BLOCK_VECTORS = 2048, 4096, 2048
#: Room for rounding when cells are chosen; links themselves are tested exactly.
SLACK = 1e-6


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: the components as doubles in binary form.

    ``vector`` is null where the vector cannot link: its label is null, or it is null, empty, zero
    or has a null or non-finite component.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for label, value in zip(batch.column("label"), batch.column("embedding")):
                values = None
                if label.is_valid and value.is_valid and value.values.null_count == 0:
                    values = value.values.to_numpy(zero_copy_only=False).astype("<f8") + 0.0
                    if not np.isfinite(values).all() or not values.any():
                        values = None
                packed.append(None if values is None else values.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())],
                names=["vec_id", "label", "vector"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        convert, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector binary")


def _unit(packed) -> np.ndarray:
    """Unit vectors from their binary form; all have one length."""
    rows = np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(points: DataFrame) -> dict[tuple, np.ndarray]:
    """Pivots of every label and vector length, about one for :data:`CELL_VECTORS` vectors.

    Labels with few vectors need none. There are at most about :data:`MOST_PIVOTS` in all, so that
    every task can hold them.
    """
    kinds = points.groupBy("label", F.length("vector").alias("bytes")).count()
    total = points.count()
    each = max(CELL_VECTORS, -(-total // MOST_PIVOTS))
    draw = F.pmod(F.xxhash64(F.lit("pivot"), "vector"), F.lit(1 << 30)) / float(1 << 30)
    drawn = points.withColumn("bytes", F.length("vector")).join(
        kinds.filter(F.col("count") > each), ["label", "bytes"]).filter(draw < 1.0 / each)
    pivots: dict[tuple, list[bytes]] = {}
    for row in drawn.select("label", "bytes", "vector").orderBy("label", "vector").collect():
        pivots.setdefault((row["label"], row["bytes"]), []).append(bytes(row["vector"]))
    return {key: _unit(rows) for key, rows in pivots.items()}


def assign_cells(points: DataFrame, pivots: dict[tuple, np.ndarray], reach: float) -> DataFrame:
    """``point, label, bytes, cell, home, copies, vector`` for each cell that a point belongs to.

    A point is at home with its nearest pivot. For a partner within ``reach`` that is at home with
    a later pivot, the distances to both pivots differ by at most twice ``reach``; the distance to
    the plane between the pivots then is at most ``reach``.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["bytes"] = batch["vector"].map(len)
            for key, rows in batch.groupby(["label", "bytes"], sort=False):
                own = pivots.get(key)
                if own is None or len(own) < 2:
                    yield rows.assign(cell=0, home=True)
                    continue
                away = np.sqrt(np.maximum(2 - 2 * _unit(rows["vector"]) @ own.T, 0))
                home = away.argmin(1)
                nearest = away[np.arange(len(rows)), home][:, None]
                apart = np.sqrt(np.maximum(2 - 2 * own @ own.T, 0))[home]
                near = (away - nearest <= 2 * reach + SLACK) & (
                    away ** 2 - nearest ** 2 <= 2 * apart * reach + SLACK)
                near &= np.arange(len(own)) > home[:, None]
                at, cell = np.nonzero(near)
                yield rows.assign(cell=home, home=True)
                yield rows.iloc[at].assign(cell=cell, home=False)

    label = points.schema["label"].dataType.simpleString()
    return points.select("point", "label", "copies", "vector").mapInPandas(
        place, f"point long, label {label}, copies long, vector binary, bytes int, cell int, "
        "home boolean")


def link_block(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """``point, links, root`` of the points of one block that have a partner in it.

    A block of two chunks compares one with the other only, as each chunk has a block of its own.
    """
    unit, home, own = _unit(rows["vector"]), rows["home"].to_numpy(), rows["own"].to_numpy()
    first, second = rows["first"].iat[0], rows["second"].iat[0]
    left = right = np.flatnonzero(own == first)
    near = far = unit[left]
    if first != second:
        right = np.flatnonzero(own == second)
        far = unit[right]
    a, b = np.nonzero(near @ far.T >= least_cosine)
    once = a < b if first == second else slice(None)
    a, b = left[a[once]], right[b[once]]
    known = home[a] | home[b]
    a, b = a[known], b[known]
    root = local_roots(len(rows), a, b)
    point, copies = rows["point"].to_numpy(), rows["copies"].to_numpy()
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    linked = np.flatnonzero(links)
    return pd.DataFrame({"point": point[linked], "links": links[linked], "root": point[root[linked]]})


def join_cells(cells: DataFrame, least_cosine: float) -> DataFrame:
    """``point, links, root`` of every point with a partner in a block of a cell.

    A cell with more than :data:`BLOCK_VECTORS` points is cut into chunks, and every two chunks
    make a block. ``links`` counts the partners' copies; ``root`` connects the block's points.
    """
    keys = ["label", "bytes", "cell"]
    chunks = cells.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("chunks"))
    split = cells.join(chunks, keys).withColumn("own", F.pmod(F.xxhash64("point"), "chunks").cast("int"))
    blocks = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        *keys, "point", "copies", "vector", "home", "own", F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"))

    return blocks.groupBy(*keys, "first", "second").applyInPandas(
        lambda rows: link_block(rows, least_cosine), "point long, links long, root long")


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` and ``kept`` for every row of ``vectors``.

    Equal vectors are joined once and counted as often as they occur. A vector that cannot link
    (see :func:`valid_vectors`) and one without partners are components of their own. Vectors of
    different lengths have no cosine and never link.
    """
    rows = stored(valid_vectors(vectors), "vectors")
    points = stored(rows.filter("vector is not null").groupBy("label", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")).withColumn(
        "point", F.monotonically_increasing_id()), "points")
    reach = float(np.sqrt(2 - 2 * least_cosine))
    cells = stored(assign_cells(points, choose_pivots(points), reach), "cells")
    links = stored(join_cells(cells, least_cosine), "links")
    roots = connected_components(links.select(F.col("point").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    members = points.join(counts, "point", "left").join(
        roots.withColumnRenamed("node", "point"), "point", "left").withColumn(
        "root", F.coalesce("root", "point"))
    components = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = members.join(components, "root").select(
        "label", "vector", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))

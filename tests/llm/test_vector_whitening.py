"""Whitening against numpy on the same grid."""

import numpy as np
import pytest

from ledgerlens.llm import vector_whitening
from ledgerlens.llm.vector_whitening import on_grid, whiten

SCHEMA = "vec_id long, embedding array<float>, component int"


def test_matches_numpy_with_copies_and_a_constant_dimension(spark, rng, monkeypatch):
    monkeypatch.setattr(vector_whitening, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(vector_whitening, "BLOCKS_PER_TASK", 2)
    vectors = np.float32(rng.normal(size=(150, 6)) * [9, 5, 3, 2, 1, 0] + [0, 0, 50, 0, 0, 7])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), 2) for i in range(60)]
    bad = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0]]
    rows += [(2000 + i, v, 3) for i, v in enumerate(bad)]
    found = whiten(on_grid(spark.createDataFrame(rows, SCHEMA).repartition(5))).toPandas()
    assert set(found["vec_id"]) == {r[0] for r in rows if r[0] < 2000}
    assert found["component"].value_counts().to_dict() == {c: 210 for c in range(1, 7)}

    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, centre = len(distinct), distinct.mean(0)
    variance, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for c, part in found[found["vec_id"] < 150].sort_values("vec_id").groupby("component"):
        if c == 6:
            assert part["whitened"].isna().all() and (part["explained"] == 0).all()
            continue
        expected = (x - centre) @ axes[:, -c] / np.sqrt(variance[-c])
        sign = np.sign(expected @ part["whitened"].to_numpy())
        np.testing.assert_allclose(part["whitened"] * sign, expected, atol=1e-8)
        np.testing.assert_allclose(part["explained"], variance[-c] / variance.sum(), rtol=1e-9)
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    sums = distinct.sum(0).tolist()
    expected = {i: sum((n * int(a) - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {i: int(d) for i, d in zip(found["vec_id"], found["deviation"]) if i < 150} == expected


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [0.5, 2.0], 0), (1, [0.5, 2.0], 0)]])
def test_tables_without_variance(spark, rows):
    found = whiten(on_grid(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == (4 if len(rows) == 2 else 0)
    assert all(r["whitened"] is None and r["deviation"] == 0 for r in found)

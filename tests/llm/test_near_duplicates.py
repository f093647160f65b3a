"""Near-duplicate documents and vectors against brute force over all pairs."""

import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
import xxhash

from ledgerlens.llm import metric_join, simhash_dedup


def _fingerprint(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(n, linked):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _smallest_ids(ids, root):
    groups = {}
    for i, r in zip(ids, root):
        groups.setdefault(r, []).append(i)
    return [min((i for i in groups[r] if i is not None), default=None) for r in root]


def _key(row):
    return tuple((x is None, x or 0) for x in row)


def test_links_in_gray_order_match_all_pairs(rng):
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.uint64(1) << np.uint64(b) for b in rng.integers(0, 64, 600)]
    bits = np.unique([base[i % 40] ^ flips[i] ^ (flips[-i] if i % 3 else np.uint64(0))
                      for i in range(600)])
    a, b = simhash_dedup.find_links(bits, np.zeros(len(bits), np.int64), 2)
    found = {(int(min(p)), int(max(p))) for p in zip(a, b)}
    expected = {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits))
                if (int(bits[i]) ^ int(bits[j])).bit_count() <= 2}
    assert found == expected and len(a) == len(expected)


def test_documents_match_all_pairs(spark, rng, odd_docs):
    # Made-up texts; some differ from another in one word only.
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 500, rng.integers(100, 400))) for _ in range(60)]
    texts += [t.replace(" w7", " W8", 1) for t in texts[:30]] + texts[:10]
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    rows = docs.collect()
    prints = [_fingerprint(r["text"]) for r in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i)
              if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = zip([r["doc_id"] for r in rows], [f"{p:016x}" for p in prints],
                   _smallest_ids([r["doc_id"] for r in rows], _components(len(rows), linked)))
    got = [tuple(r) for r in simhash_dedup.near_duplicates(docs).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_one_row_of_each_group_stays_as_it_was(odd_docs):
    kept = simhash_dedup.drop_near_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    rows = kept.collect()
    ids = [r["doc_id"] for r in rows]
    assert ids.count(1) == 1 and 5 in ids and len(rows) == len(set(
        r["component_id"] for r in simhash_dedup.near_duplicates(odd_docs).collect()))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_dedup.near_duplicates(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert metric_join.link_vectors(vectors).count() == 0


def test_vectors_match_all_pairs(spark, rng, monkeypatch):
    monkeypatch.setattr(metric_join, "CELL_VECTORS", 25)
    monkeypatch.setattr(metric_join, "BLOCK_VECTORS", 16)
    centres = rng.standard_normal((12, 8))
    rows = [(i, int(i % 2), [float(x) for x in centres[i % 12] + rng.standard_normal(8) * 0.15])
            for i in range(400)]
    rows += [(400 + i, 0, rows[0][2]) for i in range(30)]
    rows += [(500, None, rows[0][2]), (501, 0, None), (502, 0, [0.0] * 8), (503, 0, []),
             (504, 0, [float("nan")] * 8), (505, 0, [1.0, None]), (506, 0, [1.0, 2.0]), (None, 0, rows[0][2])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(3)
    rows = frame.collect()

    def unit(r):
        v = r["embedding"]
        if r["label"] is None or not v or None in v or not np.isfinite(v).all() or not any(v):
            return None
        return np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64))

    units = [unit(r) for r in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i)
              if units[i] is not None and units[j] is not None and rows[i]["label"] == rows[j]["label"]
              and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.98]
    counts = np.bincount([x for p in linked for x in p], minlength=len(rows))
    ids = [r["vec_id"] for r in rows]
    smallest = _smallest_ids(ids, _components(len(rows), linked))
    expected = [(i, int(c), s, i == s) for i, c, s in zip(ids, counts, smallest)]
    got = [tuple(r) for r in metric_join.link_vectors(frame).collect()]
    assert len(linked) > 500
    assert sorted(got, key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("chunks", [1, 2])
def test_chunks_of_a_block_are_compared_with_each_other_only(rng, chunks):
    # A quarter of the vectors are made up; the others are close to them.
    n = 1000
    vectors = rng.standard_normal((n // 4, 8))[np.arange(n) % (n // 4)] + rng.standard_normal((n, 8)) * 0.1
    rows = pd.DataFrame({
        "vector": [v.tobytes() for v in vectors], "point": np.arange(n) * 3, "copies": rng.integers(1, 4, n),
        "home": rng.random(n) < 0.6, "own": np.arange(n) * 4 // n % chunks, "first": 0, "second": chunks - 1})
    tracemalloc.start()
    got = metric_join.link_block(rows, 0.98)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    home, own = rows["home"].to_numpy(), rows["own"].to_numpy()
    linked = [(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.98))
              if i != j and (home[i] or home[j]) and (chunks == 1 or own[i] != own[j])]
    links, root = np.zeros(n, int), np.array(_components(n, linked))
    for i, j in linked:
        links[i] += rows["copies"][j]
    at = np.flatnonzero(links)
    assert len(at) > 100
    assert got.to_numpy().tolist() == np.stack([3 * at, links[at], 3 * root[at]], 1).tolist()
    if chunks == 2:
        assert peak < n * n * 8  # the cosines of all pairs

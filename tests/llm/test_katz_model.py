import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from ledgerlens.llm import katz_model as km


def explicit_scores(docs):
    """The same model over dictionaries, one document at a time."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + [None]) for i, t in docs]
    held = [i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in texts]
    learned = [t for (_, t), h in zip(texts, held) if not h]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))
    total = sum(words.values())
    shares = km.WordShares.of(total, len(words), np.bincount(list(words.values()), minlength=99)[1:7])
    discounts = km.Discounts.of(np.bincount(list(pairs.values()), minlength=99)[1:7])
    followers = defaultdict(dict)
    for (a, b), n in pairs.items():
        followers[a][b] = n

    def single(w):
        return float(shares.share(np.array([words[w]]))[0])

    def pair(a, b):
        own = followers.get(a)
        if not own:
            return single(b)
        count = sum(own.values()) + all(n > km.LARGEST for n in own.values())
        kept = {w: float(discounts.kept(np.array([n]))[0]) / count for w, n in own.items()}
        if b in own:
            return kept[b]
        return (1 - sum(kept.values())) / (1 - sum(map(single, own))) * single(b)

    def score(t):
        return np.log10(single(t[0])) + sum(np.log10(pair(a, b)) for a, b in zip(t, t[1:]))

    after = sum(pair("w1", w) for w in words) + pair("w1", "never seen")
    return [(i, h, len(t), score(t)) for (i, t), h in zip(texts, held)], after


@pytest.mark.parametrize("share", [1 / 4096, 1 / 50])
def test_scores_match_the_explicit_model(spark, rng, monkeypatch, share):
    monkeypatch.setattr(km, "BUCKET_TOKENS", 700)
    monkeypatch.setattr(km, "COMMON_SHARE", share)
    # Made-up texts whose words follow a power law; the last rows are odd ones.
    docs = [(i, " ".join(f"W{min(int(x), 300)}" for x in rng.zipf(1.5, rng.integers(0, 60))))
            for i in range(200)]
    docs += [(None, "w1 w2"), (7, None), (7, None), (301, " \n "), (302, "unseen words only é")]
    expected, total = explicit_scores(docs)
    assert total == pytest.approx(1, abs=1e-9)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = km.score_documents(frame).toPandas()
    key = lambda r: (r[0] is None or r[0] != r[0], r[0] or 0, r[3])
    rows = sorted(zip(got.doc_id, got.held_out, got.n_tokens, got.score), key=key)
    for a, b in zip(sorted(expected, key=key), rows, strict=True):
        assert tuple(a[1:3]) == tuple(b[1:3])
        assert a[3] == pytest.approx(b[3], abs=1e-8)


def test_empty_table(spark):
    assert km.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_odd_rows(odd_docs):
    rows = km.score_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(np.isfinite(r["score"]) and r["score"] <= 0 for r in rows)


def test_counts_and_base_score_match_plain_counting(spark, rng):
    texts = {i: " ".join(f"W{w}" for w in rng.zipf(1.5, int(rng.integers(0, 40))) if w < 500) for i in range(300)}
    texts |= {900: None, 901: "", 902: "NEVER seen\x0bbefore  Ünder É é w1"}
    found = km.score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5))
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None] for i, text in texts.items()}
    counts = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for t in own)
    n, v = sum(counts.values()), len(counts)
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert abs(r["base_score"] - sum(log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)) < 1e-6

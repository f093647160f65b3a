"""Runs of repeated passages against a search of all periods, in one tile and in many."""

import pyarrow as pa
import pytest

from ledgerlens.llm.periodic_runs import drop_repeats, solve_texts
from ledgerlens.llm.queries import repeated_passages


def plain_runs(words):
    """All runs by start and period, trying every period from the shortest."""
    runs = []
    for q in range(1, len(words) // 3 + 1):
        first = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and first is None:
                first = i
            elif not same and first is not None:
                length = i - first + q
                inside = any(s <= first and first + length <= s + n for s, n, _ in runs)
                if length >= max(24, 3 * q) and not inside:
                    runs.append((first, length, q))
                first = None
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_text(rng, n):
    """Random words with passages that are repeated, some of them inside others."""
    words = []
    while len(words) < n:
        passage = [f"w{i}" for i in rng.integers(0, rng.choice([1, 2, 3, 500]), rng.integers(1, 60))]
        words += (passage * int(rng.integers(1, 9)))[:int(rng.integers(1, 200))]
        if len(words) > 90 and rng.random() < 0.2:
            words += words[-int(rng.integers(30, 90)):] * 3
    return rng.choice([" ", "\n", "\t  "]).join(words[:n])


@pytest.mark.parametrize("one_tile_bytes", [1 << 17, 0])
def test_matches_plain_search(spark, rng, one_tile_bytes):
    texts = {i: made_up_text(rng, int(rng.integers(1, 700))) for i in range(120)}
    texts |= {900: "one " * 600, 901: " ".join(f"{i % 190}" for i in range(640)), 902: None, 903: "", 904: " \n"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in drop_repeats(docs, one_tile_bytes, tile_words=64).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = (text or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in found[doc_id]["runs"] or []] == runs, doc_id
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[doc_id]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_a_long_text_gives_the_same_in_tiles(spark, rng):
    text = " ".join(made_up_text(rng, 3000) for _ in range(20))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    whole = drop_repeats(docs, one_tile_bytes=1 << 30).collect()
    assert len(whole) == 2 and drop_repeats(docs, one_tile_bytes=1000, tile_words=256).collect() == whole


def test_texts_solved_together_do_not_touch(rng):
    # Made-up texts: equal neighbours would be one long run if they were read as one text.
    texts = ["a b c d e f g h " * 2] * 9 + ["", " x "] + [made_up_text(rng, 200) for _ in range(20)] * 2
    runs, kept = solve_texts(pa.array(texts))
    alone = [solve_texts(pa.array([t])) for t in texts]
    assert runs.to_pylist() == [r.to_pylist()[0] for r, _ in alone]
    assert kept.to_pylist() == [k.to_pylist()[0] for _, k in alone]
    assert runs.to_pylist()[:11] == [[]] * 11 and any(runs.to_pylist())


def test_digests_of_odd_rows(spark, odd_docs):
    rows = repeated_passages(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    long = next(r for r in rows if r["doc_id"] == 7)
    assert [long[c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 0, 5000, 1, 5_000_000]
    assert all(r["runs_sha256"] and r["collapsed_sha256"] for r in rows)
    assert repeated_passages(odd_docs.limit(0)).count() == 0

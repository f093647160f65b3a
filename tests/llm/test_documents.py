"""Quality rules, languages, licences, shards, mixtures and packing on small made-up documents."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import (
    language_spans,
    length_packing,
    licence_scan,
    quality_rules,
    shard_splitters,
    source_mixture,
)

TEXTS = ["", None, " \n\t", "a b", "x\nx\nx\n\n y\n y", "a b c d e f g h a b c d e f g h i", "é ü\xa0z",
         "!" * 3000, "w " * 5000]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rule_counts_match_plain_counting():
    counts = quality_rules.rule_counts(pa.array(TEXTS, pa.string()))
    for i, text in enumerate(TEXTS):
        words = _words(text)
        lines = [x for x in (text or "").split("\n") if _words(x)]
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        covered = {k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1
                   for k in range(j, j + 8)}
        assert [int(counts[c][i]) for c in quality_rules.COUNTS[:5]] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered)]


def test_forest_rejects_junk_and_keeps_prose(spark, rng):
    def prose(i):
        return " ".join("".join(rng.choice(list("aeioustrnl"), rng.integers(2, 9))) for _ in range(80)) + f" {i}."

    docs = [(i, prose(i) if i % 8 else re.sub(r"(\w+)", r"\1### $$$", prose(i))) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(0, 200)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.score_quality(frame, labels).collect()}
    unseen = range(200, 400)
    assert np.mean([kept[i] == (i % 8 > 0) for i in unseen]) > 0.97


def test_forest_sees_few_symbols(spark, rng):
    """Made-up junk: prose with a sign after every fifth word, 4 % of its characters."""
    def text(i):
        words = ["".join(rng.choice(list("aeioustrnl"), rng.integers(2, 9))) for _ in range(80)]
        return " ".join(w + "#" * (i % 8 == 0 and j % 5 == 0) for j, w in enumerate(words))

    frame = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.score_quality(frame, labels).collect()}
    assert np.mean([kept[i] for i in range(200, 400) if i % 8]) > 0.97
    assert not any(kept[i] for i in range(200, 400, 8))


def test_odd_documents_pass_the_rules(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_rules.score_quality(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["base_failed"] and not r["kept"] for r in rows if r["n_words"] < 20)
    good = quality_rules.keep_good_documents(odd_docs, labels)
    assert good.schema == odd_docs.schema and good.count() == sum(r["kept"] for r in rows)


LANGUAGES = {"en": "the house and the garden with many old trees", "de": "das haus und der garten mit alten bäumen",
             "ru": "дом и сад со старыми деревьями"}


def test_languages_and_spans(spark, rng):
    rows = [(i, " ".join(rng.choice(LANGUAGES[k].split(), 30)), k)
            for i in range(240) for k in [list(LANGUAGES)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_spans.fit_languages(docs)
    found = language_spans.identify_languages(docs, model).collect()
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] for r in found)
    mixed = " ".join([LANGUAGES["en"]] * 3 + [LANGUAGES["de"]] * 4 + [LANGUAGES["ru"]])
    names, shares, spans = language_spans.label_texts(pa.array([mixed, None, "12 !", "漢字"]), model)
    assert names[:3] == ["de", "und", "und"] and 0 < shares[0] < 1 and shares[1] == 0
    assert [s["lang"] for s in spans.to_pylist()[0]] == ["en", "de", "ru"]


def test_signs_do_not_decide_the_language():
    texts = [LANGUAGES["en"], " « ".join(LANGUAGES["de"].split())]
    model = language_spans.LanguageModel(texts * 50, ["en", "de"] * 50)
    names, shares, spans = language_spans.label_texts(pa.array(["the old « trees", "« the"]), model)
    assert names == ["en", "en"] and shares.tolist() == [1, 1]
    assert [[s["lang"] for s in own] for own in spans.to_pylist()] == [["en"], ["en"]]


def test_letters_are_those_of_unicode():
    model = language_spans.LanguageModel(["the old house and the trees", "das alte haus und die bäume"], ["en", "de"])
    without = ["१२३", "٣٤٥", "½ ² ①", "🙂 — «»", "\u0301"]
    letters = ["𐐨𐐩", "𠀀", "々", "ⁿ", "ß"]
    names, _, _ = language_spans.label_texts(pa.array(without + letters), model)
    assert names[:5] == ["und"] * 5 and set(names[5:]) <= {"en", "de"}
    everything = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000, 7)]))
    data = np.frombuffer(everything.encode(), np.uint8)
    points = language_spans._code_points(data, np.flatnonzero(data >= 0xC2))
    assert points.tolist() == list(map(ord, everything))


def test_best_path_matches_exhaustive_search(rng):
    lengths = [0, 1, 6, 3, 0, 7]
    offsets = np.append(0, np.cumsum(lengths))
    scores = rng.standard_normal((offsets[-1], 3)).astype(np.float32)
    labels = language_spans.best_path(scores, offsets, 0.7)
    for a, b in zip(offsets, offsets[1:]):
        def value(path):
            own = sum(scores[a + i, k] for i, k in enumerate(path))
            return own - 0.7 * sum(x != y for x, y in zip(path, path[1:]))
        best = max((value(np.unravel_index(i, (3,) * (b - a))) for i in range(3 ** (b - a))), default=0)
        assert value(labels[a:b]) == pytest.approx(best, abs=1e-5)


def test_odd_documents_have_a_language(odd_docs):
    model = language_spans.fit_languages(odd_docs)
    rows = language_spans.identify_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert language_spans.keep_identified(odd_docs, model).schema == odd_docs.schema
    empty = odd_docs.filter("false")
    assert language_spans.identify_languages(empty, language_spans.fit_languages(empty)).count() == 0


def test_texts_in_three_languages_are_kept(spark):
    texts = list(LANGUAGES.values())
    model = language_spans.LanguageModel(texts * 50, list(LANGUAGES) * 50)
    mixed = " ".join([texts[0]] * 4 + [texts[1]] * 4 + [texts[2]] * 4)
    assert language_spans.label_texts(pa.array([mixed]), model)[1][0] < 0.5
    docs = spark.createDataFrame([(1, mixed), (2, "12 !"), (3, None)], "doc_id long, text string")
    assert [r["doc_id"] for r in language_spans.keep_identified(docs, model).collect()] == [1]
    unlabelled = language_spans.LanguageModel([], [])
    assert language_spans.keep_identified(docs, unlabelled).count() == 3


def test_licence_phrases_match_plain_search(spark, odd_docs):
    texts = ["Under the MIT License, under the mit-license.", "x apache license version 2", "CC BY-NC",
             "under the mit\nlicence", "a GNU General Public License b", None, "mit license under the"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(
        [(50 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = sorted((r for r in licence_scan.scan_licences(docs).collect() if (r["doc_id"] or 0) >= 50),
                  key=lambda r: r["doc_id"])
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows] == [
        (8, 2, 0, 4, "mit"), (5, 1, 1, 1, "apache-2"), (3, 1, 0, 0, "cc-by-nc"), (4, 0, None, None, ""),
        (6, 0, None, None, ""), (0, 0, None, None, ""), (4, 0, None, None, "")]
    assert [r["labels"] for r in rows] == ["mit", "apache-2", "cc-by-nc", "", "gpl", "", ""]


@pytest.mark.parametrize("copies", [0, 900])
def test_shards_are_even_and_gapless(spark, rng, odd_docs, copies):
    rows = [(i, "x" * int(rng.integers(1, 400))) for i in range(1000)]
    rows += [(2000 + i, "the same text " * 20) for i in range(copies)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    placed = shard_splitters.assign_shards(shard_splitters.sized_rows(docs)).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == docs.count() and len(sizes) == 8
    assert sizes.max() - sizes.min() <= 0.1 * sizes.mean() + 25_001
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    if not copies:
        assert placed.groupby("text_crc32")["shard"].nunique().max() == 1


def test_shards_hold_whole_rows(odd_docs):
    table = shard_splitters.write_shards(odd_docs, 3)
    assert sorted(map(str, table.select("row.*").collect())) == sorted(map(str, odd_docs.collect()))
    files = {}
    for r in table.selectExpr("_metadata.file_path as file", "slot").collect():
        files.setdefault(r["file"], []).append(r["slot"])
    assert all(slots == sorted(slots) for slots in files.values())


def test_shards_of_an_empty_table(odd_docs):
    assert shard_splitters.assign_shards(shard_splitters.sized_rows(odd_docs.filter("false"))).count() == 0


def _targets(sizes):
    """Share 150 % by weight; cut targets at twice the source and share what is over anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        for s in over or free:
            target[s] = 2 * sizes[s] if over else level * weight[s]
        if not over:
            break
        free -= over
        rest -= sum(target[s] for s in over)
    return target


def test_mixture_reaches_its_targets(spark, rng, odd_docs):
    rows = [(i, "w " * int(rng.integers(0, 300)), [None, "a", "b", "ä", "c", "a", "a"][i % 7])
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mixture.mixture_sizes(docs).toPandas()
    again = source_mixture.mixture_sizes(docs.repartition(5)).toPandas()
    key = ["doc_id"]
    assert got.sort_values(key)["taken"].tolist() == again.sort_values(key)["taken"].tolist()
    got["source"] = got["source"].where(got["source"].notna(), None)
    sizes = {s: int(got["size"][[x == s for x in got["source"]]].sum()) for s in {r[2] for r in rows}}
    expected = _targets(sizes)
    for s in sizes:
        own = got[[x == s for x in got["source"]]]
        assert own["target"].iat[0] == pytest.approx(expected[s])
        assert abs(own["taken"].sum() - expected[s]) <= 300
    assert (got["taken"] <= 2 * got["size"]).all()

    mixed = source_mixture.mix_documents(odd_docs)
    assert mixed.schema == odd_docs.schema
    copies = source_mixture.mixture_sizes(odd_docs).agg({"copies": "sum"}).first()[0]
    assert mixed.count() == copies
    assert source_mixture.mixture_sizes(odd_docs.filter("false")).count() == 0


def test_packing_places_every_token_once(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], length_packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's 2024: <|endoftext|> don't ＡＢＣ ǅ İstanbul ñandú x² 12½ a\x85b a\xa0b ﬁ", "é x", "naïve café",
             "a" * 3000, *["one two"] * 2500]
    docs = odd_docs.filter("doc_id > 1").select("doc_id", "text").union(spark.createDataFrame(
        [(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = length_packing.pack_documents(docs).collect()
    whole = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
             for r in docs.collect()}
    pieces = {}
    for r in rows:
        ids = whole[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids"] == ids and r["doc_tokens"] == len(whole[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        pieces.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, whole.values()))
    for own in pieces.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 2048
    assert sorted(pieces) == list(range(len(pieces)))
    assert length_packing.pack_documents(docs.filter("false")).count() == 0


def test_pipeline_windows_have_their_tokens(spark, odd_docs):
    packed = corpus_pipeline.pack_windows(spark, odd_docs, "")
    assert all(len(r["ids"]) == r["length"] for r in packed.select("ids", "length").collect())


def test_packing_handles_single_tokens():
    lengths = [1] * 5000 + [700] * 3 + [2048] * 2 + [1500] * 4
    pieces = [length_packing.Piece(i, 0, n, np.full(n, i)) for i, n in enumerate(lengths)]
    sequences, rest = length_packing.pack_pieces(pieces)
    placed = np.concatenate([p.ids for own in [*sequences, rest] for p in own])
    assert (np.bincount(placed) == lengths).all()
    assert {sum(len(p.ids) for p in own) for own in sequences} <= set(length_packing.TIERS)
    assert sum(len(p.ids) for p in rest) < 2048


def test_tiers_give_short_documents_short_contexts(rng):
    lengths = np.minimum(1 + rng.exponential(300, 6000).astype(int), 2048).tolist()
    full, rest = length_packing.fill_tiers(lengths)
    assert sorted(i for own in [*full, rest] for i in own) == list(range(6000))
    assert {sum(lengths[i] for i in own) for own in full} == set(length_packing.TIERS)
    assert len(rest) < 600
    one_tier, _ = length_packing.fill_tiers(lengths, (2048,))
    assert {sum(lengths[i] for i in own) for own in one_tier} == {2048}

    def context(sequences):
        return np.mean([sum(lengths[j] for j in own) for own in sequences for i in own if lengths[i] <= 512])

    assert context(full) < context(one_tier)


def test_sizes_and_checksums_match_plain_values(spark, odd_docs):
    rows = odd_docs.select("text", *shard_splitters.text_digest(F.col("text"))).collect()
    for r in rows:
        raw = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))

"""Mixing, packing, sharding, classifying, URL rules and vector search. All rows are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payweave.llm import mixing, neighbours, packing, quality, sharding, toxicity, url_filter

SCHEMA = "doc_id long, text string, source string, shard string, copy string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 9))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(5, 90))), rng.choice("aaabcdef"), "x", "x", "x")
            for i in range(900)]
    rows += [(900, None, None, None, None, None), (901, "", "a", "", "", ""), rows[0], (902, "é" * 9000, "b", "x", "x", "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_mix_reaches_its_shares(docs):
    mix = mixing.mix_sources(docs.where("doc_id < 900"), {"a": 0.2, "b": 0.5}, epochs=4)
    sizes = {r[0]: r[1] for r in mix.groupBy("source").agg(F.sum(F.octet_length("text"))).collect()}
    total = sum(sizes.values())
    assert abs(sizes["a"] / total - 0.2) < 0.05 and abs(sizes["b"] / total - 0.5) < 0.05
    assert set(mix.columns) == set(docs.columns)
    copies = defaultdict(list)
    for r in mix.where("doc_id > 0").collect():
        copies[r.doc_id].append(r["copy"])
    assert all(sorted(c) == list(range(len(c))) for c in copies.values())


def test_packing_is_whole_and_free_of_conflicts(docs):
    pieces = packing.pack(docs, capacity=600, window=200).collect()
    bins, texts = defaultdict(list), defaultdict(dict)
    for p in pieces:
        bins[p.bin_id].append(p)
        texts[p.doc_id][p.piece] = p.text
    assert all(sum(p.n_bytes + 1 for p in b) <= 600 for b in bins.values())
    assert all(max(Counter(p.source for p in b if p.source).values(), default=1) == 1 for b in bins.values())
    want = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {i: "".join(t[k] for k in sorted(t)) for i, t in texts.items()} == want


def test_long_texts_close_a_window(docs):
    bins = defaultdict(set)
    for p in packing.pack(docs, capacity=600, window=200, window_bytes=1).where("n_bytes > 0").collect():
        bins[p.bin_id].add(p.doc_id)
    assert all(len(ids) == 1 for ids in bins.values())
    assert set().union(*bins.values()) == {r.doc_id for r in docs.where("text <> ''").collect()}


def test_best_fit_takes_the_tightest_compatible_bin():
    items = [(7, "a", 1), (6, "b", 2), (3, "a", 3), (3, "c", 2), (2, "d", 4)]
    assert packing.best_fit(items, 10) == [0, 1, 1, 0, 2]


def test_shards_hold_every_row_once_without_gaps(docs, tmp_path):
    written = sharding.with_slots(sharding.write_shards(docs, str(tmp_path / "out"), shards=4, bucket_bytes=20_000))
    rows = written.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4


def test_one_more_shard_only_takes_rows(docs):
    moved = docs.select(sharding.shard_of(7, 1).alias("a"), sharding.shard_of(8, 1).alias("b")).where("a != b").collect()
    assert moved and {r.b for r in moved} == {7}


def test_classifiers_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")
    for scored, label in ((quality.quality_job, "quality"), (toxicity.toxicity_job, "toxic")):
        held = scored(spark, folder).where("held_out").join(labels, "doc_id").collect()
        assert sum(r.predicted == r[label] for r in held) >= 0.9 * len(held)
        for value in (0, 1):
            found = [r.predicted == value for r in held if r[label] == value]
            assert sum(found) >= 0.8 * len(found) > 0, (label, value)


def test_classifiers_on_odd_input(spark, docs):
    no_labels = spark.createDataFrame([], "doc_id long, label int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert score(docs, no_labels).where("score between 0 and 1").count() == docs.count()
        assert score(docs.limit(0), no_labels).count() == 0


def test_toxic_runs_match_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(50):
        gains = np.where(rng.random(30) < 0.4, rng.random(30) * 2, 0)
        places = np.flatnonzero(gains > toxicity.GAP)
        runs = toxicity.best_runs(places, gains[places])
        scores = np.where(gains > toxicity.GAP, gains, 0) - toxicity.GAP
        best = max((scores[a:b].sum() for a in range(30) for b in range(a + 1, 31)), default=0)
        assert not len(places) or abs(max(r[2] for r in runs) - best) < 1e-9
        assert all(abs(scores[a:b + 1].sum() - s) < 1e-9 for a, b, s in runs)


def test_url_rules(spark):
    urls = ["https://a.Example.COM/en/x?q", "http://www.example.com/en/1", "http://b.com", "x://c.net/fr/#a", None, "no",
            "http://evilexample.com/en/", "http://d.org/a?b=1&c=2"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), url_filter.RULES)
    rules = {r.page_id: (r.host, r.path, r.rule) for r in found.collect()}
    assert rules == {0: ("a.example.com", "/en/x", "example.com/en/"), 1: ("www.example.com", "/en/1", "www.example.com/en/"),
                     2: ("b.com", "", None), 3: ("c.net", "/fr/", "net/fr/"), 4: ("", "", None), 5: ("", "", None),
                     6: ("evilexample.com", "/en/", "com/"), 7: ("d.org", "/a", None)}
    assert {r.verdict for r in found.collect()} <= {"allow", "block"}


def test_suffixes_with_blocked_labels_only_are_not_blocked_as_a_whole(spark):
    rules = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "com/offers/"), url_filter.Rule("block", "moc/ne/")]
    # Suffixes of the same letters, so that no other feature of a URL gives them away.
    rng = random.Random(7)
    urls = [f"http://{''.join(rng.choices('abcdefghijklmnop', k=8))}.{place}/{rng.randint(100, 999)}{end}" for _ in range(150)
            for place, end in [(p, "") for p in ("com/en", "moc/ne", "moc/en", "ocm/en")]
            + [(f"{p}/offers", "?a=1&b=2&c=3") for p in ("com", "moc", "ocm")]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    blocked = defaultdict(list)
    for r in url_filter.judge_urls(pages, rules).where("rule is null").collect():
        blocked[r.host[-3:], r.path.split("/")[1]].append(r.verdict == "block")
    shares = {k: np.mean(v) for k, v in blocked.items()}
    assert shares["moc", "en"] < 0.5 and shares["ocm", "en"] < 0.5
    assert shares["moc", "offers"] > 0.9 and shares["ocm", "offers"] > 0.9
    blocks = url_filter.judge_urls(pages, rules[2:]).where("rule is null and verdict = 'block'")
    assert blocks.isEmpty()


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 16))
    points[40:80] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16), (2400, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), most=300).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 1500, 50))
    hits = 0
    for q, ids in found.items():
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), far))[:10]) & set(ids))
    assert hits >= 0.9 * 10 * len(found)
    assert found[50] == [3, *range(40, 49)]


def test_queries_with_few_vectors_in_reach_still_get_all_neighbours(spark):
    rng = np.random.default_rng(6)
    few, many = rng.normal(size=(8, 16)), rng.normal(size=(600, 16))
    many[:5] *= 40
    for points, asked in ((few, 8), (many, 5)):
        vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
        found = defaultdict(list)
        for r in neighbours.nearest(vectors, vectors.where(F.col("vec_id") < asked)).orderBy("query_id", "rank").collect():
            found[r.query_id].append(r.vec_id)
        for q in range(asked):
            far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
            assert found[q] == [i for i in np.argsort(far) if i != q][:10]


def test_queries_of_another_size_do_not_displace_others(spark):
    points = np.random.default_rng(7).normal(size=(30, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(100, [1.0]), (101, [2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id in (0, 100, 101)")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    far = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    assert found == {0: np.argsort(far)[1:11].tolist()}

"""Exact, near and partial duplicates against brute force. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from payweave.llm import exact_dedup, repeated_text, simhash
from payweave.llm.common import connected_components

SCHEMA = "doc_id long, text string, source string, keep_id string, row string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 8))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)]
    texts += [texts[5], texts[5].replace(" ", "\n"), texts[7] + " " + texts[9], texts[9].upper(), "x", "x", "", " \t"]
    texts += [texts[3] + " end", "ab" * 90, "ab" * 40, texts[11] * 40, None]
    rng.shuffle(texts)
    made = [(i, t, "s", "clash", "clash") for i, t in enumerate(texts)]
    return [*made, made[4], (None, texts[8], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_groups(docs, rows):
    def bare(text):
        return "".join(c for c in text or "" if c not in " \t\n\x0b\f\r")
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = exact_dedup.duplicate_groups(docs, fan_in=2).collect()
    want = {hashlib.sha256(t.encode()).hexdigest(): (min(g)[3], len(g)) for t, g in groups.items()}
    assert len(found) == len(rows)
    assert all(want[r.text_sha256] == (r.keep_id, r.group_size) for r in found)
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_groups(docs, rows):
    def bits(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [(bits(r[1]), r[0]) for r in rows]
    group = {p: {p} for p, _ in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[a]:
                    group[member] = group[a]
    want = sorted((i is None, i or 0, p, min(j for q, j in prints if q in group[p] and j is not None)) for p, i in prints)
    found = simhash.near_duplicate_groups(docs).collect()
    assert want == sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint % (1 << 64), r.component_id) for r in found)
    assert simhash.drop_near_duplicates(docs).count() == len({id(g) for g in group.values()})


def test_unrelated_texts_without_their_own_id_are_all_kept(spark):
    texts = ["the cat sat on the mat", "rain fell over the hills all night", "seven ships left the old harbour",
             "bread needs flour and water and time", "she paints doors in bright colours"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1].upper()), (None, texts[2]), (7, texts[3]), (7, texts[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.lower() for r in kept) == sorted(texts)


def test_near_links_find_all_pairs_within_the_distance(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in {*base, *near}]
    links = connected_components(simhash.near_links(spark.createDataFrame(signed, "fingerprint long")))
    assert links.count() == len(signed) - len(base)


def test_crowded_cells_lose_no_pair():
    """One set bit in each segment puts all of these in the same cell; a small cell stands beside it."""
    draw = random.Random(7)
    made = {sum(1 << 4 * i + draw.randrange(4) for i in range(16)) for _ in range(900)}
    made |= {n ^ (0b11 << 4 * draw.randrange(16)) for n in list(made)[:300]}
    bits = np.array(sorted(made), np.uint64)
    cell = np.where(np.arange(len(bits)) < 150, 1, 2)
    for distance in (1, 2, 3):
        found = {frozenset((a, b)) for one, other in simhash.close_pairs(cell, bits, distance)
                 for a, b in zip(one.tolist(), other.tolist())}
        near = np.bitwise_count(bits[:, None] ^ bits) <= distance
        a, b = np.nonzero(np.triu(near & (cell[:, None] == cell), 1))
        assert found == {frozenset(p) for p in zip(bits[a].tolist(), bits[b].tolist())}


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_components(edges).collect()} == {0}


@pytest.mark.parametrize("group_bytes", [2000, 1 << 20])
def test_repeated_text(docs, rows, group_bytes):
    first = {}
    data = [(doc_id if doc_id is not None else 1 << 62, (text or "").encode()) for doc_id, text, *_ in rows]
    for order, text in data:
        for s in range(len(text) - 49):
            first[text[s:s + 50]] = min(order, first.get(text[s:s + 50], order))
    want = []
    for (order, text), (doc_id, *_) in zip(data, rows):
        gone = set()
        for s in range(len(text) - 49):
            if first[text[s:s + 50]] < order:
                gone |= set(range(s, s + 50))
        kept = bytes(c for i, c in enumerate(text) if i not in gone)
        want.append((order, len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    found = repeated_text.repeated_text(docs, group_bytes=group_bytes).drop("kept").collect()
    assert sorted(want) == sorted((1 << 62 if r[0] is None else r[0], *r[1:]) for r in found)
    assert sum(w[2] for w in want) > 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (exact_dedup.duplicate_groups(empty), simhash.near_duplicate_groups(empty),
                   repeated_text.repeated_text(empty), exact_dedup.drop_exact_duplicates(empty)):
        assert result.count() == 0

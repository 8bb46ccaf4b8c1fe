import itertools
import random

import numpy as np
import pytest

from ledgerspark.llm import similarity_join
from ledgerspark.operators.components import connected_components


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def corpus():
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    rows = []
    for size in (1, 2, 3, 4, 9, 12, 25, 60, 61, 150, 400):
        base = text(size)
        for _ in range(14):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = text(rng.randrange(1, 3))
            base = words if rng.random() < 0.5 else base  # a chain of edits
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows)) + [(1000, None), (1001, " \n "), (1002, "W1 w2"), (1003, "w1  W2"), (-7, rows[5])]


@pytest.mark.parametrize("words, similar", [(3, 90), (5, 80)])
@pytest.mark.parametrize("block", [4_000_000, 300])
def test_equals_comparing_all_pairs(spark, monkeypatch, words, similar, block):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(similarity_join, "BLOCK_PIECES", block // 10)
    rows = corpus()
    sets = {i: shingle_set(t, words) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b])]
    want = smallest(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as component")
    got = similarity_join.similar_texts(docs, words, similar).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), want[i]) for i, s in sets.items()}
    assert len(set(want.values())) < len(rows) - 40


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert similarity_join.similar_texts(spark.createDataFrame([], schema)).count() == 0
    same = "one two three four five six"
    odd = spark.createDataFrame([(None, same), (4, same), (4, same), (None, None), (None, "alone")], schema)
    got = sorted(map(tuple, similarity_join.similar_texts(odd).collect()), key=str)
    assert got == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 0, None), (None, 1, None)], key=str)


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(190)] + [(i, i + 1) for i in range(400, 440)]
    got = connected_components(spark.createDataFrame(links + [(None, 3), (900, 900)], "a long, b long")).collect()
    nodes = {n for link in links for n in link} | {900}
    assert {r["node"]: r["component"] for r in got} == smallest(nodes, links)


def test_unrelated_sets_share_no_piece():
    rng = np.random.default_rng(3)
    for size in (12, 40, 90, 200, 700):
        seen = set()
        for _ in range(600):
            found = rng.integers(0, 1 << 63, size, np.uint64)
            keys, _ = similarity_join.pieces(found, similarity_join.band_of(size), 80, 100)
            assert seen.isdisjoint(keys.tolist())
            seen.update(keys.tolist())


def test_a_common_phrase_ties_no_unrelated_texts(spark):
    rng = random.Random(5)
    phrase = " ".join(f"common{i}" for i in range(9))
    texts = [" ".join([phrase] + [f"w{rng.randrange(10**9)}" for _ in range(rng.randrange(60, 90))]) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketched = similarity_join.sketches(docs, 5, 80, 100).selectExpr("node", "inline(bands)")
    assert sketched.selectExpr("node", "explode(pieces) piece").groupBy("piece").count().where("count > 1").count() > 0
    assert similarity_join.rare_pieces(sketched).groupBy("piece").count().where("count > 1").count() == 0

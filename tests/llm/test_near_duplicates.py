import itertools
import random

import numpy as np
import pytest
from test_similarity_join import corpus, shingle_set, smallest

from ledgerspark.llm import near_duplicates


@pytest.mark.parametrize("words, similar, block", [(3, 85, 2_000_000), (3, 85, 400), (5, 80, 2_000_000)])
def test_equals_comparing_all_pairs(spark, monkeypatch, words, similar, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rows = corpus()
    sets = {i: shingle_set(t, words) for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b])]
    want = smallest(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as cluster")
    got = near_duplicates.near_duplicates(docs, words, similar).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(set(want.values())) < len(rows) - 40


def test_texts_at_the_lowest_similarity_share_a_band():
    rng = np.random.default_rng(4)
    missed = 0
    for _ in range(2000):
        common, a, b = np.split(rng.integers(0, 1 << 63, 400, dtype=np.uint64), (340, 370))
        bands = [near_duplicates.band_keys(np.concatenate((common, own))) for own in (a, b)]
        missed += not (bands[0] == bands[1]).any()
    assert missed <= 1


def test_unrelated_texts_share_no_band():
    rng = np.random.default_rng(5)
    keys = np.concatenate([near_duplicates.band_keys(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in range(1, 3000)])
    assert len(np.unique(keys)) == len(keys)


def test_linked_groups_equal_all_pairs():
    rng = random.Random(6)
    for _ in range(40):
        sets = [np.array(sorted(rng.sample(range(14), rng.randrange(5, 14))), np.uint64) for _ in range(25)]
        own = [set(s.tolist()) for s in sets]
        links = [(a, b) for a, b in itertools.combinations(range(25), 2) if 100 * len(own[a] & own[b]) >= 80 * len(own[a] | own[b])]
        want = smallest(range(25), links)
        assert near_duplicates.linked(sets, 80, 100).tolist() == [want[i] for i in range(25)]


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    same = "one two three four five six"
    odd = spark.createDataFrame([(None, same), (4, same), (4, same), (9, same), (9, "other"), (None, None), (None, "alone")], schema)
    got = sorted(map(tuple, near_duplicates.near_duplicates(odd).collect()), key=str)
    assert got == sorted([(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False), (9, 1, 9, True),
                          (None, 0, None, True), (None, 1, None, True)], key=str)

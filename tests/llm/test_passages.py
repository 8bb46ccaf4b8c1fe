import random

import numpy as np

from ledgerspark.llm import passages
from ledgerspark.llm.words import WordHashes
from ledgerspark.operators.components import connected_components


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_shared_text_has_a_common_paragraph():
    rng, hashes = random.Random(1), WordHashes()
    for _ in range(300):
        shared = words(rng, 2 * passages.PARAGRAPH)
        texts = [words(rng, rng.randrange(90)) + shared + words(rng, rng.randrange(90)) for _ in range(2)]
        found = []
        for text in texts:
            starts, _ = passages.paragraphs(hashes.of([w.encode() for w in text]))
            assert np.diff(starts).max(initial=0) <= passages.PARAGRAPH
            found.append({tuple(text[s:s + passages.PARAGRAPH]) for s in starts})
        assert found[0] & found[1]


def test_finds_planted_passages_alone(spark):
    rng = random.Random(2)
    planted = [words(rng, 68) for _ in range(5)]
    rows, holders = [], {}
    for i in range(250):
        text = words(rng, rng.randrange(10, 200))
        if i % 5 == 0:
            number = rng.randrange(len(planted))
            passage = [w.upper() for w in planted[number]]
            if i % 10 == 0:
                passage[40] = "other"
            at = rng.randrange(len(text))
            text[at:at] = passage
            holders.setdefault(number, []).append(i)
        rows.append((i, " ".join(text)))
    twice = " ".join(words(rng, 60))
    rows += [(900, None), (901, ""), (None, rows[3][1]), (902, f"{twice}\n{twice}"), (903, "same " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as band", "'x' as node")
    got = passages.shared_passages(docs, chunk_bytes=20_000).collect()
    # Two documents have 50 words in a row in common if both or neither have the changed word.
    later = {i for own in holders.values() for version in (0, 5) for i in [i for i in own if i % 10 == version][1:]}
    assert {r["doc_id"] for r in got} >= later
    assert all(any(r["kept_doc_id"] in own and r["doc_id"] in own for own in holders.values()) for r in got)
    assert all(r["spans"][-1]["end_word"] - r["spans"][0]["first_word"] <= 68 for r in got)
    assert passages.shared_passages(docs.where("false")).count() == 0


def test_words_between_shared_passages_stay(spark):
    rng = random.Random(3)
    head, foot = words(rng, 60), words(rng, 60)
    docs = spark.createDataFrame([(i, " ".join(head + words(rng, 200) + foot)) for i in range(2)], "doc_id long, text string")
    (row,) = passages.shared_passages(docs).collect()
    (a, b), (c, d) = row["spans"]
    assert (row["doc_id"], row["kept_doc_id"]) == (1, 0)
    assert 0 <= a < b <= 60 and 260 <= c < d <= 320


def test_changed_copies_link_whatever_comes_first_in_their_band(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original = rng.integers(0, 1 << 32, passages.SHINGLES, np.uint32)
    rows = []
    for band in range(40):
        # Each copy differs from the original by two shingles of its own, and from most others by four: too many.
        variants = [original + np.uint32(band)]
        for i in range(10):
            variants.append(variants[0].copy())
            variants[-1][2 * i:2 * i + 2] = rng.integers(0, 1 << 32, 2, np.uint32)
        nodes = band * 100 + rng.permutation(11)
        rows += [(band, int(n), v.tobytes()) for n, v in zip(nodes, variants, strict=True)]
        rows.append((band, band * 100 + 50, rng.integers(0, 1 << 32, passages.SHINGLES, np.uint32).tobytes()))
    nodes = spark.createDataFrame(rows, "band long, node long, marks binary")
    for block in (passages.BLOCK_PARAGRAPHS, 4):
        monkeypatch.setattr(passages, "BLOCK_PARAGRAPHS", block)
        found = {r["node"]: r["component"] for r in connected_components(passages.similar_in_bands(nodes, 3)).collect()}
        assert found == {band * 100 + i: band * 100 for band in range(40) for i in range(11)}

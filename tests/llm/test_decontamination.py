import itertools
import random

from ledgerspark.llm import decontamination as d


def test_masks_meet_every_window_with_two_words_replaced():
    for replaced in itertools.combinations(range(d.WINDOW), d.MOST_REPLACED):
        assert any(all(at + i not in replaced for i, c in enumerate(mask) if c == "1")
                   for mask in d.MASKS for at in range(d.WINDOW - len(mask) + 1))


def test_finds_short_items_with_any_allowed_words_replaced():
    for n in range(d.SHORTEST, d.WINDOW):
        item = [f"w{i}" for i in range(n)]
        bench = d.Benchmark([(1, " ".join(item))])
        for replaced in itertools.combinations(range(n), min(d.MOST_REPLACED, n // 5)):
            text = " ".join(["before", *("x" if i in replaced else w for i, w in enumerate(item)), "after"])
            found = list(bench.find([b"other words", text.encode()]))
            assert [row[:2] for row in found] == [(1, 1)] and found[0][3] == n - len(replaced)
        broken = " ".join("x" if i < 1 + min(d.MOST_REPLACED, n // 5) else w for i, w in enumerate(item))
        assert not list(bench.find([broken.encode()]))


def test_items_of_few_words_match_only_whole_lines():
    bench = d.Benchmark([(1, "the"), (2, "New York"), (3, "..."), (4, "a b c d e")])
    texts = [b"the cat saw the dog in New York", b"Where is it?\n new york.\nthe end", b"The", b"new\nyork", b"!", b"", b"\n\n"]
    assert list(bench.find(texts)) == [(1, 2, 3, 2), (2, 1, 0, 1), (3, 2, 0, 2)]


def test_finds_planted_passages_alone(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_BYTES", 2000)
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, text(rng.randrange(13, 50))) for i in range(20)] + [(90, text(4)), (91, text(7))]
    docs, want = [], set()
    for i in range(200):
        words = text(rng.randrange(100))
        if i % 4 == 0:
            item, passage = rng.choice(items)
            passage = [w.capitalize() + "." * (k % 5 == 0) for k, w in enumerate(passage)]
            for k in rng.sample(range(len(passage)), min(2, len(passage) // 5)):
                passage[k] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage if len(passage) >= d.SHORTEST else ["\n", *passage, "\n"]
            want.add((i, item))
        docs.append((i, " ".join(words)))
    docs += [(900, None), (901, ""), (None, " ".join(items[0][1])), (902, "w " * 50_000)]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("'x' as item_id", "*")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (98, "")], "item_id long, text string")
    found = d.find_passages(docs_df, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want | {(None, 0)} and len(found) == len(want) + 1
    left = d.without_passages(docs_df, bench)
    assert left.columns == docs_df.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, _ in docs} - {i for i, _ in want} - {None}
    assert d.find_passages(docs_df, bench.where("false")).count() == 0
    assert d.without_passages(docs_df.where("false"), bench).count() == 0

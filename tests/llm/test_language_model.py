import math
import random
import zlib
from collections import Counter

import numpy as np

from ledgerspark.llm import language_model as lm


def corpus():
    rng = random.Random(5)
    follow = {w: rng.sample(range(60), 3) for w in range(60)}
    rows = []
    for i in range(600):
        word, words = rng.randrange(60), []
        for _ in range(rng.randrange(40)):
            word = rng.choice(follow[word % 60]) if rng.random() < 0.8 else rng.randrange(200)
            words.append(f"Wort{word}" if rng.random() < 0.5 else f"WORT{word}")
        rows.append((i, " \n".join(words)))
    return rows + [(700, None), (701, ""), (None, "a b"), (702, "é É"), (702, "é É"), (703, "long " * 30_000)]


def training(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 10 != 0


def test_counts_and_held_out_accuracy(spark):
    rows = corpus()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [(i, (t or "").translate(lower).split() + [None]) for i, t in rows]
    seen = Counter(w for i, ws in tokens if training(i) for w in ws)
    total, kinds = sum(seen.values()), len(seen)
    want = sorted(((i, not training(i), len(ws), sum(seen[w] > 0 for w in ws), total,
                    round(sum(math.log10((seen[w] + .1) / (total + .1 * (kinds + 1))) for w in ws), 6))
                   for i, ws in tokens), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as words", "0 as chunk")
    got = lm.score_texts(docs, chunk_bytes=20_000).collect()
    assert sorted(((*r[:5], round(r["base_score"], 6)) for r in got), key=str) == want
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) * 0.85  # far likelier
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in got)


def test_weights_follow_the_better_part():
    # In range 3 the pair is 64 times likelier than an even share, in range 5 only the word is.
    events = np.array([[3, 6 * lm.STEPS, 0, 1000], [5, -9999, 6 * lm.STEPS, 1000]])
    weights = lm.learn_weights(events)
    assert weights[3, 0] > 0.95 and weights[5, 1] > 0.95
    assert np.allclose(weights.sum(1), 1) and np.allclose(weights[7], 1 / 3)


def test_empty_and_untrained_tables(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string")
    assert lm.score_texts(docs.where("false")).count() == 0
    held = [i for i in range(100) if not training(i)][:2]
    got = lm.score_texts(docs.where(docs["doc_id"].isin(held))).collect()
    assert [(r["n_known"], r["train_tokens"]) for r in got] == [(0, 0)] * 2


def test_scores_equal_a_plain_mixture_of_relative_frequencies(spark, monkeypatch):
    weights = np.random.default_rng(3).dirichlet((2, 2, 2), lm.RANGES)
    monkeypatch.setattr(lm, "learn_weights", lambda events: weights)
    rows = [(i, t) for i, t in corpus() if i is not None and i < 703]
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows if i != 702}
    words = Counter(w for i, ws in tokens.items() if training(i) for w in ws)
    pairs = Counter(p for i, ws in tokens.items() if training(i) for p in zip([None] + ws, ws))
    total = sum(words.values())

    def chance(before, word):
        by_pair, by_word, even = weights[words[before].bit_length()]
        return by_pair * pairs[before, word] / max(words[before], 1) + by_word * words[word] / total + even / (len(words) + 1)

    docs = spark.createDataFrame([(i, t) for i, t in rows if i != 702], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in lm.score_texts(docs, chunk_bytes=5_000).collect()}
    for i, ws in tokens.items():
        assert math.isclose(got[i], sum(math.log10(chance(a, b)) for a, b in zip([None] + ws, ws)), rel_tol=1e-9)


def test_sums_exceed_32_bits():
    counts = np.full(5, 2 ** 32 - 1, lm._COUNTS)
    assert lm._sums(counts, np.array([0, 3]))["all"].tolist() == [3 * (2 ** 32 - 1), 2 * (2 ** 32 - 1)]

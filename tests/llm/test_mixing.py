from collections import defaultdict

from ledgerspark.llm import mixing


def fair_targets(sizes, weights, most):
    """Share by weight; fix what is over its limit; share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in fixed]
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s]] if total else []
        if not over:
            return fixed | {s: left * weight[s] / total for s in open_}
        for s in over:
            fixed[s] = most * sizes[s]
        left = sum(sizes.values()) - sum(fixed.values())


def corpus(spark):
    rows = [(i, f"s{i % 7}" if i % 11 else None, " ".join(["w"] * (1 + i * 37 % 90))) for i in range(3000)]
    rows += [(9000 + i, "tiny", "one two") for i in range(4)] + [(9100, "s1", None), (9101, "s1", "")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_targets_and_words_taken(spark):
    rows = mixing.copies_to_take(corpus(spark)).collect()
    assert len(rows) == 3006
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    want = fair_targets(sizes, (5, 2, 1), 3)
    for source in sizes:
        assert abs(target[source] - want[source]) < 1e-6 * max(1, want[source])
        assert abs(taken[source] - target[source]) <= 2 * 91
    again = mixing.copies_to_take(corpus(spark).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_corpus_repeats_rows_and_keeps_columns(spark):
    docs = corpus(spark).selectExpr("*", "doc_id as copies", "'x' as row")
    copies = {r["doc_id"]: r["copies"] for r in mixing.copies_to_take(docs).collect()}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    got = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {k: n for k, n in copies.items() if n}


def test_empty_table_and_empty_texts(spark):
    docs = corpus(spark)
    assert mixing.copies_to_take(docs.where("false")).count() == 0
    assert mixing.mix_sources(docs.where("false")).count() == 0
    none = mixing.copies_to_take(docs.where("doc_id >= 9100")).collect()
    assert [r["copies"] for r in none] == [0, 0]


def test_documents_without_id_are_taken_one_by_one(spark):
    rows = [(None, source, f"{i} w w w") for source, n in (("a", 100), ("b", 100), ("c", 600)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r["source"]: r["count"] for r in mixing.mix_sources(docs).groupBy("source").count().collect()}
    want = fair_targets({"a": 400, "b": 400, "c": 2400}, (5, 2, 1), 3)
    assert all(abs(4 * got.get(source, 0) - words) <= 4 for source, words in want.items())

import numpy as np

from ledgerspark.llm import exchange


def test_there_are_never_more_runs_than_keys():
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 5, dtype=np.uint64))
    values = np.ones(5, np.uint8)
    assert len(exchange.runs(0, 1000, 0, keys, values)) == 5
    assert len(exchange.runs(0, 1000, 0, keys[:0], values[:0])) == 0


def test_the_number_of_chunks_follows_the_size_of_the_texts(spark):
    docs = spark.createDataFrame([(i, "x" * 100) for i in range(40)], "doc_id long, text string").repartition(20)
    assert exchange.in_chunks(docs, 1000)[1] == 4
    assert exchange.in_chunks(docs, 1 << 20)[1] == 1
    assert exchange.in_chunks(docs.limit(0))[1] == 1

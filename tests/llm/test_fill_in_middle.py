import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm import fill_in_middle as fim
from ledgerspark.llm import jobs

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def slow_example(doc_id, text):
    """The same by cutting a list of tokens."""
    tokens = TOKEN.findall(text or "")
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text or ""
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(5)
    letters = ["a", "é", "😀", " ", " ", " ", " ", "\n", "\t", "\r", "\x0b", "\x0c", "\x1f", "<", "S", ">", "<P"]
    rows = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)]
    return rows + [None, "", " ", "\n\n", "word", " word ", "a <P> b", "x<S>y", "<M>", "one two " * 30_000]


def test_equals_cutting_a_list_of_tokens_and_restores_the_text(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as form", "1 as n")
    made = fim.fill_in_middle(docs).withColumn("restored", fim.restored(F.col("output"), F.col("form"))).collect()
    got = {r["doc_id"]: r for r in made}
    assert len(made) == len(rows) and {r["form"] for r in made} == {"plain", "psm", "spm"}
    for doc_id, text in rows:
        assert tuple(got[doc_id])[1:6] == slow_example(doc_id, text)
        assert got[doc_id]["restored"] == (text or "")


def test_every_rank_of_a_skip_list():
    lengths = np.random.default_rng(1).integers(1, 9, 3000)
    for n in (0, 1, 4, 5, 6, 50, 3000):
        tokens = fim.SkipList(lengths[:n])
        assert [tokens.chars_before(rank) for rank in range(n + 1)] == [int(lengths[:rank].sum()) for rank in range(n + 1)]
    assert len(tokens.lanes) > 3


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c")] * 2 + [(3, "a b c")] * 2 + [(None, None)], "doc_id long, text string")
    made = fim.fill_in_middle(docs, rate=100).collect()
    assert len(made) == 5 and len(set(made)) == 3
    assert fim.fill_in_middle(docs.where("false")).count() == 0


def test_digests_of_whole_texts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = jobs.fill_in_middle_digests(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        want = slow_example(r["doc_id"], texts[r["doc_id"]])
        assert tuple(r)[1:5] == want[:4]
        assert r["output_sha256"] == hashlib.sha256(want[4].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()

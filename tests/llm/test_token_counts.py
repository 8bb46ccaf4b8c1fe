import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerspark.llm.token_counts import TokenCounter, count_tokens, whole_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="no vocabulary file in TOKENIZER_DIR")


def test_counts_equal_the_library():
    tokenizer = Tokenizer.from_file(FILE)
    counter = TokenCounter(tokenizer, whole_tokens(tokenizer), keep=50)
    parts = [" ", "  ", "\n", "a", "Word", "'s", "12", "!", "é", "漢", "\x1c", "\x85", "<|endoftext|>", "\t", "'", " "]
    rng = random.Random(3)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(4000)]
    want = [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(t) for t in texts] == want


def test_odd_documents(spark):
    rows = [(1, None, 5), (2, "", 5), (None, "two words", 5), (3, "a " * 50_000, 5), (3, "a " * 50_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    out = sorted(map(tuple, count_tokens(docs, FILE).collect()), key=str)
    assert out == sorted([(1, 0, 0, False), (2, 0, 0, False), (None, 9, 2, False),
                          (3, 100_000, 50_001, True), (3, 100_000, 50_001, True)], key=str)
    assert count_tokens(docs.where("false"), FILE).count() == 0

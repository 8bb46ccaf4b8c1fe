"""Count the tokens that a byte-level BPE tokenizer makes of each text.

Most pieces of a text are one token. Which vocabulary strings the merges
rebuild as one token can be proved beforehand from the vocabulary alone, so
such a piece counts 1 at once and only the remaining pieces are merged.
Counts equal those of the tokenizer's own library: its splitter and its
merges are used for every piece that is not in the proved set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_SPACE_BESIDE_SPACE = re.compile(r" \s|\s ")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings (in the model's byte alphabet) that the merges rebuild as one token."""
    model = tokenizer.model
    return frozenset(token for token in tokenizer.get_vocab(with_added_tokens=False)
                     if len(model.tokenize(token)) == 1)


class TokenCounter(dict):
    """Counts tokens of texts; remembers up to ``keep`` space-separated chunks and their counts."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str], keep: int = 500_000):
        super().__init__()
        self.model, self.splitter = tokenizer.model, tokenizer.pre_tokenizer
        self.whole, self.keep = whole, keep
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, chunk: str) -> int:
        if len(self) >= self.keep:
            self.clear()
        count = self[chunk] = sum(
            1 if piece in self.whole else len(self.model.tokenize(piece))
            for piece, _ in self.splitter.pre_tokenize_str(chunk))
        return count

    def count(self, text: str) -> int:
        """Tokens of the whole text; a special token's string inside it is that one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(map(self._count_part, parts))

    def _count_part(self, part: str) -> int:
        """The splitter always cuts before a lone space, so such chunks can be counted apart."""
        if not part:
            return 0
        chunks = (_LONE_SPACE.split(part) if _SPACE_BESIDE_SPACE.search(part) or part[0] == " " or part[-1] == " "
                  else part.split(" "))
        return self[chunks[0]] + sum(map(self.__getitem__, [" " + chunk for chunk in chunks[1:]]))


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Per row: its key, the text's UTF-8 bytes and tokens, and whether these exceed ``limit``.

    A null text counts as empty: 0 bytes and 0 tokens. Every row gives one row,
    repeated or null keys included. ``tokenizer_file`` must exist on every
    executor. Only byte-level BPE files without a normalizer are supported.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if tokenizer.normalizer is not None:
        raise ValueError("tokenizers with a normalizer are not supported")
    whole = whole_tokens(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(Tokenizer.from_file(tokenizer_file), whole)
        for batch in batches:
            counts = [counter.count(t) if t else 0 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("key", key)
            .withColumn("over_limit", F.col("n_tokens") > F.lit(limit)))

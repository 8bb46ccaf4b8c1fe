"""Score texts with a word bigram model interpolated by deleted estimation.

The probability of a word is a mixture of its relative frequency after the
word before it, its relative frequency in all texts, and an even share. The
mixture weights depend on how often the word before was seen: each range of
context counts has its own. They are learned by expectation-maximisation on a
part of the training documents whose own counts are taken out of the
frequencies for that purpose; the final model counts all training documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import exchange
from ledgerspark.llm.words import WordHashes, mix, utf8
from ledgerspark.session import new_work_dir

FOLDS = 10
HELD_OUT, TUNING = 0, 1  # folds that aren't counted, and that tune the weights
WORDS, PAIRS = 0, 1
#: Context counts share weights by their number of binary digits.
RANGES = 40
#: The weights are tuned on odds rounded to a sixteenth of a power of two.
STEPS = 16
_VOCABULARY = pa.list_(pa.struct([("bucket", pa.int32()), ("distinct", pa.int64())]))
_END = np.uint64(0x5851F42D4C957F2D)
#: Words whose hashes a chunk remembers; rarer ones are hashed again.
REMEMBERED_WORDS = 50_000
#: A chunk's counts fit 32 bits; their sums over all chunks need not.
_COUNTS = np.dtype([("all", "<u4"), ("tuning", "<u4")])
_SUMS = np.dtype([("all", "<u8"), ("tuning", "<u8")])


def fold(doc_id: int | None) -> int:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS


class _Chunk:
    """The tokens of some documents: every word in lower case, then one end token per document."""

    def __init__(self, docs: pa.Table):
        self.folds = np.array([fold(i) for i in docs.column("doc_id").to_pylist()], np.int64)
        hashes, tokens = WordHashes(REMEMBERED_WORDS), []
        for text in utf8(docs.column("text")):
            tokens += [hashes.of(text.lower().split()), np.array([_END])]
        self.sizes = np.array([len(t) + 1 for t in tokens[::2]], np.int64)
        self.tokens = np.concatenate(tokens) if tokens else np.empty(0, np.uint64)
        # A text's first word follows an end.
        before = np.concatenate(([_END], self.tokens[:-1])) if len(self.tokens) else self.tokens
        # 56 bits: rarely do two pairs share a key, and then their counts add up.
        self.pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + self.tokens) & ~np.uint64(255)
        token_folds = np.repeat(self.folds, self.sizes)
        self.counted, self.tuning = token_folds != HELD_OUT, token_folds == TUNING

    def keys(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys and, for each token, the place of its key."""
        return np.unique(self.tokens if kind == WORDS else self.pairs, return_inverse=True)

    def counts(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, place = self.keys(kind)
        counts = np.empty(len(keys), _COUNTS)
        counts["all"] = np.bincount(place[self.counted], minlength=len(keys))
        counts["tuning"] = np.bincount(place[self.tuning], minlength=len(keys))
        return keys, counts


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.empty(len(starts), _SUMS)
    for part in _SUMS.names:
        total[part] = np.add.reduceat(values[part], starts, dtype=np.uint64)
    return total


def token_counts(docs: DataFrame, chunk_bytes: int = exchange.CHUNK_BYTES) -> DataFrame:
    """Per row: doc_id and, packed by token, how often the word and the pair that it ends were counted.

    Tuning documents also carry the counts that come from tuning documents. One
    row of each chunk has in ``vocabulary`` the number of distinct counted words
    of every bucket that the chunk has words in.
    """
    chunked, n = exchange.in_chunks(docs, chunk_bytes)

    def publish(key: tuple, table: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        return pa.concat_tables([exchange.runs(key[0].as_py(), n, kind, *chunk.counts(kind)) for kind in (WORDS, PAIRS)])

    def look_up(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        words = known.filter(pc.equal(known.column("kind"), WORDS)).select(["bucket", "distinct"]).to_pylist()
        ends = np.cumsum(chunk.sizes)
        columns = {}
        for kind, name in ((WORDS, "words"), (PAIRS, "pairs")):  # one after the other, to hold the counts of one kind only
            place = chunk.keys(kind)[1]
            answer = exchange.answer(known, kind, _SUMS)[0]
            for part, column in (("all", name), ("tuning", f"tuning_{name}")):
                counts = answer[part][place]
                columns[column] = pa.array(
                    [exchange.pack(counts[end - size:end]) if part == "all" or own_fold == TUNING else None
                     for own_fold, size, end in zip(chunk.folds, chunk.sizes, ends, strict=True)], pa.binary())
            del place, answer, counts
        return pa.table({"doc_id": table.column("doc_id"), "fold": pa.array(chunk.folds, pa.int32()),
                         "n_tokens": pa.array(chunk.sizes, pa.int64()),
                         "vocabulary": pa.array([words] + [None] * (len(table) - 1), _VOCABULARY),
                         **{name: columns[name] for name in ("words", "pairs", "tuning_words", "tuning_pairs")}})

    groups = chunked.groupBy("chunk")
    known = exchange.answers(groups.applyInArrow(publish, exchange.RUNS), {WORDS: (_COUNTS, _sums), PAIRS: (_COUNTS, _sums)})
    return groups.cogroup(known.groupBy("chunk")).applyInArrow(
        look_up, "doc_id long, fold int, n_tokens long, vocabulary array<struct<bucket int, distinct long>>, words binary, pairs binary, "
                 "tuning_words binary, tuning_pairs binary")


def _context(words: np.ndarray, ends: int) -> np.ndarray:
    """The count of the word before each token; the first follows an end token."""
    return np.concatenate(([ends], words[:-1]))


def _range(context: np.ndarray) -> np.ndarray:
    return np.frexp(context.astype(np.float64))[1]


def tuning_events(counts: DataFrame, tokens: int, ends: int, vocabulary: int) -> DataFrame:
    """Tuning tokens counted by context range and by the odds of pair and word against an even share.

    ``tokens`` and ``ends`` are the counted tokens and texts outside the tuning
    part. Rounded as they are, the odds take a limited number of values
    however many tokens there are.
    """
    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for packed in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                words, pairs, own_words, own_pairs = (exchange.unpack(p, np.uint64).astype(np.int64) for p in packed)
                words, pairs = words - own_words, pairs - own_pairs
                context = _context(words, ends)
                with np.errstate(divide="ignore"):
                    odds = [np.where(count > 0, np.round(STEPS * np.log2(count * (vocabulary + 1.0) / np.maximum(of, 1))), -9999)
                            for count, of in ((pairs, context), (words, tokens))]
                found.append(np.stack([_range(context), *odds], 1).astype(np.int64))
            if found:
                cells, n = np.unique(np.concatenate(found), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*cells.T, n)], ["context", "pair", "word", "n"])

    return (counts.where(F.col("fold") == TUNING).select("words", "pairs", "tuning_words", "tuning_pairs")
            .mapInArrow(events, "context long, pair long, word long, n long")
            .groupBy("context", "pair", "word").agg(F.sum("n").alias("n")))


def learn_weights(events: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Expectation-maximisation: per context range the weights of pair, word and even share.

    ``events`` has rows of context range, rounded odds of pair and word, and
    how many tokens have them. One token's worth of every part is added, so no
    weight is 0 and ranges without events weigh the parts evenly.
    """
    weights = np.full((RANGES, 3), 1 / 3)
    if not len(events):
        return weights
    context, n = events[:, 0], events[:, 3].astype(np.float64)
    odds = np.stack([np.where(events[:, i] > -9999, np.exp2(events[:, i] / STEPS), 0.0) for i in (1, 2)]
                    + [np.ones(len(events))], 1)
    for _ in range(rounds):
        share = weights[context] * odds
        share *= (n / share.sum(1))[:, None]
        total = np.stack([np.bincount(context, share[:, i], RANGES) for i in range(3)], 1) + 1
        weights = total / total.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, chunk_bytes: int = exchange.CHUNK_BYTES) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Documents whose id falls into fold 0 of 10 (by CRC-32 of its digits) are
    held out: they are scored but never counted. ``n_known`` tokens were
    counted somewhere. ``score`` is the model's log10 probability of the text
    with its end, ``base_score`` that of word frequencies with 0.1 added to
    each count. A null text is empty and has only its end; a null id is
    treated as an id without digits. Without any training document every
    token is unknown. Each row gives one row; other columns are left aside.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-counts")
    token_counts(docs, chunk_bytes).write.option("compression", "zstd").parquet(folder)
    counts = spark.read.parquet(folder)

    def total(column: str, *folds: int):
        return F.coalesce(F.sum(F.when(F.col("fold").isin(*folds), F.col(column))), F.lit(0))

    counted = [f for f in range(FOLDS) if f != HELD_OUT]
    rest = [f for f in counted if f != TUNING]
    one = counts.withColumn("one", F.lit(1)).agg(
        total("n_tokens", *counted), total("one", *counted), total("n_tokens", *rest), total("one", *rest)).first()
    tokens, ends, rest_tokens, rest_ends = one
    vocabulary = counts.select(F.inline("vocabulary")).distinct().agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    events = tuning_events(counts, rest_tokens, rest_ends, vocabulary).toPandas().to_numpy(np.int64)
    weights = learn_weights(events.reshape(-1, 4))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, base, scores = [], [], []
            for packed in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
                words, pairs = (exchange.unpack(p, np.uint64).astype(np.float64) for p in packed)
                context = _context(words, ends)
                weight = weights[_range(context)]
                chance = (weight[:, 0] * pairs / np.maximum(context, 1) + weight[:, 1] * words / max(tokens, 1)
                          + weight[:, 2] / (vocabulary + 1))
                known.append(int(np.count_nonzero(words)))
                base.append(float(np.log10((words + 0.1) / (tokens + 0.1 * (vocabulary + 1))).sum()))
                scores.append(float(np.log10(chance).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(known, pa.int64()),
                 pa.array([tokens] * len(known), pa.int64()), pa.array(base, pa.float64()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counts.select("doc_id", (F.col("fold") == HELD_OUT).alias("held_out"), "n_tokens", "words", "pairs").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

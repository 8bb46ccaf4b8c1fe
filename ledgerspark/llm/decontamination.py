"""Find benchmark passages in documents, also with some words replaced, by spaced seeds.

A mask picks some of a few neighbouring words and ignores the others, so a
replaced word at an ignored place doesn't change the hash. The masks are
chosen so that every ``WINDOW`` words of which at most two are replaced agree
in one of them. Items of five to twelve words have masks of their own, which
do the same for the whole item. Where hashes of a document and a benchmark
item meet, the two are laid side by side there and compared word for word.
Items below five words are too common inside sentences to tell anything; they
match only a line or a text that says the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import WordHashes, mix, utf8

#: 1 marks the words that count.
MASKS = ("11111", "1001111")
WINDOW = 13
MOST_REPLACED = 2
#: For items shorter than ``WINDOW``: of five words any one may be replaced, and so of ten any two.
SHORT_MASKS = ("1111", "10111", "11011", "11101")
SHORTEST = 5
#: About so many bytes of items at a time are held against all documents.
BLOCK_BYTES = 8 << 20
_MARKS = b".,;:!?'\"()[]"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Words(WordHashes):
    """Hashes of words without capitals or the marks around them."""

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word.lower().strip(_MARKS))
        self[word] = value
        return value


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """For each start the hash of the words that the mask picks."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, int(mask, 2), np.uint64)
    for at, counts in enumerate(mask):
        if counts == "1":
            total = (total ^ hashes[at:at + n]) * _FACTOR
            total ^= total >> np.uint64(29)
    return mix(total)


class Benchmark:
    """The items' words with an index from seeds to places in items."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.words = _Words()
        self.items = [(item, self.words.of((text or "").encode().split())) for item, text in items]
        self.items = [(item, own) for item, own in self.items if (own != self.words[b""]).any()]
        self.lines: dict[bytes, list[int]] = {}
        asked: dict[str, list[int]] = {}
        for number, (_, own) in enumerate(self.items):
            if len(own) < SHORTEST:
                self.lines.setdefault(own.tobytes(), []).append(number)
            else:
                for mask in MASKS if len(own) >= WINDOW else SHORT_MASKS:
                    asked.setdefault(mask, []).append(number)
        self.masks = list(asked)
        found = [(seeds(self.items[number][1], mask), number) for mask, numbers in asked.items() for number in numbers]
        keys = np.concatenate([s for s, _ in found]) if found else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.number = np.concatenate([np.full(len(s), n) for s, n in found])[order] if found else keys
        self.start = np.concatenate([np.arange(len(s)) for s, _ in found])[order] if found else keys
        # Most words of a document meet no item; a table of 2^22 flags says so at once.
        self.flags = np.zeros(1 << 22, bool)
        self.flags[self.keys >> np.uint64(42)] = True

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Text number, item, first word of the overlap in the text, and the words that agree, for each pair once."""
        own = [self.words.of(text.split()) for text in texts]
        bounds = np.concatenate(([0], np.cumsum([len(o) for o in own]))).astype(np.int64)
        stream = np.concatenate(own) if own else np.empty(0, np.uint64)
        tried: set[tuple[int, int, int]] = set()
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for mask in self.masks:
            keys = seeds(stream, mask)
            at = np.flatnonzero(self.flags[keys >> np.uint64(42)])
            low, high = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
            for place, a, b in zip(at[low < high], low[low < high], high[low < high], strict=True):
                text = int(np.searchsorted(bounds, place, "right")) - 1
                for entry in range(a, b):
                    number, shift = int(self.number[entry]), int(place - self.start[entry])
                    if (text, number, shift) not in tried:
                        tried.add((text, number, shift))
                        agree = self._agree(stream, shift, int(bounds[text]), int(bounds[text + 1]), self.items[number][1])
                        if agree and agree[1] > best.get((text, number), (0, 0))[1]:
                            best[text, number] = (agree[0] - int(bounds[text]), agree[1])
        for text, whole in enumerate(texts if self.lines else ()):
            best.update({(text, number): found for number, found in self._equal_lines(whole).items()})
        for (text, number), (first, agreeing) in sorted(best.items()):
            yield text, self.items[number][0], first, agreeing

    def _equal_lines(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Items below ``SHORTEST`` words that are a line of the text, or all of it: first word and number of words."""
        found: dict[int, tuple[int, int]] = {}
        begin = 0
        for line in (text, *text.split(b"\n")):
            words = line.split(None, SHORTEST - 1)
            if 0 < len(words) < SHORTEST:
                for number in self.lines.get(self.words.of(words).tobytes(), ()):
                    if number not in found:
                        found[number] = (len(text[:begin].split()), len(words))
            begin += 0 if line is text else len(line) + 1
        return found

    @staticmethod
    def _agree(stream: np.ndarray, shift: int, begin: int, end: int, item: np.ndarray) -> tuple[int, int] | None:
        """With the item laid at ``shift``: where the overlap begins and how many words agree, if it is a passage."""
        first, last = max(begin, shift), min(end, shift + len(item))
        same = stream[first:last] == item[first - shift:last - shift]
        width = min(WINDOW, len(item))
        if len(same) < width:
            return None
        sums = np.convolve(same, np.ones(width, np.int64), "valid")
        hit = np.flatnonzero(sums >= width - min(MOST_REPLACED, width // 5))
        return (first + int(hit[0]), int(same[hit[0]:hit[-1] + width].sum())) if len(hit) else None


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    rows = benchmark.select("item_id", "text")
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0]
    blocks = math.ceil((size or 0) / BLOCK_BYTES)
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        yield Benchmark([tuple(row) for row in rows.where(mine).collect()])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that share a passage: doc_id, item_id, first_word, n_words.

    A passage is 13 words, or the whole of a shorter item, at the same places
    in both, of which at most two are replaced (one below ten). An item below
    five words is found only where it is a whole line or the whole text.
    ``first_word`` is where the passage begins in the document and ``n_words``
    how many words agree. Null and empty texts, and items of marks alone, share nothing. Every row of ``docs`` is looked at on its own.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        def search(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(block.find(utf8(batch.column(1))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                     *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2, 3))],
                    ["doc_id", "item_id", "first_word", "n_words"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns."""
    place = docs.columns.index("text")
    for block in _blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = {row[0] for row in block.find(utf8(batch.column(place)))}
                yield batch.filter(pa.array([i not in leaks for i in range(batch.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs

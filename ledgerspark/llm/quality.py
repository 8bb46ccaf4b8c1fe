"""Keep texts that look like text of some language, by how far their histograms are from the language's.

Two histograms are compared by Jensen-Shannon distance: kinds of characters,
and the language's commonest words with all other words as one more bin. The
references are the pooled histograms of all documents of each language. A text
is held against the language it is nearest to, whatever its label says. Short
texts have ragged histograms, so either comparison needs a minimum length.
Texts written in letters that no reference knows, such as Cyrillic ones, can't
be held against any; their counts alone decide.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import WordHashes, shingles, utf8

#: The commonest words of each language, all in lower case.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "en": "the of and to in a is that it for on was be with as by this are or an from at",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec il ne",
}
SYMBOLS = b"#*$%&|<>"
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
CONTINUATION = bytes(range(0x80, 0xC0))
DIGITS = b"0123456789"
#: Kinds of characters: lower case, capitals, white space, marks of sentences, symbols; the rest is the last kind.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", SPACES, b".,;:!?'\"()-", SYMBOLS)
_CAPITALS, _SYMBOLS = 1, 4

MIN_CHARS = 100
MIN_WORDS = 200
MAX_CHAR_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.6
MIN_TEXT_WORDS = 50
MAX_REPEATED_PERCENT = 50
_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def count_of(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def character_histogram(text: bytes) -> np.ndarray:
    """How many characters of each kind; the last kind holds all letters outside ASCII and other characters.

    Digits are left aside: every language has them, and clean texts may hold many.
    """
    text = text.translate(None, DIGITS)
    counts = [count_of(text, kind) for kind in KINDS]
    return np.array([*counts, len(text) - count_of(text, CONTINUATION) - sum(counts)], np.float64)


def in_other_letters(text: bytes, counts: np.ndarray) -> bool:
    """Whether most of a text is letters outside ASCII, given its character histogram."""
    if counts[-1] <= counts[:2].sum():
        return False
    letters = sum(times for c, times in Counter(text.decode("utf-8", "replace")).items()
                  if c > "\x7f" and unicodedata.category(c)[0] in "LM")
    return 2 * letters > counts.sum()


class WordBins:
    """Counts a language's common words, by their places in its list, and all other words last."""

    def __init__(self, words: str):
        self.bins = {w.encode(): i for i, w in enumerate(words.split())}

    def histogram(self, words: list[bytes]) -> np.ndarray:
        other = len(self.bins)
        get = self.bins.get
        return np.bincount([get(w, other) for w in words], minlength=other + 1).astype(np.float64)


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance, 0 to 1; 1 if either histogram is empty."""
    if not counts.sum() or not reference.sum():
        return 1.0
    p, q = counts / counts.sum(), reference / reference.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside runs of ``size`` words that the text has twice or more, the first included."""
    runs = shingles(hashes, size)
    if len(runs) < 2:
        return 0
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    if len(times) == len(runs):
        return 0
    covered = np.zeros(len(hashes) + 1, np.int64)
    at = np.flatnonzero(times[place] > 1)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + size, -1)
    return int(np.count_nonzero(np.cumsum(covered[:-1])))


References = Mapping[str, tuple[np.ndarray, np.ndarray]]


def language_references(docs: DataFrame, common: Mapping[str, str] = COMMON_WORDS) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The pooled character and word histograms of each language in ``common``, over all its documents.

    Every document weighs the same. Documents without a label, or with another
    one, are left out here, as are those with more capitals than small letters
    or over one symbol in a hundred characters, which say little about a
    language. Languages without documents have no reference.
    """
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = {name: WordBins(words) for name, words in common.items()}
        total: dict[tuple[str, int], float] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = text.lower().split()
                chars = character_histogram(text)
                if words and chars[_CAPITALS] <= chars[0] and 100 * chars[_SYMBOLS] <= chars.sum():
                    found = bins[lang].histogram(words)
                    for i, share in enumerate(np.concatenate([chars / chars.sum(), found / found.sum()]).tolist()):
                        total[lang, i] = total.get((lang, i), 0.0) + share
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in total]), pa.array([k[1] for k in total], pa.int32()),
                                              pa.array(list(total.values()))], ["lang", "bin", "share"])

    rows = (docs.where(F.col("lang").isin(*common)).select("lang", "text")
            .mapInArrow(pool, "lang string, bin int, share double").groupBy("lang", "bin").agg(F.sum("share").alias("share")))
    # One row per language and bin of the fixed lists.
    found: dict[str, dict[int, float]] = {}
    for row in rows.collect():
        found.setdefault(row["lang"], {})[row["bin"]] = row["share"]
    kinds = len(KINDS) + 1
    return {lang: (np.array([bins[i] for i in range(kinds)]), np.array([bins[i] for i in range(kinds, len(bins))]))
            for lang, bins in sorted(found.items())}


class Judge:
    """Measures texts and decides which to keep."""

    def __init__(self, references: References, common: Mapping[str, str] = COMMON_WORDS):
        self.references, self.hashes = references, WordHashes()
        self.bins = {lang: WordBins(common[lang]) for lang in references}

    def distances(self, text: bytes, words: list[bytes]) -> tuple[float, float]:
        """How far characters and common words are from the nearest language.

        0 for texts too short to tell and those in letters that no reference has.
        """
        chars = character_histogram(text)
        by_chars = by_words = 0.0
        if in_other_letters(text, chars):
            return by_chars, by_words
        if self.references and chars.sum() >= MIN_CHARS:
            by_chars = min(distance(chars, reference) for reference, _ in self.references.values())
        if self.references and len(words) >= MIN_WORDS:
            lower = [w.lower() for w in words]
            by_words = min(distance(self.bins[lang].histogram(lower), reference)
                           for lang, (_, reference) in self.references.items())
        return by_chars, by_words

    def judge(self, text: bytes) -> tuple[int, int, int, int, int, bool, bool]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeated = repeated_words(self.hashes.of(words))
        failed = len(words) < MIN_TEXT_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
        by_chars, by_words = (1.0, 1.0) if failed else self.distances(text, words)
        return (len(words), len(text.translate(None, SPACES + CONTINUATION)), count_of(text, SYMBOLS),
                len(lines) - len(set(lines)), repeated, failed,
                not failed and by_chars <= MAX_CHAR_DISTANCE and by_words <= MAX_WORD_DISTANCE)


def measure(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, counts of words, characters, symbols and repetition, whether these fail, and the verdict.

    A null or empty text has no words and fails. Without a document of a known
    language, or for a text in other letters, there is nothing to compare with,
    and the counts alone decide.
    """
    references = language_references(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Judge(references)
        for batch in batches:
            columns = list(zip(*map(own.judge, utf8(batch.column(1))), strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64() if i < 5 else pa.bool_()) for i, c in enumerate(columns))],
                ["doc_id", *(field.split()[0] for field in _STATS.split(", "))])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id long, {_STATS}")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    references = language_references(docs)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Judge(references)
        for batch in batches:
            yield batch.filter(pa.array([own.judge(text)[-1] for text in utf8(batch.column(place))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

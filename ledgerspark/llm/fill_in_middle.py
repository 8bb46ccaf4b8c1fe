"""Turn texts into fill-in-the-middle examples, cut at token ranks found in a skip list.

A token is a word with the white space before it; white space at a text's end
is a token of its own. Two cut ranks are drawn from a hash of the document's
id. An indexable skip list over the tokens finds where in the text they lie:
every link carries how many tokens and how many code points it skips, so a
descent that adds them up ends exactly at the rank and knows its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import mix

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Results are handed back to Spark whenever so many characters have gathered.
OUTPUT_CHARS = 8 << 20
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def token_lengths(text: str) -> np.ndarray:
    """The code points of each token, in order."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    white = (codes == 32) | (codes - np.uint32(9) < 5)
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.diff(np.concatenate(([0], ends, [len(codes)]))) if len(codes) else np.empty(0, np.int64)


class SkipList:
    """Links over a sequence of tokens, in lanes; about a quarter of a lane's stops have a link in the lane above.

    Each link knows the tokens and the code points that it skips. Which stops
    rise is drawn from a hash of their place, so equal texts have equal lists.
    """

    def __init__(self, lengths: np.ndarray):
        tokens, chars = np.ones(len(lengths), np.int64), lengths
        #: Per lane, lowest first: tokens and code points of each link, and for each stop its place in the lane below.
        self.lanes = [(tokens, chars, None)]
        while len(tokens) > 4:
            draws = mix(np.arange(1, len(tokens), dtype=np.uint64) + np.uint64(len(self.lanes) << 48))
            stops = np.concatenate(([0], np.flatnonzero(draws % np.uint64(4) == 0) + 1))
            below = np.append(stops, len(tokens))
            tokens, chars = np.add.reduceat(tokens, stops), np.add.reduceat(chars, stops)
            self.lanes.append((tokens, chars, below))

    def chars_before(self, rank: int) -> int:
        """Code points of the first ``rank`` tokens."""
        passed = at_char = stop = 0
        for tokens, chars, below in reversed(self.lanes):
            while stop < len(tokens) and passed + tokens[stop] <= rank:
                passed += int(tokens[stop])
                at_char += int(chars[stop])
                stop += 1
            if below is not None:
                stop = int(below[stop])
        return at_char


def example(text: str, draws: list[int], rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Tokens, form, code points of prefix and middle, and the example made of one text."""
    lengths = token_lengths(text)
    n = len(lengths)
    if not n or draws[2] % 100 >= rate or any(marker in text for marker in MARKERS):
        return n, "plain", None, None, text
    tokens = SkipList(lengths)
    start, end = (tokens.chars_before(rank) for rank in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Per row of ``docs``: doc_id, n (its tokens), form, prefix_chars, middle_chars and output.

    ``rate`` percent of the texts are cut into prefix, middle and suffix, at
    token ranks drawn evenly from 0 to n. Of these ``suffix_first`` percent
    have the form ``spm`` (suffix, prefix, middle), the others ``psm``. All
    other texts are ``plain`` and stay as they are, with null for the lengths;
    so do empty texts and those that hold a marker themselves. A null text
    counts as empty. The draws depend on ``seed`` and doc_id alone; rows
    without id share one draw. Other columns are left aside.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = RESULT.replace(",", "").split()[::2]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            rows, chars = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_id, text = doc_id.as_py(), text.as_py() or ""
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
                rows.append((doc_id, *example(text, draws, rate, suffix_first)))
                chars += len(text)
                if chars >= OUTPUT_CHARS:
                    yield packed(rows)
                    rows, chars = [], 0
            if rows:
                yield packed(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(convert, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(MARKERS), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))

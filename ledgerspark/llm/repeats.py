"""Remove text that an earlier document already has, byte for byte.

A byte goes if some string of ``length`` bytes that covers it also starts in a
document with a smaller id. Not every string is compared. From each one a
short inner string is picked by its hash, and equal strings always pick the
same; neighbours mostly share their pick, so there are few. Only strings whose
pick occurs in a second document matter. Where all holders of a pick have the
same text around it, comparing one of them settles all its strings; only the
rest is compared string by string. What is found is carried over to the bytes
that the strings cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import exchange
from ledgerspark.llm.words import mix, utf8

SLICE_BYTES = 256 << 10
CHUNK_BYTES = 5 << 20
_LAST = np.iinfo(np.int64).max
_BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
PICKS, COPIES, AROUND, STRINGS = 0, 1, 2, 3
_RUN = np.dtype([("doc", np.int64), ("start", np.int64), ("n", np.int64), ("pick", np.uint64)])
_AROUND = np.dtype([("doc", np.int64), ("low", np.uint32), ("high", np.uint32)])
_SETTLED = np.dtype([("doc", np.int64), ("differ", np.uint8)])
_STRING = np.dtype([("doc", np.int32), ("start", np.int32), ("hash", np.uint64)])


class _Hashes:
    """Hashes of all strings of a given length in a buffer, built from those of half the length."""

    def __init__(self, data: np.ndarray):
        self.codes = {1: _BYTE_CODES[data]}

    def of(self, length: int) -> np.ndarray:
        if length not in self.codes:
            left = 1 << ((length - 1).bit_length() - 1)
            right = length - left
            a, b = self.of(left), self.of(right)
            n = len(self.codes[1]) - length + 1
            factor = np.uint64(pow(int(_FACTOR), right, 1 << 64))
            self.codes[length] = a[:n] * factor + b[left:left + n]
        return self.codes[length]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    low, have = values, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return low


def _slices(texts: list[bytes], wanted: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The wanted texts of at least ``length`` bytes, laid side by side in buffers of about SLICE_BYTES.

    Gives the number of each part's document, where the part starts in it and
    where it starts and ends in the buffer, and the buffer. Parts of a long
    document overlap, so that each string lies whole in exactly one part.
    """
    parts, size = [], 0

    def laid() -> tuple:
        bounds = np.concatenate(([0], np.cumsum([len(p) for _, _, p in parts])))
        return (np.array([n for n, _, _ in parts]), np.array([at for _, at, _ in parts]), bounds,
                np.frombuffer(b"".join(p for _, _, p in parts), np.uint8))

    for number in np.flatnonzero(wanted):
        text = texts[number]
        for at in range(0, len(text) - length + 1, SLICE_BYTES):
            part = text[at:at + SLICE_BYTES + length - 1]
            if parts and size + len(part) > SLICE_BYTES:
                yield laid()
                parts, size = [], 0
            parts.append((number, at, part))
            size += len(part)
    if parts:
        yield laid()


def _pick_runs(texts: list[bytes], length: int) -> np.ndarray:
    """Neighbouring strings with the same pick: document, first start, how many, and the pick."""
    found = [np.empty(0, _RUN)]
    inner = length // 2 - 1
    for numbers, offsets, bounds, data in _slices(texts, np.ones(len(texts), bool), length):
        picks = _sliding_min(mix(_Hashes(data).of(inner)), length - inner + 1)
        new = np.concatenate(([True], picks[1:] != picks[:-1], [True]))
        beyond = bounds[1:] - length + 1  # from here on, strings reach into the next part
        new[beyond] = new[bounds[:-1]] = True
        starts = np.flatnonzero(new)
        part = np.searchsorted(bounds, starts[:-1], "right") - 1
        inside = starts[:-1] < beyond[part]
        runs = np.empty(int(inside.sum()), _RUN)
        part, first = part[inside], starts[:-1][inside]
        runs["doc"], runs["start"] = numbers[part], first - bounds[part] + offsets[part]
        runs["n"], runs["pick"] = np.diff(starts)[inside], picks[first]
        found.append(runs)
    return np.concatenate(found)


def _each(runs: np.ndarray) -> np.ndarray:
    """Document and start of every string in the runs."""
    first = np.cumsum(runs["n"]) - runs["n"]
    out = np.zeros(int(runs["n"].sum()), _STRING)
    out["doc"] = np.repeat(runs["doc"], runs["n"])
    out["start"] = np.repeat(runs["start"] - first, runs["n"]) + np.arange(len(out))
    return out


def _strings(texts: list[bytes], runs: np.ndarray, length: int) -> np.ndarray:
    """Document, start and hash of every string in the runs, which are in order of document and start."""
    wanted = np.zeros(len(texts), bool)
    wanted[runs["doc"]] = True
    out = _each(runs)
    at = 0
    for numbers, offsets, bounds, data in _slices(texts, wanted, length):
        hashes = _Hashes(data).of(length)
        for number, offset, low, high in zip(numbers, offsets, bounds, bounds[1:], strict=False):
            last = offset + high - low - length
            end = at + np.searchsorted(out["doc"][at:], number, "right") if last + length >= len(texts[number]) else (
                at + int(np.count_nonzero((out["doc"][at:] == number) & (out["start"][at:] <= last))))
            out["hash"][at:end] = hashes[out["start"][at:end] - offset + low]
            at = end
    out["hash"] = mix(out["hash"])
    return out


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, sorted, with its least and greatest value."""
    if not len(keys):
        return keys, values, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)


def _text_key(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


def _ids(docs: pa.Table) -> np.ndarray:
    """Rows without an id count as later than all others."""
    return np.array([_LAST if i is None else i for i in docs.column("doc_id").to_pylist()], np.int64)


class _Chunk:
    """A chunk's texts with the keys that it asks about, made alike each time they are needed."""

    def __init__(self, docs: pa.Table, length: int):
        self.length, self.ids, self.texts = length, _ids(docs), utf8(docs.column("text"))
        self.text_keys = np.array([_text_key(t) for t in self.texts], np.uint64)
        self.runs = _pick_runs(self.texts, length)

    def picks(self) -> tuple[np.ndarray, np.ndarray]:
        """The picks, and 2 for those that two documents here have, else 1."""
        keys, low, high = _least(self.runs["pick"], self.ids[self.runs["doc"]])
        return keys, np.where(low != high, 2, 1).astype(np.uint8)

    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        return _least(self.text_keys, self.ids)[:2]

    def later_copy(self, answers: pa.Table) -> np.ndarray:
        """Which documents repeat an earlier one's whole text."""
        first, _ = exchange.answer(answers, COPIES, np.int64)
        return first[np.searchsorted(self.copies()[0], self.text_keys)] < self.ids

    def shared(self, answers: pa.Table) -> np.ndarray:
        """The runs whose pick a second document has, without those of later copies."""
        counts, _ = exchange.answer(answers, PICKS, np.uint8)
        known = counts[np.searchsorted(self.picks()[0], self.runs["pick"])] > 1 if len(self.runs) else np.empty(0, bool)
        return self.runs[known & ~self.later_copy(answers)[self.runs["doc"]]]

    def around(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pick its first document, and the least and greatest hash of the text that its strings cover."""
        covered = np.fromiter((xxhash.xxh3_64_intdigest(self.texts[d][a:a + n - 1 + self.length]) >> 32
                               for d, a, n in zip(runs["doc"].tolist(), runs["start"].tolist(), runs["n"].tolist(), strict=True)),
                              np.uint32, len(runs))
        keys, low, high = _least(runs["pick"], covered)
        found = np.empty(len(keys), _AROUND)
        found["low"], found["high"] = low, high
        found["doc"] = _least(runs["pick"], self.ids[runs["doc"]])[1]
        return keys, found

    def settled(self, runs: np.ndarray, answers: pa.Table) -> np.ndarray:
        found, _ = exchange.answer(answers, AROUND, _SETTLED)
        return found[np.searchsorted(np.unique(runs["pick"]), runs["pick"])] if len(runs) else np.empty(0, _SETTLED)

    def asked(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _least(strings["hash"], self.ids[strings["doc"]])[:2]


def _capped_sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(np.add.reduceat(values, starts, dtype=np.int64), 2).astype(np.uint8)


def _settle(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), _SETTLED)
    out["doc"] = np.minimum.reduceat(values["doc"], starts)
    out["differ"] = np.minimum.reduceat(values["low"], starts) != np.maximum.reduceat(values["high"], starts)
    return out


def spans(chunk: _Chunk, answers: pa.Table) -> dict[int, np.ndarray]:
    """For each document that loses bytes: rows of start and end of what goes."""
    found = {int(n): np.array([[0, len(chunk.texts[n])]]) for n in np.flatnonzero(chunk.later_copy(answers))
             if len(chunk.texts[n]) >= chunk.length}
    runs = chunk.shared(answers)
    settled = chunk.settled(runs, answers)
    differ = settled["differ"] > 0
    strings = _strings(chunk.texts, runs[differ], chunk.length)
    first, _ = exchange.answer(answers, STRINGS, np.int64)
    if len(strings):
        strings = strings[first[np.searchsorted(chunk.asked(strings)[0], strings["hash"])] < chunk.ids[strings["doc"]]]
    whole = _each(runs[~differ & (settled["doc"] < chunk.ids[runs["doc"]])])
    strings = np.concatenate([strings, whole])
    if len(strings):
        strings = strings[np.lexsort((strings["start"], strings["doc"]))]
        doc, begin = strings["doc"], strings["start"]
        heads = np.flatnonzero(np.concatenate(([True], (begin[1:] > begin[:-1] + chunk.length) | (doc[1:] != doc[:-1]))))
        tails = np.append(heads[1:], len(begin)) - 1
        ranges = np.stack([begin[heads], begin[tails] + chunk.length], 1)
        owners, at = np.unique(doc[heads], return_index=True)
        found |= dict(zip(map(int, owners), np.split(ranges, at[1:]), strict=True))
    return found


def repeated_spans(docs: DataFrame, length: int = 50, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, text, and the byte ranges that an earlier document has.

    ``spans`` is an array of (start, end) in the text's UTF-8 bytes, ordered
    and apart from one another; null and short texts have none. Rows without
    id count as later than all others; rows with equal ids aren't earlier than
    one another. Other columns of ``docs`` are left aside.
    """
    chunked, n = exchange.in_chunks(docs, chunk_bytes)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        return pa.concat_tables([exchange.runs(key[0].as_py(), n, PICKS, *chunk.picks()),
                                 exchange.runs(key[0].as_py(), n, COPIES, *chunk.copies())])

    def ask_around(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        return exchange.runs(key[0].as_py(), n, AROUND, *chunk.around(chunk.shared(known)))

    def ask_strings(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        runs = chunk.shared(known)
        runs = runs[chunk.settled(runs, known)["differ"] > 0]
        return exchange.runs(key[0].as_py(), n, STRINGS, *chunk.asked(_strings(chunk.texts, runs, length)))

    def cut(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        found = spans(_Chunk(table, length), known)
        ranges = [[{"start": int(a), "end": int(b)} for a, b in found.get(i, ())] for i in range(len(table))]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": table.column("doc_id"), "text": table.column("text"), "spans": pa.array(ranges, kind)})

    groups = chunked.groupBy("chunk")
    known = exchange.answers(groups.applyInArrow(ask, exchange.RUNS),
                             {PICKS: (np.uint8, _capped_sum), COPIES: (np.int64, np.minimum.reduceat)})
    known = known.union(exchange.answers(groups.cogroup(known.groupBy("chunk")).applyInArrow(ask_around, exchange.RUNS),
                                         {AROUND: (_AROUND, _settle)}))
    strings = exchange.answers(groups.cogroup(known.groupBy("chunk")).applyInArrow(ask_strings, exchange.RUNS),
                               {STRINGS: (np.int64, np.minimum.reduceat)})
    return groups.cogroup(known.union(strings).groupBy("chunk")).applyInArrow(
        cut, "doc_id long, text string, spans array<struct<start long, end long>>")


def kept_digest(rows: DataFrame) -> DataFrame:
    """Per row of ``repeated_spans``: sizes, the number of removed ranges and a SHA-256 of the rest."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, count, digests = [], [], [], []
            for text, gone in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                rest, at = hashlib.sha256(), 0
                for span in gone:
                    rest.update(text[at:span["start"]])
                    at = span["end"]
                rest.update(text[at:])
                sizes.append(len(text))
                removed.append(sum(s["end"] - s["start"] for s in gone))
                count.append(len(gone))
                digests.append(rest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, count)), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return rows.select("doc_id", F.col("text"), "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

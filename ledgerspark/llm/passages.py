"""Find passages that documents share, also with small changes, by MinHash banding.

A paragraph is often embedded in other text, so paragraphs are cut where their
own words say: of every ``PARAGRAPH`` neighbouring starts the one with the
smallest hash begins a paragraph of ``PARAGRAPH`` words. Documents that share
twice that many words therefore share a whole paragraph at least. Each band of
a paragraph's signature is one MinHash of its word shingles; with three bands,
two paragraphs that agree in 0.8 of their shingles collide with probability
0.99. Colliding paragraphs are compared exactly, from member to member of
their band, and connected ones form a group, of which the first document keeps
its copy.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import exchange
from ledgerspark.llm.similarity_join import linked_groups
from ledgerspark.llm.words import WordHashes, mix, shingles, utf8
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.skew import hot_keys, salted_left_join
from ledgerspark.session import new_work_dir, shuffle_partitions

PARAGRAPH = 25
SHINGLE = 5
SHINGLES = PARAGRAPH - SHINGLE + 1
BANDS = 3
#: Percent of their shingles that similar paragraphs have in common.
SIMILAR = 80
#: A band with more distinct paragraphs than this is compared in blocks.
BLOCK_PARAGRAPHS = 10_000
#: So many paragraphs are compared in one task, each with those of its own bands.
TASK_PARAGRAPHS = 50_000
_SEEDS = np.random.default_rng(8).integers(1, 1 << 63, BANDS + 1, dtype=np.uint64)
_LOW = np.uint64((1 << 32) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    low, have = values, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return low


def paragraphs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of a text's paragraphs, and for each the keys of its bands. Shorter texts have none."""
    if len(hashes) < PARAGRAPH:
        return np.empty(0, np.int64), np.empty((0, BANDS), np.uint64)
    found = shingles(hashes, SHINGLE)
    starts = len(hashes) - PARAGRAPH + 1
    order = (mix(found[:starts] ^ _SEEDS[BANDS]) & ~_LOW) | np.arange(starts, dtype=np.uint64)
    chosen = np.unique(_sliding_min(order, min(PARAGRAPH, starts)) & _LOW).astype(np.int64)
    keys = [mix(_sliding_min(mix(found ^ seed), SHINGLES)[chosen] ^ seed) for seed in _SEEDS[:BANDS]]
    return chosen, np.stack(keys, 1)


def _asked(docs: pa.Table) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Word hashes and paragraphs of each text; the distinct band keys, and 2 for those that two texts have, else 1."""
    hashes = WordHashes()
    words = [hashes.of(text.lower().split()) for text in utf8(docs.column("text"))]
    found = [paragraphs(own) for own in words]
    keys = np.concatenate([np.unique(own) for _, own in found]) if found else np.empty(0, np.uint64)
    keys, times = np.unique(keys, return_counts=True)
    return words, found, keys, np.minimum(times, 2).astype(np.uint8)


def _sum_to_two(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(np.add.reduceat(values, starts, dtype=np.int64), 2).astype(np.uint8)


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Values that lie one after another, as lists or byte strings of these lengths."""
    ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    if pa.types.is_binary(kind):
        return pa.Array.from_buffers(kind, len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])
    return pa.ListArray.from_arrays(ends, values)


def colliding_paragraphs(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Paragraphs with a band key that another text has too: doc_id, start, node, marks and these bands.

    ``marks`` holds a 32-bit hash of each shingle; equal paragraphs have the same ``node``.
    """
    chunked, n = exchange.in_chunks(docs, chunk_bytes)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return exchange.runs(key[0].as_py(), n, 0, *_asked(table)[2:])

    def shared(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        words, found, keys, _ = _asked(table)
        times, _ = exchange.answer(known, 0, np.uint8)
        ids, firsts, nodes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        marks, bands, n_bands = [np.empty((0, SHINGLES), np.uint32)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for doc_id, own, (starts, own_bands) in zip(table.column("doc_id").to_pylist(), words, found, strict=True):
            if doc_id is None or not len(starts):
                continue
            hit = times[np.searchsorted(keys, own_bands)] > 1
            at = np.flatnonzero(hit.any(1))
            inside = np.lib.stride_tricks.sliding_window_view(shingles(own, SHINGLE), SHINGLES)[starts[at]]
            node = np.zeros(len(at), np.uint64)
            for part in inside[:, ::SHINGLE].T:  # side by side they cover all words
                node = mix(node ^ part)
            ids.append(np.full(len(at), doc_id))
            firsts.append(starts[at])
            nodes.append(node)
            marks.append((inside & _LOW).astype(np.uint32))
            bands.append(own_bands[hit])
            n_bands.append(hit[at].sum(1))
        ids, n_bands = np.concatenate(ids), np.concatenate(n_bands)
        return pa.table({
            "doc_id": ids, "start": np.concatenate(firsts), "node": np.concatenate(nodes).view(np.int64),
            "marks": _lists(np.concatenate(marks), np.full(len(ids), 4 * SHINGLES), pa.binary()),
            "bands": _lists(np.concatenate(bands).view(np.int64), n_bands, pa.list_(pa.int64()))})

    groups = chunked.groupBy("chunk")
    known = exchange.answers(groups.applyInArrow(ask, exchange.RUNS), {0: (np.uint8, _sum_to_two)})
    return groups.cogroup(known.groupBy("chunk")).applyInArrow(
        shared, "doc_id long, start long, node long, marks binary, bands array<long>")


def _similar_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the shingles of two paragraphs are similar, for many pairs, given by their marks."""
    def distinct(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows, 1)
        return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)

    union = distinct(np.concatenate((a, b), 1))
    return 100 * (distinct(a) + distinct(b) - union) >= SIMILAR * union


def _links(table: pa.Table) -> pa.Table:
    """Pairs that connect the similar paragraphs of each band."""
    band, node = (table.column(c).to_numpy() for c in ("band", "node"))
    marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint32).reshape(len(node), SHINGLES)
    low, high = (table.column(c).to_numpy() for c in ("low", "high"))
    order = np.lexsort((node, high, low, band))
    band, low, high, node, marks = (column[order] for column in (band, low, high, node, marks))
    new = (band[1:] != band[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    starts = np.flatnonzero(np.concatenate(([True], new)))
    sizes = np.diff(np.append(starts, len(node)))
    two = starts[sizes == 2]
    two = two[_similar_pairs(marks[two], marks[two + 1])]
    a, b = [node[two]], [node[two + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        own = node[start:start + size]
        first = linked_groups([np.unique(m) for m in marks[start:start + size]], SIMILAR, 100)
        linked = first != np.arange(size)
        a.append(own[linked])
        b.append(own[first[linked]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def similar_in_bands(nodes: DataFrame, tasks: int) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever similar nodes of a band are connected by.

    ``nodes`` has band, node and marks, each node once in a band. Bands are
    dealt to ``tasks`` groups; those above ``BLOCK_PARAGRAPHS`` are compared in
    blocks, every two blocks in a group of their own.
    """
    crowded = nodes.groupBy("band").count().where("count > 1")
    blocks = F.ceil(F.col("count") / F.lit(BLOCK_PARAGRAPHS)).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (nodes.join(crowded, "band").withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("band", "node", "marks", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high")))
    task = F.when(F.col("high") > 0, F.xxhash64("band", "low", "high")).otherwise(
        F.pmod(F.xxhash64("band"), F.lit(max(1, tasks))))
    return dealt.withColumn("task", task).groupBy("task").applyInArrow(_links, "a long, b long")


def _spans(starts: str) -> Column:
    """The words that paragraphs with these sorted starts cover; those that overlap or touch are one span."""
    firsts = F.filter(starts, lambda s, i: F.coalesce(F.get(starts, i - 1) + PARAGRAPH < s, F.lit(True)))
    lasts = F.filter(starts, lambda s, i: F.coalesce(F.get(starts, i + 1) > s + PARAGRAPH, F.lit(True)))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first_word"), (b + PARAGRAPH).alias("end_word")))


def shared_passages(docs: DataFrame, chunk_bytes: int = exchange.CHUNK_BYTES) -> DataFrame:
    """What each document should lose because an earlier one keeps it.

    One row per document and keeper: doc_id, kept_doc_id, spans and
    n_paragraphs, the number of (overlapping) paragraphs that go. ``spans`` are
    the words that these cover, in order and apart from each other, each from
    first_word to before end_word; what lies between them is the document's
    own. The keeper has the smallest id of all documents in the
    paragraph's group. Documents without shared passages don't occur, nor do
    null texts, texts below 25 words and rows without id. A passage repeated in
    one document alone stays.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "paragraphs")
    colliding_paragraphs(docs, chunk_bytes).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)

    # Equal paragraphs are one node, which is compared once in each band.
    nodes = rows.select(F.explode("bands").alias("band"), "node", "marks").distinct()
    groups = connected_components(similar_in_bands(nodes, math.ceil(rows.count() / TASK_PARAGRAPHS)))

    # The keeper is found per node; a node that very many documents have is then dealt to many tasks.
    held = (rows.groupBy("node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).join(groups, "node", "left")
            .select("node", "low", "high", F.coalesce("component", "node").alias("group")))
    kept = held.groupBy("group").agg(F.min("low").alias("kept_doc_id"), F.max("high").alias("last")).where("kept_doc_id < last")
    keepers = held.join(kept, "group").select("node", "kept_doc_id")
    own = rows.select("doc_id", "start", "node")
    hot = hot_keys(own, "node", shuffle_partitions(spark))
    return (salted_left_join(own, keepers, "node", hot, ("doc_id", "start")).where("doc_id != kept_doc_id")
            .groupBy("doc_id", "kept_doc_id").agg(F.sort_array(F.collect_set("start")).alias("starts"))
            .select("doc_id", "kept_doc_id", _spans("starts").alias("spans"), F.size("starts").cast("long").alias("n_paragraphs")))

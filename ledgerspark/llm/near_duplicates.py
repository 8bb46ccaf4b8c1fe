"""Group near-duplicate texts by min-max hashing and exact comparison.

One permutation of a text's shingles gives two values of its signature, the
smallest and the largest hash, so ``PERMUTATIONS`` evaluations make twice as
many values. Each ``ROWS`` of the smallest, or of the largest, are a band.
Texts that agree in 85% of their shingles share one of the 36 bands with
probability 0.999999, at 80% with 0.9998; unrelated ones practically never do.

Texts tied by common bands are compared on their full sets of shingles. Equal
sets count as one text before anything is compared. A group of tied texts too
large for a task is dealt into blocks: texts are linked within the blocks,
dealt anew and linked again, and only those whose bands then still tie
different groups are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.words import WordHashes, mix, shingles, utf8
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.skew import hot_keys, salted_left_join
from ledgerspark.session import new_work_dir, shuffle_partitions

PERMUTATIONS = 126
ROWS = 7
#: Texts with more shingles than this together are compared in blocks.
BLOCK_SHINGLES = 2_000_000
#: So many shingles are hashed under all permutations at once.
_PIECE = 512
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint32)
_WEIGHTS = _RANDOM.integers(0, 1 << 63, (2 * PERMUTATIONS // ROWS, ROWS + 1), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles. A text with fewer words is one shingle; one without words has none."""
    own = hashes.of(text.lower().split())
    return np.unique(shingles(own, min(words, len(own)))) if len(own) else own


def fingerprint(found: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int((mix(found).sum() ^ np.uint64(len(found))).astype(np.int64))


def band_keys(found: np.ndarray) -> np.ndarray:
    """The keys of a set's bands: first those of its smallest hashes, then those of its largest."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), _PIECE):
        hashed = (short[start:start + _PIECE] ^ _MASKS) * _FACTORS
        np.minimum(low, hashed.min(1), out=low)
        np.maximum(high, hashed.max(1), out=high)
    values = np.concatenate((low, high)).reshape(-1, ROWS).astype(np.uint64)
    return mix((values * _WEIGHTS[:, :ROWS]).sum(1) + _WEIGHTS[:, ROWS])


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, and the fingerprint (``node``) and band keys of its set, null if it is empty."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                found = shingle_set(text, words, hashes)
                rows.append((doc_id, len(found), fingerprint(found), band_keys(found).view(np.int64)) if len(found)
                            else (doc_id, 0, None, None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["doc_id", "n_shingles", "node", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, node long, bands array<long>")


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each band in a batch its smallest node, and the other nodes tied to that one."""
    for batch in batches:
        lists = batch.column(1)
        band = np.asarray(lists.flatten())
        node = np.repeat(np.asarray(batch.column(0)), np.asarray(lists.value_lengths()))
        order = np.lexsort((node, band))
        band, node = band[order], node[order]
        starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(band)), bool), band[1:] != band[:-1])))
        low = np.repeat(node[starts], np.diff(np.append(starts, len(band))))
        others = np.unique(np.stack((node, low), 1)[node != low], axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(band[starts]), pa.nulls(len(others), pa.int64())]),
             pa.array(np.concatenate((node[starts], others[:, 0]))), pa.array(np.concatenate((node[starts], others[:, 1])))],
            ["band", "a", "b"])


def tied_by_bands(signed: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that connect all nodes with a common band.

    A batch reports each band once, so a band that very many texts have is
    a few rows when it is shuffled.
    """
    folder = new_work_dir(signed.sparkSession, "band-ties")
    signed.where("node is not null").select("node", "bands").mapInArrow(_ties, "band long, a long, b long").write.parquet(folder)
    ties = signed.sparkSession.read.parquet(folder)
    within = ties.where("band is null").select("a", "b")
    lowest = F.first("a").over(Window.partitionBy("band").orderBy("a"))
    across = ties.where("band is not null").select("a", lowest.alias("b")).where("a != b")
    return within.union(across).distinct()


def linked(sets: list[np.ndarray], similar: int, of: int) -> np.ndarray:
    """For each set the number of the first set of its connected group.

    A group is searched from member to member; each is compared with the
    sets that no group has reached yet, and these grow fewer.
    """
    group = np.full(len(sets), -1)
    left = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    own_names = np.split(names, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(names), np.int32)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first] = first
        keep = left != first
        names, left = names[np.repeat(keep, sizes[left])], left[keep]
        waiting = [first]
        while waiting and len(left):
            own = waiting.pop()
            marked[own_names[own]] = 1
            common = np.add.reduceat(marked[names], np.concatenate(([0], np.cumsum(sizes[left])[:-1])))
            marked[own_names[own]] = 0
            near = of * common >= similar * (sizes[left] + sizes[own] - common)
            if near.any():
                group[left[near]] = first
                waiting += left[near].tolist()
                names, left = names[np.repeat(~near, sizes[left])], left[~near]
    return group


def exact_links(docs: DataFrame, dealt: DataFrame, words: int, similar: int, of: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that connect what is similar within each block.

    ``dealt`` names node, one doc_id that has its set, and the block's columns
    cluster, low and high.
    """
    def compare(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        found = {}
        for node, text in zip(table.column("node").to_pylist(), utf8(table.column("text")), strict=True):
            own = shingle_set(text, words, hashes)
            if fingerprint(own) == node:  # else another text under a repeated id
                found[node] = own
        nodes = np.fromiter(found, np.int64, len(found))
        first = linked(list(found.values()), similar, of) if found else np.empty(0, np.int64)
        return pa.table({"a": nodes, "b": nodes[first]})

    # Shuffled at every size: the tied texts grow with the corpus and soon don't fit a broadcast.
    return (docs.select(F.col("doc_id").cast("long").alias("chosen"), "text").join(dealt.hint("merge"), "chosen")
            .select("node", "text", "cluster", "low", "high").groupBy("cluster", "low", "high")
            .applyInArrow(compare, "a long, b long").where("a != b"))


def _spread_join(left: DataFrame, right: DataFrame, key: str, spread: str) -> DataFrame:
    return salted_left_join(left, right, key, hot_keys(left, key, shuffle_partitions(left.sparkSession)), (spread,))


def similar_groups(docs: DataFrame, signed: DataFrame, words: int, similar: int, of: int) -> DataFrame:
    """Per node that is linked with another: node and component, by exact comparison of all nodes that share a band."""
    spark = docs.sparkSession
    clusters = connected_components(tied_by_bands(signed)).withColumnRenamed("component", "cluster")
    nodes = (signed.where("doc_id is not null").groupBy("node")
             .agg(F.min("doc_id").alias("chosen"), F.max("n_shingles").alias("size")).join(clusters, "node"))
    folder = new_work_dir(spark, "tied-texts")
    nodes.write.parquet(folder)
    nodes = spark.read.parquet(folder)

    # Nearly all groups of tied texts are one block, which compares them completely.
    blocks = nodes.groupBy("cluster").agg(F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")).where("blocks > 1")
    large = blocks.count() > 0
    dealt = (_spread_join(nodes, blocks, "cluster", "node") if large else nodes.withColumn("blocks", F.lit(None).cast("int")))
    block = lambda seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.coalesce("blocks", F.lit(1))).cast("int")
    in_block = lambda rows, seed: rows.withColumn("low", block(seed)).withColumn("high", F.col("low"))
    links = exact_links(docs, in_block(dealt, 0), words, similar, of).checkpoint()
    if large:
        parted = dealt.where("blocks is not null")
        links = links.union(exact_links(docs, in_block(parted, 1), words, similar, of)).checkpoint()
        links = links.union(exact_links(docs, _still_apart(signed, parted, connected_components(links)), words, similar, of))
    return connected_components(links)


def _still_apart(signed: DataFrame, parted: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes with a band that ties different groups, repeated for every two blocks that are to be compared."""
    own = parted.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("group"))
    held = signed.select("node", F.explode("bands").alias("band")).distinct().join(own, "node")
    torn = held.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b").select("band")
    nodes = parted.join(held.join(torn, "band", "left_semi").select("node").distinct(), "node")
    blocks = nodes.groupBy("cluster").agg(F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int")
    return (nodes.drop("blocks").join(blocks, "cluster").withColumn("own", own_block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "chosen", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def near_duplicates(docs: DataFrame, words: int = 5, similar: int = 80, of: int = 100) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept.

    Two texts link when ``of * |A and B| >= similar * |A or B|`` holds for
    their sets of ``words``-word shingles, A-Z in lower case. A text with fewer
    words is one shingle; a null text, or one without words, has an empty set
    and links with nothing. ``kept`` says that the row's id is its group's
    smallest. Rows that repeat an id are told apart by their texts. A row
    without id belongs to the group of rows with equal sets and is never kept
    there; where no such row has an id, it has no group and is kept. Other
    columns are left aside.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "signatures")
    signatures(docs, words).write.parquet(folder)
    signed = spark.read.parquet(folder)
    groups = similar_groups(docs, signed, words, similar, of)

    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("chosen"))
    nodes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    first = nodes.groupBy("component").agg(F.min("chosen").alias("first"))
    named = _spread_join(nodes.select("node", "component"), first, "component", "node").select("node", "first")
    rows = _spread_join(signed.select("doc_id", "n_shingles", "node"), named, "node", "doc_id")
    component = F.coalesce("first", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))

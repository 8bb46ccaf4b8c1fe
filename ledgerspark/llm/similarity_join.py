"""Link texts whose sets of word shingles are similar, by parity sketches.

Shingles are dealt into pieces and XORed there, so two sketches differ in at
most as many pieces as their sets differ in shingles. Sets above the threshold
differ in at most ``d`` shingles, a number that follows from their sizes. So of
more than ``d`` pieces some must agree, and of ``d`` and a few more, one that
isn't empty. Sizes are put in bands, whose largest set fixes the number of
pieces for all sets that may meet in the band. Of these a set looks up only the
first, as many as its own size asks for. Linked sets agree in more pieces than
there are spare ones, so each set leaves out as many of its most frequent: what
is left of a common phrase then ties no unrelated texts together.

A second sketch, in which every shingle flips one bit, is then compared among
texts that are tied by common pieces: linked sets differ in at most ``d`` bits.
What is left is compared exactly. Only the connected groups are needed, so a
group is searched from member to member, and those already reached aren't
compared again. Texts with equal sets count as one.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.words import WordHashes, mix, shingles, utf8
from ledgerspark.operators.components import connected_components
from ledgerspark.session import new_work_dir

#: Each band's largest set is this much larger than the one before.
BAND_GROWTH = 1.5
#: A set has more empty pieces than spare ones only if it lies so many standard deviations off the mean.
SPARE_DEVIATIONS = 5
#: Bits of the second sketch for each piece of the first.
PIECE_BITS = 16
#: The last bits of a piece's key: the band, and whether the piece is empty.
KEY_BITS = 7
#: A group with more shingles than this is compared in blocks, every two blocks in a task of their own.
BLOCK_SHINGLES = 4_000_000
#: The same for the comparison of sketches, in pieces.
BLOCK_PIECES = 8_000_000


def shingle_set(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Distinct shingles, sorted; a text with fewer words is one shingle; none without words."""
    own = hashes.of(text.lower().split())
    if not len(own):
        return own
    return np.unique(shingles(own, min(words, len(own))))


def band_of(size: int) -> int:
    return math.ceil(math.log(size) / math.log(BAND_GROWTH) - 1e-9)


def most_different(band: int, similar: int, of: int, size: int | None = None) -> int:
    """By how many shingles linked sets in the band can differ, or a set of ``size`` from those it links with.

    |A xor B| <= (1 - s) / (1 + s) * (|A| + |B|) where the Jaccard similarity is s or more.
    """
    largest = math.floor(BAND_GROWTH ** band + 1e-6)
    both = 2 * largest if size is None else size + min(largest, size * of // similar)
    return both * (of - similar) // (of + similar)


@functools.cache
def spare_pieces(band: int, similar: int, of: int) -> int:
    """Pieces beyond d + 1: so many that hardly a set of the band has more empty ones.

    Sets look up their empty pieces only beyond that number. All such sets meet
    there, related or not, so they have to stay rare however many sets there are.
    """
    differ = most_different(band, similar, of)
    smallest = max(1.0, BAND_GROWTH ** (band - 1) * similar / of)
    spare = math.ceil(differ / 10)
    while differ:
        count = differ + 1 + spare
        load = smallest / count
        empty = math.exp(-load)
        deviation = math.sqrt(count * empty * (1 - (1 + load) * empty))
        if spare >= min(count * empty + SPARE_DEVIATIONS * deviation, count - 1, 8 * differ + 8):
            break
        spare += 1
    return spare


def pieces(found: np.ndarray, band: int, similar: int, of: int) -> tuple[np.ndarray, bytes]:
    """Keys of the first pieces of a set's sketch in a band, and the parity bits.

    Both of two linked sets have more pieces here than they can differ in.
    Empty pieces are left out if they are no more than the spare ones; others
    have keys that end in a set bit.
    """
    differ = most_different(band, similar, of)
    spare = spare_pieces(band, similar, of)
    count = differ + 1 + spare
    spread = mix(found ^ np.uint64(0xA24BAED4963EE407))
    place = (spread % np.uint64(count)).astype(np.int64)
    sketch = np.zeros(count, np.uint64)
    np.bitwise_xor.at(sketch, place, spread)
    keys = mix(mix(sketch) + np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(band) * np.uint64(0xD6E8FEB86659FD93))
    first = most_different(band, similar, of, len(found)) + 1 + spare
    keys, empty = keys[:first], np.bincount(place, minlength=count)[:first] == 0
    keys = keys >> np.uint64(KEY_BITS) << np.uint64(KEY_BITS) | np.uint64(2 * band) | empty.astype(np.uint64)
    bits = np.bincount((mix(spread) % np.uint64(count * PIECE_BITS)).astype(np.int64), minlength=count * PIECE_BITS) & 1
    return keys[~empty] if empty.sum() <= spare else keys, np.packbits(bits.astype(bool)).tobytes()


def sketches(docs: DataFrame, words: int, similar: int, of: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a fingerprint of the set (null if empty), and its sketches in every band it may meet."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, bands = [], [], []
            for text in utf8(batch.column(1)):
                found = shingle_set(text, words, hashes)
                sizes.append(len(found))
                if not len(found):
                    prints.append(None)
                    bands.append(None)
                    continue
                prints.append(int((mix(found).sum() ^ np.uint64(len(found))).astype(np.int64)))
                # A linked larger set has at most of / similar times as many shingles; the pair meets in its band.
                own = []
                for band in range(band_of(len(found)), band_of(max(len(found), len(found) * of // similar)) + 1):
                    keys, bits = pieces(found, band, similar, of)
                    spare = len(keys) - most_different(band, similar, of, len(found)) - 1
                    own.append({"band": band, "spare": spare, "pieces": keys.view(np.int64), "bits": bits})
                bands.append(own)
            kind = pa.list_(pa.struct([("band", pa.int32()), ("spare", pa.int32()), ("pieces", pa.list_(pa.int64())), ("bits", pa.binary())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(bands, kind)],
                ["doc_id", "n_shingles", "node", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, bands array<struct<band int, spare int, pieces array<long>, bits binary>>")


def rare_pieces(sketched: DataFrame) -> DataFrame:
    """``node`` and ``piece`` of the pieces that texts share, without each set's most frequent ones.

    A set leaves out its spare pieces, by an order that is the same for all
    sets: empty ones first, then the more frequent. Linked sets agree in more
    than these, so both keep the last that they have in common.
    """
    piece = Window.partitionBy("piece")
    shared = (sketched.select("node", F.explode("pieces").alias("piece"))
              .select("node", "piece", F.count(F.lit(1)).over(piece).alias("n"),
                      (F.min("node").over(piece) != F.max("node").over(piece)).alias("shared"))
              .where("shared").select("node", "piece", "n").distinct()
              .withColumn("band", F.shiftright(F.col("piece").bitwiseAND((1 << KEY_BITS) - 1), 1).cast("int")))
    order = Window.partitionBy("node", "band").orderBy(F.col("piece").bitwiseAND(1).desc(), F.desc("n"), "piece")
    return (shared.join(sketched.select("node", "band", "spare").distinct(), ["node", "band"])
            .withColumn("place", F.row_number().over(order)).where("place > spare").select("node", "piece"))


def close_sketches(bits: np.ndarray, most: int) -> np.ndarray:
    """For each sketch the number of the first of its group, tied by pairs that differ in at most ``most`` bits."""
    group = np.full(len(bits), -1)
    left = np.arange(len(bits))
    for first in range(len(bits)):
        if group[first] >= 0:
            continue
        group[first] = first
        waiting = [first]
        left = left[group[left] < 0]
        while waiting and len(left):
            near = np.bitwise_count(bits[left] ^ bits[waiting.pop()]).sum(1, dtype=np.int64) <= most
            if near.any():
                reached = left[near]
                group[reached] = first
                waiting += reached.tolist()
                left = left[~near]
    return group


def linked_groups(sets: list[np.ndarray], similar: int, of: int) -> np.ndarray:
    """For each set the number of the first set of its connected group, comparing exactly.

    A search visits a group member by member; shared shingles are counted over
    the index from shingles to sets.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, name = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(name, kind="stable")
    holders, starts = owner[order], np.concatenate(([0], np.cumsum(np.bincount(name))))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first] = first
        waiting = [first]
        while waiting:
            own = waiting.pop()
            names = name[bounds[own]:bounds[own + 1]]
            common = np.bincount(np.concatenate([holders[starts[n]:starts[n + 1]] for n in names]), minlength=len(sets))
            reached = np.flatnonzero((group < 0) & (of * common >= similar * (sizes + sizes[own] - common)))
            group[reached] = first
            waiting += reached.tolist()
    return group


def in_blocks(rows: DataFrame, group: list[str], size: Column, most: int) -> DataFrame:
    """Deal each group's rows into blocks of about ``most`` together, and repeat them for every two blocks that are compared.

    ``low`` and ``high`` name the two; a group that fits one block isn't repeated.
    """
    blocks = rows.groupBy(*group).agg(F.ceil(F.sum(size) / F.lit(most)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (rows.join(blocks, group).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("own", "other", "blocks"))


def similar_texts(docs: DataFrame, words: int = 5, similar: int = 80, of: int = 100) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two texts link when ``of * |A and B| >= similar * |A or B|`` holds for
    their sets of ``words``-word shingles, A-Z in lower case. A text with fewer
    words is one shingle; a null text, or one without words, has an empty set
    and links with nothing. Rows with the same id are one text's copies in the
    result only if their sets link. A row without id has its group's smallest id, or null
    if no row of the group has one. Other columns are left aside.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "sketches")
    sketches(docs, words, similar, of).write.parquet(folder)
    nodes = spark.read.parquet(folder).select("doc_id", "n_shingles", "node")

    # Texts that agree in a piece, each tied to the smallest of them.
    sketched = spark.read.parquet(folder).select("node", F.explode("bands").alias("own")).select("node", "own.*")
    lowest = F.first("node").over(Window.partitionBy("piece").orderBy("node"))
    near = connected_components(rare_pieces(sketched).select("node", lowest.alias("low")).where("node != low").distinct(),
                                "node", "low")

    def compare_sketches(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_pylist()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
        wide = np.zeros((len(ids), -(-bits.shape[1] // 8) * 8), np.uint8)
        wide[:, :bits.shape[1]] = bits
        found = close_sketches(wide.view(np.uint64), most_different(table.column("band")[0].as_py(), similar, of))
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array([ids[i] for i in found], pa.int64())})

    tied = (sketched.select("node", "band", "bits").join(near, "node").groupBy("component", "band", "node")
            .agg(F.first("bits").alias("bits")))
    close = (in_blocks(tied, ["component", "band"], F.octet_length("bits") * 8 / PIECE_BITS, BLOCK_PIECES)
             .groupBy("component", "band", "low", "high").applyInArrow(compare_sketches, "a long, b long"))
    near = connected_components(close.where("a != b"))

    # One text for each distinct set in a group of such texts.
    chosen = (nodes.join(near, "node").groupBy("node", "component")
              .agg(F.min("doc_id").alias("chosen"), F.first("n_shingles").alias("size")).where("chosen is not null"))
    members = in_blocks(chosen, ["component"], F.col("size"), BLOCK_SHINGLES)

    def compare(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        ids = table.column("node").to_pylist()
        found = linked_groups([shingle_set(t, words, hashes) for t in utf8(table.column("text"))], similar, of)
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array([ids[i] for i in found], pa.int64())})

    texts = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("chosen"))
    links = (texts.select("text", "node", "component", "low", "high").groupBy("component", "low", "high")
             .applyInArrow(compare, "a long, b long"))
    groups = connected_components(links.where("a != b"))

    labelled = (nodes.join(groups, "node", "left")
                .withColumn("group", F.coalesce("component", "node")).drop("component"))
    first = labelled.where("node is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return labelled.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))

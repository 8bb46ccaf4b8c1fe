"""Audit how filters of documents interact: what each removes alone, after others, and by itself only.

For every part of the corpus and every filter the rows that fail it are kept
as a sorted posting list, cut into ranges of ids. A merge over the lists of a
set of filters gallops from run to run and gives the size of their union in
that range; sizes add up over all ranges. What a filter removes after others
is the difference of two such unions, so that 32 unions of five filters
answer all 120 orders in which they may run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import utf8
from ledgerspark.session import new_work_dir

FILTERS = "ABCDE"
MIN_WORDS = 100
#: Percent of a text's words that must be distinct, and of its characters that may be capitals.
MIN_DISTINCT, MAX_CAPITALS = 80, 10
MARKS = b"#$%&*|"
_CAPITALS, _CONTINUED = bytes(range(65, 91)), bytes(range(0x80, 0xC0))
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: bytes) -> int:
    """Which of the filters A to D a text fails, one bit each.

    A: under 100 words. B: under 80% of its words are distinct. C: over 10% of
    its characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS * len(text.translate(None, _CONTINUED))) << 2
            | (len(text.translate(None, MARKS)) < len(text)) << 3)


def failures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, part (its lang) and fails, one bit for each of the five filters.

    Filter E fails every text that a row with a smaller doc_id has as well.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(text) for text in texts], pa.binary())],
                ["doc_id", "part", "fails", "print"])

    spark = docs.sparkSession
    folder = new_work_dir(spark, "filter-failures")
    (docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
     .mapInArrow(measure, "doc_id long, part string, fails int, print binary").write.parquet(folder))
    rows = spark.read.parquet(folder)
    # Joined by text and id together, so that a text with very many copies is spread over all tasks.
    first = rows.groupBy("print").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copied = (F.col("is_first").isNull() & F.col("doc_id").isNotNull()).cast("int")
    return rows.join(first, ["print", "doc_id"], "left").select(
        "doc_id", "part", F.col("fails").bitwiseOR(F.shiftleft(copied, 4)).alias("fails"))


def union_size(lists: list[list[int]]) -> int:
    """How many different numbers sorted lists hold together.

    The list with the smallest head gives up all numbers below the next
    list's head at once; their end is found in steps that double.
    """
    heads = [(ids[0], i, 0) for i, ids in enumerate(lists) if ids]
    heapify(heads)
    size = 0
    while len(heads) > 1:
        _, i, at = heads[0]
        until = min(heads[1:3])[0]
        ids, step = lists[i], 1
        while at + step < len(ids) and ids[at + step] < until:
            step *= 2
        end = bisect_left(ids, until, at + step // 2, min(at + step, len(ids)))
        size += end - at
        if end < len(ids) and ids[end] == until:  # the other list counts it
            end += 1
        if end < len(ids):
            heapreplace(heads, (ids[end], i, end))
        else:
            heappop(heads)
    return size + sum(len(lists[i]) - at for _, i, at in heads)


def union_sizes(fails: np.ndarray, filters: int) -> list[int]:
    """The size of the union of failing rows for every set of filters, from the rows' bits in order of id."""
    postings = [np.flatnonzero(fails >> k & 1).tolist() for k in range(filters)]
    return [union_size([postings[k] for k in range(filters) if chosen >> k & 1]) for chosen in range(1 << filters)]


def range_sizes(rows: DataFrame, filters: int) -> DataFrame:
    """Per part and set of filters: n_rows of the part, and how many fail the set, of all rows, good ones and toxic ones.

    ``rows`` has doc_id, part, fails, good and toxic. A range is what one Arrow
    batch of the rows in order of id holds, so neither a large part nor
    unevenly spread ids fill a task's memory. Rows count by their place in
    the range; repeated ids and missing ones are rows like any other.
    """
    columns = ["part", "subset", "n_rows", "failing", "good", "toxic"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            fails, good, toxic = (np.asarray(batch.column(i)) for i in (1, 2, 3))
            for code, name in enumerate(part.dictionary.to_pylist()):
                own = np.asarray(part.indices) == code
                sizes = [union_sizes(fails[own & kind], filters) for kind in (True, good == 1, toxic == 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * (1 << filters)), pa.array(range(1 << filters), pa.int32()),
                     pa.array([int(own.sum())] * (1 << filters), pa.int64()), *(pa.array(s, pa.int64()) for s in sizes)],
                    columns)

    return (rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
            .select("part", "fails", "good", "toxic")
            .mapInArrow(merge, "part string, subset int, n_rows long, failing long, good long, toxic long")
            .groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in columns[2:])))


def report_orders(table: pa.Table) -> pa.Table:
    """Every order of the filters and every step in it, from one part's sizes for each set of filters."""
    sizes = table.sort_by("subset").to_pydict()
    part, n_rows, failing = sizes["part"][0], sizes["n_rows"][0], sizes["failing"]
    everything = len(failing) - 1
    steps, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            after = before | own
            removed = failing[after] - failing[before]
            shapley[name] += removed
            steps.append({
                "part": part, "filter_order": "".join(order), "step": step, "kept": n_rows - failing[after],
                "removed": removed, "redundant": failing[own] - removed,
                "unique_fails": failing[everything] - failing[everything ^ own],
                "good_lost": sizes["good"][after] - sizes["good"][before],
                "toxic_lost": sizes["toxic"][after] - sizes["toxic"][before]})
            before = after
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[f.split()[1]])
                        for f in REPORT.split(", ")])
    return pa.Table.from_pylist([row | {"shapley": shapley[row["filter_order"][row["step"] - 1]]} for row in steps], schema)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the five filters and step: what is kept, removed and lost there.

    A part is a value of ``lang``; null counts as an empty string, and a null
    text as an empty one. ``redundant`` rows fail the step's filter but went
    earlier, ``unique_fails`` fail no other filter, and ``shapley`` is what the
    filter removes, summed over all orders. ``labels`` has doc_id, quality and
    toxic; a document is good or toxic if any of its labels says 1. Documents
    without id have no labels and are nobody's copies. Other columns are left
    aside; without documents there are no parts.
    """
    says = lambda column: F.max(F.coalesce(F.col(column) == 1, F.lit(False)).cast("int"))
    known = labels.groupBy("doc_id").agg(says("quality").alias("good"), says("toxic").alias("toxic"))
    rows = failures(docs).join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    return range_sizes(rows, len(FILTERS)).groupBy("part").applyInArrow(report_orders, REPORT)

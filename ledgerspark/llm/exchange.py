"""Ask all documents about very many hashed keys, with sorted packed runs instead of a row per key.

Documents are dealt into chunks of bounded size. Each chunk publishes its
distinct keys, each once with a value of its own, as one sorted run per
bucket; a bucket holds one range of keys, combines the values of equal keys
over all chunks and answers every chunk in the order in which it asked. So a
frequent key costs a chunk one entry however often it occurs, and no task
holds more than one chunk or one bucket.

Chunks and buckets are equally many, and their number follows from the size
of the texts alone. There are never more runs than keys, since empty runs are
left out. With very much data let ``chunk_bytes`` grow with the executors'
memory, so that runs stay long.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
RUNS = "bucket int, kind int, chunk int, keys binary, values binary"
ANSWERS = "bucket int, kind int, chunk int, distinct long, values binary"
_RUNS = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("chunk", pa.int32()),
                   ("keys", pa.binary()), ("values", pa.binary())])
_ANSWERS = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("chunk", pa.int32()),
                      ("distinct", pa.int64()), ("values", pa.binary())])


def pack(values: np.ndarray) -> bytes:
    """The numbers' bytes, first bytes first: small numbers then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``chunk`` of every row, and the number of chunks."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(total / chunk_bytes))
    key = F.coalesce("doc_id", F.xxhash64("text"))
    return docs.select("doc_id", "text", F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int").alias("chunk")), chunks


def runs(chunk: int, chunks: int, kind: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """One run per bucket in which the chunk's sorted distinct keys lie."""
    width = (1 << 64) // chunks + 1
    ends = np.searchsorted(keys, np.arange(1, chunks, dtype=np.uint64) * np.uint64(width)) if chunks > 1 else []
    bounds = [0, *map(int, ends), len(keys)]
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if a < b]
    return pa.table([
        pa.array([i for i, _, _ in rows], pa.int32()),
        pa.array([kind] * len(rows), pa.int32()), pa.array([chunk] * len(rows), pa.int32()),
        pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
        pa.array([pack(values[a:b]) for _, a, b in rows], pa.binary())], schema=_RUNS)


def answers(published: DataFrame, kinds: dict[int, tuple[type, Callable]]) -> DataFrame:
    """Combine equal keys over all chunks.

    ``kinds`` has for each kind of run the type of its values and a function
    ``(values, starts) -> combined``, where equal keys lie together from
    ``starts`` on, such as ``np.minimum.reduceat``.
    """
    def combine(table: pa.Table) -> pa.Table:
        rows = {name: table.column(name).to_pylist() for name in _RUNS.names}
        out = []
        for kind, (dtype, merged) in kinds.items():
            own = [i for i, k in enumerate(rows["kind"]) if k == kind]
            if not own:
                continue
            keys = [np.cumsum(unpack(rows["keys"][i], np.uint64), dtype=np.uint64) for i in own]
            lengths = [len(k) for k in keys]
            keys = np.concatenate(keys)
            distinct, reply = 0, np.empty(0, dtype)
            if len(keys):
                values = np.concatenate([unpack(rows["values"][i], dtype) for i in own])
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
                starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                result = merged(values[order], starts)
                distinct = int(np.count_nonzero(result))
                reply = np.empty(len(keys), result.dtype)
                reply[order] = np.repeat(result, np.diff(np.append(starts, len(keys))))
            ends = np.cumsum(lengths)
            out += [(rows["bucket"][i], kind, rows["chunk"][i], distinct, pack(reply[end - n:end]))
                    for i, n, end in zip(own, lengths, ends, strict=True)]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _ANSWERS, strict=True)], schema=_ANSWERS)

    return published.groupBy("bucket").applyInArrow(combine, ANSWERS)


def answer(table: pa.Table, kind: int, dtype: type) -> tuple[np.ndarray, int]:
    """What a chunk was answered, in the order of its sorted keys; and how many keys in the buckets it asked have a value above 0."""
    rows = sorted((b, d, v) for b, k, d, v in zip(*(table.column(c).to_pylist() for c in ("bucket", "kind", "distinct", "values")),
                                                  strict=True) if k == kind)
    parts = [unpack(v, dtype) for _, _, v in rows]
    return (np.concatenate(parts) if parts else np.empty(0, dtype)), sum(d for _, d, _ in rows)

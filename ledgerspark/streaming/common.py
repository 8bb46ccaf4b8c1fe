"""Shared plumbing for the streaming jobs.

Every job reads its source folder as a file stream, keeps its progress and
any state in a checkpoint folder, and writes one output folder per micro-batch
(``.../batch_id=<n>``), overwriting it when a batch is replayed after a
restart. A replayed batch therefore replaces its own output and never adds a
second copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.sources.io import list_dirs, stream_path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def batch_dir(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def latest_batch_before(spark: SparkSession, root: str, name: str, batch_id: int,
                        prefix: str = "batch_id=") -> int | None:
    """The highest batch number below ``batch_id`` that has output under ``name``."""
    found = []
    for d in list_dirs(spark, f"{root.rstrip('/')}/{name}"):
        if d.startswith(prefix):
            n = int(d.split("=", 1)[1])
            if n < batch_id:
                found.append(n)
    return max(found) if found else None


def start(df: DataFrame, checkpoint: str, each_batch: Callable[[DataFrame, int], None],
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query; ``available_now`` drains what is there and stops."""
    writer = (df.writeStream.foreachBatch(each_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def newest_per_key(df: DataFrame, key: str | Sequence[str], order: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (a partial-aggregated max_by)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
            .select(*keys, "_row.*"))


def compacted_updates(spark: SparkSession, root: str, name: str, key: str | Sequence[str],
                      order: tuple[str, ...] = ("batch_id",), empty: str | T.StructType | None = None,
                      every: int = 1) -> DataFrame:
    """The newest row per key over all update batches ``<root>/<name>/batch_id=<n>``.

    Keeping the newest row is associative, so the result is also written as a
    compacted table ``<root>/<name>_compact/upto=<m>`` holding batches up to
    ``m``; the next call reads that table plus only the batches after ``m``,
    so a long-running stream's snapshot costs one row per key plus the recent
    updates rather than every update ever written. Call it once the stream has
    stopped, so no batch at or below ``m`` can be written again. Before the
    first event there are no updates: the result then has the columns ``empty``
    and no rows. With fewer than ``every`` new batches the rows are only read
    together, and the compacted table stays as it is.
    """
    base = root.rstrip("/")
    done = latest_batch_before(spark, base, f"{name}_compact", 1 << 62, prefix="upto=")
    newest = latest_batch_before(spark, base, name, 1 << 62)
    parts = []
    if done is not None:
        parts.append(spark.read.parquet(f"{base}/{name}_compact/upto={done}"))
    if newest is not None and (done is None or newest > done):
        updates = spark.read.parquet(f"{base}/{name}")
        if done is not None:
            updates = updates.where(F.col("batch_id") > F.lit(done))
        parts.append(updates.withColumn("batch_id", F.col("batch_id").cast("long")))
    if not parts and empty is not None:
        return spark.createDataFrame([], empty)
    if not parts:
        raise FileNotFoundError(f"no updates under {base}/{name}")
    if len(parts) == 1 and done is not None:
        return parts[0]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if newest - (-1 if done is None else done) < every:
        return newest_per_key(rows, key, order)
    target = f"{base}/{name}_compact/upto={newest}"
    newest_per_key(rows, key, order).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)

"""Posting staged transfers continuously as they arrive.

Copies of a transfer are dropped by a stateful deduplication on
``transaction_id`` before the batch is split, so a copy that arrives in a later
micro-batch is never posted twice. The deduplication state keeps one key per
transfer ever seen (no watermark: copies may arrive at any time), which the
RocksDB state store holds on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.transfers import posted_records, posting_violations
from ledgerspark.schemas import SCHEMAS
from ledgerspark.streaming.common import batch_dir, read_stream, run_to_end, start


def split_transfers_stream(spark: SparkSession, staged_path: str, root: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start posting: ``root`` gets transactions, trans_amounts, trans_forwarding, violations."""
    stream = read_stream(spark, staged_path, SCHEMAS["transaction_extended"], max_files_per_trigger)
    fresh = stream.dropDuplicates(["transaction_id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, df in posted_records(batch).items():
                df.write.mode("overwrite").parquet(batch_dir(root, name, batch_id))
            posting_violations(batch).write.mode("overwrite").parquet(
                batch_dir(root, "violations", batch_id))
        finally:
            batch.unpersist()

    return start(fresh, f"{root}/_checkpoint", each, available_now=available_now,
                 processing_time=processing_time)


def run_split_transfers(spark: SparkSession, staged_path: str, root: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Drain the staged folder once (restartable from the checkpoint)."""
    run_to_end(split_transfers_stream(spark, staged_path, root, True, max_files_per_trigger))

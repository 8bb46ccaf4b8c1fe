"""Transfer settlement kept current as receipts stream in on both channels.

The two receipt streams are unioned into (transaction_id, ingest_seq,
channel) and reduced by a stateful ``max_by(channel, ingest_seq)`` per
transfer in update mode, so the receipt inserted last wins whatever the batch
boundaries. Each micro-batch writes the changed winners; the current
settlement snapshot is the distinct staged transfers joined to the newest
winner of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.transfers import distinct_transfers, settle
from ledgerspark.schemas import P2B_TYPE, P2P_TYPE, SCHEMAS
from ledgerspark.streaming.common import batch_dir, compacted_updates, read_stream, run_to_end, start


def settlement_stream(spark: SparkSession, p2p_path: str, p2b_path: str, root: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    p2p = read_stream(spark, p2p_path, SCHEMAS["p2p_trans"], max_files_per_trigger)
    p2b = read_stream(spark, p2b_path, SCHEMAS["p2b_trans"], max_files_per_trigger)
    receipts = (p2p.select("transaction_id", "ingest_seq", F.lit(P2P_TYPE).alias("channel"))
                .unionByName(p2b.select("transaction_id", "ingest_seq", F.lit(P2B_TYPE).alias("channel"))))
    winners = receipts.groupBy("transaction_id").agg(
        F.max_by("channel", "ingest_seq").alias("settled_type"),
        F.max("ingest_seq").alias("last_seq"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(root, "winners", batch_id))

    return start(winners, f"{root}/_checkpoint", each, output_mode="update",
                 available_now=available_now)


def current_settlements(spark: SparkSession, staged: DataFrame, root: str) -> DataFrame:
    newest = compacted_updates(spark, root, "winners", "transaction_id", order=("last_seq",),
                               empty="transaction_id long, settled_type string, last_seq long")
    posted = distinct_transfers(staged.select("transaction_id", "is_received", "trans_type"))
    return settle(posted, newest).select("transaction_id", "is_received", "trans_type")


def run_settlements(spark: SparkSession, staged: DataFrame, p2p_path: str, p2b_path: str,
                    root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain both receipt folders, write the current snapshot and return it."""
    run_to_end(settlement_stream(spark, p2p_path, p2b_path, root, True, max_files_per_trigger))
    snapshot = f"{root}/snapshot"
    current_settlements(spark, staged, root).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)

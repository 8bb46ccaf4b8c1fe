"""Each client's current profile kept up to date as history rows stream in.

Every micro-batch of a history writes the newest of its rows per client, by date
added and ``ingest_seq``. The newest of these again is the current row, so a
late row with an older date never replaces a newer one, whatever the arrival
order, and the stream needs no state. The profile is the clients joined to the
current row of each history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans.analytic import HISTORY_ORDER
from ledgerspark.schemas import HISTORIES, SCHEMAS
from ledgerspark.sources.tables import open_tables, table_path
from ledgerspark.streaming.common import batch_dir, compacted_updates, newest_per_key, read_stream, run_to_end, start

STREAM_PROFILE_COLUMNS = (
    "client_id", "phone", "date_created",
    "client_name", "client_surname", "date_of_birth", "place_of_birth",
    "passport_serial", "date_issued", "place_issued", "country_issued",
    "country", "city", "street_building", "apartment", "postal_code",
    "card_holder_name", "card_number", "card_date",
)


def history_stream(spark: SparkSession, path: str, table: str, root: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None):
    date_col, attrs = HISTORIES[table]
    stream = read_stream(spark, path, SCHEMAS[table], max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        newest_per_key(batch.select("client_id", *attrs, date_col, "ingest_seq"), "client_id", (date_col, "ingest_seq")).write.mode(
            "overwrite").parquet(batch_dir(root, table, batch_id))

    return start(stream, f"{root}/_checkpoint_{table}", each, available_now=available_now)


def drain_histories(spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Take in the history rows that have arrived since the last call, all four tables at once."""
    queries = [history_stream(spark, table_path(tables_dir, table), table, root, True,
                              max_files_per_trigger) for table in HISTORY_ORDER]
    for q in queries:
        run_to_end(q)


def current_history(spark: SparkSession, root: str, table: str, every: int = 1) -> DataFrame:
    """The current row of each client, with its date added; compacted once there are ``every`` new batches."""
    date_col, attrs = HISTORIES[table]
    best = compacted_updates(spark, root, table, "client_id", order=(date_col, "ingest_seq"),
                             empty=SCHEMAS[table], every=every)
    return best.select("client_id", *attrs, date_col)


def current_profile(spark: SparkSession, clients: DataFrame, root: str) -> DataFrame:
    profile = clients.select("client_id", "phone", "date_created")
    for table in HISTORY_ORDER:
        profile = profile.join(current_history(spark, root, table), "client_id", "left")
    return profile.select(*STREAM_PROFILE_COLUMNS)


def run_client_profile(spark: SparkSession, tables_dir: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the four history folders, write the current profile and return it."""
    drain_histories(spark, tables_dir, root, max_files_per_trigger)
    snapshot = f"{root}/snapshot"
    clients = open_tables(spark, tables_dir)["bank_clients"]
    current_profile(spark, clients, root).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)

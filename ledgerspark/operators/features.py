"""What the bank knew about a client when each transfer was made, as input for fraud rules and models.

A feature of a transfer may use only what happened before it. Sums over the
last day or month are differences of running totals: the total up to the
transfer minus the total up to 24 hours or 30 days before it. So each transfer
asks for its client's running totals at three points in time, and no frame is
scanned again for every row. All events of a client meet in one task, so the
three answers are put together before they are shuffled. Only a client with a
large share of all transfers is spread over as many tasks as it has days: its
running totals are taken inside a day and completed with those of earlier days.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.times import epoch_micros
from ledgerspark.operators.skew import PARTITIONS_PER_HOT_KEY, hot_keys, hot_share_for, salted_left_join
from ledgerspark.schemas import HISTORIES
from ledgerspark.session import shuffle_partitions

DAY = 86_400_000_000
#: How many days before a transfer its running totals are asked for.
LOOK_BACK = (0, 1, 30)


def _client_facts(made: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client: when it signed up, and when it first sent to each country (one entry per country)."""
    firsts = (made.groupBy("client_id", "country_to").agg(F.min("made_at").alias("first"))
              .groupBy("client_id").agg(F.map_from_entries(F.collect_list(F.struct("country_to", "first"))).alias("firsts")))
    return firsts.join(clients.select("client_id", epoch_micros(F.col("date_created")).alias("signed_up")), "client_id", "left")


def _split_by_day(events: DataFrame, hot: Iterable[int]) -> DataFrame:
    """Events with their ``day``, which is 0 for all clients but the ``hot`` ones."""
    spread = events.sparkSession.createDataFrame([(client, 1) for client in hot], "client_id long, _spread int")
    day = F.floor(F.col("point") / F.lit(DAY)) * F.coalesce("_spread", F.lit(0))
    return events.join(F.broadcast(spread), "client_id", "left").withColumn("day", day).drop("_spread")


def _running_totals(events: DataFrame) -> DataFrame:
    """Events with their client's totals before them: ``n``, ``total``, ``last``; and ``changed``, up to and with them."""
    in_day = Window.partitionBy("client_id", "day").orderBy("point")
    before = in_day.rangeBetween(Window.unboundedPreceding, -1)
    until = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("client_id", "day")
            .agg(F.count("sent").alias("n"), F.sum("sent").alias("total"),
                 F.max(F.when(F.col("sent").isNotNull(), F.col("point"))).alias("last"), F.max("change").alias("changed"))
            .select("client_id", "day", *(how(c).over(earlier).alias(f"{c}_earlier") for c, how in
                                          (("n", F.sum), ("total", F.sum), ("last", F.max), ("changed", F.max)))))
    zero = F.lit(0).cast("long")
    # The window's own shuffle, named so that days stay apart in the join.
    return (events.repartition("client_id", "day")
            .withColumn("n_day", F.count("sent").over(before))
            .withColumn("total_day", F.sum("sent").over(before))
            .withColumn("last_day", F.max(F.when(F.col("sent").isNotNull(), F.col("point"))).over(before))
            .withColumn("changed_day", F.max("change").over(until))
            .where("transaction_id is not null")
            .join(days, ["client_id", "day"])
            .withColumn("n", F.coalesce("n_earlier", zero) + F.col("n_day"))
            .withColumn("total", F.coalesce("total_earlier", zero) + F.coalesce("total_day", zero))
            .withColumn("last", F.greatest("last_earlier", "last_day"))
            .withColumn("changed", F.greatest("changed_earlier", "changed_day")))


def transfer_features(transfers: DataFrame, clients: DataFrame, histories: Mapping[str, DataFrame]) -> DataFrame:
    """One row per transfer with its client's earlier activity; ``transfers`` has one row per transaction_id.

    Earlier transfers are those made before it, not at the same time. Numbers
    and sums of the last 24 hours and 30 days are 0 if there are none; the ratio
    to the mean earlier amount and the seconds since an event are NULL if there
    is nothing to compare with. Rows dated later never change a transfer's features.
    """
    made = transfers.select("transaction_id", "client_id", "country_to", "trans_time_created",
                            F.col("trans_amount_rubles").alias("rubles"), epoch_micros(F.col("trans_time_created")).alias("made_at"))
    partitions = shuffle_partitions(made.sparkSession)
    # A client that isn't hot has less than one task's worth of rows, or too few to matter.
    hot = hot_keys(made, "client_id", partitions, hot_share_for(partitions) / PARTITIONS_PER_HOT_KEY)
    known = (salted_left_join(made, _client_facts(made, clients), "client_id", hot, ("transaction_id",))
             .withColumn("new_country", F.element_at("firsts", F.col("country_to")) == F.col("made_at")))

    asked = known.withColumn("back", F.explode(F.array(*map(F.lit, LOOK_BACK))))
    own = lambda c: F.when(F.col("back") == 0, F.col(c)).alias(c)
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    points = asked.select("client_id", "transaction_id", "back", (F.col("made_at") - F.col("back") * F.lit(DAY)).alias("point"),
                          F.when(F.col("back") == 0, F.col("rubles")).alias("sent"), none("long", "change"),
                          own("trans_time_created"), own("signed_up"), own("new_country"))
    changes = reduce(DataFrame.unionByName, (
        histories[table].select("client_id", epoch_micros(F.col(added)).alias("point")) for table, (added, _) in HISTORIES.items()))
    events = points.unionByName(
        changes.where("point is not null").select("client_id", "point", F.col("point").alias("change")), allowMissingColumns=True)
    totals = _running_totals(_split_by_day(events, hot))

    def at(back: int, column: str) -> Column:
        return F.max(F.when(F.col("back") == back, F.col(column)))

    day, month = LOOK_BACK[1:]
    rows = totals.groupBy("transaction_id").agg(
        F.max("client_id").alias("client_id"), F.max("trans_time_created").alias("trans_time_created"),
        (at(0, "n") - at(day, "n")).alias("transfers_24h"), (at(0, "total") - at(day, "total")).alias("rubles_24h"),
        (at(0, "n") - at(month, "n")).alias("transfers_30d"), (at(0, "total") - at(month, "total")).alias("rubles_30d"),
        at(0, "n").alias("n"), at(0, "total").alias("total"), F.max("sent").alias("sent"), F.max("new_country").alias("new_country"),
        at(0, "point").alias("made_at"), at(0, "last").alias("last"), F.max("signed_up").alias("signed_up"),
        at(0, "changed").alias("changed"))
    since = lambda c: ((F.col("made_at") - F.col(c)) / F.lit(1e6))
    return rows.select(
        "transaction_id", "client_id", "trans_time_created", "transfers_24h", "rubles_24h", "transfers_30d", "rubles_30d",
        F.when(F.col("total") != 0, F.col("sent") / (F.col("total") / F.col("n"))).alias("amount_ratio"), "new_country",
        since("last").alias("since_previous"), since("signed_up").alias("since_sign_up"), since("changed").alias("since_profile_change"))

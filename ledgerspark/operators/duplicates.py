"""Clients registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.components import connected_components


def group_duplicate_clients(clients: DataFrame, cards: DataFrame, documents: DataFrame) -> DataFrame:
    """Per client its group: all that are linked, however indirectly, by a phone, card or passport.

    Phones are compared by their digits without a leading 7 of eleven,
    passports in upper case without outer spaces. Each shared value ties its
    clients to the smallest of them, so a value that very many share costs one
    link a client.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when((F.length(digits) == 11) & digits.startswith("7"), F.substring(digits, 2, 10)).otherwise(digits)
    history = (cards.select("client_id", F.lit("card").alias("kind"), F.col("card_number").cast("string").alias("value"))
               .union(documents.select("client_id", F.lit("passport"), F.upper(F.trim("passport_serial"))))
               .distinct().join(clients.select("client_id").distinct(), "client_id", "left_semi"))
    values = (clients.select("client_id", F.lit("phone").alias("kind"), phone.alias("value"))
              .union(history).where("value != ''"))
    shared = (values.groupBy("kind", "value")
              .agg(F.min("client_id").alias("first"), F.max("client_id").alias("last"))
              .where("first != last").drop("last"))
    groups = connected_components(values.join(shared, ["kind", "value"]), "client_id", "first")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    found = groups.join(sizes, "component").withColumnRenamed("node", "client_id")
    return clients.select("client_id").join(found, "client_id", "left").select(
        "client_id", F.coalesce("component", "client_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("clients_in_group"))

"""Purchases compared with each other: charged twice, reversed after an alert, bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.json import as_text
from ledgerlake.operators import alerts as al
from ledgerlake.operators import history as hist
from ledgerlake.operators.ordered import with_previous
from ledgerlake.plans.history import current_transactions, inputs, sold_items
from ledgerlake.session import written
from ledgerlake.sources.stores import read_alert_keyspace, table_path

DOUBLE_CHARGE_MINUTES = 10
CANCELLED, REFUNDED = "cancelada", "estornada"
SUGGESTIONS = 5


def double_charges(spark: SparkSession, folder: str, minutes: int = DOUBLE_CHARGE_MINUTES) -> DataFrame:
    """Purchases at most ``minutes`` after another one of the same customer and amount."""
    purchases = (
        current_transactions(spark, folder)
        .filter("id_cliente is not null and event_time is not null and amount > 0")
        .select("id_transacao", "id_cliente", "amount", "event_time", F.struct("event_time", "id_transacao").alias("own"))
    )
    ordered = with_previous(purchases, ["id_cliente", "amount"], "event_time", ["id_transacao"], "own", "previous")
    gap = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    return ordered.filter(gap <= minutes * 60_000_000).select(
        "id_transacao",
        "id_cliente",
        "amount",
        "event_time",
        F.col("previous.id_transacao").alias("previous_id"),
        F.col("previous.event_time").alias("previous_time"),
    )


def alerted_keys(history_docs: DataFrame, messages: DataFrame, keyspace: DataFrame) -> DataFrame:
    """Every alert key ever written: stored, raised by a message, or due for an exported document."""
    no_place = {"partition": F.lit(0), "offset": F.lit(0).cast("long"), "timestamp": F.lit(None).cast("timestamp")}
    exported = history_docs.select(
        F.lit(None).cast("binary").alias("key"), F.encode("document", "UTF-8").alias("value"), *[v.alias(n) for n, v in no_place.items()]
    )
    raised = (al.alert_messages(rows).select("alert_key") for rows in (messages, exported))
    return keyspace.select("alert_key").union(next(raised)).union(next(raised)).distinct()


def alert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How many purchases were cancelled or refunded, per category, with and without an alert."""
    history, topic = inputs(spark, folder)
    keyspace = read_alert_keyspace(spark, table_path(folder, "alert_keyspace"))
    purchases = hist.latest_values(hist.merge_rows(history, topic), ["categoria", "status"]).filter("id is not null")
    typed = purchases.select(
        F.concat(F.lit(al.KEY_PREFIX), "id").alias("alert_key"),
        as_text(F.col("categoria")).alias("categoria"),
        as_text(F.col("status")).alias("status"),
    )
    alerted = alerted_keys(history, topic, keyspace).withColumn("alerted", F.lit(True))
    return (
        typed.join(alerted, "alert_key", "left")
        .groupBy("categoria", F.coalesce("alerted", F.lit(False)).alias("alerted"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
            F.count_if(F.col("status") == REFUNDED).alias("refunded"),
        )
        .withColumn("reversed_share", (F.col("cancelled") + F.col("refunded")) / F.col("transactions"))
    )


def products_bought_together(spark: SparkSession, folder: str, most: int = SUGGESTIONS) -> DataFrame:
    """For each product the ``most`` others that share the most transactions with it.

    A transaction's products meet each other through a join on its id, so even a
    huge basket is never held as one row. Equal pairs are counted before they are shuffled.
    """
    baskets = written(sold_items(*inputs(spark, folder)).select("id", "sku").distinct(), "baskets")
    other = baskets.select(F.col("id").alias("other_id"), F.col("sku").alias("other_sku"))
    pairs = baskets.join(other, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("sku") != F.col("other_sku")))
    together = pairs.groupBy("sku", "other_sku").agg(F.count(F.lit(1)).alias("together"))
    best = Window.partitionBy("sku").orderBy(F.desc("together"), "other_sku")
    ranked = together.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    sizes = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("baskets"))
    return ranked.join(sizes, "sku").select("sku", "rank", "other_sku", "together", "baskets")

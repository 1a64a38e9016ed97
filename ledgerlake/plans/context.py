"""High-value purchases beside what their customer bought in the 30 days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.alerts import THRESHOLD
from ledgerlake.plans.history import current_transactions
from ledgerlake.session import written

HOUR = 3_600_000_000  # microseconds
WINDOW_HOURS = 720


def _summary(counted=None, window=None) -> list:
    """Number of purchases, number and sum of amounts, largest amount, latest time; over ``window`` if given."""
    real = F.lit(True) if counted is None else counted
    amount = F.when(real, F.col("amount"))
    parts = {
        "n": F.count(F.when(real, 1)),
        "n_amounts": F.count(amount),
        "total": F.sum(amount),
        "largest": F.max(amount),
        "latest": F.max(F.when(real, F.col("at"))),
    }
    return [(v if window is None else v.over(window)).alias(k) for k, v in parts.items()]


def _combined(window=None) -> list:
    """Summaries added up, per group or over ``window``."""
    parts = {c: F.sum(c) for c in ("n", "n_amounts", "total")} | {c: F.max(c) for c in ("largest", "latest")}
    return [(v if window is None else v.over(window)).alias(k) for k, v in parts.items()]


def prior_purchases(purchases: DataFrame, threshold: float = THRESHOLD, hours: int = WINDOW_HOURS) -> DataFrame:
    """Per purchase above ``threshold``, a summary of the customer's purchases in the ``hours`` before it.

    The window of a purchase is the rest of its oldest hour, whole hours, and
    the start of its own hour. Windows over single purchases stay within one
    hour of one customer; only hourly sums are ordered per customer. So a
    customer with a large share of all purchases is spread over many tasks.
    """
    at = F.unix_micros("event_time")
    rows = purchases.select("id_transacao", "id_cliente", "amount", at.alias("at"), F.lit(True).alias("real"))
    high = rows.filter(F.col("amount") > threshold)
    oldest = high.withColumns({"at": F.col("at") - hours * HOUR, "real": F.lit(False)})
    placed = rows.unionByName(oldest).withColumn("hour", F.expr(f"(at - pmod(at, {HOUR}L)) div {HOUR}L"))

    in_hour = Window.partitionBy("id_cliente", "hour")
    before = in_hour.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    since = in_hour.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    keys = ["id_transacao", "id_cliente", "hour"]
    own_hour = placed.filter("real").select(*keys, "amount", *_summary(window=before)).filter(F.col("amount") > threshold)
    oldest_hour = placed.select(*keys, "real", *_summary(F.col("real"), since)).filter("not real")

    hourly = placed.filter("real").groupBy("id_cliente", "hour").agg(*_summary())
    between = Window.partitionBy("id_cliente").orderBy("hour").rangeBetween(1 - hours, -1)
    whole = hourly.select("id_cliente", "hour", *_combined(between))
    whole_hours = own_hour.select(*keys).join(whole, ["id_cliente", "hour"])

    parts = own_hour.drop("amount").unionByName(oldest_hour.drop("real")).unionByName(whole_hours)
    return parts.groupBy("id_transacao").agg(*_combined())


def high_value_purchase_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase above 500 with the number, mean, largest and latest of the
    customer's purchases in the 30 days before it."""
    known = current_transactions(spark, folder).filter("id_cliente is not null and event_time is not null")
    purchases = written(known.select("id_transacao", "id_cliente", "event_time", "amount"), "purchases")
    return (
        purchases.filter(F.col("amount") > THRESHOLD)
        .join(prior_purchases(purchases), "id_transacao")
        .select(
            "id_transacao",
            "id_cliente",
            "event_time",
            "amount",
            F.col("n").alias("prior_purchases"),
            F.try_divide("total", "n_amounts").alias("prior_mean"),
            F.col("largest").alias("prior_max"),
            F.timestamp_micros("latest").alias("previous_purchase"),
        )
    )

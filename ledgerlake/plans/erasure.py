"""Erasure of one customer's records from all stores, after a privacy request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.json import OUTER_SPACE, as_decimal, as_text, field
from ledgerlake.operators.messages import decode_messages, transaction_id
from ledgerlake.plans.history import inputs
from ledgerlake.session import fresh_run_dir, written
from ledgerlake.sources.stores import read_alert_keyspace, table_path
from ledgerlake.sources.topic import POSITION, distinct_messages

CUSTOMER = 4242


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, OUTER_SPACE, "")


def names_customer(doc: Column, customer: int) -> Column:
    """True if a document's ``id_cliente`` is the number, or a text that trimmed is the number."""
    value = field(doc, "id_cliente")
    return F.coalesce(as_decimal(value) == F.lit(customer), trimmed(as_text(value)) == str(customer), F.lit(False))


def customer_records(history_docs: DataFrame, topic: DataFrame, alerts: DataFrame, customer: int) -> dict[str, DataFrame]:
    """Keys of the customer's records per store: ``history``, ``topic`` and ``alerts``.

    A record is the customer's if it names the customer or carries the id of a
    transaction that does anywhere; messages also if their key is the customer.
    """
    docs = written(
        history_docs.select("doc_id", "id_transacao", names_customer(F.try_parse_json("document"), customer).alias("own")),
        "document-owners",
    )
    messages = written(
        decode_messages(topic).select(
            *POSITION,
            transaction_id(F.col("doc")).alias("id_transacao"),
            names_customer(F.col("doc"), customer).alias("own"),
            F.coalesce(F.col("key").cast("string") == str(customer), F.lit(False)).alias("keyed"),
        ),
        "message-owners",
    )
    ids = docs.filter("own").select("id_transacao").union(messages.filter("own").select("id_transacao"))
    ids = ids.dropna().distinct().withColumn("theirs", F.lit(True))

    def erased(rows: DataFrame, own: str, key: list[str]) -> DataFrame:
        return rows.join(ids, "id_transacao", "left").filter(f"{own} or theirs").select(*key)

    stored = alerts.withColumn("own", trimmed(F.col("id_cliente")) == str(customer))
    return {
        "history": erased(docs, "own", ["doc_id"]),
        "topic": distinct_messages(erased(messages, "own or keyed", POSITION)),
        "alerts": erased(stored, "own", ["alert_key"]),
    }


def erase_customer_data(spark: SparkSession, folder: str, customer: int = CUSTOMER) -> DataFrame:
    """Write the history, the topic and the alert store anew without the customer's
    records, and list what was left out: one row per document, message and alert."""
    history, topic = inputs(spark, folder)
    alerts = read_alert_keyspace(spark, table_path(folder, "alert_keyspace"))
    run = fresh_run_dir(spark, "erasure")
    erased = customer_records(history, topic, alerts, customer)
    listed = []
    for store, rows in (("history", history), ("topic", topic), ("alerts", alerts)):
        keys = written(erased[store], f"erased-{store}")
        rows.join(keys, keys.columns, "left_anti").select(rows.columns).write.parquet(f"{run}/{store}")
        listed.append(keys.select(F.lit(store).alias("store"), F.concat_ws(":", *keys.columns).alias("record")))
    return listed[0].union(listed[1]).union(listed[2])

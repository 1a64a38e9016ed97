"""Whole history documents: looked up for the fraud team's cases, and exported for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import alerts as al
from ledgerlake.operators import history as hist
from ledgerlake.plans.history import inputs
from ledgerlake.plans.streams import ingest_history
from ledgerlake.session import fresh_run_dir, prepare
from ledgerlake.sources.stores import read_alert_keyspace, read_history_docs, table_path
from ledgerlake.streaming import jobs

#: Alert keys of messages without an id, unless a transaction has that very id.
KEYS_WITHOUT_ID = [al.KEY_PREFIX + al.MISSING_ID, al.KEY_PREFIX + "None"]
#: Settings under which frequent fields of a VARIANT are stored as columns.
SHREDDING = {"spark.sql.variant.writeShredding.enabled": "true", "spark.sql.variant.inferShreddingSchema": "true"}


def alert_documents(spark: SparkSession, alerts: DataFrame, root: str) -> DataFrame:
    """The current document of each alert's transaction, from the history store under ``root``.

    Only the buckets of these transactions are read. ``document`` is null where
    the store has none.
    """
    asked = alerts.select("alert_key", F.substring("alert_key", len(al.KEY_PREFIX) + 1, 1 << 30).alias("own"))
    unnamed = F.col("alert_key").isin(KEYS_WITHOUT_ID)
    ids = asked.select("own").union(asked.filter(unnamed).select(F.lit(None).cast("string")))
    found = jobs.lookup_history(spark, root, ids).withColumnRenamed("id_transacao", "id")
    matched = asked.join(found.filter("id is not null"), F.col("own") == F.col("id"), "left").select(
        "alert_key", "document", "last_message", (unnamed & F.col("id").isNull()).alias("loose")
    )
    without_id = found.filter("id is null").select(
        F.lit(True).alias("loose"), F.col("document").alias("other"), F.col("last_message").alias("other_time")
    )
    return matched.join(without_id, "loose", "left").select(
        "alert_key",
        F.coalesce("document", "other").alias("document"),
        F.when(F.col("loose"), F.col("other_time")).otherwise(F.col("last_message")).alias("last_message"),
    )


def open_alert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The current history document of every stored alert.

    The export is loaded into the bucketed history store and the topic streamed
    on top of it; then the alerts' transactions are looked up there.
    """
    prepare(spark)
    history = read_history_docs(spark, table_path(folder, "history_docs"))
    run = fresh_run_dir(spark, "alert_documents")
    jobs.load_history(history, f"{run}/store")
    ingest_history(spark, table_path(folder, "sales_topic"), history, run)
    return alert_documents(spark, read_alert_keyspace(spark, table_path(folder, "alert_keyspace")), f"{run}/store")


def export_documents(history_docs: DataFrame, messages: DataFrame) -> DataFrame:
    """The merged history in the form of the store's own export: one document per transaction.

    ``document`` is a VARIANT with every merged field, the id included unless it
    is missing. ``inserted_at`` is the time in the exported object id, else that
    of the first usable message, in whole seconds.
    """
    # Documents and messages are shuffled whole, before their fields become rows.
    rows = hist.field_rows(hist.merge_rows(history_docs, messages).repartition("id"), with_seen=True)
    merged = rows.groupBy("id", "field").agg(
        F.max_by("value_json", "ord").alias("value_json"), F.min("ord.timestamp").alias("first_message")
    )
    whole = hist.documents(merged, F.min("first_message").alias("first_message"), with_id=True)
    seconds = F.conv(F.substring("doc_id", 1, 8), 16, 10).cast("long")
    stored = history_docs.groupBy(F.col("id_transacao").alias("own")).agg(
        F.timestamp_seconds(F.min(seconds)).alias("stored_at"), F.lit(True).alias("stored")
    )
    return whole.join(stored, F.col("id_transacao").eqNullSafe(F.col("own")), "left").select(
        "id_transacao",
        "document",
        F.when(F.col("stored"), F.col("stored_at")).otherwise(F.date_trunc("second", "first_message")).alias("inserted_at"),
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write exported documents as a table whose frequent fields are columns of their own.

    A reader of a few fields then scans only those, though each row still holds
    the whole document.
    """
    conf = documents.sparkSession.conf
    before = {name: conf.get(name, None) for name in SHREDDING}
    try:
        for name, value in SHREDDING.items():
            conf.set(name, value)
        documents.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def export_history_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged history as a table of whole documents, and return it with documents as JSON text."""
    history, topic = inputs(spark, folder)
    path = f"{fresh_run_dir(spark, 'history_export')}/documents"
    write_documents(export_documents(history, topic), path)
    return spark.read.parquet(path).withColumn("document", F.to_json("document"))

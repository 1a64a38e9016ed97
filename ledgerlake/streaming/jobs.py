"""Structured Streaming jobs over the sales topic.

Every job reads the topic from its first message, keeps its progress in its
own checkpoint, and applies each micro-batch through ``foreachBatch`` into a
change store (:mod:`ledgerlake.streaming.store`). Because the per-batch merge
is associative and each batch folder is overwritten on retry, every job takes
effect once per message across restarts, retries and replays, and its result
does not depend on how the input was split into micro-batches.

Jobs run with ``trigger(availableNow=True)`` so a scheduler can start them,
let them drain what has arrived, and stop; a long-running deployment uses a
processing-time trigger with the same handlers.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import alerts as al
from ledgerlake.operators import history as hist
from ledgerlake.operators.messages import document_rows, message_rows, rejected_messages
from ledgerlake.operators.sales import reduce_first, sale_candidates, typed_sales
from ledgerlake.sources.topic import distinct_messages
from ledgerlake.streaming import store

log = logging.getLogger(__name__)

Handler = Callable[[DataFrame, int], None]

#: Parts that shuffled rows are cut into, so that large micro-batches and stores are sorted in memory. Adaptive execution
#: joins a batch's small ones. Up to 200, Spark writes the parts without sorting or holding the rows first.
SHARES = 200


class InterruptedRun(RuntimeError):
    """Raised inside a micro-batch to stop a run on purpose (restart drills)."""


@dataclass
class Interrupt:
    """Stop a run after ``after_batches`` completed batches of this run.

    With ``half_written`` the next batch writes its changes and then fails
    before its progress is committed, as a crash in mid-commit would.
    """

    after_batches: int
    half_written: bool = False


def run_available(
    stream: DataFrame,
    handler: Handler,
    checkpoint: str,
    interrupt: Interrupt | None = None,
    max_files_per_trigger: int | None = None,
) -> bool:
    """Process everything available through ``handler``; False if interrupted."""
    done = {"n": 0}

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if interrupt and done["n"] >= interrupt.after_batches:
            if interrupt.half_written:
                handler(df, batch_id)
            raise InterruptedRun(f"stopped at batch {batch_id}")
        handler(df, batch_id)
        done["n"] += 1

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if interrupt and "InterruptedRun" in str(exc):
            log.info("run interrupted on purpose: %s", exc)
            return False
        raise
    return True


# --- history ---------------------------------------------------------------

#: The history store is laid out by transaction id, so that one document is found without reading the others.
BY_TRANSACTION = store.Buckets("id")


def history_handler(root: str) -> Handler:
    """Merge a micro-batch's usable messages into per-(id, field) changes and
    quarantine the unusable ones under ``quarantine/batch_id=N``.

    Documents that the batch doesn't touch are neither read nor written. Messages
    are shuffled whole, once. Those of one id are spread over the parts of its
    bucket, each merged on its own; readers merge the parts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The session of a micro-batch belongs to its stream alone.
        batch.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHARES))
        placed = BY_TRANSACTION.place(message_rows(batch), spread=F.col("ord"))
        changes = hist.merge_field_rows(hist.field_rows(placed, with_seen=True))
        store.write_batch(changes, f"{root}/changes", batch_id, BY_TRANSACTION)
        store.write_batch(rejected_messages(batch), f"{root}/quarantine", batch_id)
        _write_progress(batch, root, batch_id)

    return handle


def history_base(history_docs: DataFrame) -> DataFrame:
    """The exported documents in the store's long form, not yet merged."""
    return hist.field_rows(document_rows(history_docs))


def _merge_in_buckets(rows: DataFrame) -> DataFrame:
    return hist.merge_field_rows(BY_TRANSACTION.place(rows))


def _merge_by_id(rows: DataFrame) -> DataFrame:
    """Merged rows. The fields of an id are shuffled side by side, which takes far less room."""
    return hist.merge_field_rows(rows.repartition(SHARES, "id"))


def compact_history(spark: SparkSession, history_docs: DataFrame, root: str) -> int | None:
    """Fold the committed history changes under ``root`` into a new snapshot."""
    return store.compact(spark, history_base(history_docs), root, _merge_in_buckets, buckets=BY_TRANSACTION)


def read_history(spark: SparkSession, history_docs: DataFrame, root: str) -> DataFrame:
    """The stored history: ``(id_transacao, field, value_json)``."""
    view = store.merged_view(spark, history_base(history_docs), root, _merge_by_id)
    return view.filter(F.col("field").isNotNull()).select(F.col("id").alias("id_transacao"), "field", "value_json")


def load_history(history_docs: DataFrame, root: str) -> None:
    """Put the exported documents into the store under ``root``, before its job starts."""
    placed = BY_TRANSACTION.place(document_rows(history_docs))
    store.load(hist.merge_field_rows(hist.field_rows(placed)), root, BY_TRANSACTION)


def lookup_history(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """The stored documents of the transactions in the single column of ``ids``.

    Reads only the buckets that the ids fall into. One row per document found:
    ``id_transacao``, ``document`` (its fields but the id, as JSON) and
    ``last_message`` (time of its latest usable message, null if it has none).
    Call :func:`load_history` first.
    """
    schema = history_base(spark.createDataFrame([], "id_transacao string, document string")).schema
    found = hist.merge_field_rows(store.lookup(spark, root, schema, ids, BY_TRANSACTION))
    return hist.documents(found, F.max("ord.timestamp").alias("last_message")).withColumn("document", F.to_json("document"))


# --- alerts ----------------------------------------------------------------

def alert_handler(
    root: str, ttl_seconds: int = al.TTL_SECONDS, threshold: float = al.THRESHOLD, swept_at: str | None = None
) -> Handler:
    """Upsert a micro-batch's alerts and write one log line per alert message.

    After a sweep, ``swept_at`` keeps messages that had expired by then from
    bringing their keys back.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = distinct_messages(al.alert_messages(batch, threshold)).persist()
        try:
            changes = al.merge_alert_writes(al.alert_writes(alerts, ttl_seconds))
            if swept_at is not None:
                changes = al.live_alerts(changes, swept_at)
            store.write_batch(changes, f"{root}/changes", batch_id)
            al.alert_log_lines(alerts).write.mode("overwrite").text(
                store.batch_path(f"{root}/log", batch_id)
            )
        finally:
            alerts.unpersist()
        _write_progress(batch, root, batch_id)

    return handle


def compact_alerts(spark: SparkSession, keyspace: DataFrame, root: str) -> int | None:
    """Fold the committed alert changes under ``root`` into a new snapshot."""
    return store.compact(spark, al.merge_alert_writes(al.stored_alert_writes(keyspace)), root, al.merge_alert_writes)


def sweep_alerts(spark: SparkSession, keyspace: DataFrame, root: str, as_of: str) -> None:
    """Drop the alerts that have expired by ``as_of`` from the store under ``root``.

    The live ones are written as a new snapshot, and the old rows go only once
    it is complete, so a sweep that is cut off loses nothing.
    """
    base = al.merge_alert_writes(al.stored_alert_writes(keyspace))
    live = F.col("expires_at") > F.lit(as_of).cast("timestamp")
    store.compact(spark, base, root, al.merge_alert_writes, keep=live)
    store.drop_superseded(spark, root)


def read_alerts(spark: SparkSession, keyspace: DataFrame, root: str) -> DataFrame:
    """The alert store: latest write per key, expired keys included."""
    base = al.merge_alert_writes(al.stored_alert_writes(keyspace))
    view = store.merged_view(spark, base, root, al.merge_alert_writes)
    return view.select("alert_key", *al.ALERT_FIELDS, "expires_at")


# --- first sales (for event-time windows) ------------------------------------

SALE_COLUMNS = [
    "id_transacao",
    "partition",
    "offset",
    "message_time",
    "id_cliente",
    "amount",
    "categoria",
    "event_time",
]


def _sales_changes(batch: DataFrame) -> DataFrame:
    first = typed_sales(reduce_first(sale_candidates(batch)))
    return first.withColumn("ord", F.struct("message_time", "partition", "offset"))


def merge_sales(rows: DataFrame) -> DataFrame:
    """Earliest sale per transaction id across batches."""
    return (
        rows.groupBy("id_transacao")
        .agg(F.min_by(F.struct(*SALE_COLUMNS[1:]), "ord").alias("s"), F.min("ord").alias("ord"))
        .select("id_transacao", *[F.col("s." + c).alias(c) for c in SALE_COLUMNS[1:]], "ord")
    )


def sales_handler(root: str, after: Callable[[SparkSession, DataFrame, int], None] | None = None) -> Handler:
    """Keep the first sale of every transaction; optionally act on each batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(_sales_changes(batch), f"{root}/changes", batch_id)
        if after is not None:
            spark = batch.sparkSession
            sales = store.read_changes(spark, store.batch_path(f"{root}/changes", batch_id), _sales_changes_schema(spark))
            after(spark, sales, batch_id)

    return handle


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """Merged first sales, one row per string transaction id."""
    empty_schema = _sales_changes_schema(spark)
    base = spark.createDataFrame([], empty_schema)
    return store.merged_view(spark, base, root, merge_sales)


def _sales_changes_schema(spark: SparkSession):
    from ledgerlake.sources.topic import TOPIC_SCHEMA

    return _sales_changes(spark.createDataFrame([], TOPIC_SCHEMA)).schema


# --- progress ----------------------------------------------------------------

def _write_progress(batch: DataFrame, root: str, batch_id: int) -> None:
    """One row per partition: messages of this batch and the highest offset."""
    progress = batch.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"), F.max("offset").alias("max_offset")
    ).withColumn("batch", F.lit(batch_id))
    store.write_batch(progress, f"{root}/progress", batch_id)


def read_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch progress rows a job has committed."""
    schema = "partition int, rows bigint, max_offset bigint, batch int"
    from pyspark.sql.types import _parse_datatype_string

    return store.read_changes(spark, f"{root}/progress", _parse_datatype_string(schema))


def run_concurrently(jobs: list[Callable[[], bool]]) -> list[bool]:
    """Run independent streaming jobs side by side and wait for all of them."""
    results: list[bool] = [False] * len(jobs)
    errors: list[BaseException] = []

    def target(i: int) -> None:
        try:
            results[i] = jobs[i]()
        except BaseException as exc:  # surfaced below
            errors.append(exc)

    threads = [threading.Thread(target=target, args=(i,)) for i in range(len(jobs))]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return results

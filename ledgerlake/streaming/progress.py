"""Progress of the running history job: what each micro-batch and each hour brought."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ledgerlake.operators.messages import decode_messages, transaction_id
from ledgerlake.sources.topic import distinct_messages
from ledgerlake.streaming import store
from ledgerlake.streaming.jobs import Handler, history_handler

log = logging.getLogger(__name__)

MESSAGE_LOG = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("usable", BooleanType()),
        StructField("id", StringType()),
    ]
)


def log_counts(batch_id: int, counts: dict[str, int]) -> None:
    log.info("batch %d: %d written, %d skipped", batch_id, counts["written"], counts["messages"] - counts["written"])


def counted_history_handler(root: str, report: Callable[[int, dict[str, int]], None] = log_counts) -> Handler:
    """The history job's handler, which also keeps a narrow log of the messages under ``root``.

    ``report`` gets each micro-batch's number of ``messages`` and of those
    ``written``. They are observed while the log is written, without another pass.
    """
    merge = history_handler(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        rows = decode_messages(batch.select("partition", "offset", "timestamp", "value")).select(
            "partition", "offset", "timestamp", "usable", transaction_id(F.col("doc")).alias("id")
        )
        counts = Observation(f"messages of batch {batch_id}")
        seen = distinct_messages(rows).observe(
            counts, F.count(F.lit(1)).alias("messages"), F.count_if("usable").alias("written")
        )
        store.write_batch(seen, f"{root}/messages", batch_id)
        report(batch_id, counts.get)

    return handle


def hourly_progress(spark: SparkSession, history_docs: DataFrame, root: str) -> DataFrame:
    """What the job under ``root`` has done so far, per hour of message time.

    Columns: ``hour``, ``messages``, ``written`` (usable ones), ``skipped``,
    ``inserted`` (transactions that the export lacks, in the hour of their first
    usable message) and ``documents`` in the store at the end of the hour. A
    message counts once, in however many batches it was landed.
    """
    messages = distinct_messages(store.read_changes(spark, f"{root}/messages", MESSAGE_LOG))
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    counts = messages.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("usable").alias("written"), F.count_if(~F.col("usable")).alias("skipped")
    )
    exported = history_docs.select(F.col("id_transacao").alias("own")).distinct()
    first = messages.filter("usable").groupBy("id").agg(F.min("timestamp").alias("timestamp"))
    inserted = (
        first.join(exported, F.col("id").eqNullSafe(F.col("own")), "left_anti").groupBy(hour).agg(F.count(F.lit(1)).alias("inserted"))
    )
    so_far = Window.orderBy("hour")  # one row for each hour
    return (
        counts.join(inserted, "hour", "left")
        .fillna(0, ["inserted"])
        .crossJoin(exported.agg(F.count(F.lit(1)).alias("base")))
        .select("hour", "messages", "written", "skipped", "inserted", (F.col("base") + F.sum("inserted").over(so_far)).alias("documents"))
    )

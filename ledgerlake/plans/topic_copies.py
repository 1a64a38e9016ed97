"""The sales topic copied into new topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import fresh_run_dir, prepare
from ledgerlake.sources.stores import table_path
from ledgerlake.sources.topic import distinct_messages, read_topic
from ledgerlake.sources.topic_log import append_messages, partition_of, topic_files

NEW_PARTITIONS = 6
SPLIT_AT = "2026-06-08 00:00:00"


def copy_topic(messages: DataFrame, root: str, write: int, partitions: int = NEW_PARTITIONS) -> None:
    """Append ``messages`` to the topic under ``root``, dealt over ``partitions``.

    A key's messages stay together and in order; those without a key keep their
    partition. Landed copies are dropped, everything else is copied as it is.
    """
    whole = distinct_messages(messages.select("key", "value", "timestamp", "partition", "offset"))
    moved = whole.withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"}).withColumn(
        "partition", partition_of(F.col("key"), partitions, F.col("old_partition"))
    )
    append_messages(moved, root, write, ["timestamp", "old_partition", "old_offset"])


def move_topic_to_more_partitions(spark: SparkSession, folder: str, split_at: str = SPLIT_AT) -> DataFrame:
    """Copy the topic into one of six partitions, in two writes, and read it back."""
    prepare(spark)
    topic = read_topic(spark, table_path(folder, "sales_topic"))
    root = f"{fresh_run_dir(spark, 'moved_topic')}/topic"
    early = F.col("timestamp") < F.lit(split_at).cast("timestamp")
    for write, part in enumerate((early, ~early)):
        copy_topic(topic.filter(part), root, write)
    return read_topic(spark, topic_files(root)).select("partition", "offset", "key", "value", "timestamp")

"""A topic kept in files that consumers read like a landed one.

Messages get gapless offsets within their partition, which many tasks hand out at
once and each further write continues. A write appears whole or not at all, and
repeating one after a failure changes nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import prepare, written
from ledgerlake.sources.topic import TOPIC_NAME, TOPIC_SCHEMA
from ledgerlake.streaming.store import completed, path_exists

log = logging.getLogger(__name__)

NEXT_OFFSETS = "partition int, next_offset long"


def topic_files(root: str) -> str:
    """What ``read_topic`` and ``read_topic_stream`` take to read the topic under ``root``."""
    return f"{root}/write-*"


def partition_of(key: Column, partitions: int, unkeyed: Column) -> Column:
    """The partition of a message: CRC-32 of its key modulo their number, or ``unkeyed`` without a key."""
    return F.when(key.isNull(), unkeyed).otherwise(F.pmod(F.crc32(key), F.lit(partitions))).cast("int")


def next_offsets(spark: SparkSession, root: str, write: int) -> DataFrame:
    """Where each partition goes on at the write number ``write``; partitions without messages have no row."""
    earlier = {n: path for n, path in completed(spark, root, "write-").items() if n < write}
    if not earlier:
        return spark.createDataFrame([], NEXT_OFFSETS)
    return spark.read.schema(NEXT_OFFSETS).parquet(f"{earlier[max(earlier)]}/_next")


def numbered_in_partitions(messages: DataFrame, order: list[str]) -> DataFrame:
    """``messages`` with ``place``, counting from 0 in each ``partition`` in the given order.

    Rows are range-partitioned and written once in order. Each task's share of a
    partition is then a run of neighbouring rows, and only the lengths of these
    runs are summed, so a busy partition is numbered by many tasks.
    """
    by = ["partition", *order]
    rows = written(
        messages.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()),
        "topic-rows",
    ).withColumn("task", F.shiftright("row", 33))
    runs = rows.groupBy("partition", "task").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("partition", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(F.broadcast(starts), ["partition", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "row", "task", "shift"
    )


def append_messages(messages: DataFrame, root: str, write: int, order: list[str]) -> None:
    """Append ``messages`` to the topic under ``root`` as its write number ``write``.

    ``messages`` has ``key``, ``value``, ``timestamp``, the target ``partition``
    and the columns ``order``, which sort the messages of a partition. Writes are
    numbered from 0 and follow each other. One that has been completed before is
    left as it is. One writer at a time.
    """
    spark = prepare(messages.sparkSession)
    final = f"{root}/write-{write:06d}"
    if path_exists(spark, final):
        log.info("write %d is already in the topic", write)
        return
    start = next_offsets(spark, root, write)
    placed = (
        numbered_in_partitions(messages, order)
        .join(F.broadcast(start), "partition", "left")
        .withColumns(
            {
                "offset": F.coalesce("next_offset", F.lit(0)) + F.col("place"),
                "topic": F.lit(TOPIC_NAME),
                "timestampType": F.lit(1),
            }
        )
    )
    staged = f"{root}/_staged/{uuid.uuid4().hex}"  # readers skip names with an underscore
    placed.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA]).write.parquet(staged)
    ends = spark.read.schema(TOPIC_SCHEMA).parquet(staged).groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    ends.union(start).groupBy("partition").agg(F.max("next_offset").alias("next_offset")).coalesce(1).write.parquet(f"{staged}/_next")
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (staged, final))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not move the finished write to {final}")

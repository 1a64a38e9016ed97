"""The sales topic: batch and streaming readers, and message identity.

Messages carry the columns of Spark's Kafka source. Offline, the topic is a
folder (or file) of Parquet with those columns, as a landing job writes it;
with a broker, :func:`read_kafka_stream` subscribes to it directly.

A message is identified by ``(partition, offset)``. The landing may write a
message twice; such rows are identical copies, so every operator that counts
messages takes distinct positions before it does, and every merge is written so that a
repeated row cannot change its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC_NAME = "vendas_raw"
#: Messages in one landed file, at most about.
MESSAGES_PER_FILE = 100_000

TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

POSITION = ["partition", "offset"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed topic as a batch DataFrame."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def _stream_path(path: str) -> str:
    """A path the file stream source accepts for a single landed file.

    The source takes a plain path as its partition base path, which must be a
    folder; a glob that matches just the file avoids that.
    """
    local = path.replace("file:", "", 1)
    if "://" not in path and os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the landed topic as a stream, from its first file onwards.

    A single landed file is streamed as well, through a glob matching only it.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC_NAME
) -> DataFrame:
    """Subscribe to the topic on a broker, from the earliest offset.

    Needs the Kafka connector on the classpath. Progress is kept by the
    streaming checkpoint of the query that consumes it. ``minPartitions``
    splits each topic partition's offset range so a topic with few partitions
    still uses every core.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("minPartitions", str(spark.sparkContext.defaultParallelism))
        .load()
    )


def distinct_messages(rows: DataFrame) -> DataFrame:
    """One row per (partition, offset); landed copies are identical rows.

    Filter and project first, then call this: the rows are shuffled as they
    are, so they should hold the few narrow columns that are still needed and
    not the payload. Copies are dropped on the map side too.
    """
    return rows.dropDuplicates(POSITION)


def files_per_share(messages: DataFrame, shares: int) -> int:
    """How many files to land for each of ``shares`` equal parts of ``messages``, so that no file grows with their number."""
    return max(1, -(-messages.count() // (shares * MESSAGES_PER_FILE)))


def land_topic(messages: DataFrame, path: str, files: int) -> None:
    """Land topic messages as ``files`` Parquet files in append-time order.

    This is what a landing job does with a broker's output: the folder then
    feeds the file stream source, which takes whole files per micro-batch.
    """
    (
        messages.repartitionByRange(files, "timestamp", "partition", "offset")
        .sortWithinPartitions("timestamp", "partition", "offset")
        .write.mode("errorifexists")
        .option("compression", "zstd")
        .parquet(path)
    )

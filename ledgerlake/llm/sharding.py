"""Shards by weighted rendezvous hashing of record keys, with a slot in each shard.

Every shard draws a score from the hash of the record's key and the shard's
number, and the highest score wins. The choice depends on nothing else, so a
further shard takes records only into itself, and no record moves between the
others. A shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import free_name, prepare, written

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, with the highest score for ``key``.

    A shard with weight 0 gets nothing. Null is a key like any other.
    """
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            scores.append(F.struct((-F.lit(float(weight)) / F.log(drawn)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores)).getField("shard")


def shard_records(records: DataFrame, key_col: str, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """``records`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the records of a shard from 0 without gaps. ``grown_shard``
    is the shard after adding one more of weight ``next_weight``. Records with
    equal keys, null included, share a shard. The records are written once, and
    numbered inside the parts that they were written in, so that a full shard
    or a frequent key is never sorted in one task. Columns of ``records`` named
    like the new ones are replaced.
    """
    prepare(records.sparkSession)
    key, part, offset = F.col(key_col), free_name(records, "part"), free_name(records, "offset")
    placed = written(
        records.withColumns(
            {
                "shard": rendezvous_shard(key, weights),
                "grown_shard": rendezvous_shard(key, [*weights, next_weight]),
                "slot": F.monotonically_increasing_id(),
                part: F.spark_partition_id(),
            }
        ),
        "shards",
    )
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", part)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(offset))
    )
    own = Window.partitionBy("shard", part).orderBy("slot")
    return (
        placed.withColumn("slot", F.row_number().over(own) - 1)
        .join(offsets, ["shard", part])
        .withColumn("slot", F.col("slot") + F.col(offset))
        .drop(part, offset)
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size, checksum and place of every document over eight equal shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shard_records(sized, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )

"""Row numbers over many partitions, and stores after writes that were cut off."""

import os

from pyspark.sql import functions as F

from ledgerlake.operators.sales import sequence_number
from ledgerlake.streaming import store


def test_numbers_are_complete_with_small_partitions(spark):
    small = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    rows = spark.range(50_000).select(F.xxhash64("id").alias("a"), F.md5(F.col("id").cast("string")).alias("b"))
    got = [(r.n, r.a, r.b) for r in sequence_number(rows, ["a"]).collect()]
    for key, value in before.items():
        spark.conf.set(key, value)
    want = sorted((r.a, r.b) for r in rows.collect())
    assert sorted(got) == [(n, *row) for n, row in enumerate(want, 1)]


def newest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def test_cut_off_batch_and_snapshot_are_not_read(spark, tmp_path):
    root = str(tmp_path)
    base = spark.createDataFrame([(1, 1)], "key long, value long")

    def view():
        return sorted(map(tuple, store.merged_view(spark, base, root, newest).collect()))

    store.write_batch(spark.createDataFrame([(1, 2)], base.schema), f"{root}/changes", 0)
    store.write_batch(spark.createDataFrame([(2, 5)], base.schema), f"{root}/changes", 1)
    os.remove(f"{root}/changes/batch_id=1/_SUCCESS")  # as if its write had been cut off
    assert view() == [(1, 2)]
    assert store.compact(spark, base, root, newest) == 0
    store.write_batch(spark.createDataFrame([(2, 5), (3, 6)], base.schema), f"{root}/changes", 1)
    assert view() == [(1, 2), (2, 5), (3, 6)]
    os.makedirs(f"{root}/snapshots/upto=1-failed")
    assert store.compact(spark, base, root, newest) == 1
    assert view() == [(1, 2), (2, 5), (3, 6)]

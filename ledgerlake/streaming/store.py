"""Keyed stores kept as per-micro-batch change folders over a base snapshot.

Each micro-batch writes its reduced changes to ``<root>/batch_id=<N>`` with
overwrite, so a retried batch replaces its own output and never doubles it.
Readers merge the base snapshot with every batch folder using the same
associative merge the batch used, so the result does not depend on how the
stream was split into batches, on restarts or on replays. Only folders whose
write has completed count, so a batch that was cut off leaves nothing visible
and is read once its retry is done. :func:`compact` folds the committed
changes into a new snapshot folder with the same merge, after which readers
skip the batches it covers.

A store can be laid out in buckets by the hash of a key. A batch then writes only
to the buckets that it touches, and :func:`lookup` reads only the folders of the
buckets that hold the keys it is asked for.

A streaming checkpoint and its change root belong together: batch ids restart
at 0 with a new checkpoint, so a new checkpoint needs a new root.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Batch folders written by this process, the only ones that it may delete.
OWN_BATCHES: set[str] = set()
#: Columns that say where rows of a store in buckets are placed, and the parts of each bucket.
PLACE, PARTS = ["bucket", "part"], 4


@dataclass(frozen=True)
class Buckets:
    """Layout of a store by the hash of the column ``key``.

    ``count`` is fixed for the life of a store. Choose it so that a bucket's
    files are read in seconds: a lookup reads at least one bucket whole.
    """

    key: str
    count: int = 64

    def of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int")

    def place(self, rows: DataFrame, spread: Column | None = None) -> DataFrame:
        """``rows`` with the columns ``bucket`` and ``part``, those of one bucket and part in one task.

        A merge that groups by both columns too then needs no further shuffle. Each
        bucket has ``PARTS`` parts by the hash of ``spread``, by default of the key.
        """
        part = F.pmod(F.hash(F.col(self.key) if spread is None else spread), F.lit(PARTS))
        return rows.withColumns({"bucket": self.of(F.col(self.key)), "part": part}).repartition(*PLACE)


def _write(rows: DataFrame, path: str, buckets: Buckets | None, mode: str = "errorifexists") -> None:
    if buckets is None:
        rows.write.mode(mode).option("compression", "zstd").parquet(path)
        return
    if not set(PLACE).issubset(rows.columns):
        rows = rows.withColumn("bucket", buckets.of(F.col(buckets.key))).repartition("bucket")
    rows.drop("part").write.mode(mode).option("compression", "zstd").partitionBy("bucket").parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's changes."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(changes: DataFrame, root: str, batch_id: int, buckets: Buckets | None = None) -> None:
    """Write (or, on retry, replace) one micro-batch's changes."""
    _write(changes, batch_path(root, batch_id), buckets, mode="overwrite")
    OWN_BATCHES.add(batch_path(root, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_changes(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """One completed batch folder, or all of them under ``root`` (empty if none yet)."""
    if path_exists(spark, f"{root.rstrip('/')}/_SUCCESS"):
        return spark.read.schema(schema).parquet(root).select(*schema.names)
    return read_changes_with_batch(spark, root, schema).select(*schema.names)


CLAIMING = threading.Lock()  # a local file system has no exclusive create of its own


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` holding ``text``; False if it exists already.

    Of several writers that claim one path at once, only one succeeds. That needs
    a file system with exclusive create, as HDFS has; on a local one the
    writers share this process.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    with CLAIMING:
        if fs.exists(hpath):
            return False
        try:
            out = fs.create(hpath, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in str(error.java_exception):
                return False
            raise
        out.write(bytearray(text.encode()))
        out.close()
    return True


def list_children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def latest_batch(spark: SparkSession, root: str) -> int | None:
    """Highest batch id with a folder under ``root``, if any."""
    ids = [int(n.split("=", 1)[1]) for n in list_children(spark, root) if n.startswith("batch_id=")]
    return max(ids) if ids else None


def completed(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Paths of the folders ``<prefix><number>...`` under ``root`` whose write has completed, by number."""
    found = {}
    for name in sorted(list_children(spark, root)):
        if name.startswith(prefix) and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            found[int(name.removeprefix(prefix).split("_")[0])] = f"{root}/{name}"
    return found


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Highest batch id folded into a snapshot under ``root``, if any."""
    return max(completed(spark, f"{root}/snapshots", "upto="), default=None)


def _read_snapshot(spark: SparkSession, root: str, upto: int, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(completed(spark, f"{root}/snapshots", "upto=")[upto]).select(*schema.names)


def merged_view(
    spark: SparkSession,
    base: DataFrame,
    root: str,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The latest snapshot (or ``base``) plus every later committed batch, merged.

    ``root`` holds ``changes/batch_id=N`` and, once compacted,
    ``snapshots/upto=N_...``. Because the merge is idempotent, a batch already in
    the snapshot would not change the result; the ``batch_id`` filter only
    saves reading it.
    """
    upto = latest_snapshot(spark, root)
    changes = read_changes_with_batch(spark, f"{root}/changes", base.schema)
    if upto is not None:
        base = _read_snapshot(spark, root, upto, base.schema)
        changes = changes.filter(F.col("batch_id") > upto)
    return merge(base.unionByName(changes.drop("batch_id")))


def read_changes_with_batch(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All completed batch folders under ``root`` with their ``batch_id`` column."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    paths = completed(spark, root.rstrip("/"), "batch_id=")
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*paths.values()).select(*full.names)


def load(base: DataFrame, root: str, buckets: Buckets) -> None:
    """Write ``base``, merged rows older than every batch, as the first snapshot of a new store."""
    if latest_snapshot(base.sparkSession, root) is None:
        _write(base, _snapshot_path(root, -1), buckets)


def lookup(
    spark: SparkSession, root: str, schema: StructType, keys: DataFrame, buckets: Buckets, before: int | None = None
) -> DataFrame:
    """The stored rows, unmerged, whose key is in the single column of ``keys``, null included.

    Only the folders of the buckets that the keys fall into are read: those of
    the latest snapshot and of each later batch, up to the batch ``before``.
    """
    wanted = {f"bucket={row[0]}" for row in keys.select(buckets.of(F.col(keys.columns[0]))).distinct().collect()}
    upto = latest_snapshot(spark, root)
    folders = [] if upto is None else [completed(spark, f"{root}/snapshots", "upto=")[upto]]
    for batch, path in completed(spark, f"{root}/changes", "batch_id=").items():
        if (upto is None or batch > upto) and (before is None or batch < before):
            folders.append(path)
    paths = [f"{folder}/{name}" for folder in folders for name in wanted.intersection(list_children(spark, folder))]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    asked = keys.toDF("_asked")
    return rows.join(asked, F.col(buckets.key).eqNullSafe(F.col("_asked")), "left_semi")


def _snapshot_path(root: str, upto: int) -> str:
    return f"{root}/snapshots/upto={upto}_{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def compact(
    spark: SparkSession,
    base: DataFrame,
    root: str,
    merge: Callable[[DataFrame], DataFrame],
    keep: Column | None = None,
    buckets: Buckets | None = None,
) -> int | None:
    """Fold every committed batch into a new snapshot folder; return its batch id.

    Each attempt writes a new folder (``snapshots/upto=N_...``), which counts
    only once its write has completed. Readers never see a partial snapshot, and
    a failed attempt does not stop the next one. With ``keep`` only the merged
    rows that meet it stay in the store.
    """
    changes = read_changes_with_batch(spark, f"{root}/changes", base.schema)
    last = changes.agg(F.max("batch_id")).first()[0]
    previous = latest_snapshot(spark, root)
    last = max((n for n in (last, previous) if n is not None), default=-1)
    if keep is None and last == (-1 if previous is None else previous):
        return previous
    start, pending = base, changes
    if previous is not None:
        start = _read_snapshot(spark, root, previous, base.schema)
        pending = changes.filter(F.col("batch_id") > previous)
    pending = pending.filter(F.col("batch_id") <= last).drop("batch_id")
    merged = merge(start.unionByName(pending))
    merged = merged if keep is None else merged.filter(keep)
    _write(merged, _snapshot_path(root, last), buckets)
    return int(last)


def drop_superseded(spark: SparkSession, root: str) -> int:
    """Delete the batch folders that the latest snapshot covers; return their number.

    Only folders that this process wrote are deleted. Call it between
    micro-batches: a reader that has planned its scan still needs them.
    """
    upto = latest_snapshot(spark, root)
    covered = {
        path
        for n, path in completed(spark, f"{root}/changes", "batch_id=").items()
        if upto is not None and n <= upto and path in OWN_BATCHES
    }
    _delete_own(spark, covered)
    return len(covered)


def drop_before(spark: SparkSession, root: str, batch_id: int) -> None:
    """Delete the batch folders right under ``root`` that come before ``batch_id`` and that this process wrote."""
    earlier = (path for n, path in completed(spark, root, "batch_id=").items() if n < batch_id)
    _delete_own(spark, OWN_BATCHES.intersection(earlier))


def _delete_own(spark: SparkSession, paths: set[str]) -> None:
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    OWN_BATCHES.difference_update(paths)

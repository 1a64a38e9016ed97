"""Session settings the operators rely on, and where jobs keep their state."""

from __future__ import annotations

import logging
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Folders made for local sessions without the setting, by application.
LOCAL_ROOTS: dict[str, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every operator assumes.

    * UTC session time zone: days, hours and the wire timestamps are UTC.
    * Duplicate JSON names keep their last value, as a dict-based decoder does.
    * Adaptive execution, so shuffle partitions coalesce and skewed joins split
      at run time.
    * Small Arrow batches, so that Python workers hold few long texts at once.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return spark


def state_root(spark: SparkSession) -> str:
    """Shared folder for job state: stores, checkpoints and cut lineage.

    It is read from ``spark.checkpoint.dir``, which a cluster points at storage
    that every executor sees. A local session without the setting gets a fresh
    local folder; on a cluster its absence is an error, because each executor
    would write to its own disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="ledgerlake-")
        log.warning("%s is unset; keeping job state in %s", CHECKPOINT_CONF, root)
        LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    return root.rstrip("/")


def make_folder(spark: SparkSession, name: str) -> str:
    """Create the folder ``name``, if it is not there yet, and return its path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return path.toString()


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unused folder under the state root for one run of a job."""
    return make_folder(spark, f"{state_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}")


def free_arrow_memory() -> None:
    """Give memory that Arrow holds for later batches back to the system.

    For the end of a task with large batches: its Python worker lives on beside those of other steps.
    """
    pa.default_memory_pool().release_unused()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until no column of ``df`` is called that."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where a plan would otherwise repeat an expensive subtree in several
    branches. A reliable checkpoint survives the loss of executors.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(state_root(spark))
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the state root and read it back.

    Unlike a checkpoint, later steps read only the columns that they use.
    """
    spark = df.sparkSession
    path = f"{fresh_run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

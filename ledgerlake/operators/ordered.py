"""Ordered per-key computations that stay parallel when one key is very hot.

A window ``partitionBy(key).orderBy(time)`` puts every row of a key in one
task; a customer sending a tenth of all sales would then be processed by a
single task. These helpers split each key's rows into time buckets, run the
window per (key, bucket), and stitch neighbouring buckets through a per-bucket
summary that has one row per (key, bucket) - far fewer rows than the data.
The rows keep the (key, bucket) partitioning of the first window, so joining
the summary back does not move them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3_600


def _bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def with_previous(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tie: list[str],
    value: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in (time, tie) order."""
    order = [time_col, *tie]
    b = df.withColumn("__ord_b", _bucket(time_col, bucket_seconds))
    local = Window.partitionBy(*keys, "__ord_b").orderBy(*order)
    rows = b.withColumns(
        {"__ord_prev": F.lag(value).over(local), "__ord_first": F.row_number().over(local) == 1}
    )
    last = b.groupBy(*keys, "__ord_b").agg(F.max_by(value, F.struct(*order)).alias("__ord_last"))
    per_key = Window.partitionBy(*keys).orderBy("__ord_b")
    stitched = last.select(*keys, "__ord_b", F.lag("__ord_last").over(per_key).alias("__ord_carry"))
    return (
        rows.join(stitched, [*keys, "__ord_b"])
        .withColumn(out, F.when(F.col("__ord_first"), F.col("__ord_carry")).otherwise(F.col("__ord_prev")))
        .drop("__ord_b", "__ord_prev", "__ord_first", "__ord_carry")
    )


def with_next(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tie: list[str],
    value: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in (time, tie) order.

    Rows with a NULL time sort first, in a bucket of their own.
    """
    order = [F.col(time_col).asc_nulls_first(), *[F.col(c) for c in tie]]
    b = df.withColumn("__ord_b", F.coalesce(_bucket(time_col, bucket_seconds), F.lit(-(2**62))))
    local = Window.partitionBy(*keys, "__ord_b").orderBy(*order)
    local_desc = Window.partitionBy(*keys, "__ord_b").orderBy(
        F.col(time_col).desc_nulls_last(), *[F.col(c).desc() for c in tie]
    )
    rows = b.withColumns(
        {"__ord_next": F.lead(value).over(local), "__ord_final": F.row_number().over(local_desc) == 1}
    )
    # Struct ordering puts NULL fields first, as the window order does.
    first = b.groupBy(*keys, "__ord_b").agg(
        F.min_by(value, F.struct(F.col(time_col), *[F.col(c) for c in tie])).alias("__ord_head")
    )
    per_key = Window.partitionBy(*keys).orderBy("__ord_b")
    stitched = first.select(*keys, "__ord_b", F.lead("__ord_head").over(per_key).alias("__ord_carry"))
    return (
        rows.join(stitched, [*keys, "__ord_b"])
        .withColumn(out, F.when(F.col("__ord_final"), F.col("__ord_carry")).otherwise(F.col("__ord_next")))
        .drop("__ord_b", "__ord_next", "__ord_final", "__ord_carry")
    )


def with_running_counts(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    tie: list[str],
    flag: Column,
    position: str,
    flagged_so_far: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the 1-based ``position`` of each row within its key and the number of
    rows up to and including it where ``flag`` holds, in (time, tie) order."""
    order = [time_col, *tie]
    b = df.withColumns({"__ord_b": _bucket(time_col, bucket_seconds), "__ord_flag": F.coalesce(flag, F.lit(False))})
    local = Window.partitionBy(*keys, "__ord_b").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = b.withColumns(
        {
            "__ord_pos": F.row_number().over(local),
            "__ord_cnt": F.sum(F.col("__ord_flag").cast("bigint")).over(upto),
        }
    )
    sizes = b.groupBy(*keys, "__ord_b").agg(
        F.count(F.lit(1)).alias("__ord_n"), F.sum(F.col("__ord_flag").cast("bigint")).alias("__ord_f")
    )
    before = Window.partitionBy(*keys).orderBy("__ord_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys,
        "__ord_b",
        F.coalesce(F.sum("__ord_n").over(before), F.lit(0)).alias("__ord_n0"),
        F.coalesce(F.sum("__ord_f").over(before), F.lit(0)).alias("__ord_f0"),
    )
    return (
        rows.join(offsets, [*keys, "__ord_b"])
        .withColumns(
            {position: F.col("__ord_n0") + F.col("__ord_pos"), flagged_so_far: F.col("__ord_f0") + F.col("__ord_cnt")}
        )
        .drop("__ord_b", "__ord_flag", "__ord_pos", "__ord_cnt", "__ord_n0", "__ord_f0")
    )

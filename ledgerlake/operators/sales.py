"""Sales as the shop producer sent them: the first usable message per transaction.

Later messages for a transaction are replays or back-office patches; the
first one, in append order, is the sale itself. Choosing it is a ``min_by``
over the message order, a partial aggregate, so replays of a hot transaction
are reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.json import (
    as_instant,
    as_number,
    as_text,
    field,
    json_kind,
    strict_json_integer,
)
from ledgerlake.operators.messages import usable_messages
from ledgerlake.session import written


def sale_candidates(messages: DataFrame) -> DataFrame:
    """Usable messages with a string id: ``(id_transacao, ord, doc, ...)``."""
    usable = usable_messages(messages.select("value", "partition", "offset", "timestamp"))
    idv = field(F.col("doc"), "id_transacao")
    return usable.filter(json_kind(idv) == "string").select(
        F.try_variant_get(idv, "$", "string").alias("id_transacao"),
        F.struct("timestamp", "partition", "offset").alias("ord"),
        "doc",
    )


def reduce_first(candidates: DataFrame) -> DataFrame:
    """Earliest candidate per id; works on raw candidates or on earlier reductions."""
    return candidates.groupBy("id_transacao").agg(
        F.min_by("doc", "ord").alias("doc"), F.min("ord").alias("ord")
    )


def typed_sales(first: DataFrame) -> DataFrame:
    """Type a sale's fields: customer (JSON integer), amount, category, event time."""
    doc = F.col("doc")
    return first.select(
        "id_transacao",
        F.col("ord.partition").alias("partition"),
        F.col("ord.offset").alias("offset"),
        F.col("ord.timestamp").alias("message_time"),
        strict_json_integer(field(doc, "id_cliente")).alias("id_cliente"),
        as_number(field(doc, "valor_total")).alias("amount"),
        as_text(field(doc, "categoria")).alias("categoria"),
        as_instant(field(doc, "timestamp")).alias("event_time"),
    )


def first_sales(messages: DataFrame) -> DataFrame:
    """One typed row per string transaction id, from its first usable message."""
    return typed_sales(reduce_first(sale_candidates(messages)))


def sequence_number(df: DataFrame, order: list, name: str = "n") -> DataFrame:
    """Number rows 1..N in a total order without moving them to one task.

    Rows are range-partitioned, sorted by the order and written once with their
    place; each partition numbers its own rows, and a per-partition count table
    (one row per partition, so its size is bounded by the partition count) gives
    every partition its starting offset. Counts and numbers read the written
    rows, so they agree however the partitions were cut.
    """
    ranged = written(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_pid", F.shiftright("_mid", 33))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_base"),
    )
    local_rank = F.col("_mid") - F.shiftleft(F.col("_pid"), 33) + 1
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_base") + local_rank).cast("bigint"))
        .drop("_pid", "_mid", "_base")
    )

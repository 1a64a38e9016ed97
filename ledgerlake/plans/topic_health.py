"""Health of the sales topic: bad input, replays, routing, skew and lag.

Every function takes ``(spark, folder)``, where ``folder`` holds the landed
tables, and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.json import (
    as_instant,
    as_text,
    field,
    is_json_integer,
    json_kind,
    keep_rows,
    object_entries,
)
from ledgerlake.functions.numbers import text_reads_as_number
from ledgerlake.operators.history import merge_rows, latest_values
from ledgerlake.operators.messages import (
    decode_messages,
    rejected_messages as quarantine,
    usable_messages,
)
from ledgerlake.session import fresh_run_dir, prepare
from ledgerlake.sources.stores import read_history_docs, table_path
from ledgerlake.sources.topic import POSITION, distinct_messages, read_topic


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_topic(spark, table_path(folder, "sales_topic"))


REJECTED_COLUMNS = ["partition", "offset", "timestamp", "reason", "value"]


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every distinct message the history consumer cannot use, with why.

    The messages are written to a quarantine folder, partitioned by reason, and
    read back from it; a bad message never stops the run.
    """
    path = f"{fresh_run_dir(spark, 'quarantine')}/rejected"
    write_quarantine(quarantine(_topic(spark, folder)), path)
    return spark.read.parquet(path).select(*REJECTED_COLUMNS)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write the quarantined messages, partitioned by reason, to ``path``."""
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)


def reject_reasons_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable messages per partition and reason, with their share and keyed count."""
    decoded = decode_messages(_topic(spark, folder))
    messages = distinct_messages(
        decoded.select("partition", "offset", "reason", F.col("key").isNotNull().cast("int").alias("has_key"))
    )
    per_partition = messages.groupBy("partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("has_key").alias("keyed"),
    )
    totals = per_partition.groupBy("partition").agg(F.sum("messages").alias("_all"))
    return (
        per_partition.filter(F.col("reason").isNotNull())
        .join(totals, "partition")
        .select(
            "partition",
            "reason",
            "messages",
            (F.col("messages") / F.col("_all")).alias("share"),
            "keyed",
        )
    )


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: landed rows, messages, usable, rejected, documents, categories."""
    topic = _topic(spark, folder)
    history = read_history_docs(spark, table_path(folder, "history_docs"))
    per_message = decode_messages(topic).groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max("usable").alias("usable")
    )
    message_counts = per_message.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("landed_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if("usable").alias("usable"),
    )
    groups = latest_values(merge_rows(history, topic), ["categoria"])
    # A group's category compares as JSON text, so null and missing fall together.
    group_counts = groups.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(F.coalesce(F.to_json("categoria"), F.lit("null"))).alias("categories"),
    )
    return message_counts.crossJoin(group_counts).select(
        "landed_rows",
        "messages",
        "usable",
        (F.col("messages") - F.col("usable")).alias("rejected"),
        "documents",
        "categories",
    )


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level field names and JSON value types seen in usable payloads."""
    entries = usable_messages(_topic(spark, folder)).select(
        *POSITION, "timestamp", F.explode(object_entries(F.col("doc"))).alias("field", "value")
    )
    return (
        entries.select(*POSITION, "timestamp", "field", json_kind(F.col("value")).alias("json_type"))
        .distinct()
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))
    )


def amount_type_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Usable messages whose amount is present but not a JSON number."""
    usable = usable_messages(_topic(spark, folder))
    staged = usable.select(
        "partition",
        "offset",
        field(F.col("doc"), "id_transacao").alias("_id"),
        field(F.col("doc"), "valor_total").alias("_amount"),
    ).withColumn("json_type", json_kind(F.col("_amount")))
    odd = staged.filter(F.col("json_type").isNotNull() & (F.col("json_type") != "number"))
    anomalies = odd.select(
        "partition",
        "offset",
        as_text(F.col("_id")).alias("id_transacao"),
        "json_type",
        F.to_json("_amount").alias("raw_json"),
        (
            (F.col("json_type") == "boolean")
            | (
                (F.col("json_type") == "string")
                & F.coalesce(
                    text_reads_as_number(F.try_variant_get("_amount", "$", "string")), F.lit(False)
                )
            )
        ).alias("reads_as_number"),
    )
    return distinct_messages(anomalies)


def replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once: copies, partitions and time span of each."""
    decoded = decode_messages(_topic(spark, folder).filter(F.col("value").isNotNull()))
    messages = distinct_messages(
        decoded.select(
            *POSITION,
            "timestamp",
            F.sha2("value", 256).alias("payload"),
            as_text(field(F.col("doc"), "id_transacao")).alias("id_transacao"),
        )
    )
    groups = messages.groupBy("payload").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max("id_transacao").alias("id_transacao"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        "partitions",
        "first_timestamp",
        "last_timestamp",
        "id_transacao",
    )


def landing_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Topic positions written more than once, and whether the copies are identical."""
    topic = _topic(spark, folder)
    row = F.struct(*[F.col(c) for c in topic.columns])
    per_position = topic.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    # Null-safe equality of the smallest and largest row: all copies are equal.
    return per_position.filter(F.col("rows") > 1).select(
        "partition",
        "offset",
        "rows",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Usable messages appended more than an hour after their own event time."""
    usable = usable_messages(_topic(spark, folder))
    staged = usable.select(
        "partition",
        "offset",
        as_text(field(F.col("doc"), "id_transacao")).alias("id_transacao"),
        as_instant(field(F.col("doc"), "timestamp")).alias("event_time"),
        F.col("timestamp").alias("append_time"),
    )
    lag_us = F.unix_micros("append_time") - F.unix_micros("event_time")
    late = staged.filter(F.col("event_time").isNotNull() & (lag_us > F.lit(3_600_000_000))).select(
        "partition",
        "offset",
        "id_transacao",
        "event_time",
        "append_time",
        F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )
    return distinct_messages(late)


def partition_routing_check(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    """Keyed messages outside their key's partition, or whose key is not the customer."""
    keyed = _topic(spark, folder).filter(F.col("key").isNotNull())
    decoded = decode_messages(keyed)
    cust = field(F.col("doc"), "id_cliente")
    cust_text = (
        F.when(is_json_integer(cust), F.try_variant_get(cust, "$", "bigint").cast("string"))
        .when(json_kind(cust) == "string", F.try_variant_get(cust, "$", "string"))
    )
    checked = decoded.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.pmod(F.crc32("key"), F.lit(partitions)).cast("int").alias("expected_partition"),
        F.when(
            F.col("usable"),
            F.coalesce(cust_text == F.col("key").cast("string"), F.lit(False)),
        ).alias("customer_ok"),
    ).withColumn("partition_ok", F.col("partition") == F.col("expected_partition"))
    misrouted = keep_rows(
        checked,
        ~F.col("partition_ok") | ~F.coalesce(F.col("customer_ok"), F.lit(True)),
        ["partition", "offset", "key", "expected_partition", "partition_ok", "customer_ok"],
    )
    return distinct_messages(misrouted)


def hot_key_share(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The keys carrying the most messages, with their share and partitions."""
    messages = distinct_messages(_topic(spark, folder).select(*POSITION, "key"))
    per_key = messages.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").alias("partitions")
    )
    total = messages.agg(F.count(F.lit(1)).alias("_all"))
    order = [F.desc("messages"), F.asc_nulls_last("key")]
    leaders = per_key.orderBy(*order).limit(top)
    return (
        leaders.crossJoin(total)
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            F.col("key").cast("string").alias("key"),
            "messages",
            (F.col("messages") / F.col("_all")).alias("share"),
            "partitions",
        )
    )


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: messages, bytes, keys, offset and time range, busiest key share."""
    size = F.octet_length("value").alias("size")
    messages = distinct_messages(_topic(spark, folder).select(*POSITION, "timestamp", "key", size))
    per_key = (
        messages.filter(F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("distinct_keys"), F.max("n").alias("_top"))
    )
    base = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.when(F.col("size").isNull(), 1)).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return base.join(per_key, "partition", "left").select(
        "partition",
        "messages",
        "value_bytes",
        "null_values",
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        "min_offset",
        "max_offset",
        "first_timestamp",
        "last_timestamp",
        F.coalesce(F.col("_top") / F.col("messages"), F.lit(0.0)).alias("top_key_share"),
    )


# Reference SQL (DuckDB, tables as views) for the topic-layout reports above.
LANDING_DUPLICATE_ROWS_SQL = """
WITH variants AS (
  SELECT "partition", "offset", count(*) AS n
  FROM sales_topic
  GROUP BY "partition", "offset", key, value, topic, "timestamp", "timestampType"
)
SELECT "partition", "offset", sum(n)::BIGINT AS rows, count(*) = 1 AS identical
FROM variants
GROUP BY "partition", "offset"
HAVING sum(n) > 1
"""

PARTITION_LOAD_SQL = """
WITH m AS (SELECT DISTINCT * FROM sales_topic),
per_key AS (
  SELECT "partition", key, count(*) AS n FROM m WHERE key IS NOT NULL GROUP BY ALL
),
keys AS (
  SELECT "partition", count(*) AS distinct_keys, max(n) AS top FROM per_key GROUP BY ALL
)
SELECT m."partition",
       count(*)::BIGINT AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       coalesce(any_value(k.distinct_keys), 0)::BIGINT AS distinct_keys,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp,
       coalesce(any_value(k.top) / count(*), 0.0) AS top_key_share
FROM m LEFT JOIN keys k ON k."partition" = m."partition"
GROUP BY m."partition"
"""

HOT_KEY_SHARE_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", key FROM sales_topic),
g AS (
  SELECT key, count(*) AS messages, count(DISTINCT "partition") AS partitions FROM m GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key ASC NULLS LAST) AS INTEGER) AS rank,
       CAST(key AS VARCHAR) AS key,
       messages,
       messages / (SELECT count(*) FROM m) AS share,
       partitions
FROM g
ORDER BY messages DESC, g.key ASC NULLS LAST
LIMIT 20
"""

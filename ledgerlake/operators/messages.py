"""Decoding of topic messages into documents, and the quarantine of bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.json import decode_payload, field, json_kind, keep_rows
from ledgerlake.sources.topic import distinct_messages


def decode_messages(messages: DataFrame, repair_utf8: bool = False) -> DataFrame:
    """Add ``doc`` (VARIANT object, NULL unless usable), ``usable`` and ``reason``.

    The history path (``repair_utf8=False``) rejects invalid UTF-8; the alert
    path replaces each invalid byte with U+FFFD first.
    """
    return decode_payload(messages, "value", repair_utf8=repair_utf8)


def usable_messages(messages: DataFrame, repair_utf8: bool = False) -> DataFrame:
    """Decoded messages that hold one JSON object: the message columns plus ``doc``."""
    decoded = decode_messages(messages, repair_utf8=repair_utf8)
    return keep_rows(decoded, F.col("usable"), [*messages.columns, "doc"])


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages the history consumer cannot use, with the first reason.

    Reasons, tested in order: ``null_value``, ``not_utf8``, ``not_json`` (empty,
    truncated, trailing text, byte-order mark, any invalid JSON), ``not_object``.
    """
    decoded = decode_messages(messages)
    return distinct_messages(
        keep_rows(decoded, ~F.col("usable"), ["partition", "offset", "timestamp", "reason", "value"])
    )


def transaction_id(doc) -> F.Column:
    """Group key of a document: its ``id_transacao`` as text, NULL if missing or null."""
    v = field(doc, "id_transacao")
    kind = json_kind(v)
    return (
        F.when(kind == "string", F.try_variant_get(v, "$", "string"))
        .when(kind.isNull() | (kind == "null"), F.lit(None).cast("string"))
        .otherwise(F.to_json(v))
    )


def message_order() -> F.Column:
    """Order of a message among documents and messages: after every document."""
    return F.struct(
        F.lit(1).alias("src"),
        F.col("timestamp"),
        F.col("partition"),
        F.col("offset"),
    )


def document_order() -> F.Column:
    """Order of an exported document: before every message."""
    return F.struct(
        F.lit(0).alias("src"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )


def message_rows(messages: DataFrame) -> DataFrame:
    """Usable messages as ``(id, doc, ord, seen)`` rows for merging.

    Landed copies are not removed here: a copy has the same order and value
    as its original, so it cannot change a latest-wins merge.
    """
    return usable_messages(messages).select(
        transaction_id(F.col("doc")).alias("id"),
        F.col("doc"),
        message_order().alias("ord"),
        F.col("timestamp").alias("seen"),
    )


def document_rows(history_docs: DataFrame) -> DataFrame:
    """Exported history documents as ``(id, doc, ord, seen)`` rows for merging."""
    return history_docs.select(
        F.col("id_transacao").alias("id"),
        F.try_parse_json("document").alias("doc"),
        document_order().alias("ord"),
        F.lit(None).cast("timestamp").alias("seen"),
    )


def encode_messages(sales: DataFrame, key_column: str = "id_cliente", partitions: int = 3) -> DataFrame:
    """Typed sales as topic messages: ``key``, ``value`` and target ``partition``.

    The key is the customer id as text, the value the row as UTF-8 JSON with
    non-ASCII characters written out and nulls kept; a keyed message goes to
    CRC-32 of the key modulo the partition count, so one customer's messages
    stay in one partition and in order.
    """
    key = F.encode(F.col(key_column).cast("string"), "UTF-8")
    value = F.encode(F.to_json(F.struct(*sales.columns), {"ignoreNullFields": "false"}), "UTF-8")
    return sales.select(
        key.alias("key"),
        value.alias("value"),
        F.pmod(F.crc32(key), F.lit(partitions)).cast("int").alias("partition"),
    )

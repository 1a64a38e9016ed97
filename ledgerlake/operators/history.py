"""Field-level merge of transactions into one history document per id.

For every transaction id and top-level field, the latest message containing
the field wins, else the exported document's value: an explicit null
overwrites, objects and arrays are replaced whole, unknown fields are kept and
nothing is deleted. Missing and null ids form one group with a NULL key.

The merge is a ``max_by`` over an explicit order (documents first, then
messages by append time, partition, offset). It is associative and
idempotent, so the same function serves a backfill, every micro-batch of a
stream, and the compaction of stored changes; replays and landed copies
cannot change it. ``max_by`` is a partial aggregate, so each map task reduces
its rows before the shuffle and a hot id sends one row per task, not all of
its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.json import (
    as_instant,
    as_integer,
    as_number,
    as_text,
    field,
    object_entries,
)
from ledgerlake.operators.messages import document_rows, message_rows
from ledgerlake.streaming.store import PLACE

ID_FIELD = "id_transacao"


def merge_rows(history_docs: DataFrame, messages: DataFrame) -> DataFrame:
    """Documents and usable messages as one stream of ``(id, doc, ord, seen)``."""
    return document_rows(history_docs).unionByName(message_rows(messages))


def placed_by(rows: DataFrame) -> list[str]:
    """The columns of ``rows`` that say where a store in buckets places them."""
    return [name for name in PLACE if name in rows.columns]


def field_rows(rows: DataFrame, with_seen: bool = False) -> DataFrame:
    """One row per id, top-level field and version: ``(id, field, value_json, ord)``.

    ``with_seen`` adds a row without field for each version, so that merging them
    also keeps when an id was last seen, whatever the version held. Further columns
    of ``rows`` that say where they are placed stay.
    """
    place = placed_by(rows)
    entries = F.map_entries(object_entries(F.col("doc")))
    if with_seen:
        nothing = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))
        entries = F.concat(F.coalesce(entries, F.array()), F.array(nothing))
    return (
        rows.select(*place, "id", "ord", F.inline(entries).alias("field", "value"))
        .filter(F.col("field").isNull() | (F.col("field") != ID_FIELD))
        .select(*place, "id", "field", F.to_json("value").alias("value_json"), "ord")
    )


def documents(fields: DataFrame, *also: Column, with_id: bool = False) -> DataFrame:
    """Merged field rows put together, one row per id: ``id_transacao`` and ``document``, a VARIANT object.

    ``also`` are further aggregates over an id's field rows. The id itself is a
    field only if asked for, which needs rows made ``with_seen``.
    """
    value = F.parse_json("value_json")
    entry = F.when(F.col("field").isNotNull(), F.struct(F.col("field").alias("name"), value.alias("value")))
    if with_id:
        own = F.struct(F.lit(ID_FIELD).alias("name"), F.expr("cast(id as variant)").alias("value"))
        entry = entry.when(F.col("id").isNotNull(), own)
    entries = F.collect_list(entry)  # one entry for each field of a document
    return fields.groupBy(F.col("id").alias(ID_FIELD)).agg(
        F.to_variant_object(F.map_from_entries(entries)).alias("document"), *also
    )


def merge_field_rows(fields: DataFrame) -> DataFrame:
    """Latest value per (id, field); input and output are ``field_rows``-shaped.

    Rows that are placed in buckets are merged where they are, without a shuffle.
    They are sorted by id first: ids differ in their first characters, so that
    most comparisons need no more than these, while all rows of a bucket share its number.
    """
    keys = [name for name in ("id", "field", *PLACE) if name in fields.columns]
    return fields.groupBy(*keys).agg(
        F.max_by("value_json", "ord").alias("value_json"), F.max("ord").alias("ord")
    )


def merged_history(history_docs: DataFrame, messages: DataFrame) -> DataFrame:
    """The merged history in long form: ``(id_transacao, field, value_json)``."""
    merged = merge_field_rows(field_rows(merge_rows(history_docs, messages)))
    return merged.select(F.col("id").alias(ID_FIELD), "field", "value_json")


def latest_values(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per id, the final VARIANT of each named field plus first and latest sighting.

    Only the named fields are extracted, so this is far cheaper than the long
    form when analytics need a fixed schema. ``first_seen`` is the earliest
    usable message of the id; ``docs`` counts exported documents.
    """
    aggs = []
    for name in names:
        v = field(F.col("doc"), name)
        aggs.append(F.max_by(v, F.when(v.isNotNull(), F.col("ord"))).alias(name))
    aggs.append(F.min("seen").alias("first_seen"))
    aggs.append(F.sum(F.when(F.col("ord.src") == 0, 1).otherwise(0)).alias("docs"))
    return rows.groupBy("id").agg(*aggs)


TRANSACTION_FIELDS = ["id_cliente", "valor_total", "categoria", "timestamp"]


def typed_transactions(latest: DataFrame) -> DataFrame:
    """Type the final fields of each transaction; untypable values become NULL."""
    return latest.select(
        F.col("id").alias(ID_FIELD),
        as_integer(F.col("id_cliente")).alias("id_cliente"),
        as_number(F.col("valor_total")).alias("amount"),
        as_text(F.col("categoria")).alias("categoria"),
        as_instant(F.col("timestamp")).alias("event_time"),
        F.col("first_seen"),
    )


def current_transactions(history_docs: DataFrame, messages: DataFrame) -> DataFrame:
    """Typed merged table: one row per non-null transaction id.

    Columns: id_transacao, id_cliente, amount, categoria, event_time, first_seen.
    """
    latest = latest_values(merge_rows(history_docs, messages), TRANSACTION_FIELDS)
    return typed_transactions(latest.filter(F.col("id").isNotNull()))

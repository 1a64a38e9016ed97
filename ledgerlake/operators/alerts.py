"""High-value alerts: filter, projection to the alert record, keyed merge, expiry.

A message raises an alert when its payload, decoded leniently (each invalid
UTF-8 byte becomes U+FFFD), is exactly one JSON object whose ``valor_total``
reads as a number strictly above the threshold. The alert is stored under
``fraude:<id>`` with five text fields; a later alert for the same key replaces
all five and restarts its expiry. Alerts are never retracted by a later
low-value correction, because only alerting messages reach the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.json import field
from ledgerlake.functions.numbers import above, lenient_amount, with_python_texts
from ledgerlake.operators.messages import usable_messages

THRESHOLD = 500.0
TTL_SECONDS = 86_400
KEY_PREFIX = "fraude:"
MISSING_ID = "desconhecido"
ALERT_FIELDS = ["id_transacao", "id_cliente", "valor_total", "categoria", "timestamp"]


def alert_messages(messages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Messages that raise an alert, one row per message row given.

    Columns: ``partition``, ``offset``, ``written_at`` (message timestamp),
    ``key`` (message key), ``alert_key``, the five text fields, ``amount`` (the
    number as read) and ``log_amount`` (the amount as the alert log prints it).
    Pass distinct messages when counting; a merge tolerates landed copies.
    """
    usable = usable_messages(
        messages.select("key", "value", "partition", "offset", "timestamp"), repair_utf8=True
    ).withColumnRenamed("timestamp", "written_at")
    staged = usable.withColumn("amount", lenient_amount(field(F.col("doc"), "valor_total")))
    alerting = staged.filter(above(F.col("amount"), threshold))
    doc = F.col("doc")
    texts = with_python_texts(
        alerting,
        {
            "id_transacao": (field(doc, "id_transacao"), MISSING_ID),
            "id_cliente": (field(doc, "id_cliente"), ""),
            "valor_total": (field(doc, "valor_total"), ""),
            "categoria": (field(doc, "categoria"), ""),
            "timestamp": (field(doc, "timestamp"), ""),
        },
    )
    missing_amount = field(doc, "valor_total").isNull()
    return texts.select(
        "partition",
        "offset",
        "written_at",
        "key",
        F.concat(F.lit(KEY_PREFIX), F.col("id_transacao")).alias("alert_key"),
        *ALERT_FIELDS,
        "amount",
        F.when(missing_amount, F.lit("None")).otherwise(F.col("valor_total")).alias("log_amount"),
    )


def alert_log_lines(alerts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One log line per alert message, replays included, after the ``keep`` columns."""
    return alerts.select(
        *(keep or []),
        F.format_string("ALERTA salvo em %s (R$ %s)", "alert_key", "log_amount").alias("line"),
    )


def alert_writes(alerts: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Alert messages as store writes: record, write order and ``expires_at``."""
    return alerts.select(
        "alert_key",
        *ALERT_FIELDS,
        (F.col("written_at") + F.make_dt_interval(secs=F.lit(ttl_seconds))).alias("expires_at"),
        F.struct(
            F.lit(1).alias("src"),
            F.col("written_at").alias("timestamp"),
            F.col("partition"),
            F.col("offset"),
        ).alias("ord"),
    )


def stored_alert_writes(keyspace: DataFrame) -> DataFrame:
    """Rows of an alert store dump as writes older than every message."""
    return keyspace.select(
        "alert_key",
        *ALERT_FIELDS,
        "expires_at",
        F.struct(
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp").alias("timestamp"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
        ).alias("ord"),
    )


def merge_alert_writes(writes: DataFrame) -> DataFrame:
    """Latest write per key; associative, so batches and replays merge the same.

    ``max_by`` reduces each map task before the shuffle, so one hot key sends
    one row per task.
    """
    latest = F.max_by(F.struct(*ALERT_FIELDS, "expires_at"), "ord")
    return (
        writes.groupBy("alert_key")
        .agg(latest.alias("a"), F.max("ord").alias("ord"))
        .select("alert_key", *[F.col("a." + c).alias(c) for c in [*ALERT_FIELDS, "expires_at"]], "ord")
    )


def live_alerts(store: DataFrame, as_of) -> DataFrame:
    """Alerts whose expiry is strictly later than ``as_of``."""
    return store.filter(F.col("expires_at") > F.lit(as_of).cast("timestamp"))


def lookup_alerts(store: DataFrame, prefix: str) -> DataFrame:
    """Alerts whose key starts with ``prefix``, compared exactly."""
    return store.filter(F.col("alert_key").startswith(F.lit(prefix)))


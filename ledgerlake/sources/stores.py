"""Readers for the three stores: history documents, alerts, revenue summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


HISTORY_COLUMNS = ["doc_id", "id_transacao", "document"]
ALERT_COLUMNS = [
    "alert_key",
    "id_transacao",
    "id_cliente",
    "valor_total",
    "categoria",
    "timestamp",
    "expires_at",
]
SUMMARY_COLUMNS = ["categoria", "total_faturado", "qtd_transacoes", "atualizado_em"]


def read_history_docs(spark: SparkSession, path: str) -> DataFrame:
    """History export: ``doc_id``, ``id_transacao`` and the document as JSON text."""
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def read_alert_keyspace(spark: SparkSession, path: str) -> DataFrame:
    """Alert store dump: key, five text fields and ``expires_at``."""
    return spark.read.parquet(path).select(*ALERT_COLUMNS)


def read_category_summary(spark: SparkSession, path: str) -> DataFrame:
    """Stored revenue summary, one row per category."""
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"

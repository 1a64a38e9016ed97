"""The stores as named tables for plain SQL.

``faturamento_por_categoria`` is the stored revenue summary, ``historico`` the
history documents with their category, and ``alertas_vivos(momento)`` the alerts
that are live at a moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.json import field
from ledgerlake.operators.revenue import category_label
from ledgerlake.session import prepare
from ledgerlake.sources.stores import read_alert_keyspace, read_category_summary, read_history_docs, table_path

LIVE_ALERTS_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION alertas_vivos(momento TIMESTAMP)
RETURNS TABLE (alert_key STRING, id_transacao STRING, id_cliente STRING, valor_total STRING, categoria STRING, expires_at TIMESTAMP)
RETURN SELECT alert_key, id_transacao, id_cliente, valor_total, categoria, expires_at FROM alertas WHERE expires_at > momento
"""

STORE_OVERVIEW_SQL = """
SELECT categoria,
       max(total_faturado) AS total_faturado,
       sum(documents) AS documents,
       sum(live_alerts) AS live_alerts
FROM (
    SELECT categoria, total_faturado, 0L AS documents, 0L AS live_alerts FROM faturamento_por_categoria
    UNION ALL
    SELECT categoria, NULL, count(*), 0L FROM historico GROUP BY categoria
    UNION ALL
    SELECT CASE WHEN categoria IN ('', 'None') THEN 'Desconhecida' ELSE categoria END, NULL, 0L, 1L
    FROM alertas_vivos(TIMESTAMP '2026-06-01 12:00:00')
)
GROUP BY categoria
"""


def register_stores(spark: SparkSession, summary: DataFrame, history_docs: DataFrame, alerts: DataFrame) -> None:
    """Name the three stores in this session's SQL."""
    prepare(spark)
    document = F.try_parse_json("document")
    named = history_docs.select("id_transacao", category_label(field(document, "categoria")).alias("categoria"), document.alias("document"))
    summary.createOrReplaceTempView("faturamento_por_categoria")
    named.createOrReplaceTempView("historico")
    alerts.createOrReplaceTempView("alertas")
    spark.sql(LIVE_ALERTS_FUNCTION_SQL)


def sql_store_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, documents and live alerts per category, by one SQL query over all three stores."""
    register_stores(
        spark,
        read_category_summary(spark, table_path(folder, "category_summary")),
        read_history_docs(spark, table_path(folder, "history_docs")),
        read_alert_keyspace(spark, table_path(folder, "alert_keyspace")),
    )
    return spark.sql(STORE_OVERVIEW_SQL)

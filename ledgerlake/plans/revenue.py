"""Revenue reports: the stored summary, its refresh, and per-day and per-category views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.json import field
from ledgerlake.operators import revenue as rev
from ledgerlake.plans.history import current_transactions
from ledgerlake.session import fresh_run_dir, prepare, written
from ledgerlake.sources.stores import read_category_summary, read_history_docs, table_path

log = logging.getLogger(__name__)

REFRESH_TIME = "2026-06-01 00:02:00"
HIGH_VALUE = 500.0


def stored_summary_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary, stale categories included, by revenue descending."""
    prepare(spark)
    summary = read_category_summary(spark, table_path(folder, "category_summary"))
    return rev.ranked_summary(summary).select(
        "position", "categoria", "total_faturado", "qtd_transacoes", "atualizado_em"
    )


def fresh_summary(history_docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue per category straight from the history store's documents.

    The store keeps one document per transaction id, so each document is a
    group and no merge is needed. Columns ``by`` keep several stores apart.
    """
    doc = F.try_parse_json("document")
    groups = history_docs.select(
        *by, field(doc, "categoria").alias("categoria"), field(doc, "valor_total").alias("valor_total")
    )
    # Wide totals, so the table's range check can report an overflow itself.
    return rev.revenue_by_category(groups, precision=38, by=by)


def revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh revenue per category from the history store, ranked by revenue, with
    the report line the refresh job prints for each category."""
    prepare(spark)
    history = read_history_docs(spark, table_path(folder, "history_docs"))
    ranked = rev.ranked_summary(fresh_summary(history))
    return ranked.select(
        "position",
        "categoria",
        F.col("total_faturado").cast("decimal(14,2)").alias("total_faturado"),
        "qtd_transacoes",
        rev.report_line().alias("line"),
    )


def summary_vs_history_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored summary versus a fresh recomputation, category by category."""
    prepare(spark)
    history = read_history_docs(spark, table_path(folder, "history_docs"))
    fresh = fresh_summary(history).select(
        "categoria",
        F.col("total_faturado").alias("fresh_total"),
        F.col("qtd_transacoes").alias("fresh_count"),
    )
    stored = read_category_summary(spark, table_path(folder, "category_summary")).select(
        "categoria",
        F.col("total_faturado").alias("stored_total"),
        F.col("qtd_transacoes").cast("bigint").alias("stored_count"),
    )
    both = stored.join(fresh, "categoria", "full")
    status = (
        F.when(F.col("fresh_count").isNull(), "only_stored")
        .when(F.col("stored_count").isNull(), "only_fresh")
        .when(
            (F.col("stored_total") == F.col("fresh_total"))
            & (F.col("stored_count") == F.col("fresh_count")),
            "unchanged",
        )
        .otherwise("changed")
    )
    return both.select(
        "categoria",
        F.col("stored_total").cast("decimal(14,2)"),
        F.col("fresh_total").cast("decimal(14,2)"),
        "stored_count",
        F.col("fresh_count").cast("bigint"),
        status.alias("status"),
    )


class SummaryConstraintError(ValueError):
    """A fresh row breaks the summary table's constraints; nothing was written."""


def refresh_summary(
    spark: SparkSession,
    history_docs: DataFrame,
    current: DataFrame,
    target: str,
    now: str,
    report_path: str | None = None,
) -> bool:
    """Recompute the summary from history and upsert it into ``target``.

    ``current`` is the stored table (read from elsewhere: ``target`` is never
    overwritten while being read). Returns False and writes nothing, not even
    an empty table, when the history holds no documents. Raises
    :class:`SummaryConstraintError` before writing when a label exceeds 100
    characters or a total reaches 10^12.
    """
    fresh = written(fresh_summary(history_docs), "fresh-summary")
    if fresh.isEmpty():
        log.info("history is empty; summary left unchanged")
        return False
    if not rev.summary_violations(fresh).isEmpty():
        raise SummaryConstraintError("fresh summary breaks the table constraints")
    merged = rev.merge_summary(current, fresh, now)
    merged.write.mode("overwrite").parquet(target)
    if report_path:
        rev.report_lines(fresh).coalesce(1).write.mode("overwrite").text(report_path)
    return True


def revenue_refresh_job(spark: SparkSession, folder: str, now: str = REFRESH_TIME) -> DataFrame:
    """Run the refresh once over the history export and the stored summary."""
    prepare(spark)
    run = fresh_run_dir(spark, "revenue_refresh")
    history = read_history_docs(spark, table_path(folder, "history_docs"))
    current = read_category_summary(spark, table_path(folder, "category_summary"))
    target = f"{run}/summary"
    if not refresh_summary(spark, history, current, target, now, report_path=f"{run}/report"):
        return current.select(
            "categoria",
            F.col("total_faturado").cast("decimal(14,2)"),
            F.col("qtd_transacoes").cast("bigint"),
            F.col("atualizado_em").cast("timestamp_ntz"),
        )
    return spark.read.parquet(target)


def daily_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions and high-value count per event day and category."""
    tx = current_transactions(spark, folder).filter(F.col("event_time").isNotNull())
    return tx.groupBy(F.to_date("event_time").alias("day"), "categoria").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("amount") > HIGH_VALUE, 1)).alias("high_value"),
    )


def revenue_rollup_day_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per day and category, with per-day subtotals and a grand total."""
    tx = current_transactions(spark, folder).filter(F.col("event_time").isNotNull())
    rolled = tx.rollup(F.to_date("event_time").alias("day"), "categoria").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "day_category").when(F.col("_g") == 1, "day").otherwise("all")
    return rolled.select(level.alias("level"), "day", "categoria", "revenue", "transactions")


def cumulative_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's revenue per day and running total up to that day."""
    tx = current_transactions(spark, folder).filter(
        F.col("event_time").isNotNull() & F.col("categoria").isNotNull()
    )
    daily = tx.groupBy("categoria", F.to_date("event_time").alias("day")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("day_revenue")
    )
    running = Window.partitionBy("categoria").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "categoria", "day", "day_revenue", F.sum("day_revenue").over(running).alias("cumulative_revenue")
    )


def high_value_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current transactions per category above the alert threshold."""
    tx = current_transactions(spark, folder).filter(F.col("amount").isNotNull())
    high = F.col("amount") > HIGH_VALUE
    return (
        tx.groupBy("categoria")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(high, 1)).alias("high_value"),
            F.coalesce(F.sum(F.when(high, F.col("amount"))), F.lit(0.0)).alias("revenue_high"),
        )
        .select(
            "categoria",
            "transactions",
            "high_value",
            (F.col("high_value") / F.col("transactions")).alias("share"),
            "revenue_high",
        )
    )


# Reference SQL (DuckDB, tables as views) for the stored summary ranking.
STORED_SUMMARY_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_faturado DESC, categoria) AS INTEGER) AS position,
       categoria, total_faturado, qtd_transacoes, atualizado_em
FROM category_summary
"""


# Reference SQL (DuckDB, tables as views): the fresh per-category totals from the
# history store's documents, ranked, and compared with the stored summary.
_FRESH_SUMMARY_SQL = """
fresh_docs AS (
  SELECT
    CASE
      WHEN json_type(document, '$.categoria') = 'VARCHAR' THEN json_extract_string(document, '$.categoria')
      WHEN json_type(document, '$.categoria') IS NULL OR json_type(document, '$.categoria') = 'NULL'
        THEN 'Desconhecida'
      ELSE CAST(json_extract(document, '$.categoria') AS VARCHAR)
    END AS categoria,
    CASE
      WHEN json_type(document, '$.valor_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(CAST(json_extract(document, '$.valor_total') AS VARCHAR) AS DECIMAL(38, 10))
    END AS amount
  FROM history_docs
),
fresh AS (
  SELECT categoria,
         CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(14, 2)) AS total_faturado,
         count(*) AS qtd_transacoes
  FROM fresh_docs
  GROUP BY categoria
)
"""

REVENUE_RANKING_SQL = (
    "WITH "
    + _FRESH_SUMMARY_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY total_faturado DESC, categoria) AS INTEGER) AS position,
       categoria, total_faturado, qtd_transacoes,
       printf('%s: R$ %s (%d transações)', categoria, CAST(total_faturado AS VARCHAR), qtd_transacoes) AS line
FROM fresh
"""
)

SUMMARY_VS_HISTORY_DRIFT_SQL = (
    "WITH "
    + _FRESH_SUMMARY_SQL
    + """
SELECT coalesce(s.categoria, f.categoria) AS categoria,
       s.total_faturado AS stored_total,
       f.total_faturado AS fresh_total,
       CAST(s.qtd_transacoes AS BIGINT) AS stored_count,
       f.qtd_transacoes AS fresh_count,
       CASE
         WHEN f.categoria IS NULL THEN 'only_stored'
         WHEN s.categoria IS NULL THEN 'only_fresh'
         WHEN s.total_faturado = f.total_faturado AND s.qtd_transacoes = f.qtd_transacoes THEN 'unchanged'
         ELSE 'changed'
       END AS status
FROM category_summary s FULL JOIN fresh f ON s.categoria = f.categoria
"""
)

REVENUE_REFRESH_JOB_SQL = (
    "WITH "
    + _FRESH_SUMMARY_SQL
    + """
SELECT categoria, total_faturado, qtd_transacoes,
       CAST(TIMESTAMP '2026-06-01 00:02:00' AS TIMESTAMP) AS atualizado_em
FROM fresh
UNION ALL
SELECT categoria, total_faturado, CAST(qtd_transacoes AS BIGINT), atualizado_em
FROM category_summary
WHERE categoria NOT IN (SELECT categoria FROM fresh)
"""
)

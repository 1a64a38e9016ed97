"""Analytics over the merged history: the export with the whole topic merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.json import as_decimal, as_number, as_text, field, json_kind
from ledgerlake.functions.text import OFFICIAL_CATEGORIES, canonical_text, with_canonical
from ledgerlake.operators import history as hist
from ledgerlake.operators.revenue import UNKNOWN_CATEGORY, category_label, revenue_by_category
from ledgerlake.session import fresh_run_dir, prepare, written
from ledgerlake.sources.stores import read_category_summary, read_history_docs, table_path
from ledgerlake.sources.topic import read_topic


def inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The history export and the landed topic of a folder of tables."""
    prepare(spark)
    history = read_history_docs(spark, table_path(folder, "history_docs"))
    topic = read_topic(spark, table_path(folder, "sales_topic"))
    return history, topic


TRANSACTION_COLUMNS = ["id_transacao", "id_cliente", "amount", "categoria", "event_time", "first_seen"]


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed merged table: one row per transaction id, all corrections applied.

    This is the view the other analytics build on; :func:`build_transaction_table`
    writes it as a table.
    """
    history, topic = inputs(spark, folder)
    return hist.current_transactions(history, topic)


def build_transaction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed transaction table (partitioned by event day) and read it back."""
    path = f"{fresh_run_dir(spark, 'transactions')}/table"
    write_current_transactions(current_transactions(spark, folder), path)
    return spark.read.parquet(path).select(*TRANSACTION_COLUMNS)


def write_current_transactions(transactions: DataFrame, path: str) -> None:
    """Write the typed transaction table, partitioned by event day.

    Range-partitioning on (day, id) first gives each task a contiguous slice of
    days, so it writes few files, while a very large day is still split over
    several tasks.
    """
    (
        transactions.withColumn("event_day", F.to_date("event_time"))
        .repartitionByRange("event_day", "id_transacao")
        .write.mode("overwrite")
        .partitionBy("event_day")
        .parquet(path)
    )


def merged_groups(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Merged groups (null id included) with the final VARIANT of each named field."""
    history, topic = inputs(spark, folder)
    return hist.latest_values(hist.merge_rows(history, topic), names)


def rebuild_revenue_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: merge the whole topic into the export, then revenue per category."""
    groups = merged_groups(spark, folder, ["categoria", "valor_total"])
    return revenue_by_category(groups)


def first_and_final(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Per non-null id: first and final VARIANT of each named field.

    First is the document's value if the document has the field, else the
    earliest message containing it; final is the latest message containing
    it, else the document's.
    """
    history, topic = inputs(spark, folder)
    rows = hist.merge_rows(history, topic).filter(F.col("id").isNotNull())
    aggs = []
    for name in names:
        v = field(F.col("doc"), name)
        present = F.when(v.isNotNull(), F.col("ord"))
        aggs.append(F.min_by(v, present).alias(name + "_first"))
        aggs.append(F.max_by(v, present).alias(name + "_final"))
    return rows.groupBy("id").agg(*aggs).withColumnRenamed("id", "id_transacao")


def _json_equal(a, b):
    """Equality of two VARIANT values as parsed JSON: numbers by value.

    Numbers written in digits are kept exactly and compare by their normal
    text; one with an exponent or over 38 digits is a DOUBLE and compares as one.
    """
    ka, kb = json_kind(a), json_kind(b)
    inexact = (F.schema_of_variant(a) == "DOUBLE") | (F.schema_of_variant(b) == "DOUBLE")
    return (
        F.when(ka != kb, F.lit(False))
        .when((ka == "number") & inexact, F.try_variant_get(a, "$", "double") == F.try_variant_get(b, "$", "double"))
        .otherwise(F.to_json(a) == F.to_json(b))
    )


def corrected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose amount or category changed after first being recorded."""
    names = ["valor_total", "categoria"]
    ff = first_and_final(spark, folder, names)
    rows = ff.select(
        "id_transacao",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("field"),
                        F.col(n + "_first").alias("first"),
                        F.col(n + "_final").alias("final"),
                    )
                    for n in names
                ]
            )
        ).alias("c"),
    ).select("id_transacao", "c.field", "c.first", "c.final")
    both = rows.filter(F.col("first").isNotNull() & F.col("final").isNotNull())
    changed = both.filter(~F.coalesce(_json_equal(F.col("first"), F.col("final")), F.lit(False)))
    return changed.select(
        "id_transacao",
        "field",
        F.to_json("first").alias("first_json"),
        F.to_json("final").alias("final_json"),
    )


def revenue_shift_from_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category under first values versus final values, and the change."""
    ff = first_and_final(spark, folder, ["valor_total", "categoria"])
    first = ff.select(
        as_text(F.col("categoria_first")).alias("categoria"),
        F.when(json_kind(F.col("valor_total_first")) == "number", F.try_variant_get("valor_total_first", "$", "decimal(38,10)")).alias("a"),
    ).groupBy("categoria").agg(F.sum("a").alias("revenue_first"))
    final = ff.select(
        as_text(F.col("categoria_final")).alias("categoria"),
        F.when(json_kind(F.col("valor_total_final")) == "number", F.try_variant_get("valor_total_final", "$", "decimal(38,10)")).alias("a"),
    ).groupBy("categoria").agg(F.sum("a").alias("revenue_final"))
    joined = first.join(final, first["categoria"].eqNullSafe(final["categoria"]), "full").select(
        F.coalesce(first["categoria"], final["categoria"]).alias("categoria"),
        F.coalesce(F.round("revenue_first", 3), F.lit(0)).cast("decimal(20,3)").alias("revenue_first"),
        F.coalesce(F.round("revenue_final", 3), F.lit(0)).cast("decimal(20,3)").alias("revenue_final"),
    )
    return joined.withColumn(
        "delta", (F.col("revenue_final") - F.col("revenue_first")).cast("decimal(20,3)")
    )


def coupon_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per coupon code and category, from kept extra fields."""
    groups = merged_groups(spark, folder, ["cupom", "categoria", "valor_total"]).filter(
        F.col("id").isNotNull()
    )
    typed = groups.select(
        as_text(F.col("cupom")).alias("cupom"),
        as_text(F.col("categoria")).alias("categoria"),
        F.when(json_kind(F.col("valor_total")) == "number", F.try_variant_get("valor_total", "$", "double")).alias("amount"),
    )
    per = typed.groupBy("cupom", "categoria").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
    )
    per_category = Window.partitionBy("categoria")
    return per.select(
        "cupom",
        "categoria",
        "transactions",
        "revenue",
        (F.col("transactions") / F.sum("transactions").over(per_category)).alias("coupon_share"),
    )


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of a category that differ only in case, accents or white space."""
    tx = current_transactions(spark, folder).filter(F.col("categoria").isNotNull())
    per_spelling = tx.groupBy(F.col("categoria").alias("spelling")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    folded = with_canonical(per_spelling, "spelling")
    return folded.select(
        "canonical",
        "spelling",
        "transactions",
        F.count(F.lit(1)).over(Window.partitionBy("canonical")).alias("variants"),
    )


def with_official_category(df: DataFrame, spark: SparkSession, column: str = "categoria") -> DataFrame:
    """Replace ``column`` by its official category name, or its canonical form.

    Spellings differing only in case, accents or white space map to the same
    official name; other values keep their canonical form; NULL stays NULL.
    """
    folded = with_canonical(df, column, "_canonical")
    official = spark.createDataFrame(
        [(canonical_text(c), c) for c in OFFICIAL_CATEGORIES], "_canonical string, _official string"
    )
    return (
        folded.join(F.broadcast(official), "_canonical", "left")
        .withColumn(column, F.when(F.col(column).isNotNull(), F.coalesce("_official", "_canonical")))
        .drop("_canonical", "_official")
    )


def canonical_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and count per category after folding spellings onto official names."""
    tx = current_transactions(spark, folder)
    per_spelling = tx.groupBy("categoria").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
    )
    named = with_official_category(per_spelling, spark)
    return named.groupBy("categoria").agg(
        F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions")
    )


def stale_summary_categories(spark: SparkSession, folder: str, as_of: str = "2026-06-15 00:00:00") -> DataFrame:
    """Stored summary categories that occur nowhere in the merged history."""
    groups = merged_groups(spark, folder, ["categoria"])
    labels = groups.select(category_label(F.col("categoria")).alias("categoria")).distinct()
    summary = read_category_summary(spark, table_path(folder, "category_summary"))
    stale = summary.join(labels, "categoria", "left_anti")
    # Both sides are UTC wall times; the session time zone is UTC.
    seconds = F.unix_timestamp(F.lit(as_of).cast("timestamp_ntz")) - F.unix_timestamp("atualizado_em")
    return stale.select(
        "categoria",
        "total_faturado",
        "atualizado_em",
        F.floor(seconds / F.lit(86_400)).cast("int").alias("days_stale"),
    )


__all__ = [
    "UNKNOWN_CATEGORY",
    "canonical_revenue_by_category",
    "category_spelling_variants",
    "corrected_transactions",
    "coupon_revenue",
    "current_transactions",
    "rebuild_revenue_from_topic",
    "revenue_shift_from_corrections",
    "stale_summary_categories",
]


def sold_items(history_docs: DataFrame, messages: DataFrame) -> DataFrame:
    """The items of all merged transactions: ``id``, ``sku``, ``qtd`` and ``preco``.

    An item needs a text ``sku``, a whole ``qtd`` and a ``preco``; other list
    elements are skipped.
    """
    lists = hist.latest_values(hist.merge_rows(history_docs, messages), ["itens"])
    item = lists.select("id", F.explode(F.try_variant_get("itens", "$", "array<variant>")).alias("item"))
    return item.select(
        "id",
        as_text(field(F.col("item"), "sku")).alias("sku"),
        as_decimal(field(F.col("item"), "qtd"), 38, 10).alias("qtd"),
        as_decimal(field(F.col("item"), "preco"), 25, 10).alias("preco"),
    ).filter("sku is not null and preco is not null and qtd = floor(qtd)")


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and transactions per product, from the item lists of the merged history."""
    items = sold_items(*inputs(spark, folder))
    # Products have 38 digits, 6 of them after the point.
    units = F.col("qtd").cast("decimal(28,0)")
    per_transaction = items.groupBy("id", "sku").agg(
        F.sum(units).alias("units"), F.sum(units * F.col("preco")).alias("revenue")
    )
    return per_transaction.groupBy("sku").agg(
        F.sum("units").try_cast("bigint").alias("units"),
        F.round(F.sum("revenue"), 2).try_cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
    )


def transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each transaction's amount and category.

    The document and then each message are merged field by field; a version
    starts where the amount or the category differs from the state before.
    Landed copies leave the state as it is, so they start none.
    """
    history, topic = inputs(spark, folder)
    amount, category = field(F.col("doc"), "valor_total"), field(F.col("doc"), "categoria")
    steps = hist.merge_rows(history, topic).filter(F.col("id").isNotNull()).select(
        F.col("id").alias("id_transacao"),
        "ord",
        "seen",
        F.when(amount.isNotNull(), F.struct(as_number(amount).alias("v"))).alias("a"),
        F.when(category.isNotNull(), F.struct(as_text(category).alias("v"))).alias("c"),
    )
    in_order = Window.partitionBy("id_transacao").orderBy("ord")
    states = steps.select(
        "id_transacao",
        "ord",
        "seen",
        F.struct(
            F.last("a", ignorenulls=True).over(in_order)["v"].alias("amount"),
            F.last("c", ignorenulls=True).over(in_order)["v"].alias("categoria"),
        ).alias("state"),
    )
    starts = states.withColumn("before", F.lag("state").over(in_order)).filter(~F.col("state").eqNullSafe(F.col("before")))
    versions = starts.select(
        "id_transacao",
        F.row_number().over(in_order).alias("version"),
        "state.amount",
        "state.categoria",
        F.col("seen").alias("valid_from"),
        F.lead("seen").over(in_order).alias("valid_to"),
    )
    return written(versions, "transaction-versions")

"""Customer analytics over the typed transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import exact_sum
from ledgerlake.operators.ordered import with_previous, with_running_counts
from ledgerlake.operators.sales import sequence_number
from ledgerlake.plans.history import current_transactions

HIGH_VALUE = 500.0
RFM_AS_OF = "2026-06-15 00:00:00"


def _customers(spark: SparkSession, folder: str, *needed: str) -> DataFrame:
    tx = current_transactions(spark, folder).filter(F.col("id_cliente").isNotNull())
    for c in needed:
        tx = tx.filter(F.col(c).isNotNull())
    return tx


def customer_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: transactions, revenue, high-value count, ticket, dates, breadth."""
    tx = _customers(spark, folder)
    return tx.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
        F.count(F.when(F.col("amount") > HIGH_VALUE, 1)).alias("high_value"),
        (F.sum("amount") / F.count("amount")).alias("avg_ticket"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("categoria").alias("categories"),
    )


def top_customers_by_revenue(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The customers with the highest revenue; ties by customer id."""
    per = _customers(spark, folder).groupBy("id_cliente").agg(
        exact_sum(F.col("amount")).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
    )
    order = [F.desc("revenue"), F.asc("id_cliente")]
    # orderBy + limit plans a distributed top-k; only ``top`` rows are ranked.
    leaders = per.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id_cliente",
        "revenue",
        "transactions",
    )


def customer_category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most bought category and its share of their purchases."""
    tx = _customers(spark, folder, "categoria")
    per = tx.groupBy("id_cliente", "categoria").agg(F.count(F.lit(1)).alias("transactions"))
    # One row per customer and category, so the window holds few rows per customer.
    w = Window.partitionBy("id_cliente")
    ranked = per.select(
        "*",
        F.sum("transactions").over(w).alias("_all"),
        F.row_number()
        .over(w.orderBy(F.desc("transactions"), F.asc("categoria")))
        .alias("_rn"),
    )
    return ranked.filter(F.col("_rn") == 1).select(
        "id_cliente", "categoria", "transactions", (F.col("transactions") / F.col("_all")).alias("share")
    )


def purchase_gaps_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between a customer's consecutive purchases: count, min, median, mean, max.

    The previous purchase comes from hour-bucketed windows stitched across
    buckets, so a very active customer is spread over many tasks. The lower
    median is read from per-(customer, gap) counts, whose running total is
    taken over distinct gap values only.
    """
    tx = _customers(spark, folder, "event_time").select("id_cliente", "event_time", "id_transacao")
    with_prev = with_previous(tx, ["id_cliente"], "event_time", ["id_transacao"], "event_time", "_prev")
    gaps = with_prev.select(
        "id_cliente",
        ((F.unix_micros("event_time") - F.unix_micros("_prev")) / F.lit(1e6)).alias("gap"),
    ).filter(F.col("gap").isNotNull())
    span = tx.groupBy("id_cliente").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last")
    )
    counted = gaps.groupBy("id_cliente", "gap").agg(F.count(F.lit(1)).alias("c"))
    per_customer = Window.partitionBy("id_cliente")
    running = per_customer.orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = counted.select(
        "id_cliente", "gap", F.sum("c").over(running).alias("cum"), F.sum("c").over(per_customer).alias("g")
    )
    stats = cumulative.groupBy("id_cliente").agg(
        F.first("g").alias("gaps"),
        F.min("gap").alias("min_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("g") / 2), F.col("gap"))).alias("median_gap_seconds"),
    )
    return stats.join(span, "id_cliente").select(
        "id_cliente",
        F.col("gaps").cast("bigint"),
        "min_gap_seconds",
        "median_gap_seconds",
        (
            (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6) / F.col("gaps")
        ).alias("avg_gap_seconds"),
        "max_gap_seconds",
    )


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: buying customers that are new, those returning, and transactions."""
    tx = _customers(spark, folder, "event_time").select(
        "id_cliente", F.to_date("event_time").alias("day")
    )
    first_day = tx.groupBy("id_cliente").agg(F.min("day").alias("first_day"))
    active = tx.groupBy("id_cliente", "day").agg(F.count(F.lit(1)).alias("n"))
    return (
        active.join(first_day, "id_cliente")
        .groupBy("day")
        .agg(
            F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_customers"),
            F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("returning_customers"),
            F.sum("n").alias("transactions"),
        )
    )


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-purchase week's customers buying in each later week."""
    tx = _customers(spark, folder, "event_time").select(
        "id_cliente", F.to_date(F.date_trunc("week", "event_time")).alias("week")
    )
    active = tx.distinct()
    cohort = active.groupBy("id_cliente").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohort, "id_cliente")
        .withColumn("week_offset", (F.date_diff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def _score(df: DataFrame, order: list, name: str) -> DataFrame:
    """Quintile score 1..5 from the 1-based position in a global order."""
    numbered = sequence_number(df, order, "_p")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return numbered.crossJoin(total).withColumn(
        name, (F.lit(1) + F.floor(F.lit(5) * (F.col("_p") - 1) / F.col("_n"))).cast("int")
    ).drop("_p", "_n")


def rfm_segments(spark: SparkSession, folder: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per customer, and the segment code."""
    tx = _customers(spark, folder, "event_time")
    per = tx.groupBy("id_cliente").agg(
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        exact_sum(F.col("amount")).alias("monetary"),
    )
    seconds = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("_last")
    per = per.withColumn("recency_days", F.floor(seconds / F.lit(86_400_000_000)).cast("int")).drop("_last")
    scored = _score(per, [F.desc("recency_days"), F.asc("id_cliente")], "r_score")
    scored = _score(scored, [F.asc("frequency"), F.asc("id_cliente")], "f_score")
    scored = _score(scored, [F.asc("monetary"), F.asc("id_cliente")], "m_score")
    return scored.select(
        "id_cliente",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("segment"),
    )


def category_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Customers buying in both categories of each pair, with the pair's lift.

    Customers are first grouped by their set of categories, so pairs are
    expanded once per distinct set, weighted by its customer count, rather
    than once per customer.
    """
    tx = _customers(spark, folder, "categoria").select("id_cliente", "categoria").distinct()
    per_customer = tx.groupBy("id_cliente").agg(F.sort_array(F.collect_set("categoria")).alias("cats"))
    per_set = per_customer.groupBy("cats").agg(F.count(F.lit(1)).alias("w"))
    total = per_customer.agg(F.count(F.lit(1)).alias("_c"))
    singles = (
        per_set.select(F.explode("cats").alias("cat"), "w")
        .groupBy("cat")
        .agg(F.sum("w").alias("cust"))
    )
    indexed = per_set.select(F.posexplode("cats").alias("i", "cat_a"), "cats", "w")
    pairs = (
        indexed.select("cat_a", F.explode(F.slice("cats", F.col("i") + 2, F.lit(1 << 30))).alias("cat_b"), "w")
        .groupBy("cat_a", "cat_b")
        .agg(F.sum("w").alias("customers"))
    )
    a = singles.select(F.col("cat").alias("cat_a"), F.col("cust").alias("_na"))
    b = singles.select(F.col("cat").alias("cat_b"), F.col("cust").alias("_nb"))
    return (
        pairs.join(a, "cat_a")
        .join(b, "cat_b")
        .crossJoin(total)
        .select(
            "cat_a",
            "cat_b",
            "customers",
            (F.col("customers") * F.col("_c") / (F.col("_na") * F.col("_nb"))).alias("lift"),
        )
    )


def high_value_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: longest run of consecutive purchases above 500, its start, run count.

    Each purchase gets its position and the number of non-high purchases up
    to it (hour-bucketed running counts, stitched across buckets); high
    purchases sharing that count form one run.
    """
    tx = _customers(spark, folder, "event_time").select("id_cliente", "event_time", "id_transacao", "amount")
    high = F.coalesce(F.col("amount") > HIGH_VALUE, F.lit(False))
    counted = with_running_counts(
        tx.withColumn("high", high), ["id_cliente"], "event_time", ["id_transacao"], ~F.col("high"), "pos", "breaks"
    )
    runs = (
        counted.filter("high")
        .groupBy("id_cliente", "breaks")
        .agg(F.count(F.lit(1)).alias("length"), F.min(F.struct("pos", "event_time")).alias("start"))
    )
    return runs.groupBy("id_cliente").agg(
        F.max(F.struct(F.col("length"), -F.col("start.pos"), F.col("start.event_time").alias("t"))).alias("best"),
        F.count(F.lit(1)).alias("streaks"),
    ).select(
        "id_cliente",
        F.col("best.length").cast("int").alias("longest_streak"),
        F.col("best.t").alias("streak_start"),
        "streaks",
    )

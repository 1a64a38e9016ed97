"""Amount distributions and estimates: exact and sketched quantiles, thresholds,
sampling, distinct counts and heavy hitters.

Exact order statistics are computed from per-value counts: amounts are first
counted per (group, amount) with a map-side combine, and the running count is
taken over distinct amounts only. A category holding a third of all rows then
costs one row per distinct amount, not one per sale.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sales import first_sales
from ledgerlake.plans.history import current_transactions
from ledgerlake.session import prepare
from ledgerlake.sources.stores import table_path
from ledgerlake.sources.topic import read_topic

QUANTILES = (0.5, 0.9, 0.99)
TARGET_SHARE = 0.15
SAMPLE_P = 0.01
SAMPLE_SEED = 42


def _amounts(spark: SparkSession, folder: str) -> DataFrame:
    return current_transactions(spark, folder).filter(F.col("amount").isNotNull()).select(
        "categoria", "amount"
    )


def _value_counts(amounts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and distinct amount: count, running count and group size.

    Amounts fall into bands of about half a percent in width. The running count
    adds up the bands below, then the amounts inside the band, so no task sorts
    all amounts of a group; the band count of a group has a fixed bound.
    """
    band = F.floor(F.signum("amount") * F.log1p(F.abs("amount")) * 200).alias("band")
    counted = amounts.groupBy(*keys, "amount").agg(F.count(F.lit(1)).alias("c")).select("*", band)
    group = Window.partitionBy(*keys)
    below = group.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (
        counted.groupBy(*keys, "band")
        .agg(F.sum("c").alias("in_band"))
        .select(
            *[F.col(k).alias("_" + k) for k in [*keys, "band"]],
            F.coalesce(F.sum("in_band").over(below), F.lit(0)).alias("below"),
            F.sum("in_band").over(group).alias("n"),
        )
    )
    same = [F.col(k).eqNullSafe(F.col("_" + k)) for k in [*keys, "band"]]
    inside = Window.partitionBy(*keys, "band").orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    return counted.join(bands, same).select(
        *keys, "amount", "c", (F.col("below") + F.sum("c").over(inside)).alias("cum"), "n"
    )


def exact_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-rank p50, p90, p99, minimum and maximum amount per category."""
    vc = _value_counts(_amounts(spark, folder), ["categoria"])
    aggs = [F.first("n").alias("n")]
    for q in QUANTILES:
        rank = F.ceil(F.lit(q) * F.col("n"))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("amount"))).alias(f"p{int(q * 100)}"))
    aggs += [F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount")]
    return vc.groupBy("categoria").agg(*aggs)


#: How far below a quantile its estimate is asked for. The sketch answers with the
#: next higher rank, which in small groups can lie more than 1% of the rows above.
RANK_MARGIN = 0.009


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Sketched median, p90 and p99 per category, rank within 1% of q * n.

    ``percentile_approx`` keeps a bounded summary per group and merges the map
    tasks' summaries; its own rank error is n / ``accuracy``.
    """
    asked = [q - RANK_MARGIN for q in QUANTILES]
    sketched = _amounts(spark, folder).groupBy("categoria").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", asked, accuracy).alias("value")
    )
    quantiles = F.arrays_zip(F.array(*map(F.lit, QUANTILES)).alias("q"), "value")
    return sketched.select("categoria", "n", F.inline(quantiles)).select("categoria", "q", "n", "value")


def alert_threshold_for_target_share(
    spark: SparkSession, folder: str, share: float = TARGET_SHARE
) -> DataFrame:
    """Lowest amount per category (and overall) that keeps alerts at or below ``share``."""
    amounts = _amounts(spark, folder)
    scoped = amounts.select(F.lit("category").alias("scope"), "categoria", "amount").unionByName(
        amounts.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("categoria"), "amount")
    )
    vc = _value_counts(scoped, ["scope", "categoria"])
    above = F.col("n") - F.col("cum")
    ok = vc.filter(above <= F.lit(share) * F.col("n"))
    best = ok.groupBy("scope", "categoria").agg(
        F.min(F.struct("amount", (F.col("n") - F.col("cum")).alias("above"), "n")).alias("b")
    )
    return best.select(
        "scope",
        "categoria",
        F.col("b.n").alias("n"),
        F.col("b.amount").alias("threshold"),
        (F.col("b.above") / F.col("b.n")).alias("share_above"),
    )


def sampled_revenue_estimate(
    spark: SparkSession, folder: str, p: float = SAMPLE_P, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample with probability ``p``.

    Membership is a hash of the transaction id and the seed, so the sample is
    the same for the same seed however the data is partitioned.
    """
    tx = current_transactions(spark, folder).filter(F.col("amount").isNotNull())
    u = (F.pmod(F.xxhash64("id_transacao", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52)))
    sampled = tx.filter(u < F.lit(p))
    per = sampled.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.sum("amount").alias("_s"),
        F.sum(F.col("amount") * F.col("amount")).alias("_s2"),
    )
    return per.select(
        "categoria",
        "sampled",
        (F.col("_s") / F.lit(p)).alias("est_revenue"),
        F.sqrt(F.lit((1 - p) / (p * p)) * F.col("_s2")).alias("std_error"),
    )


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    topic = read_topic(spark, table_path(folder, "sales_topic"))
    return first_sales(topic).filter(F.col("id_cliente").isNotNull())


def approx_distinct_customers_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per day of sale."""
    sales = _sales(spark, folder)
    return sales.groupBy(F.to_date("message_time").alias("day")).agg(
        F.approx_count_distinct("id_cliente", rsd).cast("double").alias("est_customers")
    )


def heavy_hitter_customers(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Customers with at least ``support`` of all sales, and their estimated sale counts.

    One pass with a frequent-items sketch per task, whose size is fixed by
    ``support``. An estimate is never too low, and too high by at most about a
    fortieth of ``support`` times all sales.
    """
    top, tracked = math.ceil(2 / support), math.ceil(100 / support)
    summary = _sales(spark, folder).agg(
        F.count(F.lit(1)).alias("N"),
        F.call_function("approx_top_k", F.col("id_cliente"), F.lit(top), F.lit(tracked)).alias("top"),
    )
    return (
        summary.select("N", F.inline("top"))
        .filter(F.col("count") >= F.lit(support) * F.col("N"))
        .select(F.col("item").alias("id_cliente"), F.col("count").cast("double").alias("est_sales"))
    )

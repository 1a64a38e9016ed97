"""Refreshes of the revenue summary: one lasting table over many days, and many stores at once."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.json import field
from ledgerlake.functions.text import OFFICIAL_CATEGORIES
from ledgerlake.operators import revenue as rev
from ledgerlake.operators.history import latest_values, merge_rows
from ledgerlake.plans.history import inputs
from ledgerlake.plans.revenue import REFRESH_TIME, SummaryConstraintError, fresh_summary
from ledgerlake.session import fresh_run_dir, prepare, written
from ledgerlake.sources.stores import SUMMARY_COLUMNS, read_category_summary, table_path
from ledgerlake.streaming.clock import run_on_clock
from ledgerlake.streaming.jobs import run_concurrently
from ledgerlake.streaming.store import claim, list_children

log = logging.getLogger(__name__)

FIRST_REFRESH, LAST_REFRESH = datetime(2026, 6, 1), datetime(2026, 6, 15)
SCHEDULED_AT = datetime(2026, 6, 1, 0, 2)
OUTAGE = datetime(2026, 6, 8, 3), datetime(2026, 6, 8, 9)
#: The summary's columns and the time of the refresh that wrote a row, null for rows that the table began with.
TABLE_SCHEMA = (
    "categoria string, total_faturado decimal(14,2), qtd_transacoes bigint, "
    "atualizado_em timestamp_ntz, refreshed_at timestamp_ntz"
)


# --- a lasting table -----------------------------------------------------------

def _latest_version(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """Number and rows of the table's latest version; 0 and no rows before the first."""
    versions = [int(name) for name in list_children(spark, f"{root}/versions") if name.isdigit()]
    if not versions:
        return 0, spark.createDataFrame([], TABLE_SCHEMA)
    (name,) = spark.read.text(f"{root}/versions/{max(versions)}").first()
    return max(versions), spark.read.schema(TABLE_SCHEMA).parquet(f"{root}/{name}")


def read_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """The summary table under ``root``: its latest version, or no rows."""
    return _latest_version(spark, root)[1].select(*SUMMARY_COLUMNS)


def _write_version(rows: DataFrame, root: str, version: int) -> bool:
    """Write a version of the table; False, with no effect, if another writer has made it first.

    The rows are written before the version is claimed, so readers only ever see whole ones.
    """
    name = f"rows-{uuid.uuid4().hex}"
    whole = rows.select([F.col(c).cast(t) for c, t in (x.split(" ") for x in TABLE_SCHEMA.split(", "))])
    whole.coalesce(1).write.parquet(f"{root}/{name}")
    return claim(rows.sparkSession, f"{root}/versions/{version}", name)


def load_summary_table(summary: DataFrame, root: str) -> None:
    """Start a new table under ``root`` with stored rows, which every refresh may replace."""
    if not _write_version(summary.withColumn("refreshed_at", F.lit(None)), root, 1):
        raise FileExistsError(f"{root} holds a summary table already")


def newest_rows(current: DataFrame, fresh: DataFrame, now: datetime) -> DataFrame:
    """Upsert the fresh totals of a refresh at ``now``, except where a later refresh has been."""
    time_ = F.lit(str(now)).cast("timestamp_ntz")
    stamped = fresh.select("categoria", "total_faturado", "qtd_transacoes", time_.alias("atualizado_em"), time_.alias("refreshed_at"))
    rows = current.withColumn("fresh", F.lit(0)).union(stamped.withColumn("fresh", F.lit(1)))
    newest = F.max_by(F.struct(*stamped.columns[1:]), F.struct("refreshed_at", "fresh"))  # loaded rows have no refresh time
    return rows.groupBy("categoria").agg(newest.alias("row")).select("categoria", "row.*")


def refresh_summary_table(spark: SparkSession, fresh: DataFrame, root: str, now: datetime) -> bool:
    """Upsert fresh totals into the table under ``root``, which is created if absent.

    Labels and totals are checked first: if one breaks the table's constraints,
    :class:`SummaryConstraintError` is raised and the table stays as it was.
    Without fresh rows nothing is written and the result is False.

    Any number of refreshes may run at once. One that finds the table changed
    meanwhile merges its totals again into the new version, so none is lost,
    and a row never gives way to that of an earlier refresh.
    """
    rows, broken = fresh.agg(F.count(F.lit(1)), F.count_if(rev.breaks_constraints())).first()
    if broken:
        raise SummaryConstraintError(f"{broken} fresh rows break the table constraints at {now}")
    while rows:
        version, current = _latest_version(spark, root)
        if _write_version(newest_rows(current, fresh, now), root, version + 1):
            break
        log.info("another refresh came first; merging the one of %s again", now)
    return bool(rows)


# --- totals as of each refresh ---------------------------------------------------

def category_changes(
    history_docs: DataFrame, messages: DataFrame, first: datetime, last: datetime, every: timedelta = timedelta(days=1)
) -> DataFrame:
    """What each refresh adds to and takes from every category; one is due at ``first`` and then ``every`` so often.

    A transaction's category and amount are reduced to one state per refresh;
    where a state differs from the one before, the old values leave their
    category and the new ones enter theirs. Summing the changes up to a refresh
    gives its totals, so the history is merged once for all refreshes.
    """
    category, amount = field(F.col("doc"), "categoria"), field(F.col("doc"), "valor_total")
    start, step = F.lit(str(first)).cast("timestamp"), every // timedelta(microseconds=1)
    passed = F.floor((F.unix_micros("seen") - F.unix_micros(start)) / step) + 1
    rows = merge_rows(history_docs, messages).select(
        "id",
        "ord",
        F.greatest(F.timestamp_micros(F.unix_micros(start) + passed * step), start).alias("refresh"),
        F.when(category.isNotNull(), F.struct(rev.category_label(category).alias("label"))).alias("c"),
        F.when(
            amount.isNotNull(),
            F.struct(rev.exact_amount(amount).alias("amount"), F.coalesce(rev.too_large(amount), F.lit(False)).alias("large")),
        ).alias("a"),
    )
    days = (
        rows.filter(F.col("refresh") <= F.lit(str(last)).cast("timestamp"))
        .groupBy("id", "refresh")
        .agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("ord"))).alias(v) for v in ("c", "a")])
    )
    by_day = Window.partitionBy("id").orderBy("refresh")
    states = days.select(
        "id", "refresh", F.last("c", ignorenulls=True).over(by_day).alias("c"), F.last("a", ignorenulls=True).over(by_day).alias("a")
    ).select(
        "id",
        "refresh",
        F.struct(
            F.coalesce("c.label", F.lit(rev.UNKNOWN_CATEGORY)).alias("categoria"),
            F.coalesce("a.amount", F.lit(0).cast("decimal(38,10)")).alias("amount"),
            F.coalesce(F.col("a.large").cast("int"), F.lit(0)).alias("large"),
            F.lit(1).alias("n"),
        ).alias("new"),
    )
    old = F.col("old")
    left = F.struct(old["categoria"].alias("categoria"), (-old["amount"]).alias("amount"), (-old["large"]).alias("large"), F.lit(-1).alias("n"))
    moves = states.withColumn("old", F.lag("new").over(by_day)).select(
        "refresh", F.inline(F.when(old.isNull(), F.array("new")).otherwise(F.array(F.col("new"), left)))
    )
    return moves.groupBy("refresh", "categoria").agg(
        F.try_sum("amount").alias("amount"), F.sum("large").alias("large"), F.sum("n").alias("n")
    )


def totals_at(changes: DataFrame, moment: datetime) -> DataFrame:
    """Fresh summary rows of the refresh at ``moment``, from :func:`category_changes`."""
    total = F.when((F.sum("large") == 0) & (F.count("amount") == F.count(F.lit(1))), F.round(F.try_sum("amount"), 2))
    return (
        changes.filter(F.col("refresh") <= F.lit(str(moment)).cast("timestamp"))
        .groupBy("categoria")
        .agg(total.cast("decimal(38,2)").alias("total_faturado"), F.sum("n").alias("qtd_transacoes"))
        .filter("qtd_transacoes > 0")
    )


def summary_across_refreshes(
    spark: SparkSession, folder: str, first: datetime = FIRST_REFRESH, last: datetime = LAST_REFRESH
) -> DataFrame:
    """The summary table after a refresh at every midnight, each building on the last.

    A refresh that breaks the table's constraints is logged and changes nothing.
    """
    history, topic = inputs(spark, folder)
    root = f"{fresh_run_dir(spark, 'summary')}/table"
    load_summary_table(read_category_summary(spark, table_path(folder, "category_summary")), root)
    changes = written(category_changes(history, topic, first, last), "category-changes")
    for day in range((last - first).days + 1):
        moment = first + timedelta(days=day)
        try:
            refresh_summary_table(spark, totals_at(changes, moment), root, moment)
        except SummaryConstraintError as error:
            log.error("refresh failed: %s", error)
    return read_summary_table(spark, root)


def published_totals(changes: DataFrame, last: datetime, every: timedelta) -> DataFrame:
    """What every refresh up to ``last`` publishes, from :func:`category_changes`, also where nothing changed.

    A refresh with a label or total that the summary table can't hold publishes nothing.
    """
    step = F.make_dt_interval(secs=F.lit(every.total_seconds()))
    in_order = Window.partitionBy("categoria").orderBy("refresh")  # no more rows than refreshes
    unknown = F.when(F.col("amount").isNull(), 1).otherwise(F.col("large"))
    totals = changes.select(
        "categoria",
        "refresh",
        F.when(F.sum(unknown).over(in_order) == 0, F.round(F.sum("amount").over(in_order), 2)).cast("decimal(38,2)").alias("total_faturado"),
        F.sum("n").over(in_order).alias("qtd_transacoes"),
        F.coalesce(F.lead("refresh").over(in_order), F.lit(str(last + every)).cast("timestamp")).alias("next"),
    ).filter("qtd_transacoes > 0")
    rows = totals.withColumn("refreshed_at", F.explode(F.sequence("refresh", F.col("next") - step, step)))
    failed = rows.filter(rev.breaks_constraints()).select("refreshed_at").distinct()
    return rows.join(failed, "refreshed_at", "left_anti").select(
        "refreshed_at", "categoria", F.col("total_faturado").cast("decimal(14,2)"), "qtd_transacoes"
    )


def refresh_every_two_minutes(
    spark: SparkSession,
    folder: str,
    first: datetime = FIRST_REFRESH,
    last: datetime = LAST_REFRESH,
    every: timedelta = timedelta(minutes=2),
    outage: tuple[datetime, datetime] = OUTAGE,
) -> DataFrame:
    """The log of a fortnight of refreshes on the clock: what each published per category.

    Refreshes due during the ``outage`` never ran. The history is merged once for
    all of them. :func:`refresh_on_clock` runs the same refreshes live.
    """
    history, topic = inputs(spark, folder)
    changes = written(category_changes(history, topic, first, last, every), "category-changes")
    down, up = (F.lit(str(moment)).cast("timestamp") for moment in outage)
    due = F.col("refreshed_at")
    return published_totals(changes, last, every).filter((due < down) | (due >= up))


def refresh_on_clock(
    spark: SparkSession, read_fresh: Callable[[], DataFrame], root: str, checkpoint: str, every: str = "2 minutes"
) -> StreamingQuery:
    """Refresh the summary table under ``root`` at every interval, also while no sales arrive.

    ``read_fresh`` gives the current totals. A refresh that breaks the table's
    constraints is logged; the next one still runs.
    """

    def refresh(now: datetime) -> None:
        try:
            refresh_summary_table(spark, written(read_fresh(), "fresh-summary"), root, now)
        except SummaryConstraintError as error:
            log.error("refresh failed: %s", error)

    return run_on_clock(spark, refresh, checkpoint, every)


# --- several refreshes of one table at once ------------------------------------------

def concurrent_summary_refreshes(
    spark: SparkSession, folder: str, scheduled_at: datetime = SCHEDULED_AT, backfill_at: datetime = LAST_REFRESH
) -> DataFrame:
    """The summary table after a scheduled refresh and both halves of a backfill have run at the same time.

    The scheduled one covers the history export, the backfill the export with
    the whole topic merged in. A refresh that breaks the table's constraints
    is logged and changes nothing.
    """
    history, topic = inputs(spark, folder)
    root = f"{fresh_run_dir(spark, 'summary')}/table"
    load_summary_table(read_category_summary(spark, table_path(folder, "category_summary")), root)
    merged = written(latest_values(merge_rows(history, topic), ["categoria", "valor_total"]), "merged-history")
    main = rev.category_label(F.col("categoria")).isin(OFFICIAL_CATEGORIES)  # the first half covers these
    refreshes = [
        (lambda: fresh_summary(history), scheduled_at),
        (lambda: rev.revenue_by_category(merged.filter(main), precision=38), backfill_at),
        (lambda: rev.revenue_by_category(merged.filter(~main), precision=38), backfill_at),
    ]

    def job(totals: Callable[[], DataFrame], now: datetime) -> Callable[[], bool]:
        def run() -> bool:
            try:
                return refresh_summary_table(spark, written(totals(), "fresh-summary"), root, now)
            except SummaryConstraintError as error:
                log.error("refresh failed: %s", error)
                return False

        return run

    run_concurrently([job(*refresh) for refresh in refreshes])
    return read_summary_table(spark, root)


# --- many stores at once -----------------------------------------------------------

def refresh_stores(docs: DataFrame, summary: DataFrame, now: str, store: str = "store_id") -> DataFrame:
    """One refresh per history store, each against its own copy of ``summary``.

    If any label or total of a store breaks the table's constraints, its copy
    stays as it was and ``refreshed`` is false; other stores are not affected.
    """
    fresh = written(fresh_summary(docs, by=(store,)), "store-totals")
    stores = fresh.groupBy(store).agg((~F.bool_or(rev.breaks_constraints())).alias("refreshed"))
    failed = stores.filter("not refreshed")
    if count := failed.count():
        log.error("%d refreshes failed: labels or totals are too large", count)
    copies = stores.select(store).crossJoin(F.broadcast(summary.select(*SUMMARY_COLUMNS)))  # one row per category
    sound = fresh.join(failed, store, "left_anti")
    return rev.merge_summary(copies, sound, now, by=(store,)).join(stores, store)


def summary_table_constraints(spark: SparkSession, folder: str, now: str = REFRESH_TIME) -> DataFrame:
    """Refreshes of all rehearsal stores, some of which hold labels or totals that the table refuses."""
    prepare(spark)
    docs = spark.read.parquet(table_path(folder, "staging_docs"))
    return refresh_stores(docs, read_category_summary(spark, table_path(folder, "category_summary")), now)

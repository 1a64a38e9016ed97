"""Mixing sources to target weights by weighted fair queueing.

Every source shuffles its documents and serves them in turn, again and again if
its target asks for more than it has. A document finishes at a virtual time: the
words its source has served by then, divided by the source's target. Sorting all
documents by that time interleaves the sources in the proportion of their targets
at every point of the mix, and the mix ends where the total budget is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sales import sequence_number
from ledgerlake.session import prepare, written

MOST_REPEATS = 3
BUCKET_ROWS = 100_000  # documents of a source whose sizes are added up in one task, about
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: int, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``, its share of the budget.

    Shares follow the weights, but none exceeds ``most_repeats`` times its
    source's size. What is left over is shared again by weight among the others.
    """
    limit = F.col("source_size") * most_repeats
    full, left, weights = 0, budget, None
    while True:
        share = F.lit(0.0) if not weights else F.lit(float(left)) * F.col("weight") / F.lit(float(weights))
        over = F.lit(weights is not None) & ((share > limit) | F.lit(weights == 0))
        count, used, rest = sources.agg(
            F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if weights is not None and count == full:
            return sources.withColumn("target", F.when(over, limit.cast("double")).otherwise(share))
        full, left, weights = count, budget - (used or 0), rest or 0


def _running_total(rows: DataFrame, by: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """The sum of ``words`` before each row in the order of ``part``, then ``order``, within ``by``.

    Parts are summed on their own, so no task holds more than one of them.
    """
    before = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*by, part).agg(F.sum("words").alias("_sum"))
    totals = totals.select(*by, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    own = Window.partitionBy(*by, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn(name, F.coalesce(F.sum("words").over(own), F.lit(0)))
    return summed.join(totals, [*by, part]).withColumn(name, F.col(name) + F.col("_base")).drop("_base")


def mix_sources(sizes: DataFrame, targets: DataFrame, budget: int, seed: int = 0) -> DataFrame:
    """The mix as spans of documents, in the order in which they are to be read.

    ``sizes`` has ``row`` (a long that tells rows apart), ``key`` (what the
    shuffle hashes), ``source_id`` and ``words``; ``targets`` has ``source_id``,
    ``source_size`` and ``target``. Per span: ``row``, ``repeat`` (0 for the
    first time a document is read), ``words`` and ``mix_offset``, the words of
    the mix before it. A span is a whole document, but for the one that its
    source is serving when it reaches its target: of that, only the beginning is
    taken. Documents without words are never taken. Equal keys in one source
    are served in the order of ``row``.
    """
    prepare(sizes.sparkSession)
    queued = sizes.where("words > 0").withColumn("drawn", F.xxhash64(F.lit(seed), "key"))
    bits = max(1, (queued.count() // BUCKET_ROWS).bit_length())
    queued = queued.withColumn("bucket", F.shiftrightunsigned("drawn", 64 - bits))
    served = _running_total(queued, ["source_id"], "bucket", ["drawn", "row"], "start").join(targets, "source_id")
    last = F.ceil((F.round("target") - F.col("start")) / F.col("source_size")) - 1
    turns = served.where(F.col("start") < F.round("target")).withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    begin = F.col("start") + F.col("repeat") * F.col("source_size")
    spans = turns.select(
        "row",
        F.col("repeat").cast("int").alias("repeat"),
        F.least("words", F.round("target").cast("long") - begin).alias("words"),
        (F.least(begin + F.col("words"), F.round("target")) / F.col("target")).alias("finish"),
    )
    order = ["finish", "row", "repeat"]
    mixed = written(
        spans.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "mix",
    ).withColumns({"part": F.shiftright("place", 33), "all": F.lit(0)})
    placed = _running_total(mixed, ["all"], "part", ["place"], "mix_offset").where(F.col("mix_offset") < budget)
    return placed.select("row", "repeat", F.least("words", budget - F.col("mix_offset")).alias("words"), "mix_offset")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """How many words of each document a mix as large as all of ``docs`` takes.

    ``weights`` go to the sources in the order of their names, repeating; rows
    without a source form the last one. Returned are ``doc_id``, ``size`` (words;
    null texts have none), ``source_size``, ``target`` and ``taken``, repeats
    counted. Repeated rows are documents of their own; other columns are ignored.
    """
    prepare(docs.sparkSession)
    sized = written(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("row")),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("words").alias("source_size"))
    numbered = sequence_number(totals.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "source_id")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_id") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = written(numbered.select("source", "source_id", "source_size", weight.alias("weight")), "sources")
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(sources, budget)
    keyed = sized.join(targets.select(F.col("source").alias("name"), "source_id"), F.col("source").eqNullSafe(F.col("name")))
    spans = mix_sources(
        keyed.select("row", F.col("doc_id").alias("key"), "source_id", "words"),
        targets.select("source_id", "source_size", "target"),
        budget,
        seed,
    )
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        keyed.join(targets.select("source_id", "source_size", "target"), "source_id")
        .join(taken, "row", "left")
        .select("doc_id", F.col("words").alias("size"), "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all ``documents`` takes of each, with weights 1, 2 and 3 for the sources in turn."""
    return mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``. Further columns pass through, whatever
their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.language import UNDETERMINED, document_network, identify_language
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import piece_checksums
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.toxicity import score_toxicity, toxicity_lexicon
from ledgerlake.session import written

TOXIC = 0.3  # documents from this score on are rejected
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_others_aside(stage: Stage) -> Stage:
    """Gives columns other than those of ``documents`` plain names for the length of a stage."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in COLUMNS else f"other_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).select(names).toDF(*docs.columns)

    return run


@_with_others_aside
def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below the limit, by a lexicon learned from the labels in ``folder``."""
    scored = score_toxicity(docs, toxicity_lexicon(docs, folder), score_col="toxicity")
    return scored.where(F.col("toxicity") < TOXIC).drop("toxicity")


@_with_others_aside
def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in some language; those without letters go. Missing languages are filled in."""
    found = identify_language(docs, document_network(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@_with_others_aside
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id, or any if none has an id."""
    keyed = written(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    found = near_duplicates(keyed, id_col="row_key").join(keyed.select("row_key", "doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    kept = found.groupBy("component_id").agg(F.min(order).alias("one")).select("one.row_key")
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


@_with_others_aside
def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur more than once. Characters cut in half go too."""
    others = tuple(c for c in docs.columns if c not in ("text", "n_chars"))
    rest = remove_repeats(docs, keep=others, as_text=True).withColumnRenamed("kept", "text")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return piece_checksums(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("repeats", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` in ``folder``, each written before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs

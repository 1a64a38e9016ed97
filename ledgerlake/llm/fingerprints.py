"""Merkle-tree fingerprints of documents.

A text's lines are its paragraphs, and 16 paragraphs in a row are a section.
Below a paragraph lie its pieces of up to 32 characters, each with a 48-bit
digest. A section's digest covers the digests of its paragraphs, and the root
covers the sections. Written as text::

    <root>/<section>:<paragraph>,<paragraph>.../<section>:...

where a paragraph is its pieces' digests in a row. Equal roots mean equal
texts; sections that differ lead to the paragraphs, and these to the pieces,
that were edited. Everything here is column expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import prepare

PIECE_CHARS = 32
SECTION_PARAGRAPHS = 16
DIGEST_CHARS = 12
BUCKET_BYTES = 16 << 20  # text sorted together when documents are put in order


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as the empty text."""

    def piece(x: Column) -> Column:
        return F.substring(F.hex(F.xxhash64(x).bitwiseOR(F.lit(-(1 << 63)))), 17 - DIGEST_CHARS, DIGEST_CHARS)

    def paragraph(line: Column) -> Column:
        pieces = F.regexp_extract_all(line, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
        return F.array_join(F.transform(pieces, piece), "")

    def section(some: Column) -> Column:
        body = F.array_join(some, ",")
        return F.concat(F.left(F.sha2(body, 256), F.lit(DIGEST_CHARS)), F.lit(":"), body)

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph)
    return F.transform(F.array(paragraphs), lambda lines: _tree(lines, section))[0]


def _tree(lines: Column, section) -> Column:
    starts = F.sequence(F.lit(1), F.size(lines), F.lit(SECTION_PARAGRAPHS))
    sections = F.transform(starts, lambda at: section(F.slice(lines, at, SECTION_PARAGRAPHS)))
    return F.transform(
        F.array(sections),
        lambda own: F.concat(
            F.left(F.sha2(F.array_join(F.transform(own, lambda s: F.left(s, F.lit(DIGEST_CHARS))), ""), 256), F.lit(32)),
            F.lit("/"),
            F.array_join(own, "/"),
        ),
    )[0]


def pieces(print_: Column) -> Column:
    """The distinct piece digests of a fingerprint."""
    bodies = F.regexp_replace(print_, "^[^/]*|/[^:]*:", "")
    return F.array_distinct(F.regexp_extract_all(bodies, F.lit(f"[0-9A-F]{{{DIGEST_CHARS}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Shared pieces over the larger number of pieces, from two :func:`pieces` arrays; 1 if both are empty."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Places (from 0) of the paragraphs that differ between two fingerprints, found from the root down."""
    sections_a, sections_b = F.split(a, "/"), F.split(b, "/")

    def within(at: Column) -> Column:
        own = F.split(F.split_part(F.get(sections_a, at), F.lit(":"), F.lit(2)), ",")
        other = F.split(F.split_part(F.get(sections_b, at), F.lit(":"), F.lit(2)), ",")
        places = F.sequence(F.lit(0), F.greatest(F.size(own), F.size(other)) - 1)
        differing = F.filter(places, lambda i: ~F.get(own, i).eqNullSafe(F.get(other, i)))
        return F.transform(differing, lambda i: i + (at - 1) * SECTION_PARAGRAPHS)

    places = F.sequence(F.lit(1), F.greatest(F.size(sections_a), F.size(sections_b)) - 1)
    differing = F.filter(places, lambda i: ~F.get(sections_a, i).eqNullSafe(F.get(sections_b, i)))
    return F.when(a == b, F.array().cast("array<int>")).otherwise(F.flatten(F.transform(differing, within)))


def with_next_text(docs: DataFrame, id_col: str, text_col: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``id``, ``text`` and ``next_text``, that of the next document by descending id.

    The last document's next one is the first. Null ids come last, and equal
    ids in the order of their texts' hashes. Documents are dealt once, into
    buckets of neighbouring ids. A document that opens a bucket goes to the
    bucket before it too, where it is the last row's next. Ids may span up to
    2^53.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    seen = rows.agg(F.min("id").alias("low"), F.max("id").alias("high"), F.sum(F.octet_length("text")).alias("size")).first()
    high = seen["high"] or 0
    place = F.coalesce(F.lit(high) - F.col("id"), F.lit(high - (seen["low"] or 0) + 1)).cast("long")
    rows = rows.withColumn("place", place)
    buckets = 1 + (seen["size"] or 0) // bucket_bytes
    shares = [i / buckets for i in range(1, buckets)]
    found = rows.agg(F.percentile_approx("place", shares, 20 * buckets)).first()[0] if shares else []
    opening = sorted(set(found or []) - {0})
    splits = [-2.0, -1.0, *map(float, opening), float("inf")]  # places start at 0, so the first bucket is empty
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="bucket").transform(
        rows.withColumn("at", F.col("place").cast("double"))
    )
    own = F.col("bucket").cast("int") - 1
    first = F.col("place") == (0 if seen["high"] is not None else 1)
    copies = F.array_compact(
        F.array(
            F.struct(own.alias("bucket"), F.lit(0).alias("guest")),
            F.when(F.col("place").isin(opening), F.struct((own - 1).alias("bucket"), F.lit(1).alias("guest"))),
            F.when(first, F.struct(F.lit(len(opening)).alias("bucket"), F.lit(2).alias("guest"))),
        )
    )
    order = Window.partitionBy("bucket").orderBy("guest", "place", "text_key")
    return (
        dealt.select("id", "text", "place", F.xxhash64("text").alias("text_key"), F.inline(copies))
        .withColumn("next_text", F.lead("text").over(order))
        .where("guest = 0")
        .select("id", "text", "next_text")
    )


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents and of a version edited from the next document.

    The edited text replaces the last half of the characters (rounded down) by
    the first as many of the next document, by descending id. ``near_edited``
    and ``near_next`` tell how alike the fingerprint is to that of the edited
    text and of the next document.
    """
    prepare(docs.sparkSession)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    return (
        with_next_text(docs, id_col, text_col)
        .withColumn("edited", edited)
        .select(
            F.col("id").alias(id_col),
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("fingerprint"),
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
            fingerprint(F.col("next_text")).alias("next_fingerprint"),
        )
        .select(
            "*",
            pieces(F.col("fingerprint")).alias("own"),
            pieces(F.col("edited_fingerprint")).alias("changed"),
            pieces(F.col("next_fingerprint")).alias("following"),
        )
        .select(
            id_col,
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` with their edited versions."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))

"""Near-duplicate documents by minimum hashes of their word shingles.

1. Each text becomes a set of five-word shingles and many universal hash
   minima; bands of minima are hashed to bucket keys. Texts with equal sets
   form one class from here on, however many copies there are.
2. Classes that meet in a bucket are joined into candidate clusters by
   connected components, so any two similar texts are in one cluster and each
   set is sent to its cluster once.
3. Inside a cluster, links are searched breadth-first: a text is compared by
   signature with the texts not reached yet, and the likely ones are confirmed
   on the full sets. A cluster above the block size is dealt out as pairs of
   blocks, so that no task holds more than two blocks.
4. Confirmed links are joined into components.

With 70 bands of 6 minima, a pair at similarity 0.75 meets in no bucket with
probability 1.1e-6, and fails the signature comparison with less than 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import hash_family, minima, mix, powers, shingle_sets
from ledgerlake.session import free_arrow_memory, prepare, written

BANDS, ROWS, SEED = 70, 6, 11
COMPARED = 256  # minima compared before the full sets
SLACK = 5.5  # standard deviations below the wanted similarity that still count
BLOCK_SHINGLES = 250_000  # shingles of one block of a cluster


def _class_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per distinct set."""
    return np.array([mix(np.array([np.sum(mix(s)) + np.uint64(len(s))], dtype=np.uint64))[0] for s in sets], dtype=np.uint64)


def _signatures(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        family = hash_family(BANDS * ROWS, SEED)
        places = powers(0x9E3779B97F4A7C15, ROWS + 1)[1:]
        salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for frame in frames:
            sets = list(shingle_sets(frame["text"], width))
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list[np.ndarray | None] = [None] * len(sets)
            if full:
                values = minima([sets[i] for i in full], family).astype(np.uint64).reshape(len(full), BANDS, ROWS)
                keys = mix((values * places).sum(axis=2, dtype=np.uint64) + salts).view(np.int64)
                for i, row in zip(full, keys, strict=True):
                    bands[i] = row
            yield pd.DataFrame(
                {
                    "id": frame["id"],
                    "text_key": frame["text_key"],
                    "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                    "class": pd.Series(_class_keys(sets).view(np.int64), dtype="int64"),
                    "bands": pd.Series(bands, dtype=object),
                }
            )
        free_arrow_memory()

    return run


def _sets(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [s.tobytes() for s in shingle_sets(frame["text"], width)]
            yield pd.DataFrame({"class": frame["class"], "cluster": frame["cluster"], "shingles": sets})
        free_arrow_memory()

    return run


def _confirmed(similarity: float):
    """Links that connect the similar texts of one group of sets: each to the first text of its component."""
    percent = round(100 * similarity)
    least = similarity - SLACK * (similarity * (1 - similarity) / COMPARED) ** 0.5
    family = hash_family(COMPARED, SEED + 1)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in frame["shingles"]]
        nodes = frame["class"].to_numpy()
        signatures = minima(sets, family)
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        marked = np.zeros(codes.max() + 1, dtype=bool)
        rest, links = np.arange(len(sets)), []
        while len(rest):
            seed, rest, frontier = rest[0], rest[1:], [rest[0]]
            while frontier and len(rest):
                one = frontier.pop()
                own = codes[ends[one] - sizes[one] : ends[one]]
                marked[own] = True
                near = (signatures[rest] == signatures[one]).sum(axis=1) >= least * COMPARED
                for at in np.flatnonzero(near):
                    other = rest[at]
                    shared = int(marked[codes[ends[other] - sizes[other] : ends[other]]].sum())
                    near[at] = 100 * shared >= percent * (int(sizes[one]) + int(sizes[other]) - shared)
                marked[own] = False
                frontier.extend(rest[near])
                links.extend((nodes[seed], nodes[x]) for x in rest[near])
                rest = rest[~near]
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """One row per document with its component of near-duplicates.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``similarity`` (in whole percents). Returned are ``id_col``,
    ``n_shingles`` (size of the set), ``component_id`` (the smallest id
    reachable over links, the own one included) and ``kept`` (whether the own id
    is that one).

    Null, empty and blank texts have no shingles and link with nothing; each is
    its own component. Repeated rows stay, with equal results. Rows with a null
    id take part in the links; their component's id is the smallest id that is
    not null, and they are kept only if there is none. Other columns are
    ignored.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    rows = written(
        texts.mapInPandas(_signatures(width), f"id {dict(texts.dtypes)['id']}, text_key long, n_shingles long, class long, bands array<long>"),
        "near-duplicates",
    )
    classes = rows.where("n_shingles > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    buckets = written(classes.select("class", F.explode("bands").alias("bucket")), "near-duplicate-buckets")
    firsts = buckets.groupBy("bucket").agg(F.min("class").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    meets = buckets.join(firsts, "bucket").where("class != first")
    clusters = connected_components(meets.select(F.col("class").alias("u"), F.col("first").alias("v")))
    links = _links(texts, rows, clusters, width, similarity)
    roots = connected_components(links)

    placed = rows.join(roots.select(F.col("node").alias("class"), "root"), "class", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "class")).alias("root")
    )
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least"))
    return placed.join(least, "root", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def _links(texts: DataFrame, rows: DataFrame, clusters: DataFrame, width: int, similarity: float) -> DataFrame:
    """Confirmed links between classes of one cluster, enough to connect them."""
    members = (
        rows.groupBy("class")
        .agg(F.min(F.struct("id", "text_key")).alias("one"))
        .join(clusters.select(F.col("node").alias("class"), F.col("root").alias("cluster")), "class")
        .select("class", "cluster", F.col("one.id").alias("one_id"), F.col("one.text_key").alias("one_key"))
    )
    found = texts.join(members, (F.col("text_key") == F.col("one_key")) & F.col("id").eqNullSafe(F.col("one_id")))
    sets = written(
        found.groupBy("class", "cluster")
        .agg(F.first("text").alias("text"))
        .mapInPandas(_sets(width), "class long, cluster long, shingles binary"),
        "near-duplicate-sets",
    )
    blocks = sets.groupBy("cluster").agg(
        F.ceil(F.sum(F.octet_length("shingles")) / (8 * BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    others = F.expr("filter(sequence(0, blocks - 1), x -> blocks = 1 or x != own)")
    return (
        sets.join(blocks, "cluster")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .groupBy("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .applyInPandas(lambda frame: _confirmed(similarity)(frame), "u long, v long")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

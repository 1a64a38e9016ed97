"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample of directions and sent to the tasks.
Every vector is put into the leaf that it reaches by the nearest centre at each
level. A query visits leaves best-bin-first: a priority queue holds the open
nodes by the similarity of their centres. The number of visits is widened until
a calibration set of queries, answered by brute force, finds the wanted share
of its true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import prepare, written

SAMPLE = 20_000  # vectors that the tree is fitted on, at most
BRANCHES = 8
LEAF_ROWS = 1024  # vectors wanted in a leaf
LEAVES = 4096  # leaves of a tree, at most about
CALIBRATION = 100  # queries answered by brute force, at most about
RECALL = 0.97  # share of their neighbours that the visits must find
BLOCK_ROWS = 4096  # vectors of one leaf that are compared together
QUERY_ROWS = 16_384  # queries that a task compares with a block, about
MATRIX_ROWS = 512  # queries whose similarities to a block are held at once


@dataclass
class Tree:
    """Centres of all nodes, and each inner node's children; node 0 is the root, others are leaves."""

    centres: np.ndarray
    children: dict[int, list[int]]

    def leaf(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        at = np.zeros(len(units), dtype=np.int64)
        open_ = [0]
        while open_:
            node = open_.pop()
            here = np.flatnonzero(at == node)
            if len(here) and node in self.children:
                below = self.children[node]
                at[here] = np.array(below)[(units[here] @ self.centres[below].T).argmax(axis=1)]
                open_.extend(below)
        return at

    def best_first(self, unit: np.ndarray) -> Iterator[int]:
        """All leaves in the order in which a query visits them."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if below := self.children.get(node):
                for child, near in zip(below, self.centres[below] @ unit, strict=True):
                    heapq.heappush(queue, (-float(near), child))
            else:
                yield node


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_tree(units: np.ndarray, leaves: int, branches: int = BRANCHES, rounds: int = 8) -> Tree:
    """Splits the sample by k-means on directions until there are about ``leaves`` groups."""
    rng, centres, children = np.random.default_rng(3), [np.zeros(units.shape[1])], {}
    open_ = [(-len(units), 0, np.arange(len(units)))]
    found = 1
    while open_ and found < leaves:
        size, node, rows = heapq.heappop(open_)
        points = units[rows]
        if -size < 2 * branches or np.allclose(points, points[0]):
            continue
        means = points[rng.choice(len(points), branches, replace=False)]
        for _ in range(rounds):
            own = (points @ means.T).argmax(axis=1)
            sums = np.stack([points[own == k].sum(axis=0) for k in range(branches)])
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            means = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), means)
        own = (points @ means.T).argmax(axis=1)
        used = [k for k in range(branches) if (own == k).any()]
        if len(used) < 2:
            continue
        children[node] = []
        for k in used:
            centres.append(means[k])
            children[node].append(len(centres) - 1)
            heapq.heappush(open_, (-int((own == k).sum()), len(centres) - 1, rows[own == k]))
        found += len(used) - 1
    return Tree(np.stack(centres), children)


def _nearest(own: np.ndarray, rows: np.ndarray, own_row: np.ndarray, row: np.ndarray, ids: np.ndarray, k: int):
    """``(query place, row place, cosine)`` of the ``k`` nearest rows of each query in a block, ties to smaller ids."""
    lengths, own_lengths = np.sqrt((rows * rows).sum(axis=1)), np.sqrt((own * own).sum(axis=1))
    units, own_units = _unit(rows), _unit(own)
    for at in range(0, len(own), MATRIX_ROWS):
        rough = own_units[at : at + MATRIX_ROWS] @ units.T
        rough[own_row[at : at + MATRIX_ROWS, None] == row[None, :]] = -2
        least = np.partition(rough, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(rough), -1.5)
        for q, (near, limit) in enumerate(zip(rough, least, strict=True), at):
            close = np.flatnonzero(near >= max(limit - 1e-9, -1.5))
            exact = (rows[close] * own[q]).sum(axis=1) / (lengths[close] * own_lengths[q])
            for i in np.lexsort((ids[close], -exact))[:k]:
                yield q, close[i], float(exact[i])


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = RECALL,
) -> DataFrame:
    """The ``k`` rows of largest cosine for each row that fulfils the SQL condition ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed in
    double precision from the vectors as given. Equal scores go to the smaller
    id. A row is never its own neighbour, but repeated rows are each other's.
    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do those of another length than most. With ``k`` or fewer
    other rows, all are returned.
    """
    spark = prepare(vectors.sparkSession)
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    usable = (
        vectors.withColumn("asked", F.coalesce(F.expr(is_query), F.lit(False)))
        .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), "asked")
        .where(finite)
    )
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == sizes["n"])
    drawn = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / sizes["count"]) * (1 << 30))
    sample = usable.where(drawn).select("vector").toPandas()["vector"]
    units = _unit(_vectors(sample)) if len(sample) else np.ones((1, sizes["n"]))
    tree = fit_tree(units[np.lexsort(units.T)], min(LEAVES, -(-sizes["count"] // LEAF_ROWS)))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=tree.leaf(_unit(_vectors(frame["vector"]))))

    rows = written(
        usable.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
            place, "id long, vector array<double>, asked boolean, row long, leaf long"
        ),
        "nearest-vectors",
    )
    counts = {r["leaf"]: r["count"] for r in rows.groupBy("leaf").count().collect()}  # one per leaf
    queries = rows.where("asked")
    visits = _calibrated(rows, queries, tree, k, recall)

    def visited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            plans = []
            for unit in _unit(_vectors(frame["vector"])) if len(frame) else []:
                plan, leaves, seen = [], 0, 0
                for leaf in tree.best_first(unit):
                    if leaves >= visits and seen > k:
                        break
                    if leaf in counts:
                        blocks = -(-counts[leaf] // BLOCK_ROWS)
                        plan.extend((leaf << 24) + b for b in range(blocks))
                        leaves += 1
                        seen += counts[leaf]
                plans.append(plan)
            yield frame[["id", "vector", "row"]].assign(blocks=plans)

    def search(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(others):
            own, data = _vectors(asked["vector"]), _vectors(others["vector"])
            ids, own_ids = others["id"].to_numpy(), asked["id"].to_numpy()
            rows_, own_rows = others["row"].to_numpy(), asked["row"].to_numpy()
            for q, i, score in _nearest(own, data, own_rows, rows_, ids, k):
                found.append((own_ids[q], own_rows[q], ids[i], score))
        return pd.DataFrame(found, columns=["query_id", "row", "vec_id", "score"])

    sizes_by_leaf = F.create_map(*[F.lit(x) for leaf, n in counts.items() for x in (leaf, -(-n // BLOCK_ROWS))])
    block = F.shiftleft("leaf", 24) + F.pmod(F.xxhash64("row"), sizes_by_leaf[F.col("leaf")])
    plans = queries.mapInPandas(visited, "id long, vector array<double>, row long, blocks array<long>")
    # Every block is repeated for each slice of the queries, so that no task holds more than one slice.
    slices = -(-queries.count() // QUERY_ROWS) or 1
    own_slice = F.pmod(F.xxhash64("row", F.lit("slice")), F.lit(slices))
    asked = plans.select("id", "vector", "row", own_slice.alias("slice"), F.explode("blocks").alias("block"))
    all_slices = F.expr(f"explode(sequence(0L, {slices - 1}L))")
    others = rows.select("id", "vector", "row", block.alias("block"), all_slices.alias("slice"))
    found = (
        asked.groupBy("block", "slice")
        .cogroup(others.groupBy("block", "slice"))
        .applyInPandas(search, "query_id long, row long, vec_id long, score double")
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _calibrated(rows: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that the calibration queries find ``recall`` of their true neighbours."""
    total = queries.count()
    drawn = F.pmod(F.xxhash64("row", F.lit("calibration")), F.lit(1 << 20))
    few = queries.where(drawn < min(1.0, CALIBRATION / max(1, total)) * (1 << 20)).select("vector", "row").toPandas()
    if few.empty:
        return 1
    own, own_rows = _vectors(few["vector"]), few["row"].to_numpy()

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            if len(frame):
                data, leaves, names = _vectors(frame["vector"]), frame["leaf"].to_numpy(), frame["row"].to_numpy()
                found = [(q, leaves[i], s) for q, i, s in _nearest(own, data, own_rows, names, names, k)]
            yield pd.DataFrame(found, columns=["query", "leaf", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    true = (
        rows.select("vector", "row", "leaf")
        .mapInPandas(best, "query long, leaf long, score double")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .toPandas()
    )
    units, needed = _unit(own), []
    for query, leaves in true.groupby("query")["leaf"]:
        places = {leaf: at for at, leaf in enumerate(tree.best_first(units[query]), 1)}
        needed.extend(places[leaf] for leaf in leaves)
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth id."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 50 = 0")

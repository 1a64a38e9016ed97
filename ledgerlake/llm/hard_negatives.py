"""Hard negatives for contrastive training, by exact inner products.

An anchor's positives are the nearest rows of its own label. A hard negative is
near the anchor too, but carries another label and stays inside a window set by
the positive's score: nearer ones may be mislabelled, farther ones teach little.

Vectors are scaled to whole numbers. Anchors are compared with all rows in tiles,
whose scores come from Strassen's multiplication on 64-bit integers. It only adds
and multiplies, so every score is exact. Each tile keeps the best rows of each
anchor in small heaps, and heaps of neighbouring tiles are merged step by step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import prepare, written

SCALE = 256  # steps of a component between 0 and 1
LARGEST = 1 << 20  # components from this size on could not be multiplied in 64 bits
LEAF = 48  # matrices that are this small on one side are multiplied directly
TILE_ANCHORS, TILE_ROWS = 512, 4096
MERGED_TILES = 16  # tiles whose heaps are merged at once
HEAPS = "anchor long, positive long, positive_score long, score long, id long, block long, slice long"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers with seven half-sized products in place of eight.

    Odd sides are padded with a row or column of zeros. Sums that leave 64 bits
    on the way come back, so the product is exact wherever it fits in them.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1, m2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    m3, m4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    m5, m6 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    width = max(map(len, [*anchors["vector"], *rows["vector"]]))
    return strassen(_matrix(anchors["vector"], width), _matrix(rows["vector"], width).T)


def _nearest_first(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in descending order of score, ties in order of place, and the negated scores in that order."""
    order = np.argsort(-scores, kind="stable")
    return order, -scores[order]


def _frame(rows: Iterable[tuple], key: tuple) -> pd.DataFrame:
    names = [field.split()[0] for field in HEAPS.split(", ")]
    found = pd.DataFrame(list(rows), columns=names[:5], dtype="int64")
    return found.assign(**{name: int(key[i]) for i, name in ((1, "block"), (0, "slice"))})


def _positives(most: int) -> Callable:
    def tile(key: tuple, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        ids = rows["id"].to_numpy()
        found = []
        if len(anchors) and len(rows):
            for anchor, scores in zip(anchors["id"], _scores(anchors, rows), strict=True):
                order, negated = _nearest_first(scores)
                best = [(anchor, anchor, 0, -int(n), ids[i]) for i, n in zip(order[: most + 1], negated, strict=False) if ids[i] != anchor]
                found.extend(best[:most])
        return _frame(found, key)

    return tile


def _negatives(most: int, window: tuple[int, int]) -> Callable:
    low, high = window

    def tile(key: tuple, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        found = []
        if len(anchors) and len(rows):
            for anchor, scores in zip(anchors.itertuples(), _scores(anchors, rows), strict=True):
                others = np.flatnonzero(labels != anchor.label)
                order, negated = _nearest_first(scores[others])
                for positive in anchor.positives:
                    score = int(positive["score"])
                    # Whole scores n with low * score <= 100 * n <= high * score
                    first = np.searchsorted(negated, -(high * score // 100), side="left")
                    last = np.searchsorted(negated, low * -score // 100, side="right")
                    places = range(first, min(last, first + most))
                    found.extend((anchor.id, positive["id"], score, -int(negated[at]), ids[others[order[at]]]) for at in places)
        return _frame(found, key)

    return tile


def _merge(most: int) -> Callable:
    def merged(key: tuple, heaps: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for (anchor, positive, own), heap in heaps.groupby(["anchor", "positive", "positive_score"]):
            best = nsmallest(most, zip(-heap["score"], heap["id"], strict=True))
            rows.extend((anchor, positive, own, -score, i) for score, i in best)
        return _frame(rows, key)

    return merged


def _best(anchors: DataFrame, rows: DataFrame, slices: int, blocks: int, tile: Callable, most: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Compares all anchors with all rows, tile by tile, and merges the heaps of each anchor."""
    anchors = anchors.withColumns({"slice": F.pmod(F.xxhash64("id"), F.lit(slices)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    rows = rows.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "slice": F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))})
    keys = [F.col(name).cast("long").alias(name) for name in ("slice", "block")] + [F.col(name) for name in by]
    heaps = anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(tile, HEAPS)
    while True:
        blocks = -(-blocks // MERGED_TILES)
        heaps = heaps.groupBy("slice", F.floor(F.col("block") / MERGED_TILES).alias("block")).applyInPandas(_merge(most), HEAPS)
        if blocks == 1:
            return heaps


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Hard negatives of the rows that meet the condition ``anchors``, for each of their positives.

    Each component x counts as ``floor(256 * x)``, and a score is the inner
    product of two such vectors. For each of an anchor's first ``positives`` other
    rows of its label, the first ``negatives`` rows of other labels are returned
    whose score lies in ``window``, in percent of the positive's score. Higher
    scores come first, ties by smaller id. Columns: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive without negatives has no row.

    Rows without id, label or vector take no part, nor do those with a component
    that is null, not finite or 2**20 or more in size. Shorter vectors count as
    filled up with zeros. Of rows with one id, the least label and vector count.
    """
    prepare(vectors.sparkSession)
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    rows = written(
        vectors.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .withColumn("_anchor", F.coalesce(F.expr(anchors), F.lit(False)))
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.struct(
                F.col(label_col).alias("label"),
                F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
                F.col("_anchor").alias("anchor"),
            ).alias("row"),
        )
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*"),
        "scaled-vectors",
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    slices, blocks = max(1, -(-asking // TILE_ANCHORS)), max(1, -(-total // TILE_ROWS))
    plain = rows.drop("anchor")
    own = rows.where("anchor").select(*[F.col(name).alias(name) for name in plain.columns])  # told apart from ``plain``
    best = _best(own, plain, slices, blocks, _positives(positives), positives, by=("label",))
    best = best.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = own.join(best.withColumnRenamed("anchor", "id"), "id")
    found = _best(asked, plain, slices, blocks, _negatives(negatives, window), negatives)
    heap = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("negated"), "id")))  # no more than ``negatives``
    ranked = found.groupBy("anchor", "positive", "positive_score").agg(heap.alias("heap"))
    return ranked.select("anchor", "positive", "positive_score", F.posexplode("heap").alias("place", "one")).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("one.id").alias("negative_id"),
        "positive_score",
        (-F.col("one.negated")).alias("negative_score"),
    )

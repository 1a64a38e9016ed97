"""Alignment of the tokens that two tokenizers give for the same texts.

Both cut the same bytes. Where tokens of both end at the same byte, the text has
a shared cut, and the tokens between two neighbouring shared cuts form a group.
Shared cuts are found by divide and conquer: from the middle of an interval the
nearest shared cut is located by bisection, and both halves are searched in the
same way. An interval without a shared cut is a group. The intervals of one
depth are searched side by side.

Tokens of a group that cover a common byte are linked. How many documents hold a
linked pair of ids tells which id of one vocabulary stands for an id of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from ledgerlake.llm.word_tokens import byte_characters
from ledgerlake.session import prepare, written

TOGETHER = 1 << 19  # letters aligned side by side, about
FREQUENT = 1 << 18  # linked pairs that are sent to every task, at most
#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokens:
    """A byte-level BPE tokenizer file whose ids rise in the order of its merges. Special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        codes = {shown: byte for byte, shown in byte_characters().items()}
        plain = {name: i for name, i in vocabulary.items() if all(c in codes for c in name)}
        ranks = {bytes([codes[c] for c in name]): i for name, i in plain.items()}
        self.surfaces = [b""] * (max(vocabulary.values()) + 1)
        for name, i in ranks.items():
            self.surfaces[i] = name
        self.encoding = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """The ids of each text with a space in front."""
        return [self.encoding.encode_ordinary(f" {text}") for text in texts]


class PieceTokens:
    """A SentencePiece model, which puts a space in front of each text itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in ids]
        self.surfaces = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in zip(ids, names, strict=True)
        ]

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self.model.encode(list(texts), num_threads=1)


def load_tokens(path: str) -> ByteLevelTokens | PieceTokens:
    return PieceTokens(path) if path.endswith(".model") else ByteLevelTokens(path)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` holds too; both rise strictly.

    Each interval of ``a`` is cut at its shared value nearest to the middle.
    """
    cuts = []
    low, high = np.zeros(1, dtype=np.int64), np.array([len(a)])
    if not len(b):
        return low[:0]
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        open_, distance = np.arange(len(low)), 0
        while len(open_):
            for place in (middle[open_] - distance, middle[open_] + distance)[: 1 + (distance > 0)]:
                inside = (place >= low[open_]) & (place < high[open_]) & (cut[open_] < 0)
                wanted = a[place[inside]]
                at = np.searchsorted(b, wanted)
                hit = b[np.minimum(at, len(b) - 1)] == wanted
                cut[open_[inside][hit]] = place[inside][hit]
            distance += 1
            reach = (middle[open_] - distance >= low[open_]) | (middle[open_] + distance < high[open_])
            open_ = open_[reach & (cut[open_] < 0)]
        found = cut >= 0
        cuts.append(cut[found])
        low = np.stack([low[found], cut[found] + 1], axis=1).ravel()
        high = np.stack([cut[found], high[found]], axis=1).ravel()
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


class Aligner:
    """Aligns the tokens of two tokenizers, A and B."""

    def __init__(self, first: str, second: str):
        self.tokens = load_tokens(first), load_tokens(second)
        self.sizes = [np.array([len(s) for s in t.surfaces]) for t in self.tokens]
        self.names = [
            [np.array([f"{i}{mark}" for i in range(len(t.surfaces))], dtype=object) for mark in marks]
            for t, marks in zip(self.tokens, (",|", ",;"), strict=True)
        ]

    def align(self, texts: Sequence[str | None]) -> Iterator[tuple]:
        """Per text: tokens of A and of B, groups, the alignment, linked pairs and how often each occurs."""
        held, letters = [], 0
        for text in texts:
            held.append(text or "")
            letters += len(held[-1])
            if letters >= TOGETHER:
                yield from self._align_some(held)
                held, letters = [], 0
        if held:
            yield from self._align_some(held)

    def _align_some(self, texts: list[str]) -> Iterator[tuple]:
        both = [t.encode(texts) for t in self.tokens]
        whole = [
            bool(text) and all(b"".join(map(t.surfaces.__getitem__, ids)) == f" {text}".encode() for t, ids in zip(self.tokens, pair, strict=True))
            for text, *pair in zip(texts, *both, strict=True)
        ]
        a, b = (np.array([i for ids, ok in zip(side, whole, strict=True) if ok for i in ids], dtype=np.int64) for side in both)
        counts_a, counts_b = (np.array([len(ids) if ok else 0 for ids, ok in zip(side, whole, strict=True)]) for side in both)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        cuts_a = shared_cuts(ends_a, ends_b)  # the end of every text is one of them
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])

        # Every group's tokens of A, then those of B, each with the mark that follows it.
        group_a, group_b = (np.diff(cuts, prepend=-1) for cuts in (cuts_a, cuts_b))
        parts = np.empty(len(a) + len(b), dtype=object)
        place_a = np.arange(len(a)) + np.repeat(np.cumsum(group_b) - group_b, group_a)
        place_b = np.arange(len(b)) + np.repeat(np.cumsum(group_a), group_b)
        parts[place_a], parts[place_b] = self.names[0][0][a], self.names[1][0][b]
        parts[place_a[cuts_a]], parts[place_b[cuts_b]] = self.names[0][1][a[cuts_a]], self.names[1][1][b[cuts_b]]

        # A link begins wherever a token of either begins.
        lone = np.ones(len(b), dtype=bool)
        lone[cuts_b] = False
        ends = np.sort(np.concatenate([ends_a, ends_b[lone]]), kind="stable")
        pairs = a[np.searchsorted(ends_a, ends)] * len(self.names[1][0]) + b[np.searchsorted(ends_b, ends)]
        stops_a, stops_b = np.cumsum(counts_a), np.cumsum(counts_b)
        text_ends = np.concatenate([[0], ends_a])[stops_a]
        links = np.searchsorted(ends, text_ends, side="right")
        groups = np.searchsorted(ends_a[cuts_a], text_ends, side="right")
        link, group, part = 0, 0, 0
        for i in range(len(texts)):
            distinct, times = np.unique(pairs[link : links[i]], return_counts=True)
            stop = int(stops_a[i] + stops_b[i])
            alignment = "".join(parts[part:stop].tolist())[:-1]
            yield int(counts_a[i]), int(counts_b[i]), int(groups[i] - group), alignment, distinct, times
            link, group, part = links[i], groups[i], stop


ALIGNERS: dict[tuple[str, str], Aligner] = {}  # one per Python worker and pair of files


def align_tokens(docs: DataFrame, first: str, second: str, text_col: str = "text", into: str = "aligned") -> DataFrame:
    """``docs`` with the alignment of each text's tokens in the struct ``into``.

    ``first`` and ``second`` are paths that every executor can read: a byte-level
    BPE file or a SentencePiece model each. Fields: ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``alignment`` (each group as ids of A, a bar, ids of B; groups
    are separated by semicolons), ``pairs`` (the distinct linked pairs: the id of
    A times the size of B's vocabulary, plus the id of B) and ``times`` (how often
    each is linked). Null and empty texts, and those that a tokenizer does not
    give back byte for byte, have no tokens. Repeated rows and all other columns
    pass through; a column named ``into`` is replaced.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("n_a long, n_b long, n_groups long, alignment string, pairs array<long>, times array<int>")
    def aligned(texts: pd.Series) -> pd.DataFrame:
        if (aligner := ALIGNERS.get((first, second))) is None:
            aligner = ALIGNERS[first, second] = Aligner(first, second)
        return pd.DataFrame(list(aligner.align(texts)), columns=["n_a", "n_b", "n_groups", "alignment", "pairs", "times"])

    return docs.withColumn(into, aligned(F.col(text_col)))


def frequent_from(counts: DataFrame, most: int) -> float:
    """The least count, to a sixteenth of its power of two, that at most ``most`` rows of ``counts`` (``n``) reach."""
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).count().orderBy(F.desc("step")).collect()
    reached, least = 0, float("inf")
    for row in steps:
        reached += row["count"]
        if reached > most:
            break
        least = 2.0 ** (row["step"] / 16)
    return least


def link_scores(linked: DataFrame, second_size: int) -> DataFrame:
    """How well the links of each row of ``linked`` (``row``, ``pairs``, ``times``) agree with all rows.

    A pair's count is the number of rows that hold it. Returned are ``row``,
    ``n_links``, ``n_best`` (links whose count no other partner of their id of A
    exceeds) and ``count_sum`` (over the links). Rows without links are left out.

    At most ``FREQUENT`` of the pairs, the most frequent ones, are sent to every task.
    Only links of the others are shuffled, and none of them is a hot key.
    """
    links = linked.select("row", F.inline(F.arrays_zip("pairs", "times")))
    counts = written(links.groupBy("pairs").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    own = F.floor(F.col("pairs") / second_size).alias("own")
    highest = counts.groupBy(own).agg(F.max("n").alias("highest"))  # one row for each id of A
    scored = counts.select("pairs", "n", own).join(F.broadcast(highest), "own").select(
        "pairs", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")
    )
    least = frequent_from(counts, FREQUENT)
    known = links.join(F.broadcast(scored.where(F.col("n") >= least)), "pairs", "left")
    # One row for all frequent pairs, under a key of its own, and one for each other pair.
    key = F.when(F.col("n").isNull(), F.col("pairs")).otherwise(-1 - F.col("row"))
    summed = known.groupBy("row", key.alias("pairs")).agg(
        F.sum("times").alias("times"),
        F.sum(F.col("times") * F.col("best")).alias("known_best"),
        F.sum(F.col("times") * F.col("n")).alias("known_sum"),
    )
    rare = summed.join(scored.where(F.col("n") < least), "pairs", "left")
    return rare.groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.coalesce("known_best", F.col("times") * F.col("best"))).alias("n_best"),
        F.sum(F.coalesce("known_sum", F.col("times") * F.col("n"))).alias("count_sum"),
    )


def scored_alignments(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document its numbers of tokens, groups and links, how well these agree with the corpus, and a digest."""
    aligned = align_tokens(docs.select("doc_id", "text"), first, second).select(
        "doc_id",
        *[f"aligned.{name}" for name in ("n_a", "n_b", "n_groups", "pairs", "times")],
        F.when(F.col("aligned.n_a") > 0, F.sha2("aligned.alignment", 256)).otherwise("").alias("groups_sha256"),
        F.monotonically_increasing_id().alias("row"),
    )
    stored = written(aligned, "alignments")
    scores = link_scores(stored.select("row", "pairs", "times"), len(load_tokens(second).surfaces))
    none = {"n_links": 0, "n_best": 0, "count_sum": 0}
    return stored.drop("pairs", "times").join(scores, "row", "left").fillna(none).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all ``documents`` between a byte-level and a piece vocabulary.

    The files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return scored_alignments(spark.read.parquet(f"{folder}/documents.parquet"), *files)

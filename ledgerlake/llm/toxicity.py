"""Toxicity of texts by a weighted lexicon, learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters, everything else a space. An
Aho-Corasick automaton then finds all terms in one pass. Terms are whole words
or beginnings of words; the strongest one of a word counts, unless an exception
phrase covers it. The sum of weights is normalised by the length of the text
and turned into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import prepare

#: Cyrillic and Greek letters that look like Latin ones, and the digits and signs used for letters.
LOOKALIKES = {
    "а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "ѕ": "s", "ј": "j", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ӏ": "l", "α": "a", "ε": "e", "ι": "i", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "ν": "v", "κ": "k", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
#: Harmless phrases that contain words people also use as insults.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "stupid question")
PREFIX_CHARS = range(4, 11)
LABELLED_ROWS = 4000  # documents per label that the lexicon is learned from, at most
TERMS = 2000  # terms that a lexicon is chosen from, at most
LEAST_WEIGHT = 2.0  # log-odds that a term needs


class _Folding(dict):
    """A translation table that fills itself: letters stay, look-alikes change, the rest is space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = LOOKALIKES.get(char) or (char if char.isalpha() else " ")
        return self[code]


FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The folded words of a text, each with one space before and after."""
    words = (text or "").lower().translate(FOLDING).split()
    return f" {' '.join(words)} " if words else ""


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights (a space marks a word's beginning or end), and the line from sums to log-odds."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 1.0
    intercept: float = -2.0
    automaton: ahocorasick.Automaton = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase := fold(phrase), (len(phrase), None))
        if len(found):
            found.make_automaton()
        object.__setattr__(self, "automaton", found)

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.slope, self.intercept)

    def places(self, text: str | None) -> list[int]:
        """Weights, as whole numbers, of all terms in a text."""
        folded = fold(text)
        return sorted({int(w) for _, (_, w) in self.automaton.iter(folded)}) if folded and len(self.automaton) else []

    def strength(self, text: str | None) -> float:
        """Weight of the terms in a text over the square root of its words."""
        folded = fold(text)
        if not folded or not len(self.automaton):
            return 0.0
        words: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        spared.sort()
        total, reach, passed = 0.0, 0, 0
        for at, weight in sorted(words.items()):
            while passed < len(spared) and spared[passed][0] <= at:
                reach, passed = max(reach, spared[passed][1]), passed + 1
            if at >= reach:
                total += weight
        return total / (folded.count(" ") - 1) ** 0.5

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.strength(text) + self.intercept))))


def _candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of either label that hold each possible term."""
    counts = {0: Counter(), 1: Counter()}
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"], strict=True):
            words = set(fold(text).split())
            terms = {f" {w[:n]}" for w in words for n in PREFIX_CHARS if len(w) > n}
            counts[label].update(terms | {f" {w} " for w in words if len(w) >= min(PREFIX_CHARS) - 1})
    terms = [*(counts[0].keys() | counts[1].keys())]
    for at in range(0, len(terms), 50_000):
        part = terms[at : at + 50_000]
        yield pd.DataFrame(
            {
                "term": pd.Series(part, dtype=object),
                "bad": [counts[1][t] for t in part],
                "good": [counts[0][t] for t in part],
            }
        )


def choose_terms(terms: Sequence[str], held: Sequence[Sequence[int]], labels: Sequence[int]) -> dict[str, float]:
    """The terms that explain the toxic documents, with their log-odds.

    ``held`` has the places of the terms in each document. Terms are taken by
    how many toxic documents they explain, less four times the clean documents
    they touch, while that is at least one in 300 of them. A document
    counts half as much each time that it is explained, so words that merely
    occur in copies of a toxic text add little once its insults are known.
    """
    found = np.zeros((len(labels), len(terms)), dtype=bool)
    for doc, places in enumerate(held):
        found[doc, np.asarray(places, dtype=np.intp)] = True
    bad = np.asarray(labels) == 1
    in_bad, in_good = found[bad].sum(axis=0), found[~bad].sum(axis=0)
    weights = np.log((in_bad + 0.5) / (bad.sum() + 1)) - np.log((in_good + 0.5) / ((~bad).sum() + 1))
    rest, worth, chosen = found[bad], np.ones(bad.sum()), {}
    while len(rest) and len(terms):
        gains = np.where(weights >= LEAST_WEIGHT, worth @ rest - 4 * in_good, 0)
        best = int(gains.argmax())
        if gains[best] < max(1.5, bad.sum() / 300):
            break
        chosen[terms[best]] = float(weights[best])
        worth[rest[:, best]] /= 2
        weights[best] = 0
    return chosen


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = LABELLED_ROWS,
    exceptions: Sequence[str] = EXCEPTIONS,
    candidates: int = TERMS,
) -> Lexicon:
    """A lexicon from ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most about ``rows`` documents of each label are used, chosen by a hash of
    the id: three quarters give the terms, the rest the line to probabilities.
    The terms are chosen from the ``candidates`` that set the labels apart best.
    Without any label the lexicon is empty and all scores are alike.
    """
    labelled = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(totals) < 2:
        return Lexicon({}, exceptions)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(1 << 20))
    share = F.when(F.col("label") == 1, rows / totals[1]).otherwise(rows / totals[0])
    sample = labelled.where(drawn < share * (1 << 20)).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most about 2 * rows ids
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    learned = texts.where(part != 0).select("text", "label")
    counts = (
        learned.mapInPandas(_candidates, "term string, bad long, good long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where("bad >= 2 and bad > 4 * good")
        .orderBy(F.desc(F.col("bad") - 4 * F.col("good")), F.length("term"), "term")
        .limit(candidates)
        .collect()
    )
    terms = [row["term"] for row in counts]
    every = Lexicon({term: float(at) for at, term in enumerate(terms)}, ())

    def matches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"held": [every.places(t) for t in frame["text"]], "label": frame["label"]})

    found = learned.mapInPandas(matches, "held array<int>, label int").collect()
    lexicon = Lexicon(choose_terms(terms, [r["held"] for r in found], [r["label"] for r in found]), exceptions)

    def strengths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"x": [lexicon.strength(t) for t in frame["text"]], "label": frame["label"]})

    held = texts.where(part == 0).select("text", "label").mapInPandas(strengths, "x double, label int").toPandas()
    prior = {c: totals[c] / min(rows, totals[c]) for c in totals}
    slope, intercept = _logistic(held["x"].to_numpy(), held["label"].to_numpy(), held["label"].map(prior).to_numpy(float))
    return Lexicon(lexicon.weights, exceptions, slope, intercept)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and intercept of a weighted, lightly damped logistic regression."""
    if not len(x):
        return 1.0, -2.0
    points, at = np.stack([x, np.ones_like(x)], axis=1), np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ at, -30, 30)))
        gradient = points.T @ (weight * (p - y)) + 0.1 * at
        at = at - np.linalg.solve((points * (weight * p * (1 - p))[:, None]).T @ points + 0.1 * np.eye(2), gradient)
    return max(0.0, float(at[0])), float(at[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic.

    Null and empty texts have no terms and get the lowest score. All other
    columns and repeated rows pass through; a column named ``score_col`` is
    replaced.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, scores(F.col(text_col)))


def held_out(parts: int, part: int, id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the part that is never learned from."""
    return F.coalesce(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % parts == part, F.lit(False))


def toxicity_lexicon(docs: DataFrame, folder: str) -> Lexicon:
    """The lexicon of ``docs`` from the labels in ``folder``, without the held-out quarter."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return learn_lexicon(docs, labels.where(~held_out(4, 2)).select("doc_id", F.col("toxic").alias("label")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, by a lexicon learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_toxicity(docs.select("doc_id", "text"), toxicity_lexicon(docs, folder))
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

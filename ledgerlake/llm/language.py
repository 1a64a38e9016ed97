"""Language of whole texts by a small convolutional network over bytes.

The network embeds the bytes of a fixed-length window, runs filters of several
widths over them, keeps each filter's maximum and ends in a softmax over the
languages. It is trained in numpy on a bounded sample of labelled windows. A
text is cut into windows that cover all of it; their log-probabilities are
averaged by length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.toxicity import held_out
from ledgerlake.session import prepare

WINDOW = 512
WIDTHS = (2, 3, 4)
EMBEDDING, FILTERS = 8, 12  # per byte; per width
ROWS_PER_LANGUAGE = 300  # labelled texts that the network is trained on, at most
BATCH = 16  # windows scored at once
UNDETERMINED = "und"
WORD_CHARACTER = re.compile(r"[^\W\d_]")


@dataclass
class ByteNetwork:
    """Weights: ``embedding`` (256, E), ``filters`` (widest * E, F), ``bias`` (F), ``dense`` (F + 1, languages)."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray

    @staticmethod
    def fresh(languages: Sequence[str], seed: int = 5) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        count = FILTERS * len(WIDTHS)
        filters = rng.normal(0, 0.3, (max(WIDTHS) * EMBEDDING, count)).astype(np.float32)
        return ByteNetwork(
            list(languages),
            rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            filters * ByteNetwork.reach(),
            np.zeros(count, np.float32),
            rng.normal(0, 0.1, (count + 1, len(languages))).astype(np.float32),
        )

    @staticmethod
    def reach() -> np.ndarray:
        """1 where a filter sees a byte: narrow filters ignore the later ones."""
        out = np.zeros((max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)), np.float32)
        for i, width in enumerate(WIDTHS):
            out[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
        return out

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes that each position's filters see, as (windows, positions, inputs)."""
        embedded = self.embedding[windows].reshape(len(windows), -1)
        view = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * EMBEDDING, axis=1)
        return np.ascontiguousarray(view[:, ::EMBEDDING])

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Each filter's maximum over each window, not below zero."""
        return np.maximum((self.patches(windows) @ self.filters).max(axis=1) + self.bias, 0)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self.pooled(windows) @ self.dense[:-1] + self.dense[-1]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> None:
        """Adam on the cross-entropy, in batches of 64 windows."""
        rng, names, step = np.random.default_rng(7), ("embedding", "filters", "bias", "dense"), 0
        moments = {n: [np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))] for n in names}
        for epoch in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), 64):
                some, step = order[at : at + 64], step + 1
                slope = self._gradients(windows[some], labels[some])
                for name in names:
                    first, second = moments[name]
                    first += 0.1 * (slope[name] - first)
                    second += 0.001 * (slope[name] ** 2 - second)
                    size = rate * (1 - epoch / epochs) * (first / (1 - 0.9**step))
                    getattr(self, name)[...] -= size / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        n, rows = len(windows), np.arange(len(windows))
        patches = self.patches(windows)
        responses = patches @ self.filters
        places = responses.argmax(axis=1)
        best = np.take_along_axis(responses, places[:, None], axis=1)[:, 0] + self.bias
        active = np.maximum(best, 0)
        scores = active @ self.dense[:-1] + self.dense[-1]
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[rows, labels] -= 1
        error /= n
        back = (error @ self.dense[:-1].T) * (best > 0)
        seen = patches[rows[:, None], places]  # (windows, filters, inputs)
        embedding = np.zeros_like(self.embedding)
        inputs = (back[:, :, None] * self.filters.T).reshape(n, -1, max(WIDTHS), EMBEDDING)
        read = windows[rows[:, None, None], places[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(embedding, read, inputs)
        return {
            "embedding": embedding,
            "filters": np.einsum("nf,nfi->if", back, seen) * self.reach(),
            "bias": back.sum(axis=0),
            "dense": np.concatenate([active.T @ error, error.sum(axis=0, keepdims=True)]),
        }


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter. Raised digits, fractions and the like are none."""
    return any(found[0].isalpha() for found in WORD_CHARACTER.finditer(text or ""))


def cut_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text, the last one padded with spaces, and the bytes of text in each."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    count = max(1, -(-len(data) // WINDOW))
    windows = np.full(count * WINDOW, 32, np.uint8)
    windows[: len(data)] = data
    sizes = np.full(count, WINDOW)
    sizes[-1] = len(data) - (count - 1) * WINDOW
    return windows.reshape(count, WINDOW), sizes


def _training_windows(most: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, label in zip(frame["text"], frame["label"], strict=True):
                windows, sizes = cut_windows(text)
                rng = np.random.default_rng(len(text))
                for i, at in enumerate(rng.permutation(len(windows))[:most]):
                    window = windows[at].copy()
                    if i == 0:
                        window[int(rng.integers(16, WINDOW)) :] = 32
                    if sizes[at] >= 16 or len(windows) == 1:
                        rows.append((window.tobytes(), label))
            yield pd.DataFrame(rows, columns=["window", "label"])

    return run


def train_network(
    labelled: DataFrame, rows: int = ROWS_PER_LANGUAGE, epochs: int = 12, windows_per_text: int = 4
) -> ByteNetwork:
    """A network from ``labelled`` (``doc_id``, ``text``, ``label``).

    At most about ``rows`` texts of each language are used, chosen by a hash of
    the id and the text, and of each at most ``windows_per_text`` windows from
    anywhere in it, one of them cut short. Rows without text, letters or label
    are left out.
    """
    usable = labelled.where("label is not null").where(F.col("text").rlike(r"\p{L}"))
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    languages = sorted(totals)
    if not languages:
        return ByteNetwork.fresh([UNDETERMINED])
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows / totals[name]))])
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < shares[F.col("label")] * (1 << 20)
    sample = usable.where(drawn).select("text", "label").mapInPandas(_training_windows(windows_per_text), "window binary, label string")
    found = sorted(map(tuple, sample.collect()))
    network = ByteNetwork.fresh(languages)
    windows = np.frombuffer(b"".join(w for w, _ in found), dtype=np.uint8).reshape(-1, WINDOW)
    network.train(windows, np.array([languages.index(name) for _, name in found]), epochs)
    return network


def _predict(network: ByteNetwork, texts: Sequence[str | None]) -> Iterator[tuple[str, float]]:
    held: list[tuple[int, np.ndarray, np.ndarray]] = []
    sums = np.zeros((len(texts), len(network.languages)))

    def flush() -> None:
        windows = np.concatenate([w for _, w, _ in held])
        weights = np.concatenate([s for _, _, s in held])
        owners = np.repeat([i for i, _, _ in held], [len(s) for _, _, s in held])
        for at in range(0, len(windows), BATCH):
            part = slice(at, at + BATCH)
            np.add.at(sums, owners[part], network.log_probabilities(windows[part]) * weights[part, None])
        held.clear()

    lengths = np.ones(len(texts))
    known = np.array([has_letter(t) for t in texts], dtype=bool)
    waiting = 0
    for i in np.flatnonzero(known):
        windows, sizes = cut_windows(texts[i])
        lengths[i] = sizes.sum()
        held.append((i, windows, sizes))
        waiting += len(windows)
        if waiting >= 64 * BATCH:
            flush()
            waiting = 0
    if held:
        flush()
    chances = np.exp(sums / lengths[:, None])
    chances /= chances.sum(axis=1, keepdims=True)
    for row, letters in zip(chances, known, strict=True):
        yield (network.languages[int(row.argmax())], float(row.max())) if letters else (UNDETERMINED, 0.0)


def identify_language(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` for each whole text.

    Texts that are null or have no letter are ``und`` with score 0. All other
    columns and repeated rows pass through; columns named like the new ones are
    replaced.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(_predict(network, texts.tolist())), columns=["lang", "score"])

    # Else a filter on the language would predict it a second time, in a Python worker of its own.
    once = predicted.asNondeterministic()
    found = docs.drop("lang_pred", "score").withColumn("_language", once(F.col(text_col)))
    return found.select("*", F.col("_language.lang").alias("lang_pred"), F.col("_language.score")).drop("_language")


def document_network(docs: DataFrame) -> ByteNetwork:
    """A network from the languages of ``docs``, without the held-out third."""
    return train_network(docs.where(~held_out(3, 1)).select("doc_id", "text", F.col("lang").alias("label")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all ``documents``, by a network trained on two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_language(docs.select("doc_id", "text"), document_network(docs))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")

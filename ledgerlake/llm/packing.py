"""Cost-balanced packing of tokenized documents into training sequences.

The attention cost of a piece grows with its length and the square of its
length. Documents of a block are taken by descending length; each goes to the
sequence of the lowest cost so far that still has room for it, and is cut only
if none has. The sequences of a block hold exactly its tokens: full ones, and
for the rest one per power of two, which needs no padding.

A block is a run of documents of one input partition. Packing moves no rows
between tasks, and a task holds one block at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.word_tokens import WordTokens
from ledgerlake.session import free_arrow_memory, prepare

SEQUENCE_TOKENS = 4096
BLOCK_TOKENS = 512 * SEQUENCE_TOKENS
TOKENIZERS: dict[str, WordTokens] = {}  # one per Python worker and file


def sequence_sizes(tokens: int, most: int) -> np.ndarray:
    """Sizes of sequences that hold ``tokens`` exactly: ``most`` each, then powers of two."""
    full, rest = divmod(tokens, most)
    return np.array([most] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], dtype=np.int64)


def balanced_pieces(
    lengths: list[int], most: int, linear: float = 1.0, quadratic: float = 1 / 1024
) -> list[tuple[int, int, int, int, int]]:
    """Places documents of these lengths: ``(document, start, length, sequence, offset)`` per piece."""
    sizes = sequence_sizes(sum(lengths), most)
    room, cost, pieces = sizes.copy(), np.zeros(len(sizes)), []
    for doc in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, left = 0, lengths[doc]
        while left:
            fits = np.flatnonzero(room >= min(left, most))
            at = int(fits[cost[fits].argmin()]) if len(fits) else int(room.argmax())
            length = min(left, int(room[at]))
            pieces.append((doc, start, length, at, int(sizes[at] - room[at])))
            cost[at] += linear * length + quadratic * length * length
            room[at] -= length
            start, left = start + length, left - length
    return pieces


def _packer(tokenizer: str, end_id: int, most: int, block: int):
    end = end_id.to_bytes(4, "little")

    def place(ids: list, tokens: list[bytes], first: int) -> pd.DataFrame:
        rows = [
            (ids[d], start, length, tokens[d][4 * start : 4 * (start + length)], len(tokens[d]) // 4, first + seq, offset)
            for d, start, length, seq, offset in balanced_pieces([len(t) // 4 for t in tokens], most)
        ]
        return pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (words := TOKENIZERS.get(tokenizer)) is None:
            words = TOKENIZERS[tokenizer] = WordTokens(tokenizer)
        first, held, ids, tokens = TaskContext.get().partitionId() << 32, 0, [], []
        for frame in frames:
            for key, text in zip(frame["id"].astype(object), frame["text"], strict=True):
                ids.append(None if pd.isna(key) else key)
                tokens.append(words.encode(text or "") + end)
                held += len(tokens[-1]) // 4
                if held >= block:
                    yield place(ids, tokens, first)
                    first, held, ids, tokens = first + len(sequence_sizes(held, most)), 0, [], []
        if ids:
            yield place(ids, tokens, first)
        words.clear()  # the worker lives on, and other steps need its memory
        free_arrow_memory()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most ``sequence_tokens``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A document is its token ids and ``end_id``; null and empty texts are
    ``end_id`` alone. Per piece: the id, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"id {dict(texts.dtypes)['id']}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long"
    )
    return texts.mapInPandas(_packer(tokenizer, end_id, sequence_tokens, block_tokens), schema).withColumnRenamed(
        "id", id_col
    )


def piece_checksums(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Packs ``docs`` and returns each piece's place with a checksum of its ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 4096 tokens."""
    return piece_checksums(spark.read.parquet(f"{folder}/documents.parquet"))

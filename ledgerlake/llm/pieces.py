"""SentencePiece encoding with seeded merge-dropout, and decoding.

Encoding merges neighbouring symbols by the vocabulary's scores, taken from an
agenda. Each candidate merge is skipped with the probability of the dropout,
drawn anew wherever a word occurs. The draws are hashes of the seed, the text
and the place, so one seed always gives a text the same segmentation and another
seed a different one. All of them decode to the text they came from, byte for byte.

The number of merges before the first skip is drawn at once. Where a word has no
more merges than that, its remembered segmentation without skips holds. The other
words of many texts are merged side by side, each by an agenda of its own.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from math import inf, log1p
from operator import add, itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.shingles import BASE, mix
from ledgerlake.session import free_arrow_memory, prepare

REMEMBERED = 32 << 20  # bytes that remembered words take, about; the memory is emptied beyond this
ENTRY = 250  # bytes that a remembered word takes beside its letters and ids, about
TOGETHER = 1 << 18  # letters whose words are merged side by side, about
WIDTHS = (7, 10, 14, 20, 40)  # words up to each of these many letters are merged side by side; longer ones alone
NONE = np.iinfo(np.int32).max  # the rank of parts that do not merge
WORD = re.compile(r"\n| +[^ \n]*|[^ \n]+")  # no piece joins letters to a following space or a line end
PLAIN = re.compile("^ [^ \n▁]+$", re.MULTILINE)  # words that stand after one space, among lines


class _Words(dict):
    """Maps a word to its ids without dropout, as bytes of little-endian 32-bit integers, and the merges they took."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder, self.held = encoder, 0

    def learn(self, words: set[str]) -> None:
        """Remembers words that stand after one space, by the library's own segmentation; the others follow when asked for."""
        plain = PLAIN.findall("\n".join(words.difference(self)))
        if not plain:
            return
        found = self.encoder.model.encode("".join(plain)[1:].split(" "), num_threads=1)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids, ends = np.fromiter(chain.from_iterable(found), dtype="<i4", count=int(sizes.sum())), np.cumsum(sizes)
        merges = np.fromiter(map(len, plain), dtype=np.int64, count=len(plain)) - sizes  # each merge leaves one part less
        spelled = np.add.reduceat(self.encoder.single[ids], ends - sizes, dtype=np.int64) > 0
        held, places = ids.tobytes(), (4 * ends).tolist()
        rows = zip(plain, [0, *places], places, merges.tolist(), spelled.tolist(), strict=False)
        self.update({word: (held[a:b], n) for word, a, b, n, odd in rows if not odd})
        self.held += len(plain) * ENTRY + len(held)

    def forget(self) -> None:
        self.clear()
        self.held = 0

    def __missing__(self, word: str) -> tuple[bytes, int]:
        self[word] = found = self.encoder.segment(word)
        self.held += ENTRY + len(word) + len(found[0])
        return found


class PieceEncoder:
    """Encodes and decodes texts with the vocabulary of a SentencePiece BPE model."""

    def __init__(self, model: str, dropout: float = 0.0, seed: int = 0):
        self.model = vocabulary = SentencePieceProcessor(model_file=model)
        size = vocabulary.get_piece_size()
        special = [vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) for i in range(size)]
        ids = {vocabulary.id_to_piece(i).replace("▁", " "): i for i in range(size) if not special[i]}
        best_first = sorted(ids, key=lambda name: (-vocabulary.get_score(ids[name]), ids[name]))
        self.ranks = {name: rank << 32 for rank, name in enumerate(best_first)}
        self.sizes = [len(name) for name in best_first]
        self.codes = {name: i.to_bytes(4, "little") for name, i in ids.items()}
        single = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.single, self.bytes = np.isin(np.arange(size), single), [i.to_bytes(4, "little") for i in single]
        self.surfaces = {i: name.encode() for name, i in ids.items()} | {i: bytes([b]) for b, i in enumerate(single)}
        self.limit, self.seed = int(dropout * (1 << 24)), seed
        self.log_merged = log1p(-dropout) if dropout < 1 else -inf
        self.words = _Words(self)
        if self.limit:
            self._index_merges(ids, best_first)

    def segment(self, word: str, first: int = sys.maxsize, key: int = 0) -> tuple[bytes, int]:
        """The ids of one word, as little-endian 32-bit integers, and the number of candidate merges.

        The candidate number ``first`` is skipped, and later ones by hashes with ``key``.
        A part is known by the place where it starts; ``after`` holds the start
        of the next one. Places that start no part any more point at the end.
        """
        end = len(word)
        after, before = [*range(1, end + 1), 0], [*range(-1, end)]
        rank_of, sizes, limit = self.ranks.get, self.sizes, self.limit
        pairs = enumerate(map(rank_of, map(add, word, word[1:])))
        agenda = [rank | left for left, rank in pairs if rank is not None]  # rank of the merged piece, place of its left part
        heapify(agenda)
        drawn = 0
        while agenda:
            candidate = heappop(agenda)
            left = candidate & 0xFFFFFFFF
            right = after[left]
            following = after[right]
            if following - left != sizes[candidate >> 32]:
                continue  # one of the parts has been merged meanwhile
            drawn += 1
            if drawn > first and (drawn == first + 1 or ((key ^ candidate) * 0xD6E8FEB86659FD93 >> 40) & 0xFFFFFF < limit):
                continue
            after[left], after[right] = following, end
            if following < end:
                before[following] = left
                if (rank := rank_of(word[left : after[following]])) is not None:
                    heappush(agenda, rank | left)
            if left and (rank := rank_of(word[before[left] : following])) is not None:
                heappush(agenda, rank | before[left])
        out, left = [], 0
        while left < end:
            part = word[left : after[left]]
            out.append(self.codes.get(part) or self._spelled(part))
            left = after[left]
        return b"".join(out), drawn

    def _index_merges(self, ids: dict[str, int], best_first: list[str]) -> None:
        """Tables for merging many words: the part of each letter, and the rank of each pair of parts that merge."""
        self.letters = np.full(sys.maxunicode + 1, -1, dtype=np.int64)
        pairs = {}
        for name, i in ids.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
            for cut in range(1, len(name)):
                if (left := ids.get(name[:cut])) is not None and (right := ids.get(name[cut:])) is not None:
                    pairs[left << 32 | right] = self.ranks[name] >> 32
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()] + [NONE], dtype=np.int32)
        self.merged = np.array([ids[name] for name in best_first], dtype=np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        found = self.pairs[np.minimum(at, len(self.pairs) - 1)] == wanted
        return self.pair_ranks[np.where(found & (right >= 0), at, -1)]

    def segment_many(self, words: list[str], firsts: np.ndarray, keys: np.ndarray) -> list[bytes]:
        """What :meth:`segment` gives for each word, its ``first`` and its ``key``."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        group = np.searchsorted(WIDTHS, sizes)
        for width in range(len(WIDTHS)):
            some = np.flatnonzero(group == width)
            if not len(some):
                continue
            letters = np.array([words[i] for i in some.tolist()], dtype=f"U{WIDTHS[width]}")
            parts = self.letters[letters.view(np.uint32).reshape(len(some), -1)]
            parts[np.arange(parts.shape[1]) >= sizes[some, None]] = -2
            known = (parts != -1).all(axis=1)  # others have letters that are spelled in bytes
            own = some[known]
            for i, ids in zip(own.tolist(), self._merge_rows(parts[known], firsts[own], keys[own]), strict=True):
                out[i] = ids
        return [ids or self.segment(words[i], int(firsts[i]), int(keys[i]))[0] for i, ids in enumerate(out)]

    def _merge_rows(self, parts: np.ndarray, firsts: np.ndarray, keys: np.ndarray) -> Iterator[bytes]:
        """Merges the parts of each row; a part stays where it starts, and -2 stands after the last one."""
        count, width = parts.shape
        parts = np.pad(parts, ((0, 0), (0, 2)), constant_values=-2)
        after = np.broadcast_to(np.minimum(np.arange(1, width + 3), width + 1), parts.shape).copy()
        before = np.broadcast_to(np.arange(-1, width + 1), parts.shape).copy()
        ranks = np.full(parts.shape, NONE, dtype=np.int32)
        ranks[:, :width] = self._pair_ranks(parts[:, :width], parts[:, 1 : width + 1])
        rows, drawn = np.arange(count), 0
        while len(rows):
            left = ranks[rows].argmin(axis=1)
            best = ranks[rows, left]
            going = best < NONE
            rows, left, best, drawn = rows[going], left[going], best[going], drawn + 1
            candidate = best.astype(np.uint64) << np.uint64(32) | left.astype(np.uint64)
            low = (keys[rows] ^ candidate) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)
            skipped = (drawn > firsts[rows]) & ((drawn == firsts[rows] + 1) | (low < self.limit))
            ranks[rows[skipped], left[skipped]] = NONE
            row, left, best = rows[~skipped], left[~skipped], best[~skipped]
            right = after[row, left]
            following, previous = after[row, right], before[row, left]
            parts[row, left], parts[row, right] = self.merged[best], -2
            after[row, left], before[row, following] = following, left
            ranks[row, right] = NONE
            ranks[row, left] = self._pair_ranks(parts[row, left], parts[row, following])
            joined = previous >= 0
            row, left, previous = row[joined], left[joined], previous[joined]
            ranks[row, previous] = self._pair_ranks(parts[row, previous], parts[row, left])
        stays = parts >= 0
        ends = 4 * np.cumsum(stays.sum(axis=1))
        ids = parts[stays].astype("<i4").tobytes()
        return (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False))

    def _spelled(self, part: str) -> bytes:
        return b"".join([self.bytes[b] for b in part.encode("utf-8", "surrogatepass")])

    def encode_all(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text, which gets a space in front as the vocabulary expects."""
        held, letters = [], 0
        for text in texts:
            held.append(text)
            letters += len(text)
            if letters >= TOGETHER:
                yield from self._encode_some(held)
                held, letters = [], 0
        yield from self._encode_some(held)

    def _encode_some(self, texts: list[str]) -> Iterator[np.ndarray]:
        if self.words.held > REMEMBERED:
            self.words.forget()
        found = [WORD.findall(f" {text}") if text else [] for text in texts]
        words = list(chain.from_iterable(found))
        self.words.learn(set(words))
        known = list(map(self.words.__getitem__, words))
        parts = list(map(itemgetter(0), known))
        if self.limit and words:
            starts = [xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), self.seed) for text in texts]
            counts = [len(some) for some in found]
            places = np.concatenate([np.arange(n, dtype=np.uint64) for n in counts]) * np.uint64(BASE)
            keys = mix(places + np.repeat(np.array(starts, dtype=np.uint64), counts))
            firsts = np.log(((keys >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / self.log_merged
            merges = np.fromiter(map(itemgetter(1), known), dtype=np.int64, count=len(known))
            skipping = np.flatnonzero(firsts < merges)
            drawn = self.segment_many([words[i] for i in skipping], firsts[skipping].astype(np.int64), keys[skipping])
            for i, ids in zip(skipping.tolist(), drawn, strict=True):
                parts[i] = ids
        end = 0
        for some in found:
            start, end = end, end + len(some)
            yield np.frombuffer(b"".join(parts[start:end]), dtype="<i4")

    def encode(self, text: str) -> np.ndarray:
        return next(self._encode_some([text]))

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


ENCODERS: dict[tuple, PieceEncoder] = {}  # one per Python worker and setting


def _encoder(*setting) -> PieceEncoder:
    if setting not in ENCODERS:
        ENCODERS[setting] = PieceEncoder(*setting)
    return ENCODERS[setting]


def encode_pieces(
    docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """``docs`` with the piece ids of each whole text.

    ``model`` is the path of a SentencePiece BPE model with byte fallback that
    every executor can read. Dropout 0 gives the model's own segmentation. Null
    texts have null ids, empty texts none. Dropout is drawn anew for each word of a
    text; another seed, one per epoch for instance, gives other segmentations.
    Equal texts get equal ids; a column named ``ids_col`` is replaced.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _encoder(model, dropout, seed)
        for texts in batches:
            ids = own.encode_all([t for t in texts if t is not None])
            yield pd.Series([None if t is None else next(ids) for t in texts], dtype=object)
        own.words.forget()  # the worker lives on, and other steps need its memory
        free_arrow_memory()

    # A step that decodes the ids would otherwise encode the texts once more.
    return docs.withColumn(ids_col, encoded.asNondeterministic()(F.col(text_col)))


def decode_pieces(docs: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text that the ids stand for; null ids give null."""
    prepare(docs.sparkSession)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _encoder(model)
        for rows in batches:
            yield pd.Series([None if ids is None else own.decode(ids.tolist()) for ids in rows], dtype=object)
        free_arrow_memory()

    return docs.withColumn(text_col, decoded(F.col(ids_col)))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of all ``documents`` under merge-dropout, decoded again to tell whether nothing was lost.

    The model is ``piece_bpe_32k.model`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model, seed=1), model, text_col="decoded")
    return decoded.select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    )

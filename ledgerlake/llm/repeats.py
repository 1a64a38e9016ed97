"""Removal of passages that occur more than once, exact to the byte.

A repeated passage is a string of ``length`` bytes that also starts somewhere
else. Sorting every suffix would multiply the text, so suffixes are sorted only
where a repeat is possible:

1. Each window of ``length`` bytes has an anchor, the 32-byte gram in it with
   the smallest hash. Equal windows have equal anchors. Grams that occur once
   in all texts rule out their windows; the others are marked in a bitmap of
   fixed size. A full bitmap rules out less, and never a true repeat.
2. The remaining suffixes, cut to the bytes that their windows need, are
   range-partitioned by their anchor with sampled splitters, so that equal
   windows never lie across a boundary. Equal pieces of one batch are settled at
   once, and only one of them goes on, however frequent a passage is.
3. Each partition sorts its suffixes by multikey quicksort: by their first
   block of 100 bytes, then only the ties by the next block. Blocks are compared
   by 64-bit hashes. Windows still tied at the end are repeats.

An anchor in a frequent line can have any number of different suffixes. Those
of crowded anchors are not sorted as text: each of their windows is sent as two
64-bit hashes and meets its equals by them, so that no task holds an anchor whole.
Crowded anchors are marked in a bitmap too; a few others that share their bits
are treated like them, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import BASE, BYTE_CODES, INVERSE, mix, powers
from ledgerlake.session import free_arrow_memory, prepare, written

LENGTH = 200
GRAM = 32
BLOCK = 100
BITS = 28  # the bitmap of repeated grams has 2**BITS bits, 32 MB
PART_BYTES = 1 << 19  # text hashed at once
SAMPLE = 50_000  # repeated grams that the splitters are taken from, at most about
CROWDED_BITS = 23  # the bitmap of crowded anchors, 1 MB
CHUNK_ROWS = 2048  # suffix pieces sorted at once, about; anchors that occur more often are crowded
WINDOW_PIECES = 1024  # pieces of crowded anchors that are cut into windows at once


def block_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each position on."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    count = max(0, len(data) - size + 1)
    return mix((sums[size : size + count] - sums[:count]) * powers(INVERSE, len(data))[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: ``(gram hash, first start, last start)``."""
    found = []
    for at in range(0, max(0, len(text) - length + 1), PART_BYTES):
        data = np.frombuffer(text, dtype=np.uint8, offset=at, count=min(PART_BYTES + length - 1, len(text) - at))
        hashes = block_hashes(data, GRAM)
        low = np.uint64((1 << 20) - 1)
        keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_minimum(keys, length - GRAM + 1) & low).astype(np.int64)
        firsts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
        lasts = np.concatenate((firsts[1:], [len(anchors)])) - 1
        found.append((hashes[anchors[firsts]].view(np.int64), firsts + at, lasts + at))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``pieces``: ``(piece, start, place)``, and the hashes of the blocks from each place on."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owners = np.repeat(np.arange(len(pieces)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return owners, starts, begins[owners] + starts, block_hashes(data, BLOCK)


def _depths(length: int) -> list[int]:
    return [*range(0, length - BLOCK, BLOCK), length - BLOCK]


def window_prints(pieces: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(piece, start)`` of all windows and two hashes of each, of which the second is never 0."""
    owners, starts, places, hashes = _windows(pieces, length)
    one, two = np.zeros(len(places), dtype=np.uint64), np.ones(len(places), dtype=np.uint64)
    for depth in _depths(length):
        block = hashes[places + depth]
        one, two = mix(block + one * np.uint64(BASE)), mix((block ^ two) * np.uint64(INVERSE))
    return owners, starts, one.view(np.int64), (two | np.uint64(1)).view(np.int64)


def repeated_windows(pieces: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur more than once in ``pieces``: ``(piece, start)``, in order."""
    owners, starts, places, hashes = _windows(pieces, length)
    tied, groups = np.arange(len(places)), np.zeros(len(places), dtype=np.int64)
    for depth in _depths(length):
        keys = mix(hashes[places[tied] + depth] + groups.astype(np.uint64) * np.uint64(BASE))
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        groups = np.cumsum(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
        shared = np.bincount(groups)[groups] > 1
        groups, tied = groups[shared], tied[shared]
        if not len(tied):
            break
    tied.sort()
    return owners[tied], starts[tied]


def _runs(owners: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Joins neighbouring starts: ``(piece, first, last)``."""
    if len(owners):
        cuts = np.flatnonzero((owners[1:] != owners[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(owners)], strict=True):
            yield int(owners[a]), int(starts[a]), int(starts[b - 1])


def _encoded(texts: pd.Series) -> Iterator[bytes]:
    return ((t or "").encode("utf-8", "surrogatepass") for t in texts)


def _grams(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [anchored_runs(text, length)[0] for text in _encoded(frame["text"])]
            if found:
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"gram": grams, "n": counts})

    return run


def sampled_splitters(grams: np.ndarray, counts: np.ndarray, parts: int) -> np.ndarray:
    """At most ``parts - 1`` grams that cut the sample into shares of equal count."""
    order = np.argsort(grams)
    reached = np.cumsum(counts[order])
    wanted = np.arange(1, parts) * (reached[-1] / parts) if len(reached) else []
    return np.unique(grams[order][np.searchsorted(reached, wanted)]) if len(reached) else np.zeros(0, dtype=np.int64)


def _distinct_windows(pieces: list[list], length: int, settled: list[tuple[int, int, int]]) -> pd.DataFrame:
    """One row for each distinct window of ``pieces``; those that occur more than once are added to ``settled``."""
    keys, begins, waits = (np.array([piece[i] for piece in pieces]) for i in (2, 3, 5))
    owners, starts, one, two = window_prints([piece[1] for piece in pieces], length)
    order = np.lexsort((two, one))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    counts = np.diff(np.append(np.flatnonzero(fresh), len(order)))
    tied = np.sort(order[np.repeat(counts > 1, counts)])
    settled.extend(
        (int(keys[i]), int(begins[i]) + a, int(begins[i]) + b) for i, a, b in _runs(owners[tied], starts[tied]) if waits[i]
    )
    kept = order[fresh]
    own, first = owners[kept], begins[owners[kept]] + starts[kept]
    columns = {"gram": one[kept], "piece": None, "window": two[kept], "text_key": keys[own], "first": first, "last": first}
    return pd.DataFrame(columns | {"waits": waits[own] & (counts == 1)})


def _marked(grams: DataFrame, bits: int) -> bytes:
    """A bitmap of 2**``bits`` bits in which the lowest bits of each gram are marked."""
    position = F.col("gram").bitwiseAND((1 << bits) - 1) + 1
    parts = grams.groupBy(F.bitmap_bucket_number(position).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")
    )
    bitmap = bytearray((1 << bits) // 8)
    for part, marks in parts.toLocalIterator():
        bitmap[(part - 1) * len(marks) : part * len(marks)] = marks
    return bytes(bitmap)


def _is_marked(bitmap: bytes, grams: np.ndarray) -> np.ndarray:
    at = grams & (8 * len(bitmap) - 1)
    return (np.frombuffer(bitmap, dtype=np.uint8)[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _suffixes(repeated: Broadcast[bytes], splitters: np.ndarray, crowded: bytes, parts: int, length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[bytes, list] = {}
            rows, settled = [], []
            for text, key in zip(_encoded(frame["text"]), frame["text_key"], strict=True):
                grams, firsts, lasts = anchored_runs(text, length)
                for i in np.flatnonzero(_is_marked(repeated.value, grams)):
                    first, last = int(firsts[i]), int(lasts[i])
                    piece = text[first : last + length]
                    if (one := seen.get(piece)) is None:
                        seen[piece] = one = [int(grams[i]), piece, key, first, last, True]
                        rows.append(one)
                    else:
                        settled.append((key, first, last))
                        if one[5]:
                            settled.append(tuple(one[2:5]))
                            one[5] = False
            full = _is_marked(crowded, np.array([one[0] for one in rows], dtype=np.int64))
            many = [one for one, among_many in zip(rows, full, strict=True) if among_many]
            for at in range(0, len(many), WINDOW_PIECES):
                windows = _distinct_windows(many[at : at + WINDOW_PIECES], length, settled)
                yield windows.assign(part=windows["gram"] % parts)
            rows = [[*one[:2], 0, *one[2:]] for one, among_many in zip(rows, full, strict=True) if not among_many]
            # Settled runs have no piece, and go to any part.
            joined: list[list[int]] = []
            for key, first, last in sorted(set(settled)):
                if joined and joined[-1][0] == key and first <= joined[-1][2] + 1:
                    joined[-1][2] = max(last, joined[-1][2])
                else:
                    joined.append([key, first, last])
            rows.extend([0, None, 0, *run, False] for run in joined)
            out = pd.DataFrame(rows, columns=["gram", "piece", "window", "text_key", "first", "last", "waits"])
            grams = out["gram"].to_numpy(dtype=np.int64)
            free = out["piece"].isna().to_numpy()
            part = np.searchsorted(splitters, grams)
            part[free] = out["text_key"].to_numpy(dtype=np.int64)[free] % parts
            yield out.assign(part=part)
        free_arrow_memory()

    return run


def _sorted_repeats(length: int):
    names = ["text_key", "first", "last"]

    def settle(part: pd.DataFrame) -> pd.DataFrame:
        keys, starts, waits = part["text_key"].to_numpy(), part["first"].to_numpy(), part["waits"].to_numpy()
        runs = _runs(*repeated_windows(part["piece"].tolist(), length))
        return pd.DataFrame([(keys[i], starts[i] + a, starts[i] + b) for i, a, b in runs if waits[i]], columns=names)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        before: list[pd.DataFrame] = []  # the last window, which may go on in the next batch
        for frame in frames:
            open_, hashed = frame["piece"].notna(), frame["window"] != 0
            yield frame.loc[~open_ & ~hashed, names]
            if hashed.any():
                windows = pd.concat([*before, frame[hashed]])
                prints = windows[["gram", "window"]].to_numpy()
                same = (prints[1:] == prints[:-1]).all(axis=1)
                repeated = np.append(same, False) | np.append(False, same)
                yield windows.loc[repeated & windows["waits"].to_numpy(), names]
                before = [windows.tail(1)]
            if open_.any():
                held.append(frame[open_])
            if sum(map(len, held)) >= CHUNK_ROWS:
                rows = pd.concat(held)
                last = (rows["gram"] == rows["gram"].iloc[-1]).to_numpy()  # may go on in the next batch
                if not last.all():
                    yield settle(rows[~last])
                held = [rows[last]]
        if held:
            yield settle(pd.concat(held))
        free_arrow_memory()

    return run


def _kept(length: int, as_text: bool):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, runs in zip(_encoded(frame["text"]), frame["runs"], strict=True):
                spans: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"]) for r in (runs if runs is not None else ())):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], last + length)
                    else:
                        spans.append([first, last + length])
                edges = [0, *(x for span in spans for x in span), len(text)]
                left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((left.decode("utf-8", "ignore") if as_text else left, len(text), spans))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "removed"])
            yield pd.concat([frame.drop(columns=["text", "runs"]).reset_index(drop=True), out], axis=1)

    return run


def remove_repeats(
    docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), length: int = LENGTH, as_text: bool = False
) -> DataFrame:
    """Every document without the bytes covered by a repeated string of ``length`` bytes.

    A string counts as repeated if it also starts anywhere else, in the same
    text or another, overlaps included; all its occurrences are removed.
    Returned are the columns ``keep``, ``kept`` (the remaining UTF-8 bytes,
    joined), ``n_bytes`` (of the whole text) and ``removed`` (the spans taken
    out, as pairs of byte offsets). Null texts count as empty, texts shorter
    than ``length`` stay whole, and repeated rows are copies of each other.
    ``length`` is at least 100. With ``as_text``, ``kept`` is a string, without
    the characters that were cut in half.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(*keep, F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    grams = texts.select("text").mapInPandas(_grams(length), "gram long, n long")
    repeated = written(grams.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1"), "repeated-grams")
    share = SAMPLE / max(SAMPLE, repeated.count())
    rare, crowded = repeated.where(F.col("n") <= CHUNK_ROWS), repeated.where(F.col("n") > CHUNK_ROWS)
    sample = rare.where(F.pmod(F.xxhash64("gram"), F.lit(1 << 20)) < share * (1 << 20)).toPandas()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = sampled_splitters(sample["gram"].to_numpy(), sample["n"].to_numpy(), parts)
    suffixes = texts.select("text", "text_key").mapInPandas(
        _suffixes(spark.sparkContext.broadcast(_marked(repeated, BITS)), splitters, _marked(crowded, CROWDED_BITS), parts, length),
        "gram long, piece binary, window long, text_key long, first long, last long, waits boolean, part int",
    )
    repeats = (
        suffixes.repartitionById(parts, F.col("part"))
        .sortWithinPartitions("gram", "window")
        .mapInPandas(_sorted_repeats(length), "text_key long, first long, last long")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    )
    schema = ", ".join(f"`{name}` {kind}" for name, kind in texts.select(*keep).dtypes)
    return (
        texts.join(repeats, "text_key", "left")
        .select(*keep, "text", "runs")
        .mapInPandas(_kept(length, as_text), f"{schema}, kept {'string' if as_text else 'binary'}, n_bytes long, removed array<array<long>>")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from and kept of all ``documents``."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

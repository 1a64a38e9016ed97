"""Word shingles of text batches and their minimum hashes, computed with numpy.

Words are maximal runs of bytes other than space and ``\\t``-``\\r`` after
lower-casing ``A``-``Z``. A shingle is a run of ``width`` words; a text with
fewer words has its whole word sequence as its one shingle, and a text without
words has none. Shingles are 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20  # text hashed at once; bounds the temporary arrays
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _chunks(texts: Sequence[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; null counts as empty."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    for chunk in _chunks(encoded):
        yield from _chunk_sets(chunk, width)


def _chunk_sets(chunk: list[bytes], width: int) -> Iterator[np.ndarray]:
    data = LOWER[np.frombuffer(b"\n".join(chunk) + b"\n", dtype=np.uint8)]
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in chunk])))
    first = np.searchsorted(starts, bounds)
    places = powers(BASE, width + 1)[1:]
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        runs += words[i : i + len(runs)] * places[i]
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix(np.array([np.sum(words[a:b] * places[: b - a]) + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def hash_family(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``count`` universal hashes on 32 bits."""
    rng = np.random.default_rng(seed)
    return (
        rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
        rng.integers(0, 1 << 32, count, dtype=np.uint32),
    )


def minima(sets: Sequence[np.ndarray], family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Minimum of every hash over every set, as (sets, hashes); sets must not be empty."""
    multipliers, offsets = family
    out = np.empty((len(sets), len(multipliers)), dtype=np.uint32)
    at = 0
    while at < len(sets):
        upto, size = at, 0
        while upto < len(sets) and (upto == at or size + len(sets[upto]) <= 1 << 15):
            size += len(sets[upto])
            upto += 1
        values = (np.concatenate(sets[at:upto]) >> np.uint64(32)).astype(np.uint32)
        begins = np.concatenate(([0], np.cumsum([len(s) for s in sets[at : upto - 1]]))).astype(np.intp)
        hashed = np.empty_like(values)
        for i in range(len(multipliers)):
            np.multiply(values, multipliers[i], out=hashed)
            np.add(hashed, offsets[i], out=hashed)
            out[at:upto, i] = np.minimum.reduceat(hashed, begins)
        at = upto
    return out

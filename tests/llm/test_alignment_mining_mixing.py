"""Token alignment, hard negatives and source mixing against brute-force versions, on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import alignment, hard_negatives, mixing

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is unset")


# --- alignment ---------------------------------------------------------------------


def test_shared_cuts_equal_the_intersection():
    rng = np.random.default_rng(0)
    for size in (1, 2, 5, 50, 3000):
        a, b = (np.unique(rng.integers(0, 3 * size, size)) for _ in range(2))
        assert a[alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()
    odd = np.arange(1, 4000, 2)
    assert len(alignment.shared_cuts(odd, odd + 1)) == 0 == len(alignment.shared_cuts(odd[:0], odd[:0]))


def made_up_documents():
    """Words, odd characters, special tokens as plain text and repeated rows; made up for the test."""
    rng = random.Random(2)
    words = "the house 東京 naïve x1 don't re-run <|endoftext|> </s> 😀 \t ▁ ، 12345".split(" ")
    texts = [" ".join(rng.choices(words[:-3], k=rng.randrange(1, 40))) for _ in range(40)]
    return [*texts, None, "", " ", "a▁b", "\n\n x", "aaaa" * 300, "tab\there", texts[0], "one"]


def brute_alignment(texts, paths):
    """Links by comparing all byte ranges, and groups by intersecting all ends."""
    model, tokenizer = SentencePieceProcessor(model_file=paths[1]), Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    shown = {c: b for b, c in alignment.byte_characters().items()}
    found = []
    for text in texts:
        whole = f" {text}".encode()
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        bytes_a = [bytes(shown[c] for c in tokenizer.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b
        ]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(([], [], "", Counter()))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
        links = Counter(
            (i, j)
            for i, end, size in zip(a, ends_a, map(len, bytes_a), strict=True)
            for j, stop, length in zip(b, ends_b, map(len, bytes_b), strict=True)
            if end - size < stop and stop - length < end
        )
        groups, start = [], 0
        for cut in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            sides = [[str(i) for i, e in zip(ids, ends, strict=True) if start < e <= cut] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(",".join(side) for side in sides))
            start = cut
        found.append((a, b, ";".join(groups), links))
    return found


@needs_tokenizers
def test_alignments_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", 20)  # so that frequent and rare pairs both occur
    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = made_up_documents()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("own")).repartition(3)
    want = brute_alignment(texts, paths)
    counts = Counter(pair for *_, links in want for pair in links)
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.scored_alignments(docs, *paths).collect()}
    assert len(got) == len(texts)
    for key, (a, b, groups, links) in enumerate(want):
        best = sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        total = sum(n * counts[pair] for pair, n in links.items())
        digest = hashlib.sha256(groups.encode()).hexdigest() if a else ""
        size = len(groups.split(";")) if a else 0
        assert got[key] == (len(a), len(b), size, sum(links.values()), best, total, digest), texts[key]


@needs_tokenizers
def test_alignment_keeps_other_columns_and_empty_tables(spark):
    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([("one two", 1, 2)], "text string, pairs int, aligned int")
    (row,) = alignment.align_tokens(docs, *paths).collect()
    assert row.pairs == 1 and row.aligned.n_a == 2
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.scored_alignments(empty, *paths).collect() == []


# --- hard negatives ------------------------------------------------------------------


def test_strassen_equals_plain_multiplication():
    rng = np.random.default_rng(3)
    for rows, inner, columns in ((1, 1, 1), (97, 130, 201), (64, 50, 300), (200, 3, 100), (5, 0, 4)):
        a, b = rng.integers(-(2**40), 2**40, (rows, inner)), rng.integers(-(2**20), 2**20, (inner, columns))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def brute_negatives(rows, asking):
    """All rows compared with each anchor, one by one."""
    usable = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, vector, label in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in (i for i in usable if asking(i)):
        label, own = usable[anchor]
        scores = sorted((-sum(x * y for x, y in zip(own, v, strict=False)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            window = [(-n, i) for n, i, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            yield from ((anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(window[:10], 1))


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 60))
    labels = [int(x) for x in rng.choice([0, 0, 0, 1, 2], 300)]
    rows = [(i, (centres[k] * 0.3 + rng.normal(size=60) * 0.2 + 0.2).tolist(), k) for i, k in enumerate(labels)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(20)]  # copies, so scores tie
    rows += [(500, None, 1), (510, [None] * 60, 1), (520, [float("nan")] * 60, 1), (530, rows[3][1], None), (540, [0.0] * 60, 1), (550, [0.5], 0)]
    for name, value in (("TILE_ANCHORS", 7), ("TILE_ROWS", 15), ("MERGED_TILES", 3), ("LEAF", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("block", F.lit("own"))
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, "vec_id % 10 = 0").collect()))
    assert got == sorted(brute_negatives(rows, lambda i: i % 10 == 0)) and len(got) > 500
    assert hard_negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").collect() == []


# --- mixing -----------------------------------------------------------------------------


def brute_targets(sizes):
    """Shares by weight, where whoever exceeds three times its size leaves the excess to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: 1 + i % 3 for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3 * sizes[s] if s in full else left * weights[s] / free for s in order}
        over = {s for s in order if s not in full and targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_mix_meets_its_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 50)
    rng = random.Random(5)
    sources = ["b"] * 300 + ["a"] * 20 + [None] * 60 + ["é"] * 3 + ["z"] * 100
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1))), s) for i, s in enumerate(sources)]
    rows += [(900, None, "a"), (901, "", "void"), (902, "one\ttwo\u00a0x  three\n", "a"), (903, "w " * 3000, "b"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("words", F.lit("own"))
    got = mixing.mix_documents(docs.repartition(4)).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    by_id = {i: s for i, _, s in rows}
    taken = Counter()
    for r in got:
        taken[by_id[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    targets = {by_id[r.doc_id]: r.target for r in got}
    assert {by_id[r.doc_id]: r.source_size for r in got} == dict(sizes)
    assert len(got) == len(rows) and {r.doc_id: r.size for r in got}[902] == 3
    assert targets == pytest.approx(brute_targets(sizes))
    assert all(abs(taken[s] - targets[s]) <= 3 for s in targets)
    assert sum(taken.values()) <= sum(r.size for r in got)
    again = mixing.mix_documents(docs.repartition(2)).where("doc_id != 5").collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r) for r in got if r.doc_id != 5)


def test_mix_interleaves_sources_in_proportion(spark):
    rows = [(i, i, i % 2, 10) for i in range(2000)]
    sizes = spark.createDataFrame(rows, "row long, key long, source_id long, words long")
    targets = spark.createDataFrame([(0, 10000, 2500.0), (1, 10000, 7500.0)], "source_id long, source_size long, target double")
    mix = mixing.mix_sources(sizes, targets, 10000).orderBy("mix_offset").collect()
    assert [r.mix_offset for r in mix] == list(range(0, 10000, 10))
    for at in range(0, 1000, 100):
        assert 23 <= sum(r.row % 2 == 0 for r in mix[at : at + 100]) <= 27


def test_an_empty_table_mixes_to_nothing(spark):
    assert mixing.mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []

"""Corpus operators against brute-force versions and round trips, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import without_near_duplicates
from ledgerlake.llm import nearest, repeats
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.fingerprints import edited_paragraphs, fingerprint, fingerprint_edits
from ledgerlake.llm.language import has_letter, identify_language, train_network
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.nearest import nearest_neighbours
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from ledgerlake.llm.preferences import format_preferences
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.sharding import shard_records
from ledgerlake.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is unset")


def made_up_texts():
    """Random words with copies, near copies, shared passages and odd rows; made up for the test."""
    rng = random.Random(4)

    def words(n):
        return [rng.choice("able dog Öl été run sky ten x1 you, zoo.".split()) + str(rng.randrange(40)) for _ in range(n)]

    base, passage = words(80), " ".join(words(60))
    texts = [" ".join(words(rng.randrange(1, 120))) for _ in range(30)]
    for _ in range(25):
        changed = list(base)
        for at in rng.sample(range(80), rng.randrange(3)):
            changed[at] = "new"
        texts.append(" ".join(changed))
    texts += [f"{' '.join(words(9))}\n{passage}\n{' '.join(words(9))}" for _ in range(5)]
    return [*texts, None, "", " \n", "one", "One", "ab " * 400, texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(made_up_texts())]
    rows += [rows[3], (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, class string").repartition(3).persist()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "u long, v long")).collect()))
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(list)
    for (key, _), g in zip(rows, group, strict=True):
        least[g] += [key] if key is not None else []
    want = Counter((k, len(s), min(least[g], default=None)) for (k, _), s, g in zip(rows, sets, group, strict=True))
    assert Counter(tuple(r)[:3] for r in near_duplicates(docs).collect()) == want


def test_one_document_of_each_group_stays_with_or_without_ids(spark):
    one, two = (" ".join(f"{name}{i}" for i in range(60)) for name in ("word", "other"))
    rows = [(5, one), (None, f"{one} a"), (None, f"{one} b"), (9, f"{one} c"), (None, two), (None, f"{two} a"), (7, "alone")]
    kept = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(r.doc_id for r in kept) == {5: 1, None: 1, 7: 1}


def test_repeats_equal_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = Counter()
    for key, text in rows:
        gone = {j for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        want[key, bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    assert Counter((r.doc_id, bytes(r.kept)) for r in remove_repeats(docs).collect()) == want


def test_repeats_around_a_frequent_line_are_found_in_bounded_groups(spark, monkeypatch):
    def noise(*key):
        return hashlib.sha512(repr(key).encode()).hexdigest()

    # Made-up texts: one line that all share, followed by one of 2000 endings.
    line = noise("line") + noise("line", 2)[:22]
    rows = [(i, f"{noise(i)}{line}{noise('end', i % 2000)[:70]}{noise(i, 2)[:60]}") for i in range(5000)]
    sort = repeats.repeated_windows

    def bounded(pieces, length):
        assert len(pieces) <= 3000
        return sort(pieces, length)

    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    monkeypatch.setattr(repeats, "CHUNK_ROWS", 500)
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = Counter(hash(t[i : i + 200]) for _, t in rows for i in range(len(t) - 199))
    for key, text in rows:
        gone = {j for i in range(len(text) - 199) if seen[hash(text[i : i + 200])] > 1 for j in range(i, i + 200)}
        assert gone and got[key] == "".join(c for i, c in enumerate(text) if i not in gone)


def test_shards_are_gapless_and_only_grow_into_the_new_one(docs):
    got = shard_records(docs, "doc_id", [1.0, 2.0, 0.0]).collect()
    assert len(got) == docs.count()
    assert all(r.grown_shard in (r.shard, 3) and r.shard != 2 for r in got)
    for shard in (0, 1):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


@needs_tokenizers
def test_packing_holds_each_id_once_without_padding(docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2])) for r in docs.collect())
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.dropDuplicates(["doc_id"]), path, sequence_tokens=64).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    assert {(k, tuple(i for _, ids in sorted(p) for i in ids)) for k, p in pieces.items()} == set(want)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


@needs_tokenizers
def test_pieces_decode_to_the_text_and_vary_with_the_seed(docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    first = encode_pieces(docs, model, seed=1)
    assert decode_pieces(first, model, text_col="back").where(~F.col("back").eqNullSafe(F.col("text"))).count() == 0
    ids = {r.doc_id: r.ids for r in first.collect()}
    other = {r.doc_id: r.ids for r in encode_pieces(docs, model, seed=2).collect()}
    assert ids != other and ids == {r.doc_id: r.ids for r in encode_pieces(docs, model, seed=1).collect()}


@needs_tokenizers
def test_dropout_is_drawn_anew_for_each_word():
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    encoder, plain = PieceEncoder(model, dropout=0.1, seed=1), PieceEncoder(model)
    text = " ".join(["house"] * 2000)
    ids = encoder.encode(text)
    merges = plain.words[" house"][1]
    assert encoder.decode(ids.tolist()) == text
    (whole,) = plain.encode("house")
    # Skipped merges can still lead to the whole word by another way.
    assert 0.9**merges - 0.05 < np.mean(np.bincount(ids, minlength=whole + 1)[whole] / 2000) < 0.98


def test_fingerprints_tell_equal_and_edited_texts(spark, docs):
    got = fingerprint_edits(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_print = defaultdict(set)
    for r in got:
        by_print[r.fingerprint].add(texts[r.doc_id])
    assert len(got) == docs.count() and len(by_print) == len(set(texts.values()))
    pair = spark.createDataFrame([("a\nb\nc\n" * 20 + "x", "a\nb\nc\n" * 20 + "y")], "a string, b string")
    assert pair.select(edited_paragraphs(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0] == [60]


def test_nearest_neighbours_of_a_small_table(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)] + [(60, [0.0] * 8), (61, None), (62, [float("nan")] * 8)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", k=3)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:60]}
    want = sorted(range(1, 60), key=lambda i: -unit[i] @ unit[0])[:3]
    assert [r.vec_id for r in got.orderBy("rank").collect()] == want


def neighbours_found(spark, rows):
    """The share of true neighbours among those found for every tenth of the random vectors ``rows``."""
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, "vec_id % 10 = 0").collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units[::10] @ units.T
    near[np.arange(len(near)), np.arange(0, len(rows), 10)] = -2
    want = {(10 * q, int(i)) for q, row in enumerate(near) for i in np.argsort(-row)[:5]}
    assert len(got) == len(want)
    return len(got & want) / len(want)


def test_nearest_neighbours_are_found_when_leaves_span_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 64)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 8)
    assert neighbours_found(spark, np.random.default_rng(1).normal(size=(2000, 6))) > 0.93


def test_nearest_neighbours_hold_few_queries_at_once(spark, monkeypatch):
    compared = nearest._nearest

    def bounded(own, *others):
        assert len(own) <= 60
        return compared(own, *others)

    monkeypatch.setattr(nearest, "_nearest", bounded)
    monkeypatch.setattr(nearest, "CALIBRATION", 20)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 30, raising=False)
    assert neighbours_found(spark, np.random.default_rng(2).normal(size=(2000, 6))) > 0.93


def test_toxicity_folds_disguises_and_spares_exceptions(spark):
    # Insults and disguised spellings are made up for the test.
    lexicon = Lexicon({" clown ": 3.0, " idio": 3.0}, slope=5.0)
    assert lexicon.strength("You 1d10t!") == lexicon.strength("you іdiоt") > 0
    assert lexicon.strength("a clown fish") == 0 == lexicon.strength(None)
    rows = [(i, f"word{i} is {'such scum' if i % 4 == 0 else 'fine'} today", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = score_toxicity(docs, learn_lexicon(docs.drop("label"), docs)).collect()
    assert min(r.score for r in scored if r.label) > max(r.score for r in scored if not r.label)


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": "the and with house water".split(), "de": "der und mit straße über".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k) for i in range(120) for k in words]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "12 34", "en")], "doc_id long, text string, label string")
    network = train_network(docs.where("doc_id % 3 > 0"))
    got = identify_language(docs.where("doc_id % 3 = 0 or doc_id >= 500"), network).collect()
    assert all(r.lang_pred == (r.label if r.doc_id < 500 else "und") for r in got)


def test_preferences_share_the_prompt_and_mask_the_rest(spark):
    # A made-up conversation.
    turns = [("user", "Hi"), ("assistant", "Hello")]
    other = [("user", "Hi"), ("assistant", "No")]
    kind = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([(1, turns, other), (2, turns, turns), (3, None, [])], f"id int, chosen {kind}, rejected {kind}")
    one, two, three = format_preferences(pairs).orderBy("id").collect()
    assert (one.shared_turns, two.shared_turns, three.shared_turns) == (1, 2, 0)
    assert one.prompt == "<|user|>\nHi<|end|>\n" and two.chosen == "" == three.prompt
    (span,) = one.chosen_mask
    assert one.chosen[span.start : span.start + span.length] == "Hello<|end|>\n"


def test_letters_are_told_from_raised_digits():
    assert has_letter("20² ß") and has_letter("١ ب")
    assert not any(map(has_letter, (None, "", "20² = 400", "½ Ⅷ _ ① १२")))


def test_many_exceptions_are_passed_in_one_sweep():
    lexicon = Lexicon({" clown ": 3.0})
    text = "a clown fish " * 40_000
    assert lexicon.strength(text) == 0 < lexicon.strength(text + "clown")


@needs_tokenizers
def test_stages_keep_columns_of_any_name_and_accept_empty_tables(spark, docs, tmp_path):
    labels = spark.createDataFrame([(i, 1, int(i == 2)) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    names = ["row_key", "text_key", "runs", "kept", "score", "lang_pred", "toxicity", "n_bytes", "other_column_1"]
    rows = docs.select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
        *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names],
    )
    for table in (rows, rows.limit(0)):
        left = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, str(tmp_path))
            assert left.columns == rows.columns, name
        found = left.where("doc_id is not null").collect()
        assert bool(found) == (table is rows) and all(r[name] == f"{name}{r.doc_id}" for r in found for name in names)
        assert corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path)).count() >= len(found)


def test_stages_run_one_python_step_in_a_task(spark, docs, tmp_path):
    rows = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))

    def evaluated(stage):
        return stage(spark, rows, str(tmp_path))._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")

    assert evaluated(corpus_pipeline.with_language) == 1
    assert evaluated(corpus_pipeline.without_repeats) == 0  # its texts are put together where they are cut


def test_shards_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, i, i) for i in range(9)], "key long, part long, offset long")
    got = shard_records(rows, "key", [1.0, 1.0]).collect()
    assert len(got) == 9 and all(r.part == r.offset == r.key for r in got)

"""Whole documents, the topic log and refreshes of one table at once, against the plain-Python model."""

from __future__ import annotations

import json
import threading
import zlib
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import model
from ledgerlake.plans import documents, refreshes, topic_copies
from ledgerlake.plans.history import inputs
from ledgerlake.session import fresh_run_dir
from ledgerlake.sources.topic import read_topic
from ledgerlake.sources.topic_log import append_messages, topic_files
from tables import data_dir

FOLDERS = ["sf0.001", "odd"]


def last_messages(folder):
    times = {}
    for m in model.distinct_messages(model.load(folder, "sales_topic")):
        obj, _ = model.decode(m["value"])
        if obj is not None:
            times[model.group_key(obj)] = m["timestamp"].replace(tzinfo=None)
    return times


def without_id(document):
    return {k: v for k, v in document.items() if k != "id_transacao"}


# --- lookup by transaction ------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_documents_match_model(spark, folder):
    path = data_dir(folder)
    docs, times = model.merged_history(path), last_messages(path)
    want = {}
    for row in model.load(path, "alert_keyspace"):
        key = row["alert_key"]
        own = key.removeprefix("fraude:")
        own = own if own in docs or own not in ("desconhecido", "None") else None
        want[key] = (without_id(docs[own]) if own in docs else None, times.get(own) if own in docs else None)
    got = {r.alert_key: (r.document and json.loads(r.document), r.last_message) for r in documents.open_alert_documents(spark, path).collect()}
    assert got == want


# --- export -----------------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_exported_documents_match_model(spark, folder):
    path = data_dir(folder)
    docs = model.merged_history(path)
    inserted = {}
    for m in model.distinct_messages(model.load(path, "sales_topic")):
        obj, _ = model.decode(m["value"])
        if obj is not None:
            inserted.setdefault(model.group_key(obj), m["timestamp"].replace(microsecond=0, tzinfo=None))
    rows = model.load(path, "history_docs")
    for row in sorted(rows, key=lambda r: r["doc_id"], reverse=True):  # the earliest one counts
        inserted[row["id_transacao"]] = datetime.fromtimestamp(int(row["doc_id"][:8], 16), timezone.utc).replace(tzinfo=None)
    exported = documents.export_history_documents(spark, path)
    got = {r.id_transacao: (json.loads(r.document), r.inserted_at) for r in exported.collect()}
    want = {}
    for key, document in docs.items():
        own = {} if key is None else {"id_transacao": key}
        want[key] = (without_id(document) | own, inserted[key])
    assert got == want


def test_two_fields_of_the_export_are_read_alone(spark, capsys):
    history, topic = inputs(spark, data_dir("sf0.001"))
    path = f"{fresh_run_dir(spark, 'shredded-test')}/documents"
    documents.write_documents(documents.export_documents(history, topic), path)
    fields = ", ".join(f"variant_get(document, '$.{name}', 'string')" for name in ("categoria", "valor_total"))
    spark.read.parquet(path).selectExpr(fields.split(", variant")[0], "variant" + fields.split(", variant")[1]).explain()
    assert "ReadSchema: struct<document:struct<0:string,1:string>>" in capsys.readouterr().out
    assert "typed_value" in spark.read.format("binaryFile").load(path).select(F.expr("string(content)")).first()[0]


# --- topic log ------------------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_moved_topic_matches_model(spark, folder):
    path = data_dir(folder)
    want, ends = {}, {}
    for m in model.distinct_messages(model.load(path, "sales_topic")):
        partition = m["partition"] if m["key"] is None else zlib.crc32(m["key"]) % 6
        offset = ends.get(partition, 0)
        want[partition, offset] = (m["key"], m["value"], m["timestamp"].replace(tzinfo=None))
        ends[partition] = offset + 1

    def plain(value):
        return None if value is None else bytes(value)

    rows = topic_copies.move_topic_to_more_partitions(spark, path).collect()
    assert len(rows) == len(want)
    assert {(r.partition, r.offset): (plain(r.key), plain(r.value), r.timestamp) for r in rows} == want


def test_a_repeated_or_broken_write_leaves_the_topic_whole(spark):
    root = f"{fresh_run_dir(spark, 'log-test')}/topic"
    start = datetime(2026, 6, 1)
    rows = [(b"k", str(i).encode(), start + timedelta(seconds=i), i % 2) for i in range(50)]
    messages = spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp, partition int").repartition(4)
    append_messages(messages, root, 0, ["timestamp"])
    broken = messages.withColumn("value", F.when(F.col("partition") == 1, F.raise_error(F.lit("lost"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost"):
        append_messages(broken, root, 1, ["timestamp"])
    assert read_topic(spark, topic_files(root)).count() == 50
    for write in (0, 1, 1, 2):
        append_messages(messages.filter("partition = 0") if write == 1 else messages, root, write, ["timestamp"])
    got = read_topic(spark, topic_files(root)).collect()
    assert sorted((r.partition, r.offset) for r in got) == [(0, i) for i in range(75)] + [(1, i) for i in range(50)]
    assert all(int(r.value) == r.offset % 25 * 2 + r.partition for r in got)


# --- refreshes at once --------------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_concurrent_refreshes_lose_nothing(spark, folder):
    path = data_dir(folder)
    want = {r["categoria"]: (str(r["total_faturado"]), r["qtd_transacoes"], r["atualizado_em"]) for r in model.load(path, "category_summary")}
    export = [json.loads(r["document"]) for r in model.load(path, "history_docs")]
    for docs, now in ((export, refreshes.SCHEDULED_AT), (model.merged_history(path).values(), refreshes.LAST_REFRESH)):
        want |= {label: (*totals, now) for label, totals in model.revenue_by_category(docs).items()}
    got = refreshes.concurrent_summary_refreshes(spark, path).collect()
    assert {r.categoria: (str(r.total_faturado), r.qtd_transacoes, r.atualizado_em) for r in got} == want
    assert len(got) == len(want)


def test_refreshes_started_together_all_take_effect(spark):
    root = f"{fresh_run_dir(spark, 'race-test')}/table"
    now = datetime(2026, 6, 1)
    barrier, errors = threading.Barrier(4), []

    def refresh(i):
        try:
            own = spark.createDataFrame([(f"own{i}", i), ("shared", i)], "categoria string, n int").select(
                "categoria", F.col("n").cast("decimal(38,2)").alias("total_faturado"), F.col("n").cast("long").alias("qtd_transacoes")
            )
            barrier.wait()
            refreshes.refresh_summary_table(spark, own, root, now + timedelta(minutes=i))
        except Exception as error:
            errors.append(error)

    threads = [threading.Thread(target=refresh, args=(i,)) for i in range(4)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    rows = {r.categoria: r.qtd_transacoes for r in refreshes.read_summary_table(spark, root).collect()}
    assert not errors and rows == {"own0": 0, "own1": 1, "own2": 2, "own3": 3, "shared": 3}

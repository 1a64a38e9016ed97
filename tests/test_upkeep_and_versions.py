"""Store upkeep, lasting summaries, erasure, versions and purchase context
against brute-force Python on the model's tables."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import context, erasure, history, refreshes
from ledgerlake.plans.revenue import SummaryConstraintError
from ledgerlake.sources.topic import read_topic
from ledgerlake.streaming import store
from tables import data_dir
import model

FOLDERS = ["sf0.001", "odd"]
CENT = Decimal("0.01")


def plain(moment):
    """A UTC time without its time zone, as Spark returns it."""
    return None if moment is None else moment.replace(tzinfo=None)


def alert_store(path, as_of):
    store = model.alert_store(path, as_of.replace(tzinfo=timezone.utc))
    return {k: (texts, plain(expiry)) for k, (texts, expiry) in store.items()}


def messages(path):
    return [m | {"timestamp": plain(m["timestamp"])} for m in model.distinct_messages(model.load(path, "sales_topic"))]


def usable(path):
    for m in messages(path):
        obj, _ = model.decode(m["value"])
        if obj is not None:
            yield m, obj


def alert_texts(rows):
    return {
        r.alert_key: ((r.id_transacao, r.id_cliente, r.valor_total, r.categoria, r.timestamp), r.expires_at) for r in rows
    }


def test_superseded_batches_go_and_repeated_sweeps_change_nothing(spark, tmp_path):
    root = str(tmp_path)
    base = spark.createDataFrame([(1, 1), (2, 9)], "key long, value long")

    def newest(rows):
        return rows.groupBy("key").agg(F.max("value").alias("value"))

    def view():
        return sorted(map(tuple, store.merged_view(spark, base, root, newest).collect()))

    assert store.compact(spark, base, root, newest, keep=F.col("value") > 1) == -1
    assert view() == [(2, 9)]
    store.write_batch(spark.createDataFrame([(1, 5)], base.schema), f"{root}/changes", 0)
    for _ in range(2):
        assert store.compact(spark, base, root, newest, keep=F.col("value") > 5) == 0
        assert view() == [(2, 9)]
    assert store.drop_superseded(spark, root) == 1
    assert store.drop_superseded(spark, root) == 0
    assert view() == [(2, 9)]


def refreshed(table, docs, now):
    """One refresh of ``{category: (total, count, time)}``; False if a constraint is broken."""
    fresh = {k: (Decimal(total), n, now) for k, (total, n) in model.revenue_by_category(docs).items()}
    if any(len(k) > 100 or abs(v[0]) >= 10**12 for k, v in fresh.items()):
        return False
    table |= fresh
    return True


def stored_summary(path):
    return {r["categoria"]: (r["total_faturado"], r["qtd_transacoes"], r["atualizado_em"]) for r in model.load(path, "category_summary")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_refresh_builds_on_the_last(spark, folder):
    path = data_dir(folder)
    table, docs = stored_summary(path), {}
    for d in model.load(path, "history_docs"):
        docs[d["id_transacao"]] = json.loads(d["document"])
    waiting = list(usable(path))
    for day in range(15):
        now = datetime(2026, 6, 1) + timedelta(days=day)
        while waiting and waiting[0][0]["timestamp"] < now:
            obj = waiting.pop(0)[1]
            docs.setdefault(model.group_key(obj), {}).update(obj)
        refreshed(table, docs.values(), now)
    got = {r.categoria: tuple(r)[1:] for r in refreshes.summary_across_refreshes(spark, path).collect()}
    assert got == table


def test_a_store_that_breaks_constraints_keeps_its_summary(spark):
    path = data_dir("sf0.001")
    stores = defaultdict(list)
    for r in model.load(path, "staging_docs"):
        stores[r["store_id"]].append(json.loads(r["document"]))
    want = {}
    for store_id, docs in stores.items():
        table = stored_summary(path)
        done = refreshed(table, docs, datetime(2026, 6, 1, 0, 2))
        want |= {(store_id, k): (*v, done) for k, v in table.items()}
    got = {(r.store_id, r.categoria): tuple(r)[2:] for r in refreshes.summary_table_constraints(spark, path).collect()}
    assert got == want
    assert {v[-1] for v in got.values()} == {True, False}


def test_failed_refresh_raises_and_table_is_created_if_absent(spark, tmp_path):
    root, now = str(tmp_path), datetime(2026, 6, 1)
    columns = "categoria string, total_faturado decimal(38,2), qtd_transacoes bigint"
    assert refreshes.refresh_summary_table(spark, spark.createDataFrame([("a", Decimal(1), 1)], columns), root, now)
    for bad in (("b" * 101, Decimal(1), 1), ("b", Decimal(10**12), 1), ("b", None, 1)):
        with pytest.raises(SummaryConstraintError):
            refreshes.refresh_summary_table(spark, spark.createDataFrame([("a", Decimal(2), 1), bad], columns), root, now)
    assert not refreshes.refresh_summary_table(spark, spark.createDataFrame([], columns), root, now)
    assert [tuple(r) for r in refreshes.read_summary_table(spark, root).collect()] == [("a", Decimal("1.00"), 1, now)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_version_of_a_transaction(spark, folder):
    path = data_dir(folder)
    docs, versions = {}, defaultdict(list)

    def step(key, fields, at):
        doc = docs.setdefault(key, {})
        doc.update(fields)
        amount, name = doc.get("valor_total"), doc.get("categoria")
        state = (float(amount) if model.is_number(amount) else None, name if isinstance(name, str) else None)
        if not versions[key] or versions[key][-1][0] != state:
            versions[key].append((state, at))

    for d in model.load(path, "history_docs"):
        step(d["id_transacao"], json.loads(d["document"]), None)
    for m, obj in usable(path):
        step(model.group_key(obj), obj, m["timestamp"])
    want = {}
    for key, found in versions.items():
        ends = [at for _, at in found[1:]] + [None]
        want |= {(key, n): (*state, at, end) for n, ((state, at), end) in enumerate(zip(found, ends, strict=True), 1)}
    got = {(r.id_transacao, r.version): tuple(r)[2:] for r in history.transaction_versions(spark, path).collect()}
    assert got == {k: v for k, v in want.items() if k[0] is not None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_sales(spark, folder):
    path = data_dir(folder)
    units, revenue, buyers = defaultdict(int), defaultdict(Decimal), defaultdict(set)
    for key, doc in model.merged_history(path).items():
        for item in doc.get("itens") if isinstance(doc.get("itens"), list) else []:
            if not isinstance(item, dict) or not isinstance(item.get("sku"), str):
                continue
            n, price = item.get("qtd"), item.get("preco")
            if model.is_number(n) and n == int(n) and model.is_number(price):
                units[item["sku"]] += int(n)
                revenue[item["sku"]] += int(n) * Decimal(repr(price))
                buyers[item["sku"]].add(key)
    got = {r.sku: tuple(r)[1:] for r in history.product_sales(spark, path).collect()}
    assert got == {k: (units[k], revenue[k].quantize(CENT, ROUND_HALF_UP), len(buyers[k])) for k in units}


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchases_in_the_thirty_days_before(spark, folder):
    path = data_dir(folder)
    bought = defaultdict(list)
    for key, (customer, amount, _, at) in model.current_transactions(path).items():
        if customer is not None and at is not None:
            bought[customer].append((at.replace(tzinfo=None), key, amount))
    want = {}
    for rows in bought.values():
        for at, key, amount in rows:
            if amount is not None and amount > 500:
                prior = [(t, a) for t, _, a in rows if at - timedelta(days=30) <= t < at]
                amounts = [a for _, a in prior if a is not None]
                mean = pytest.approx(sum(amounts) / len(amounts)) if amounts else None
                want[key] = (len(prior), mean, max(amounts, default=None), max((t for t, _ in prior), default=None))
    got = {r.id_transacao: tuple(r)[4:] for r in context.high_value_purchase_context(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_erasure_finds_every_record_and_keeps_the_rest(spark, folder, monkeypatch, tmp_path):
    path = data_dir(folder)
    monkeypatch.setattr(erasure, "fresh_run_dir", lambda *_: str(tmp_path))

    def named(obj):
        v = obj.get("id_cliente")
        return (model.is_number(v) and v == 4242) or (isinstance(v, str) and v.strip() == "4242")

    docs = [(d["doc_id"], d["id_transacao"], json.loads(d["document"])) for d in model.load(path, "history_docs")]
    ids = {key for _, key, doc in docs if named(doc)} | {model.group_key(obj) for _, obj in usable(path) if named(obj)}
    ids -= {None}
    want = {("history", doc_id) for doc_id, key, doc in docs if named(doc) or key in ids}
    topic = model.load(path, "sales_topic")
    for m in topic:
        obj, _ = model.decode(m["value"])
        if m["key"] == b"4242" or (obj is not None and (named(obj) or model.group_key(obj) in ids)):
            want.add(("topic", f"{m['partition']}:{m['offset']}"))
    for r in model.load(path, "alert_keyspace"):
        if r["id_cliente"].strip() == "4242" or r["id_transacao"] in ids:
            want.add(("alerts", r["alert_key"]))
    got = [tuple(r) for r in erasure.erase_customer_data(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    left = read_topic(spark, f"{tmp_path}/topic").count()
    assert left == sum(("topic", f"{m['partition']}:{m['offset']}") not in want for m in topic)

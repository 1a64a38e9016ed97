"""Purchase comparisons, SQL over the stores, expiry events and refreshes on the clock, against brute-force versions."""

from __future__ import annotations

import json
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

import model
from ledgerlake.plans import customers, history, purchases, refreshes, sql_stores
from ledgerlake.session import fresh_run_dir
from ledgerlake.sources.stores import read_category_summary, table_path
from ledgerlake.sources.topic import TOPIC_SCHEMA, read_topic, read_topic_stream
from tables import data_dir

FOLDERS = ["sf0.001", "odd"]
AS_OF = datetime(2026, 6, 15)


# --- purchases ----------------------------------------------------------------------


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.01"])
def test_double_charges_match_model(spark, folder):
    path = data_dir(folder)
    groups = defaultdict(list)
    for key, (customer, amount, _, moment) in model.current_transactions(path).items():
        if customer is not None and moment is not None and amount is not None and amount > 0:
            groups[customer, amount].append((moment.replace(tzinfo=None), key))
    want = set()
    for (customer, amount), rows in groups.items():
        rows.sort()
        for (before, previous), (moment, key) in zip(rows, rows[1:]):
            if moment - before <= timedelta(minutes=10):
                want.add((key, customer, amount, moment, previous, before))
    assert {tuple(r) for r in purchases.double_charges(spark, path).collect()} == want


def alerting_text(text):
    obj, _ = model.parse_object(text)
    amount = None if obj is None else model.lenient_amount(obj)
    return obj if amount is not None and amount > model.THRESHOLD else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_outcomes_match_model(spark, folder):
    path = data_dir(folder)
    keys = {r["alert_key"] for r in model.load(path, "alert_keyspace")}
    texts = [r["document"] for r in model.load(path, "history_docs")]
    texts += [m["value"].decode("utf-8", "replace") for m in model.load(path, "sales_topic") if m["value"] is not None]
    for obj in filter(None, map(alerting_text, texts)):
        keys.add(f"fraude:{obj.get('id_transacao', 'desconhecido')}")
    want = defaultdict(Counter)
    for key, doc in model.merged_history(path).items():
        if key is not None:
            category = doc.get("categoria") if isinstance(doc.get("categoria"), str) else None
            want[category, f"fraude:{key}" in keys].update(["all", json.dumps(doc.get("status"))])
    got = {(r.categoria, r.alerted): r for r in purchases.alert_outcomes(spark, path).collect()}
    assert set(got) == set(want)
    for key, counts in want.items():
        bad = counts['"cancelada"'], counts['"estornada"']
        assert tuple(got[key])[2:] == (counts["all"], *bad, pytest.approx(sum(bad) / counts["all"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_bought_together_match_model(spark, folder):
    path = data_dir(folder)
    together, baskets = defaultdict(Counter), Counter()
    for doc in model.merged_history(path).values():
        items = doc.get("itens") if isinstance(doc.get("itens"), list) else []
        skus = {
            i["sku"]
            for i in items
            if isinstance(i, dict) and isinstance(i.get("sku"), str) and all(model.is_number(i.get(n)) for n in ("qtd", "preco")) and i["qtd"] == int(i["qtd"])
        }
        baskets.update(skus)
        for sku, other in permutations(skus, 2):
            together[sku][other] += 1
    want = {
        (sku, rank, other, n, baskets[sku])
        for sku, others in together.items()
        for rank, (other, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:5], 1)
    }
    assert {tuple(r) for r in purchases.products_bought_together(spark, path).collect()} == want


def made_up_topic(spark, payloads):
    """A landed topic with these made-up payloads and no history; returns its folder."""
    folder = fresh_run_dir(spark, "made-up-topic")
    start = datetime(2026, 6, 2, 10)
    rows = [(None, json.dumps(p).encode(), "vendas_raw", 0, i, start + timedelta(seconds=i), 1) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(table_path(folder, "sales_topic"))
    spark.createDataFrame([], "doc_id string, id_transacao string, document string").write.parquet(table_path(folder, "history_docs"))
    return folder


def test_huge_quantities_are_sold_like_others(spark):
    items = [{"sku": "A", "qtd": 10**13, "preco": 2.5}, {"sku": "A", "qtd": 1, "preco": 0.01}, {"sku": "B", "qtd": 1.5, "preco": 1}]
    folder = made_up_topic(spark, [{"id_transacao": "x", "itens": items}])
    (row,) = history.product_sales(spark, folder).collect()
    assert (row.sku, row.units, str(row.revenue), row.transactions) == ("A", 10**13 + 1, "25000000000000.01", 1)


# --- SQL -------------------------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_stores_in_sql_match_model(spark, folder):
    path = data_dir(folder)
    stored = {r["categoria"]: r["total_faturado"] for r in model.load(path, "category_summary")}
    documents = model.revenue_by_category(json.loads(r["document"]) for r in model.load(path, "history_docs"))
    alerts = Counter(
        "Desconhecida" if r["categoria"] in ("", "None") else r["categoria"]
        for r in model.load(path, "alert_keyspace")
        if r["expires_at"].replace(tzinfo=None) > datetime(2026, 6, 1, 12)
    )
    want = {(c, stored.get(c), documents.get(c, (0, 0))[1], alerts[c]) for c in {*stored, *documents, *alerts}}
    assert {tuple(r) for r in sql_stores.sql_store_overview(spark, path).collect()} == want
    ranked = spark.sql("SELECT * FROM faturamento_por_categoria ORDER BY total_faturado DESC").collect()
    assert [r.total_faturado for r in ranked] == sorted(stored.values(), reverse=True)


# --- expiry ----------------------------------------------------------------------------------


def expected_expiries(path):
    """Each alert's life followed message by message."""
    live, events = {}, set()
    for r in model.load(path, "alert_keyspace"):
        live[r["alert_key"]] = (r["expires_at"].replace(tzinfo=None), r["id_cliente"], r["valor_total"], r["categoria"], None, 0)
    for m in model.distinct_messages(model.load(path, "sales_topic")):
        obj = None if m["value"] is None else alerting_text(m["value"].decode("utf-8", "replace"))
        if obj is None:
            continue
        key, moment = f"fraude:{obj.get('id_transacao', 'desconhecido')}", m["timestamp"].replace(tzinfo=None)
        raised, renewals = moment, 0
        if key in live:
            if moment < live[key][0]:
                raised, renewals = live[key][4], live[key][5] + 1
            else:
                events.add((key, *live[key]))
        texts = (str(obj.get(n, "")) for n in ("id_cliente", "valor_total", "categoria"))
        live[key] = (moment + timedelta(hours=24), *texts, raised, renewals)
    return events | {(key, *alert) for key, alert in live.items() if alert[0] <= AS_OF}


# --- refreshes on the clock ----------------------------------------------------------------------


@pytest.mark.parametrize("folder", FOLDERS)
def test_logged_refreshes_match_model(spark, folder):
    path = data_dir(folder)
    docs = {r["id_transacao"]: json.loads(r["document"]) for r in model.load(path, "history_docs")}
    messages = model.distinct_messages(model.load(path, "sales_topic"))
    log = refreshes.refresh_every_two_minutes(spark, path).persist()
    counts = {r.refreshed_at: r["count"] for r in log.groupBy("refreshed_at").count().collect()}
    due = [datetime(2026, 6, 1) + timedelta(minutes=2 * i) for i in range(14 * 720 + 1)]
    ran = [r for r in due if not datetime(2026, 6, 8, 3) <= r < datetime(2026, 6, 8, 9)]
    assert set(counts) <= set(ran)
    checked = {ran[0], *ran[1::1500], datetime(2026, 6, 8, 2, 58), datetime(2026, 6, 8, 9), ran[-1]}
    at = 0
    for moment in sorted(checked):
        while at < len(messages) and messages[at]["timestamp"].replace(tzinfo=None) < moment:
            obj, _ = model.decode(messages[at]["value"])
            if obj is not None:
                docs.setdefault(model.group_key(obj), {}).update({k: v for k, v in obj.items() if k != "id_transacao"})
            at += 1
        want = model.revenue_by_category(docs.values())
        if any(len(label) > 100 or abs(float(total)) >= 10**12 for label, (total, _) in want.items()):
            want = {}
        got = log.filter(F.col("refreshed_at") == F.lit(str(moment)).cast("timestamp")).collect()
        assert {r.categoria: (str(r.total_faturado), r.qtd_transacoes) for r in got} == want, moment
    log.unpersist()


def test_the_clock_refreshes_an_idle_table(spark):
    run = fresh_run_dir(spark, "clock-test")
    root = f"{run}/table"
    refreshes.load_summary_table(read_category_summary(spark, table_path(data_dir("sf0.001"), "category_summary")), root)
    fresh = spark.createDataFrame([("Moda", 5)], "categoria string, qtd_transacoes long").withColumn("total_faturado", F.lit(1).cast("decimal(38,2)"))
    query = refreshes.refresh_on_clock(spark, lambda: fresh, root, f"{run}/checkpoint", "1 second")
    moments = set()
    try:
        end = time.monotonic() + 60
        while len(moments) < 3 and time.monotonic() < end:
            time.sleep(1)
            moments |= {r.atualizado_em for r in refreshes.read_summary_table(spark, root).filter("categoria = 'Moda'").collect()}
    finally:
        query.stop()
    assert len(moments) >= 3 and query.exception() is None

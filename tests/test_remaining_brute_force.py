"""Remaining reports against brute-force Python on the model's tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from ledgerlake.functions.text import OFFICIAL_CATEGORIES, canonical_text
from ledgerlake.plans import customers, history, revenue, topic_health
from tables import data_dir
import model

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_counts(spark, folder):
    path = data_dir(folder)
    rows = model.load(path, "sales_topic")
    messages = model.distinct_messages(rows)
    usable = sum(1 for m in messages if model.decode(m["value"])[0] is not None)
    merged = model.merged_history(path)
    cats = {json.dumps(d.get("categoria")) for d in merged.values()}
    r = topic_health.ingest_counts(spark, path).first()
    assert (r.landed_rows, r.messages, r.usable, r.rejected, r.documents, r.categories) == (
        len(rows), len(messages), usable, len(messages) - usable, len(merged), len(cats)
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_reasons_by_partition(spark, folder):
    path = data_dir(folder)
    per_partition = Counter()
    counts, keyed = Counter(), Counter()
    for m in model.distinct_messages(model.load(path, "sales_topic")):
        per_partition[m["partition"]] += 1
        _, reason = model.decode(m["value"])
        if reason:
            counts[(m["partition"], reason)] += 1
            keyed[(m["partition"], reason)] += m["key"] is not None
    got = {(r.partition, r.reason): (r.messages, r.share, r.keyed) for r in topic_health.reject_reasons_by_partition(spark, path).collect()}
    assert got == {k: (n, n / per_partition[k[0]], keyed[k]) for k, n in counts.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_stale_summary_categories(spark, folder):
    path = data_dir(folder)
    labels = set()
    for doc in model.merged_history(path).values():
        c = doc.get("categoria")
        labels.add("Desconhecida" if c is None else c if isinstance(c, str) else json.dumps(c))
    as_of = datetime(2026, 6, 15)
    want = {
        r["categoria"]: math.floor((as_of - r["atualizado_em"]).total_seconds() / 86400)
        for r in model.load(path, "category_summary")
        if r["categoria"] not in labels
    }
    got = {r.categoria: r.days_stale for r in history.stale_summary_categories(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_coupon_revenue(spark, folder):
    path = data_dir(folder)
    groups = defaultdict(lambda: [0, 0.0])
    per_cat = Counter()
    for key, doc in model.merged_history(path).items():
        if key is None:
            continue
        cupom = doc.get("cupom") if isinstance(doc.get("cupom"), str) else None
        cat = doc.get("categoria") if isinstance(doc.get("categoria"), str) else None
        a = doc.get("valor_total")
        g = groups[(cupom, cat)]
        g[0] += 1
        g[1] += float(a) if model.is_number(a) else 0.0
        per_cat[cat] += 1
    got = {(r.cupom, r.categoria): (r.transactions, r.revenue, r.coupon_share) for r in history.coupon_revenue(spark, path).collect()}
    assert set(got) == set(groups)
    for k, (n, total) in groups.items():
        assert got[k][0] == n and math.isclose(got[k][1], total, abs_tol=1e-6)
        assert math.isclose(got[k][2], n / per_cat[k[1]], rel_tol=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_views_of_transactions(spark, folder):
    path = data_dir(folder)
    tx = list(model.current_transactions(path).values())
    official = {canonical_text(c): c for c in OFFICIAL_CATEGORIES}
    canon = defaultdict(lambda: [0.0, 0])
    share = defaultdict(lambda: [0, 0, 0.0])
    for c, a, cat, ts in tx:
        name = None if cat is None else official.get(canonical_text(cat), canonical_text(cat))
        canon[name][0] += a or 0.0
        canon[name][1] += 1
        if a is not None:
            s = share[cat]
            s[0] += 1
            s[1] += a > 500
            s[2] += a if a > 500 else 0.0
    got = {r.categoria: (r.revenue, r.transactions) for r in history.canonical_revenue_by_category(spark, path).collect()}
    assert set(got) == set(canon)
    for k, (total, n) in canon.items():
        assert got[k][1] == n and math.isclose(got[k][0], total, abs_tol=1e-6)
    got_share = {r.categoria: (r.transactions, r.high_value, r.revenue_high) for r in revenue.high_value_share_by_category(spark, path).collect()}
    assert set(got_share) == set(share)
    for k, (n, h, total) in share.items():
        assert got_share[k][:2] == (n, h) and math.isclose(got_share[k][2], total, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_customers(spark, folder):
    path = data_dir(folder)
    per = defaultdict(lambda: [0.0, 0])
    for c, a, cat, ts in model.current_transactions(path).values():
        if c is not None:
            per[c][0] += a or 0.0
            per[c][1] += 1
    order = sorted(per, key=lambda c: (-per[c][0], c))[:10]
    got = [(r.rank, r.id_cliente, r.transactions) for r in customers.top_customers_by_revenue(spark, path).orderBy("rank").collect()]
    assert got == [(i + 1, c, per[c][1]) for i, c in enumerate(order)]

"""Topic-health and correction queries against brute-force Python."""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tables import data_dir
from ledgerlake.plans import customers, history, topic_health
import model

FOLDERS = ["sf0.001", "odd"]


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def _usable(folder):
    for m in model.distinct_messages(model.load(folder, "sales_topic")):
        obj, _ = model.decode(m["value"])
        if obj is not None:
            yield m, obj


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_catalog(spark, folder):
    path = data_dir(folder)
    want = {}
    for m, obj in _usable(path):
        for k, v in obj.items():
            n, first = want.get((k, _kind(v)), (0, m["timestamp"]))
            want[(k, _kind(v))] = (n + 1, min(first, m["timestamp"]))
    want = {k: (n, t.replace(tzinfo=None)) for k, (n, t) in want.items()}
    got = {(r.field, r.json_type): (r.messages, r.first_seen) for r in topic_health.field_catalog(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_type_anomalies(spark, folder):
    path = data_dir(folder)
    want = {}
    for m, obj in _usable(path):
        if "valor_total" not in obj or _kind(obj["valor_total"]) == "number":
            continue
        v = obj["valor_total"]
        reads = isinstance(v, bool) or (isinstance(v, str) and _reads(v))
        ident = obj.get("id_transacao") if isinstance(obj.get("id_transacao"), str) else None
        want[(m["partition"], m["offset"])] = (ident, _kind(v), v, reads)
    got = {
        (r.partition, r.offset): (r.id_transacao, r.json_type, json.loads(r.raw_json), r.reads_as_number)
        for r in topic_health.amount_type_anomalies(spark, path).collect()
    }
    assert got == want


def _reads(text):
    try:
        float(text)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("folder", FOLDERS)
def test_replayed_messages(spark, folder):
    path = data_dir(folder)
    groups = defaultdict(list)
    for m in model.distinct_messages(model.load(path, "sales_topic")):
        if m["value"] is not None:
            groups[m["value"]].append(m)
    want = {}
    for value, ms in groups.items():
        if len(ms) < 2:
            continue
        first = ms[0]
        obj, _ = model.decode(value)
        ident = obj.get("id_transacao") if obj is not None and isinstance(obj.get("id_transacao"), str) else None
        want[(first["partition"], first["offset"])] = (
            len(ms),
            len({m["partition"] for m in ms}),
            min(m["timestamp"] for m in ms).replace(tzinfo=None),
            max(m["timestamp"] for m in ms).replace(tzinfo=None),
            ident,
        )
    got = {
        (r.first_partition, r.first_offset): (r.copies, r.partitions, r.first_timestamp, r.last_timestamp, r.id_transacao)
        for r in topic_health.replayed_messages(spark, path).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_messages(spark, folder):
    path = data_dir(folder)
    want = {}
    for m, obj in _usable(path):
        et = model.instant(obj.get("timestamp"))
        if et is None:
            continue
        lag = (m["timestamp"] - et).total_seconds()
        if lag > 3600:
            ident = obj.get("id_transacao") if isinstance(obj.get("id_transacao"), str) else None
            want[(m["partition"], m["offset"])] = (ident, math.floor(lag))
    got = {(r.partition, r.offset): (r.id_transacao, r.lag_seconds) for r in topic_health.late_messages(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_partition_routing(spark, folder):
    path = data_dir(folder)
    want = {}
    for m in model.distinct_messages(model.load(path, "sales_topic")):
        if m["key"] is None:
            continue
        expected = zlib.crc32(m["key"]) % 3
        obj, _ = model.decode(m["value"])
        if obj is None:
            customer_ok = None
        else:
            c = obj.get("id_cliente")
            text = str(c) if isinstance(c, int) and not isinstance(c, bool) else (c if isinstance(c, str) else None)
            customer_ok = text is not None and text == m["key"].decode("utf-8", errors="replace")
        if m["partition"] != expected or customer_ok is False:
            want[(m["partition"], m["offset"])] = (expected, m["partition"] == expected, customer_ok)
    got = {
        (r.partition, r.offset): (r.expected_partition, r.partition_ok, r.customer_ok)
        for r in topic_health.partition_routing_check(spark, path).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrections(spark, folder):
    path = data_dir(folder)
    first, final = {}, {}
    for d in model.load(path, "history_docs"):
        if d["id_transacao"] is None:
            continue
        doc = json.loads(d["document"])
        for f in ("valor_total", "categoria"):
            if f in doc:
                first[(d["id_transacao"], f)] = doc[f]
                final[(d["id_transacao"], f)] = doc[f]
    for m, obj in _usable(path):
        key = model.group_key(obj)
        if key is None:
            continue
        for f in ("valor_total", "categoria"):
            if f in obj:
                first.setdefault((key, f), obj[f])
                final[(key, f)] = obj[f]

    def same(a, b):
        if _kind(a) != _kind(b):
            return False
        if _kind(a) == "number":
            return Decimal(repr(a)) == Decimal(repr(b))
        return a == b

    want = {k: (first[k], final[k]) for k in first if not same(first[k], final[k])}
    got = {
        (r.id_transacao, r.field): (json.loads(r.first_json), json.loads(r.final_json))
        for r in history.corrected_transactions(spark, path).collect()
    }
    assert got == want

    def totals(values):
        sums = defaultdict(Decimal)
        per = defaultdict(dict)
        for (ident, f), v in values.items():
            per[ident][f] = v
        for ident, fields in per.items():
            cat = fields.get("categoria")
            cat = cat if isinstance(cat, str) else None
            a = fields.get("valor_total")
            sums[cat] += Decimal(repr(a)) if _kind(a) == "number" and not isinstance(a, bool) else Decimal(0)
        return sums

    ids = {ident for ident, _ in first} | {ident for ident, _ in final}
    base = {(i, "categoria"): None for i in ids}
    sf, sl = totals({**base, **first}), totals({**base, **final})
    q = Decimal("0.001")
    want_shift = {}
    for cat in set(sf) | set(sl):
        a = sf.get(cat, Decimal(0)).quantize(q, rounding=ROUND_HALF_UP)
        b = sl.get(cat, Decimal(0)).quantize(q, rounding=ROUND_HALF_UP)
        want_shift[cat] = (a, b, b - a)
    got_shift = {
        r.categoria: (r.revenue_first, r.revenue_final, r.delta)
        for r in history.revenue_shift_from_corrections(spark, path).collect()
    }
    assert got_shift == want_shift


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_profile_and_affinity(spark, folder):
    path = data_dir(folder)
    rows = defaultdict(list)
    for c, a, cat, ts in model.current_transactions(path).values():
        if c is not None:
            rows[c].append((a, cat, ts))
    got = {r.id_cliente: r for r in customers.customer_spend_profile(spark, path).collect()}
    assert set(got) == set(rows)
    for c, items in rows.items():
        amounts = [a for a, _, _ in items if a is not None]
        r = got[c]
        assert r.transactions == len(items)
        assert math.isclose(r.revenue, sum(amounts), rel_tol=1e-9, abs_tol=1e-9)
        assert r.high_value == sum(1 for a in amounts if a > 500)
        assert r.categories == len({cat for _, cat, _ in items if cat is not None})
    affinity = {r.id_cliente: (r.categoria, r.transactions) for r in customers.customer_category_affinity(spark, path).collect()}
    for c, items in rows.items():
        counts = Counter(cat for _, cat, _ in items if cat is not None)
        if counts:
            best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
            assert affinity[c] == best

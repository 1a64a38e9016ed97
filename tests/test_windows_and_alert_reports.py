"""Event-time window streams and alert reports against brute-force Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tables import data_dir
from ledgerlake.plans import customers, history
import model

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def sales():
    """First usable message per string id: (customer, amount, category, event_time)."""
    seen = {}
    for m in model.distinct_messages(model.load(data_dir(FOLDER), "sales_topic")):
        obj, _ = model.decode(m["value"])
        if obj is None or not isinstance(obj.get("id_transacao"), str) or obj["id_transacao"] in seen:
            continue
        c = obj.get("id_cliente")
        cust = c if isinstance(c, int) and not isinstance(c, bool) else None
        a = obj.get("valor_total")
        amount = float(a) if model.is_number(a) else None
        cat = obj.get("categoria") if isinstance(obj.get("categoria"), str) else None
        ts = model.instant(obj.get("timestamp"))
        seen[obj["id_transacao"]] = (cust, amount, cat, ts.replace(tzinfo=None) if ts else None)
    return list(seen.values())


@pytest.fixture(scope="module")
def alert_msgs():
    out = []
    for m in model.distinct_messages(model.load(data_dir(FOLDER), "sales_topic")):
        obj, _ = model.decode(m["value"], lenient=True)
        if obj is None:
            continue
        amount = model.lenient_amount(obj)
        if amount is None or math.isnan(amount) or not amount > 500:
            continue
        out.append((m, obj, amount))
    return out


def test_cohorts_and_pairs(spark):
    path = data_dir(FOLDER)
    tx = [v for v in model.current_transactions(path).values() if v[0] is not None]
    weeks = defaultdict(set)
    for c, a, cat, ts in tx:
        if ts is not None:
            day = ts.date()
            weeks[c].add(day - timedelta(days=day.weekday()))
    cohort = {c: min(ws) for c, ws in weeks.items()}
    sizes = Counter(cohort.values())
    active = Counter((cohort[c], (w - cohort[c]).days // 7) for c, ws in weeks.items() for w in ws)
    want = {k: (sizes[k[0]], n) for k, n in active.items()}
    got = {
        (r.cohort_week, r.week_offset): (r.cohort_size, r.active_customers)
        for r in customers.weekly_cohort_retention(spark, path).collect()
    }
    assert got == want

    cats = defaultdict(set)
    for c, a, cat, ts in tx:
        if cat is not None:
            cats[c].add(cat)
    single = Counter(x for s in cats.values() for x in s)
    pairs = Counter((x, y) for s in cats.values() for x in s for y in s if x < y)
    total = len(cats)
    got_pairs = {(r.cat_a, r.cat_b): (r.customers, r.lift) for r in customers.category_pair_cooccurrence(spark, path).collect()}
    assert set(got_pairs) == set(pairs)
    for (x, y), n in pairs.items():
        assert got_pairs[(x, y)][0] == n
        assert math.isclose(got_pairs[(x, y)][1], n * total / (single[x] * single[y]), rel_tol=1e-9)


def test_spelling_variants_fold_case_accents_and_space(spark):
    rows = history.category_spelling_variants(spark, data_dir("sf0.01")).collect()
    by_canonical = defaultdict(set)
    for r in rows:
        by_canonical[r.canonical].add(r.spelling)
        assert r.canonical == r.canonical.strip().lower()
    for r in rows:
        assert r.variants == len(by_canonical[r.canonical])
    for spellings in by_canonical.values():
        # '&' and 'e' are different words, so they never share a canonical form.
        assert not ({s for s in spellings if "&" in s} and {s for s in spellings if "&" not in s})


def test_canonical_form_laws():
    from ledgerlake.functions.text import canonical_text

    assert canonical_text("  ELETRÔNICOS\t") == canonical_text("eletronicos") == "eletronicos"
    assert canonical_text("Eletro\u0302nicos") == canonical_text("Eletrônicos")
    assert canonical_text("Casa  e   Cozinha") == "casa e cozinha"
    assert canonical_text("Casa & Cozinha") != canonical_text("Casa e Cozinha")

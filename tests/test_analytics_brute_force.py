"""Analytics over merged transactions against brute-force Python on the model's table."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tables import data_dir
from ledgerlake.plans import customers, distribution, revenue
import model

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tx():
    """{id: (customer, amount, category, event_time naive UTC)} from the model."""
    out = {}
    for k, (c, a, cat, ts) in model.current_transactions(data_dir(FOLDER)).items():
        out[k] = (c, a, cat, ts.replace(tzinfo=None) if ts else None)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_purchase_gaps(spark, tx):
    times = defaultdict(list)
    for k, (c, _, _, ts) in tx.items():
        if c is not None and ts is not None:
            times[c].append(ts)
    want = {}
    for c, ts in times.items():
        if len(ts) < 2:
            continue
        ts.sort()
        gaps = sorted((b - a).total_seconds() for a, b in zip(ts, ts[1:]))
        g = len(gaps)
        want[c] = (g, gaps[0], gaps[math.ceil(g / 2) - 1], (ts[-1] - ts[0]).total_seconds() / g, gaps[-1])
    got = {
        r.id_cliente: (r.gaps, r.min_gap_seconds, r.median_gap_seconds, r.avg_gap_seconds, r.max_gap_seconds)
        for r in customers.purchase_gaps_per_customer(spark, data_dir(FOLDER)).collect()
    }
    assert set(got) == set(want)
    for c, w in want.items():
        assert got[c][0] == w[0] and all(_close(x, y) for x, y in zip(got[c][1:], w[1:])), c


def test_high_value_streaks(spark, tx):
    rows = defaultdict(list)
    for k, (c, a, _, ts) in tx.items():
        if c is not None and ts is not None:
            rows[c].append((ts, k, a))
    want = {}
    for c, items in rows.items():
        items.sort()
        best, best_start, runs, cur, cur_start = 0, None, 0, 0, None
        for ts, _, a in items:
            if a is not None and a > 500:
                if cur == 0:
                    runs, cur_start = runs + 1, ts
                cur += 1
                if cur > best:
                    best, best_start = cur, cur_start
            else:
                cur = 0
        if runs:
            want[c] = (best, best_start, runs)
    got = {
        r.id_cliente: (r.longest_streak, r.streak_start, r.streaks)
        for r in customers.high_value_streaks(spark, data_dir(FOLDER)).collect()
    }
    assert got == want


def test_exact_quantiles(spark, tx):
    groups = defaultdict(list)
    for c, a, cat, ts in tx.values():
        if a is not None:
            groups[cat].append(a)
    want = {}
    for cat, xs in groups.items():
        xs.sort()
        n = len(xs)
        want[cat] = (n, *(xs[math.ceil(q * n) - 1] for q in (0.5, 0.9, 0.99)), xs[0], xs[-1])
    got = {
        r.categoria: (r.n, r.p50, r.p90, r.p99, r.min_amount, r.max_amount)
        for r in distribution.exact_amount_quantiles(spark, data_dir(FOLDER)).collect()
    }
    assert got == want


def test_approx_quantiles_within_rank_error(spark, tx):
    groups = defaultdict(list)
    for c, a, cat, ts in tx.values():
        if a is not None:
            groups[cat].append(a)
    for r in distribution.approx_amount_quantiles(spark, data_dir(FOLDER)).collect():
        xs = sorted(groups[r.categoria])
        n = len(xs)
        lo, hi = (r.q - 0.01) * n, (r.q + 0.01) * n
        if math.ceil(lo) > math.floor(hi):
            # No rank fits the window in so small a group; nothing to check.
            continue
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert ranks and any(lo <= k <= hi for k in ranks), (r.categoria, r.q, n)


def test_threshold_for_target_share(spark, tx):
    groups = defaultdict(list)
    for c, a, cat, ts in tx.values():
        if a is not None:
            groups[("category", cat)].append(a)
            groups[("all", None)].append(a)
    want = {}
    for key, xs in groups.items():
        n = len(xs)
        best = min(a for a in xs if sum(1 for x in xs if x > a) <= 0.15 * n)
        above = sum(1 for x in xs if x > best)
        want[key] = (n, best, above / n)
    got = {
        (r.scope, r.categoria): (r.n, r.threshold, r.share_above)
        for r in distribution.alert_threshold_for_target_share(spark, data_dir(FOLDER)).collect()
    }
    assert got == want


def test_rfm_scores(spark, tx):
    as_of = datetime(2026, 6, 15)
    per = {}
    for c, a, cat, ts in tx.values():
        if c is None or ts is None:
            continue
        last, f, m = per.get(c, (ts, 0, 0.0))
        per[c] = (max(last, ts), f + 1, m + (a or 0.0))
    n = len(per)

    def scores(key, reverse):
        order = sorted(per, key=lambda c: (key(c), c) if not reverse else (-key(c), c))
        return {c: 1 + (5 * i) // n for i, c in enumerate(order)}

    rec = {c: math.floor((as_of - v[0]).total_seconds() / 86400) for c, v in per.items()}
    r = scores(lambda c: rec[c], True)
    f = scores(lambda c: per[c][1], False)
    m = scores(lambda c: per[c][2], False)
    got = {row.id_cliente: row.segment for row in customers.rfm_segments(spark, data_dir(FOLDER)).collect()}
    assert got == {c: f"{r[c]}{f[c]}{m[c]}" for c in per}


def test_new_vs_returning(spark, tx):
    days = defaultdict(set)
    count = defaultdict(int)
    first = {}
    for c, a, cat, ts in tx.values():
        if c is None or ts is None:
            continue
        d = ts.date()
        days[d].add(c)
        count[d] += 1
        first[c] = min(first.get(c, d), d)
    want = {
        d: (sum(1 for c in cs if first[c] == d), sum(1 for c in cs if first[c] < d), count[d])
        for d, cs in days.items()
    }
    got = {
        r.day: (r.new_customers, r.returning_customers, r.transactions)
        for r in customers.new_vs_returning_daily(spark, data_dir(FOLDER)).collect()
    }
    assert got == want


def test_rollup_levels_add_up(spark):
    rows = revenue.revenue_rollup_day_category(spark, data_dir(FOLDER)).collect()
    total = [r for r in rows if r.level == "all"]
    days = [r for r in rows if r.level == "day"]
    cells = [r for r in rows if r.level == "day_category"]
    assert len(total) == 1
    assert total[0].transactions == sum(r.transactions for r in days) == sum(r.transactions for r in cells)
    assert math.isclose(total[0].revenue, sum(r.revenue for r in cells), rel_tol=1e-9)

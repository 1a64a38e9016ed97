"""Daily revenue, the models and the fan-out of one topic to two jobs."""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

import model
from ledgerlake.operators.alerts import live_alerts
from ledgerlake.plans import revenue
from ledgerlake.session import fresh_run_dir
from ledgerlake.sources.stores import  table_path
from ledgerlake.sources.topic import TOPIC_SCHEMA, read_topic
from ledgerlake.streaming import jobs
from tables import data_dir


def made_up_sales(spark, history, topic):
    """Tables with these made-up sales: ``(id, customer, amount, category, day)`` in the history and on the topic."""
    folder = fresh_run_dir(spark, "made-up-sales")

    def text(sale):
        key, customer, amount, category, day = sale
        moment = f"{day.isoformat()}T12:00:00Z"
        return json.dumps({"id_transacao": key, "id_cliente": customer, "valor_total": amount, "categoria": category, "timestamp": moment})

    docs = [(f"{i:024x}", sale[0], text(sale)) for i, sale in enumerate(history)]
    spark.createDataFrame(docs, "doc_id string, id_transacao string, document string").write.parquet(table_path(folder, "history_docs"))
    rows = [(None, text(sale).encode(), "vendas_raw", 0, i, datetime(2026, 6, 2) + timedelta(seconds=i), 1) for i, sale in enumerate(topic)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(table_path(folder, "sales_topic"))
    return folder


# --- revenue by day -------------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_and_cumulative_revenue_match_model(spark, folder):
    path = data_dir(folder)
    groups = defaultdict(list)
    for _, amount, category, moment in model.current_transactions(path).values():
        if moment is not None:
            groups[moment.date(), category].append(amount)
    got = {(r.day, r.categoria): tuple(r)[2:] for r in revenue.daily_revenue_by_category(spark, path).collect()}
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        known = [a for a in amounts if a is not None]
        assert got[key] == (pytest.approx(math.fsum(known)), len(amounts), sum(a > 500 for a in known))
    rows = revenue.cumulative_revenue_by_category(spark, path).collect()
    assert len(rows) == sum(category is not None for _, category in groups)
    for r in rows:
        until = [a for (day, c), amounts in groups.items() if c == r.categoria and day <= r.day for a in amounts if a is not None]
        assert r.cumulative_revenue == pytest.approx(math.fsum(until))


# --- models ---------------------------------------------------------------------------


# --- fan-out ----------------------------------------------------------------------------

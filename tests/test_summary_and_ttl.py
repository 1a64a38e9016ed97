"""Summary upsert rules and alert expiry, on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlake.operators import alerts as al
from ledgerlake.plans.revenue import SummaryConstraintError, refresh_summary
from ledgerlake.session import fresh_run_dir

NOW = "2026-06-01 00:02:00"
OLD = dt.datetime(2026, 5, 31, 23, 58)


def _summary(spark, rows):
    return spark.createDataFrame(
        rows, "categoria string, total_faturado decimal(14,2), qtd_transacoes int, atualizado_em timestamp_ntz"
    )


def _fresh(spark, rows):
    return spark.createDataFrame(rows, "categoria string, total_faturado decimal(14,2), qtd_transacoes bigint")


def _docs(spark, docs):
    # Made-up history documents for the test.
    return spark.createDataFrame(
        [(f"d{i}", f"t{i}", d) for i, d in enumerate(docs)], "doc_id string, id_transacao string, document string"
    )


def test_empty_history_writes_nothing(spark):
    target = f"{fresh_run_dir(spark, 'summary-test')}/summary"
    wrote = refresh_summary(spark, _docs(spark, []), _summary(spark, []), target, NOW)
    assert wrote is False and not os.path.exists(target)


@pytest.mark.parametrize(
    "doc",
    [
        '{"categoria": "' + "x" * 101 + '", "valor_total": 1.0}',
        '{"categoria": "A", "valor_total": 1000000000000}',
    ],
)
def test_constraint_violations_fail_before_writing(spark, doc):
    target = f"{fresh_run_dir(spark, 'summary-test')}/summary"
    with pytest.raises(SummaryConstraintError):
        refresh_summary(spark, _docs(spark, [doc]), _summary(spark, []), target, NOW)
    assert not os.path.exists(target)


def test_refresh_labels_unknown_categories_and_sums_numbers_only(spark):
    docs = [
        '{"categoria": "A", "valor_total": 1.005}',
        '{"categoria": "A", "valor_total": "9"}',
        '{"categoria": null, "valor_total": 2}',
        '{"valor_total": true}',
        '{"categoria": "Desconhecida", "valor_total": 0.5}',
    ]
    target = f"{fresh_run_dir(spark, 'summary-test')}/summary"
    assert refresh_summary(spark, _docs(spark, docs), _summary(spark, []), target, NOW)
    got = {r.categoria: (str(r.total_faturado), r.qtd_transacoes) for r in spark.read.parquet(target).collect()}
    assert got == {"A": ("1.01", 2), "Desconhecida": ("2.50", 3)}


def test_alert_renewed_by_a_later_write(spark):
    t0 = dt.datetime(2026, 6, 1, 0, 0)
    rows = [
        ("fraude:x", "x", "1", "600.0", "Moda", "t", t0, 0, 1),
        ("fraude:x", "x", "1", "600.0", "Moda", "t", t0 + dt.timedelta(hours=20), 0, 2),
    ]
    writes = spark.createDataFrame(
        rows,
        "alert_key string, id_transacao string, id_cliente string, valor_total string, categoria string, "
        "timestamp string, written_at timestamp, partition int, offset bigint",
    )
    store = al.merge_alert_writes(al.alert_writes(writes))
    assert al.live_alerts(store, "2026-06-02 06:00:00").count() == 1
    assert al.live_alerts(store, "2026-06-02 21:00:00").count() == 0


def test_lookup_prefix_is_exact_and_monotone(spark):
    keys = ["fraude:0a", "fraude:0b", "Fraude:0c", "fraude:1"]
    # Made-up alert keys for the test.
    store = spark.createDataFrame([(k,) for k in keys], "alert_key string")
    assert al.lookup_alerts(store, "fraude:0").count() == 2
    assert al.lookup_alerts(store, "").count() == 4
    assert al.lookup_alerts(store, "fraude:0a").count() <= al.lookup_alerts(store, "fraude:0").count()

"""Physical plans: no Python evaluation in the core queries, and pruned scans."""

from __future__ import annotations

import re

import pytest

from tables import data_dir
from ledgerlake.plans import history, revenue, topic_health


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_written_transactions_prune_by_event_day(spark):
    from ledgerlake.session import fresh_run_dir

    path = f"{fresh_run_dir(spark, 'plan-test')}/transactions"
    history.write_current_transactions(history.current_transactions(spark, data_dir("sf0.001")), path)
    day = spark.read.parquet(path).filter("event_day = DATE'2026-06-03' AND amount > 500")
    plan = _plan(day.select("id_transacao"))
    assert re.search(r"PartitionFilters: \[[^\]]*event_day", plan)
    assert re.search(r"PushedFilters: \[[^\]]*amount", plan)


REPORTS = [
    topic_health.late_messages,
    topic_health.field_catalog,
    topic_health.ingest_counts,
    topic_health.partition_load,
    topic_health.replayed_messages,
    topic_health.reject_reasons_by_partition,
]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_payloads_are_not_shuffled(spark, query):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert inputs
    assert not any(re.search(r"\bvalue#", columns) for columns in inputs)

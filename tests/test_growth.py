"""What must not grow with the tables: files and tasks, shuffled rows, repeated reads."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tables import data_dir
from ledgerlake.operators import history as hist
from ledgerlake.operators.messages import message_rows
from ledgerlake.plans import documents, history
from ledgerlake.session import fresh_run_dir
from ledgerlake.sources import topic
from ledgerlake.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_batch_shuffles_whole_messages_once(spark):
    messages = topic.read_topic(spark, f"{data_dir('sf0.001')}/sales_topic.parquet")
    changes = hist.merge_field_rows(hist.field_rows(jobs.BY_TRANSACTION.place(message_rows(messages)), with_seen=True))
    plan = _plan(changes)
    assert len(re.findall(r"\bExchange\b", plan)) == 1
    assert "field" not in re.search(r"\bExchange ([^\n]*)", plan)[1]


def test_history_fields_are_shuffled_side_by_side(spark):
    exported, _ = history.inputs(spark, data_dir("sf0.001"))
    stored = jobs.read_history(spark, exported, fresh_run_dir(spark, "read-test"))
    exchanges = re.findall(r"\bExchange hashpartitioning\(([^)]*)\)", _plan(stored))
    assert len(exchanges) == 1 and "field" not in exchanges[0]


def test_export_shuffles_whole_documents(spark):
    plan = _plan(documents.export_documents(*history.inputs(spark, data_dir("sf0.001"))))
    assert not re.search(r"hashpartitioning\([^)]*field#", plan)


def test_history_fields_are_sorted_by_id_first(spark):
    messages = topic.read_topic(spark, f"{data_dir('sf0.001')}/sales_topic.parquet")
    placed = jobs.BY_TRANSACTION.place(message_rows(messages), spread=F.col("ord"))
    sorts = re.findall(r"\bSort \[(\w+)#", _plan(hist.merge_field_rows(hist.field_rows(placed, with_seen=True))))
    assert sorts and set(sorts) == {"id"}


def test_history_is_merged_in_many_shares(spark):
    path, run, plans = f"{data_dir('sf0.001')}/sales_topic.parquet", fresh_run_dir(spark, "shares-test"), []
    merge = jobs.history_handler(f"{run}/store")

    def handle(batch, batch_id):
        merge(batch, batch_id)
        plans.append(_plan(batch.repartition("offset")))

    jobs.run_available(topic.read_topic_stream(spark, path), handle, f"{run}/checkpoint")
    exported, _ = history.inputs(spark, data_dir("sf0.001"))
    plans.append(_plan(jobs.read_history(spark, exported, f"{run}/store")))
    assert [re.findall(r"hashpartitioning\(\w+#\d+L?, (\d+)\)", plan) for plan in plans] == [[str(jobs.SHARES)]] * 2

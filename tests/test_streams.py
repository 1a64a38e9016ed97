"""Streaming jobs: restarts, replays and batch splits leave the same stores."""

from __future__ import annotations

import json
import os

from tables import data_dir
from ledgerlake.operators import history as hist
from ledgerlake.session import fresh_run_dir
from ledgerlake.sources.stores import read_history_docs, table_path
from ledgerlake.sources.topic import land_topic, read_topic
from ledgerlake.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_compaction_keeps_the_merged_history(spark):
    """Compact after a first run, stream the rest, and compare with one batch merge."""
    folder = data_dir("sf0.001")
    topic = read_topic(spark, table_path(folder, "sales_topic"))
    history = read_history_docs(spark, table_path(folder, "history_docs"))
    run = fresh_run_dir(spark, "compact-test")
    land_topic(topic, f"{run}/landed", 4)
    handler = jobs.history_handler(f"{run}/store")
    first = read_topic_stream_for_test(spark, f"{run}/landed")
    assert not jobs.run_available(first, handler, f"{run}/checkpoint", jobs.Interrupt(2))
    assert jobs.compact_history(spark, history, f"{run}/store") == 1
    rest = read_topic_stream_for_test(spark, f"{run}/landed")
    assert jobs.run_available(rest, handler, f"{run}/checkpoint")
    assert jobs.compact_history(spark, history, f"{run}/store") == 3
    stored = jobs.read_history(spark, history, f"{run}/store")
    assert _rows(stored) == _rows(hist.merged_history(history, topic))


def read_topic_stream_for_test(spark, path):
    from ledgerlake.sources.topic import read_topic_stream

    return read_topic_stream(spark, path, max_files_per_trigger=1)

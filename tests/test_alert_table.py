"""Lookups in the alert table: the right alerts, from few files."""

from __future__ import annotations

import hashlib
from datetime import datetime

from ledgerlake.session import fresh_run_dir
from ledgerlake.sources.alert_table import find_alert, find_alerts, write_alert_table
from ledgerlake.sources.stores import ALERT_COLUMNS


def files_read(found):
    """The rows of a lookup and the number of files that its scan opened."""
    rows = found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return rows, scan.metrics().get("numFiles").get().value()


def test_lookups_find_all_matches_in_few_files(spark):
    # Made-up ids: digests, and some of other kinds.
    ids = [hashlib.md5(str(i).encode()).hexdigest() for i in range(2000)] + ["desconhecido", "None", "", "AB1", "ção", "a", "1%2/3"]
    rows = [(f"fraude:{i}", i, "1", "900.0", "Moda", "", datetime(2026, 6, 1)) for i in ids] + [("other", *[""] * 5, None)]
    schema = ", ".join(f"{c} {'timestamp' if c == 'expires_at' else 'string'}" for c in ALERT_COLUMNS)
    path = f"{fresh_run_dir(spark, 'alert-table-test')}/alerts"
    write_alert_table(spark.createDataFrame(rows, schema).repartition(5), path)
    _, everything = files_read(find_alerts(spark, path, ""))
    assert everything > 200
    for prefix in ("", "fraude:", "fraud", "o", "fraude:a", f"fraude:{ids[7][:2]}", f"fraude:{ids[7][:5]}", "fraude:d", "fraude:ç", "fraude:A", "fraude:1%", "x"):
        found, files = files_read(find_alerts(spark, path, prefix))
        assert sorted(r.alert_key for r in found) == sorted(r[0] for r in rows if r[0].startswith(prefix)), prefix
        if len(prefix) >= 9:
            assert files <= 4
    for key in (f"fraude:{ids[3]}", "fraude:", "fraude:None", "fraude:a", "absent"):
        found, _ = files_read(find_alert(spark, path, key))
        assert [r.alert_key for r in found] == [r[0] for r in rows if r[0] == key]

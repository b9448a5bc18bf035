"""The live freshness watch writes one report per poll and tolerates a broken optional layer."""

import datetime as dt
import json
import tempfile
import time

from fleetpulse.sinks.monitoring_table import MonitoringTable
from fleetpulse.sources.layers import read_layer
from fleetpulse.streaming.monitors import snapshot_row, start_freshness_watch
from tests.conftest import data_dir


def test_poll_writes_report(spark):
    d = data_dir("sf0.001")
    table = MonitoringTable(tempfile.mkdtemp(prefix="monitoring-"))
    required = {"dwd": lambda s: read_layer(s, d, "dwd"), "alarm": lambda s: read_layer(s, d, "alarm")}
    optional = {"ods": lambda s: read_layer(s, d, "ods")}
    q = start_freshness_watch(spark, table, tempfile.mkdtemp(prefix="ckpt-"), required, optional,
                                clock=lambda: dt.datetime(2025, 6, 5, 12, 0), once=True)
    q.awaitTermination()
    rows = table.read(spark).collect()
    assert len(rows) >= 1
    report = json.loads(rows[0].monitoring_values)
    assert report["processTime"] == "2025-06-05 12:00:00"
    layers = {layer for k, v in report.items() if k != "processTime" for layer in v}
    assert layers <= {"ods", "dwd", "alarm"} and "ods" in layers


def test_unreadable_optional_layer_is_skipped(spark):
    d = data_dir("sf0.001")
    required = {"dwd": lambda s: read_layer(s, d, "dwd")}
    optional = {"ods": lambda s: read_layer(s, "/nonexistent-folder", "ods")}
    row = snapshot_row(spark, required, optional, dt.datetime(2025, 6, 5, 12, 0)).first()
    report = json.loads(row.monitoring_values)
    assert all(set(v) == {"dwd"} for k, v in report.items() if k != "processTime")


def test_both_monitors_share_one_table(spark):
    from fleetpulse.sources.tables import MESSAGES, stream_messages
    from fleetpulse.streaming.monitors import start_all_monitors

    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="monitors-")
    table = MonitoringTable(f"{work}/table")
    queries = start_all_monitors(
        spark, stream_messages(spark, d), table, f"{work}/ckpt",
        required={"dwd": lambda s: read_layer(s, d, "dwd")}, interval="1 second")
    ingest, fresh = queries
    kinds = set()
    try:
        ingest.processAllAvailable()
        # The poll trigger never runs dry; wait for its first committed batch instead.
        deadline = time.time() + 120
        while time.time() < deadline and not any(p["batchId"] >= 0 for p in fresh.recentProgress):
            time.sleep(1)
    finally:
        for q in queries:
            q.stop()
    kinds = {r.monitoring_type for r in table.read(spark).select("monitoring_type").distinct().collect()}
    assert kinds == {"dataInputMonitor", "tableMonitor"}

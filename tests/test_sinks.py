"""The monitoring table keeps each batch once."""

import tempfile

from fleetpulse.operators.envelope import MONITORING_COLUMNS
from fleetpulse.sinks.monitoring_table import MonitoringTable, latest_by_key


def _rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MONITORING_COLUMNS))


def test_monitoring_table_round_trip_and_replay(spark):
    table = MonitoringTable(tempfile.mkdtemp(prefix="monitoring-"))
    # Made-up payloads; the first carries a quote that naive SQL text would break on.
    a = _rows(spark, [("2023-06-19", "2023-06-19 12:00:00", "tableMonitor", '{"note":"O\'Neil"}')])
    b = _rows(spark, [("2023-06-19", "2023-06-19 12:01:00", "tableMonitor", '{"note":"later"}')])
    table.write_batch(a, "freshness", 0)
    table.write_batch(a, "freshness", 0)
    table.write_batch(b, "freshness", 1)
    rows = table.read(spark).collect()
    assert sorted(r.monitoring_values for r in rows) == ['{"note":"O\'Neil"}', '{"note":"later"}']
    status = latest_by_key(table.read(spark), ["monitoring_type"], "monitoring_values", "processTime").collect()
    assert [(r.monitoring_type, r.monitoring_values) for r in status] == [("tableMonitor", '{"note":"later"}')]

"""The monitoring rows of both watches carry the values that the reference SQL states."""

from pyspark.sql import functions as F

from fleetpulse.operators import envelope, report
from fleetpulse.plans import monitoring
from fleetpulse.plans.reference_sql import reference_sql
from tests.compare import diff
from tests.conftest import data_dir

SQL = reference_sql()


def same(df, d, sql):
    n_exp, n_got, missing, extra = diff(df, d, sql)
    assert n_exp and not missing and not extra, (n_exp, n_got, missing, extra)


def test_all_rows_and_their_current_status(spark):
    d = data_dir("sf0.001")
    rows = monitoring.all_monitors(spark, d).persist()
    same(envelope.parse_ingest_rows(rows), d, SQL["ingest_counts_parse"])
    polls = rows.where(F.col("monitoring_type") == "tableMonitor").where("processTime between '2025-06-02 00:01:00' and '2025-06-09 00:00:00'")
    same(report.flatten_reports(polls), d, SQL["freshness_report_flatten"])
    newest = {}
    for r in rows.withColumn("factory", F.get_json_object("monitoring_values", "$.vehiclefactory")).collect():
        key = (r.monitoring_type, r.factory if r.monitoring_type == "dataInputMonitor" else None)
        newest[key] = max(newest.get(key, ("", "")), (r.processTime, r.monitoring_values))
    found = monitoring.monitoring_status(spark, d).collect()
    assert {(r.monitoring_type, r.vehicleFactory): (r.processTime, r.monitoring_values) for r in found} == newest and len(found) == len(newest)

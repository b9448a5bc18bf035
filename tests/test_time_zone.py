"""Results do not depend on the session time zone: stored times are UTC wall clock."""

import pytest

from fleetpulse.plans import activity, layers, messages
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("query", [messages.decode_telemetry, activity.distinct_vehicles_hourly,
                                   layers.freshness_lag_flat, activity.vehicle_sessions])
def test_same_rows_in_other_zones(spark, query):
    d = data_dir("sf0.001")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(spark_rows(query(spark, d))[1], key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]

"""Plan shape: filters reach the Parquet scan, reads are pruned, no Python in the hot path."""

import re

from fleetpulse.plans import activity, layers, messages
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark):
    plan = _plan(activity.distinct_vehicles_hourly(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(topic" in plan
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("msg_key" not in r and "msg_offset" not in r for r in read)


def test_day_filter_reaches_layer_scans(spark):
    plan = _plan(layers.freshness_lag_flat(spark, data_dir("sf0.001"), as_of="2025-06-05 12:00:00"))
    assert plan.count("EqualTo(day_of_year,2025-06-05)") == 3


def test_no_python_in_decoding_or_counting(spark):
    d = data_dir("sf0.001")
    for df in (messages.decode_telemetry(spark, d), activity.distinct_vehicles_hourly(spark, d),
               layers.freshness_poll_history(spark, d), activity.vehicle_sessions(spark, d),
               activity.count_ewma_baseline(spark, d)):
        plan = _plan(df)
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_payload_is_parsed_once(spark):
    plan = _plan(activity.distinct_vehicles_daily(spark, data_dir("sf0.001")))
    assert plan.count("from_json(ArrayType(StructType(StructField(vehicleFactory,StringType") == 1

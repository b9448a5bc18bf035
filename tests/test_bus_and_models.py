"""Bus source options and record shape; sanity of the anomaly model and the lag forecast."""

import datetime as dt

import pytest

from fleetpulse.operators import activity as act
from fleetpulse.plans import activity, layers
from fleetpulse.sources.bus import DEFAULT_TOPICS, from_kafka_records, kafka_options
from tests.conftest import data_dir


def test_kafka_options_topic_list_and_pattern():
    opts = kafka_options("b1:9092,b2:9092", topics=DEFAULT_TOPICS, group_id="watch")
    assert opts["subscribe"] == "ods-realtime,ods-reissue,ods-battery,ods-login"
    assert opts["startingOffsets"] == "latest" and opts["kafka.group.id"] == "watch"
    assert kafka_options("b:9092", pattern="ods-.*")["subscribePattern"] == "ods-.*"
    with pytest.raises(ValueError):
        kafka_options("b:9092")


def test_kafka_records_reshape(spark):
    rows = [("ods-a", 3, 42, b"VIN1", b'{"vehicleFactory":"F"}', dt.datetime(2025, 6, 2, 1, 2, 3))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    m = from_kafka_records(records).first()
    assert (m.topic, m.partition_id, m.msg_offset, m.msg_key, m.value) == ("ods-a", 3, 42, "VIN1", '{"vehicleFactory":"F"}')
    assert m.arrival_ts == dt.datetime(2025, 6, 2, 1, 2, 3)


def test_anomaly_model_covers_the_grid(spark):
    d = data_dir("sf0.001")
    scored = activity.count_anomaly_model(spark, d)
    assert scored.count() == activity.hourly_activity_grid(spark, d).count()
    assert scored.where("is_anomaly AND direction IS NULL").count() == 0


def test_planted_outliers_are_flagged(spark):
    # Four made-up weeks: 40 vehicles by day and 4 by night, but for one silent and one crowded hour.
    start = dt.datetime(2025, 6, 2)
    hours = [start + dt.timedelta(hours=i) for i in range(24 * 28)]
    planted = {hours[300]: 0, hours[410]: 90}
    rows = [("F1", h, planted.get(h, (40 if 8 <= h.hour < 20 else 4) + h.day % 2)) for h in hours]
    scored = act.anomaly_scores(spark.createDataFrame(rows, "vehicleFactory string, hour_start timestamp_ntz, vehicles long")).collect()
    assert {r.hour_start: r.direction for r in scored if r.is_anomaly} == {hours[300]: "low", hours[410]: "high"}
    usual = next(r for r in scored if r.hour_start == hours[10])
    peers = [40 + (hours[10] + dt.timedelta(weeks=w)).day % 2 for w in (1, 2, 3)]
    assert usual.expected == sum(peers) / 3


def test_lag_forecast_is_consistent(spark):
    f = layers.freshness_lag_forecast(spark, data_dir("sf0.001"))
    bad = f.where("p_stall < 0 OR p_stall > 1 OR predicted_lag_minutes < 0 OR (warn <> (predicted_lag_minutes >= 30))")
    assert bad.count() == 0
    assert f.count() > 0

"""Predictions are better than the obvious guess, and learn only from the past."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.freshness import lag_forecast
from fleetpulse.plans import alarms, layers
from fleetpulse.sources.tables import ALARMS, DWD
from tests.conftest import data_dir


def test_alarmed_vehicles_have_the_higher_risk(spark):
    rows = alarms.alarm_risk_next_day(spark, data_dir("sf0.1")).collect()
    assert len({r.vin for r in rows}) == len(rows) and all(0 <= r.risk <= 1 for r in rows)
    hit, rest = ([r.risk for r in rows if r.alarmed == x] for x in (1, 0))
    assert min(len(hit), len(rest)) >= 100
    wins = sum((a > b) + 0.5 * (a == b) for a in hit for b in rest)
    assert wins >= 0.6 * len(hit) * len(rest)


def test_later_days_leave_the_risk_unchanged(spark, tmp_path):
    whole = data_dir("sf0.01")
    for table in (DWD, ALARMS):
        spark.read.parquet(f"{whole}/{table}.parquet").where("day_of_year <= DATE '2025-06-06'") \
            .write.parquet(f"{tmp_path}/{table}.parquet")
    full, cut = ({r.vin: r.risk for r in alarms.alarm_risk_next_day(spark, d, "2025-06-06").collect()} for d in (whole, str(tmp_path)))
    assert full == pytest.approx(cut) and full


def _error(rows, guess):
    return sum(abs(guess(r) - r.actual_lag_minutes) for r in rows) / len(rows)


def test_lag_forecast_beats_an_unchanged_lag(spark):
    rows = layers.freshness_lag_forecast(spark, data_dir("sf0.01")).where(
        "actual_lag_minutes IS NOT NULL AND hour_start >= TIMESTAMP_NTZ '2025-06-04 00:00:00'").collect()
    after_midnight = [r for r in rows if r.hour_start.hour == 23]
    assert after_midnight
    for part in (rows, after_midnight):
        assert _error(part, lambda r: r.predicted_lag_minutes) < _error(part, lambda r: r.lag_now)


def test_lag_forecast_ignores_the_hour_it_predicts(spark):
    start = dt.datetime(2025, 6, 2)
    polls = [(start + dt.timedelta(minutes=m), "F", "ods", start + dt.timedelta(minutes=m - m % 7), m % 7) for m in range(1, 1200)]
    history = spark.createDataFrame(polls, "poll_time timestamp_ntz, vehicleFactory string, sourceType string, "
                                           "ctime timestamp_ntz, diffMinutes bigint")
    known = {r.hour_start: r.predicted_lag_minutes for r in lag_forecast(history).collect()}
    early = lag_forecast(history.where(F.col("poll_time") <= F.lit("2025-06-02 10:00:00").cast("timestamp_ntz"))).collect()
    assert len(early) == 10 and all(known[r.hour_start] == r.predicted_lag_minutes for r in early)

"""Lag per poll, the nested report and the poll-history replay."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetpulse.functions.timecols import ntz_literal
from fleetpulse.operators import freshness as fr
from fleetpulse.operators import report
from fleetpulse.operators.envelope import freshness_rows

AS_OF = "2023-06-19 12:00:00"


def _layers(spark, rows):
    data = [(s, f, "V", dt.datetime.fromisoformat(t), dt.date.fromisoformat(d), None) for s, f, t, d in rows]
    return spark.createDataFrame(data, "sourceType string, vehicleFactory string, vin string, ctime timestamp_ntz, day_of_year date, load_ts timestamp_ntz")


def _fixture(spark):
    return _layers(spark, [
        ("ods", "F1", "2023-06-19 11:59:30", "2023-06-19"),
        ("ods", "F1", "2023-06-19 12:00:01", "2023-06-19"),
        ("ods", "F2", "2023-06-19 12:00:00", "2023-06-19"),
        ("dwd", "F1", "2023-06-19 11:00:00", "2023-06-19"),
        ("dwd", "F1", "2023-06-19 11:30:00", "2023-06-19"),
        ("dwd", "F2", "2023-06-18 23:59:59", "2023-06-18"),
        ("alarm", "F1", "2023-06-19 11:30:01", "2023-06-19"),
        ("alarm", "F1", "2023-06-19 11:30:01", "2023-06-19"),
    ])


def test_lag_and_delayed_flag(spark):
    t = ntz_literal(AS_OF)
    lags = fr.flag_delayed(fr.lag_table(fr.latest_per_factory(_fixture(spark), t), t), 30)
    got = sorted((r.vehicleFactory, r.sourceType, r.ctime, r.diffMinutes, r.delayed) for r in lags.collect())
    assert got == [
        ("F1", "alarm", "2023-06-19 11:30:01", 29, 0),
        ("F1", "dwd", "2023-06-19 11:30:00", 30, 1),
        ("F1", "ods", "2023-06-19 11:59:30", 0, 0),
        ("F2", "ods", "2023-06-19 12:00:00", 0, 0),
    ]


def test_nested_report_text(spark):
    t = ntz_literal(AS_OF)
    lags = fr.lag_table(fr.latest_per_factory(_fixture(spark), t), t).withColumn("processTime", F.lit(AS_OF))
    polls = spark.createDataFrame([(AS_OF,), ("2023-06-19 00:00:00",)], "processTime string")
    rows = {r.processTime: r for r in freshness_rows(report.nest_reports(lags, polls)).collect()}
    expected = (
        '{"F1":{"alarm":{"ctime":"2023-06-19 11:30:01","diffMinutes":29,"sourceType":"alarm","vehicleFactory":"F1"},'
        '"dwd":{"ctime":"2023-06-19 11:30:00","diffMinutes":30,"sourceType":"dwd","vehicleFactory":"F1"},'
        '"ods":{"ctime":"2023-06-19 11:59:30","diffMinutes":0,"sourceType":"ods","vehicleFactory":"F1"}},'
        '"F2":{"ods":{"ctime":"2023-06-19 12:00:00","diffMinutes":0,"sourceType":"ods","vehicleFactory":"F2"}},'
        '"processTime":"2023-06-19 12:00:00"}'
    )
    assert rows[AS_OF].monitoring_values == expected
    assert rows[AS_OF].day_of_year == "2023-06-19" and rows[AS_OF].monitoring_type == "tableMonitor"
    assert json.loads(rows["2023-06-19 00:00:00"].monitoring_values) == {"processTime": "2023-06-19 00:00:00"}
    flat = report.flatten_reports(spark.createDataFrame(list(rows.values())))
    assert sorted((r.vehicleFactory, r.sourceType, r.diffMinutes) for r in flat.collect()) == [
        ("F1", "alarm", 29), ("F1", "dwd", 30), ("F1", "ods", 0), ("F2", "ods", 0)]


def test_last_per_cell_keeps_latest(spark):
    rows = [(AS_OF, "F1", "ods", "2023-06-19 11:00:00", 60, 1), (AS_OF, "F1", "ods", "2023-06-19 10:00:00", 120, 2)]
    df = spark.createDataFrame(rows, "processTime string, vehicleFactory string, sourceType string, ctime string, diffMinutes bigint, seq int")
    got = report.last_per_cell(df, "seq").first()
    assert (got.ctime, got.diffMinutes) == ("2023-06-19 10:00:00", 120)


def _brute_force(rows, first, last):
    out = {}
    p = first
    while p <= last:
        for s, f, t, d in rows:
            if f is not None and d == p.date() and t <= p:
                key = (p, f, s)
                out[key] = max(out.get(key, t), t)
        p += dt.timedelta(minutes=1)
    return {(k, v, int((k[0] - v).total_seconds() // 60)) for k, v in out.items()}


def test_poll_history_matches_brute_force(spark):
    raw = [
        ("ods", "F1", "2023-06-19 00:00:00", "2023-06-19"),
        ("ods", "F1", "2023-06-19 00:02:30", "2023-06-19"),
        ("ods", "F1", "2023-06-18 23:58:00", "2023-06-19"),   # written late, filed under the next day
        ("dwd", "F1", "2023-06-19 00:03:00", "2023-06-18"),   # filed under the previous day: never visible
        ("dwd", "F2", "2023-06-19 23:59:30", "2023-06-19"),   # visible only at the next day's first poll: never
        ("alarm", "F2", "2023-06-19 00:04:59", "2023-06-19"),
        ("alarm", None, "2023-06-19 00:01:00", "2023-06-19"),
    ]
    rows = [(s, f, dt.datetime.fromisoformat(t), dt.date.fromisoformat(d)) for s, f, t, d in raw]
    first, last = dt.datetime(2023, 6, 18, 23, 57), dt.datetime(2023, 6, 19, 0, 10)
    hist = fr.poll_history(_layers(spark, raw), ntz_literal(str(first)), ntz_literal(str(last)))
    got = {((r.poll_time, r.vehicleFactory, r.sourceType), r.ctime, r.diffMinutes) for r in hist.collect()}
    assert got == _brute_force(rows, first, last)

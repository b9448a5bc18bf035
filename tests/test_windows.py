"""Tumbling and sliding distinct-vehicle windows, warm-up and the ingest payload."""

import datetime as dt
import json
import random

import pytest

from fleetpulse.operators import activity as act
from fleetpulse.operators import envelope


def _arrivals(spark, rows):
    data = [(f, v, dt.datetime.fromisoformat(t)) for f, v, t in rows]
    return spark.createDataFrame(data, "vehicleFactory string, vin string, arrival_ts timestamp_ntz")


def test_tumbling_windows_and_ingest_rows(spark):
    df = _arrivals(spark, [
        ("F1", "V1", "2023-06-19 23:58:05"), ("F1", "V1", "2023-06-19 23:58:20"), ("F1", "V2", "2023-06-19 23:58:59"),
        ("F2", "V1", "2023-06-19 23:58:30"),
        ("F1", "V1", "2023-06-19 23:59:00"), ("F1", None, "2023-06-19 23:59:10"), ("F1", None, "2023-06-19 23:59:20"),
    ])
    rows = envelope.ingest_rows(act.tumbling_counts(df, 60)).collect()
    got = sorted((r.day_of_year, r.processTime, r.monitoring_type, r.monitoring_values) for r in rows)
    assert got == [
        ("2023-06-19", "2023-06-19 23:59:00", "dataInputMonitor", '{"vehiclefactory":"F1","count":2,"ctime":"2023-06-19 23:59:00"}'),
        ("2023-06-19", "2023-06-19 23:59:00", "dataInputMonitor", '{"vehiclefactory":"F2","count":1,"ctime":"2023-06-19 23:59:00"}'),
        ("2023-06-20", "2023-06-20 00:00:00", "dataInputMonitor", '{"vehiclefactory":"F1","count":2,"ctime":"2023-06-20 00:00:00"}'),
    ]
    parsed = envelope.parse_ingest_rows(spark.createDataFrame(rows + rows)).collect()
    assert sorted((r.vehicleFactory, r.ctime, r["count"]) for r in parsed) == [
        ("F1", "2023-06-19 23:59:00", 2), ("F1", "2023-06-20 00:00:00", 2), ("F2", "2023-06-19 23:59:00", 1)]


def test_sliding_windows_with_warmup(spark):
    df = _arrivals(spark, [("F1", "V1", "2023-06-19 10:00:05"), ("F1", "V2", "2023-06-19 10:00:15"),
                           ("F1", "V3", "2023-06-19 10:05:00")])
    counts = act.sliding_counts(df, 40, 10)
    got = sorted((r.window_end.strftime("%H:%M:%S"), r["count"]) for r in counts.collect())
    assert got == [("10:00:10", 1), ("10:00:20", 2), ("10:00:30", 2), ("10:00:40", 2), ("10:00:50", 1),
                   ("10:05:10", 1), ("10:05:20", 1), ("10:05:30", 1), ("10:05:40", 1)]
    kept = sorted(r.window_end.strftime("%H:%M:%S") for r in act.drop_first_windows(counts, 3).collect())
    assert kept == ["10:00:40", "10:00:50", "10:05:10", "10:05:20", "10:05:30", "10:05:40"]


def test_repeats_change_messages_not_vehicles(spark):
    base = [("F1", "V1", "2023-06-19 10:00:05"), ("F1", "V2", "2023-06-19 10:10:00"), ("F1", None, "2023-06-19 10:20:00")]
    once = act.tumbling_counts(_arrivals(spark, base), 3600).first()
    twice = act.tumbling_counts(_arrivals(spark, base + base), 3600).first()
    assert (once.vehicles, once.messages) == (3, 3)
    assert (twice.vehicles, twice.messages) == (3, 6)


def test_sessions_split_on_gap(spark):
    df = _arrivals(spark, [("F", "V1", t) for t in (
        "2023-06-19 10:00:00", "2023-06-19 10:09:59", "2023-06-19 10:20:00", "2023-06-19 10:20:01", "2023-06-19 12:00:00")])
    got = sorted((r.session_start.strftime("%H:%M:%S"), r.session_end.strftime("%H:%M:%S"), r.messages)
                 for r in act.sessions(df, 600).collect())
    assert got == [("10:00:00", "10:09:59", 2), ("10:20:00", "10:20:01", 2), ("12:00:00", "12:00:00", 1)]


def test_trend_fit_exact_line(spark):
    start = dt.datetime(2023, 6, 19)
    rows = [("F", start + dt.timedelta(hours=t), 3 + 2 * t) for t in range(5)] + [("G", start, 7)]
    grid = spark.createDataFrame(rows, "vehicleFactory string, hour_start timestamp_ntz, vehicles bigint")
    got = {r.vehicleFactory: r for r in act.trend_fit(grid).collect()}
    assert got["F"].n_hours == 5 and abs(got["F"].slope - 2) < 1e-9 and abs(got["F"].intercept - 3) < 1e-9
    assert abs(got["F"].r2 - 1) < 1e-9
    assert (got["G"].n_hours, got["G"].slope, got["G"].intercept, got["G"].r2) == (1, 0.0, 7.0, None)


def test_payload_is_valid_json(spark):
    df = _arrivals(spark, [('F"1', "V1", "2023-06-19 10:00:05")])
    row = envelope.ingest_rows(act.tumbling_counts(df, 60)).first()
    assert json.loads(row.monitoring_values)["vehiclefactory"] == 'F"1'


def test_ewma_matches_recursion_beyond_horizon(spark):
    import random

    rng = random.Random(7)
    start = dt.datetime(2023, 1, 1)
    xs = [rng.randint(0, 50) for _ in range(1200)]
    rows = [("F", start + dt.timedelta(hours=t), x) for t, x in enumerate(xs)]
    grid = spark.createDataFrame(rows, "vehicleFactory string, hour_start timestamp_ntz, vehicles bigint")
    got = [r.ewma for r in act.ewma(grid).orderBy("hour_start").collect()]
    e, expected = None, []
    for x in xs:
        e = float(x) if e is None else 0.2 * x + 0.8 * e
        expected.append(e)
    assert max(abs(a - b) for a, b in zip(got, expected)) < 1e-9


@pytest.mark.parametrize("size, slide", [(40, 10), (10, 10), (320, 10), (90, 30)])
def test_sliding_windows_equal_a_plain_count(spark, size, slide):
    r = random.Random(size)
    start = dt.datetime(1969, 12, 31, 23, 50)          # times before and after the epoch
    rows = [(r.choice("AB"), r.choice([None, "v1", "v2", "v3"]), start + dt.timedelta(milliseconds=r.randrange(3_000_000))) for _ in range(150)]
    found = act.sliding_counts(spark.createDataFrame(rows, "vehicleFactory string, vin string, arrival_ts timestamp_ntz"), size, slide)
    expected = {}
    for factory, vin, t in rows:
        second = (t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)
        first = second // slide * slide
        for s in range(first - size + slide, first + 1, slide):
            expected.setdefault((factory, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)), set()).add(vin)
    assert {(x.vehicleFactory, x.window_start): x["count"] for x in found.collect()} == {k: len(v) for k, v in expected.items()}


def test_a_window_of_no_whole_slides_is_refused(spark):
    with pytest.raises(ValueError):
        act.sliding_counts(spark.createDataFrame([], "vehicleFactory string, vin string, arrival_ts timestamp_ntz"), 45, 10)

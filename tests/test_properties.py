"""Properties over generated inputs (kept small: each example runs Spark jobs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.functions.timecols import ntz_literal
from fleetpulse.operators import activity as act
from fleetpulse.operators import freshness as fr

BASE = dt.datetime(2025, 6, 2)
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["F1", "F2", "f1 "]), st.one_of(st.none(), st.sampled_from(["V1", "V2", "V3"])),
              st.integers(min_value=0, max_value=3 * 3600)),
    min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _counts(spark, rows):
    data = [(f, v, BASE + dt.timedelta(seconds=s)) for f, v, s in rows]
    df = spark.createDataFrame(data, "vehicleFactory string, vin string, arrival_ts timestamp_ntz")
    return {(r.vehicleFactory, r.window_start): (r.vehicles, r.messages) for r in act.tumbling_counts(df, 3600).collect()}


@SETTINGS
@given(rows=rows_strategy)
def test_repeating_and_reordering_keep_vehicle_counts(spark, rows):
    once = _counts(spark, rows)
    twice = _counts(spark, list(reversed(rows)) + rows)
    assert {k: v[0] for k, v in once.items()} == {k: v[0] for k, v in twice.items()}
    assert {k: 2 * v[1] for k, v in once.items()} == {k: v[1] for k, v in twice.items()}
    for (f, _), (vehicles, _) in once.items():
        expected = {v for g, v, _ in rows if g == f}
        assert vehicles <= len(expected)


@SETTINGS
@given(times=st.lists(st.integers(min_value=0, max_value=2 * 86400 - 1), min_size=1, max_size=20))
def test_lag_within_a_day_when_filed_on_its_date(spark, times):
    data = [("ods", "F1", "V", BASE + dt.timedelta(seconds=s), (BASE + dt.timedelta(seconds=s)).date(), None) for s in times]
    rows = spark.createDataFrame(data, "sourceType string, vehicleFactory string, vin string, ctime timestamp_ntz, day_of_year date, load_ts timestamp_ntz")
    hist = fr.poll_history(rows, ntz_literal("2025-06-02 00:01:00"), ntz_literal("2025-06-04 00:00:00"))
    lags = [r.diffMinutes for r in hist.select("diffMinutes").collect()]
    assert all(0 <= x <= 1439 for x in lags)


def test_moving_average_is_exact_for_small_weights(spark):
    values = [(("A", "B")[i % 2], i, (i * 37) % 101) for i in range(2000)]
    grid = spark.createDataFrame(values, "vehicleFactory string, hour_start long, vehicles long")
    expected, state = {}, {}
    for factory, hour, x in values:
        state[factory] = expected[factory, hour] = 0.001 * x + 0.999 * state.get(factory, x)
    for r in act.ewma(grid, 0.001).collect():
        assert abs(r.ewma - expected[r.vehicleFactory, r.hour_start]) < 1e-9

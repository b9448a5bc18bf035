"""Approximate queries stay within their stated error bounds of the exact answers."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators import messages as ops
from fleetpulse.plans import activity, messages, streams
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hll_hourly_within_five_percent(spark, dataset):
    d = data_dir(dataset)
    est = activity.distinct_vehicles_approx_hourly(spark, d)
    exact = activity.distinct_vehicles_hourly(spark, d)
    j = est.join(exact, ["vehicleFactory", "window_start"], "full")
    assert j.where(F.col("vehicles_est").isNull() | F.col("vehicles").isNull()).count() == 0
    bad = j.where(F.abs(F.col("vehicles_est") - F.col("vehicles")) > F.greatest(F.lit(1.0), 0.05 * F.col("vehicles")))
    assert bad.count() == 0
    assert j.where(est["messages"] != exact["messages"]).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_weekly_sketch_within_three_percent(spark, dataset):
    d = data_dir(dataset)
    est = streams.weekly_distinct_vehicles_sketch(spark, d)
    m = activity.monitored(spark, d).where(F.col("vin").isNotNull())
    exact = m.groupBy("vehicleFactory").agg(F.count_distinct("vin").alias("exact"),
                                            F.count_distinct(F.to_date("arrival_ts")).alias("days"))
    j = est.join(exact, "vehicleFactory", "full")
    assert j.where(F.col("exact").isNull() | F.col("vehicles_est").isNull() | (F.col("days") != F.col("days_active"))).count() == 0
    bad = j.where(F.abs(F.col("vehicles_est") - F.col("exact")) > F.greatest(F.lit(1.0), 0.03 * F.col("exact")))
    assert bad.count() == 0


def test_quantile_ranks_within_one_percent(spark):
    d = data_dir("sf0.01")
    q = messages.arrival_delay_quantiles_approx(spark, d)
    delays = ops.arrival_delays(messages.decode_telemetry(spark, d))
    keys = ["topic", "vehicleFactory"]
    # Rank range [first, last] each delay value occupies in its group's sorted order.
    ranked = delays.groupBy(*keys, "delay_s").agg(F.count(F.lit(1)).alias("c")).withColumn(
        "last", F.sum("c").over(Window.partitionBy(*keys).orderBy("delay_s"))).withColumn("first", F.col("last") - F.col("c") + 1)
    for col, p in (("p50_s", 50), ("p90_s", 90), ("p99_s", 99)):
        j = q.select(*keys, "messages", F.col(col).alias("delay_s")).join(ranked, [*keys, "delay_s"], "left")
        target = F.ceil(F.col("messages") * p / 100)
        tol = 0.01 * F.col("messages")
        ok = (F.col("first") - tol <= target) & (target <= F.col("last") + tol)
        assert j.where(F.col("first").isNull() | ~ok).count() == 0, col


def test_heavy_hitters_bounds(spark):
    d = data_dir("sf0.01")
    got = {(r.vehicleFactory, r.vin): r.share_est for r in activity.heavy_hitter_vins(spark, d).collect()}
    p = ops.once_per_position(activity.monitored(spark, d).where(F.col("vin").isNotNull()))
    per = p.groupBy("vehicleFactory", "vin").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("vehicleFactory")))
    for r in per.collect():
        if r.share > 0.01:
            assert abs(got[(r.vehicleFactory, r.vin)] - r.share) <= 0.001
        if r.share < 0.009:
            assert (r.vehicleFactory, r.vin) not in got

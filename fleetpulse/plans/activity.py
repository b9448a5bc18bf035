"""Vehicle-activity jobs over the bus: who reported, when, and how much.

All jobs start from the accepted messages of the monitored topics
(:data:`fleetpulse.sources.bus.DEFAULT_TOPICS`); the topic filter is pushed into
the Parquet scan before the payload is parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import epoch_seconds, floor_to, ntz_literal, from_epoch_seconds
from fleetpulse.functions.vin import is_well_formed_vin
from fleetpulse.operators import activity as act
from fleetpulse.operators import messages as ops
from fleetpulse.sources.bus import DEFAULT_TOPICS, select_topics
from fleetpulse.sources.tables import read_messages
from fleetpulse.workspace import new_work_dir


def monitored(spark: SparkSession, data_dir: str, topics: Sequence[str] | None = DEFAULT_TOPICS) -> DataFrame:
    """Accepted messages of the monitored topics, repeats kept."""
    return ops.accepted(select_topics(read_messages(spark, data_dir), topics))


def _with_vin(df: DataFrame) -> DataFrame:
    return df.where(F.col("vin").isNotNull())


def distinct_vehicles_hourly(spark: SparkSession, data_dir: str, window_seconds: int = 3600) -> DataFrame:
    """Exact distinct vehicles and messages per manufacturer per hour of arrival."""
    c = act.tumbling_counts(monitored(spark, data_dir), window_seconds)
    return c.select("vehicleFactory", "window_start", "window_end", "vehicles", "messages")


def distinct_vehicles_approx_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per manufacturer and hour, for very large fleets."""
    return (
        monitored(spark, data_dir)
        .withColumn("window_start", floor_to("arrival_ts", 3600))
        .groupBy("vehicleFactory", "window_start")
        .agg(act.approx_distinct_with_null("vin", rsd).alias("vehicles_est"), F.count(F.lit(1)).alias("messages"))
    )


def distinct_vehicles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active vehicles per manufacturer by event date; re-sent data counts on the day it happened."""
    d = ops.with_event_date(ops.with_plausible_time(_with_vin(monitored(spark, data_dir))))
    return d.groupBy("vehicleFactory", "event_date").agg(
        F.count_distinct("vin").alias("vehicles"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.to_date("arrival_ts") > F.col("event_date"), 1)).alias("late_messages"),
    )


def late_data_impact(spark: SparkSession, data_dir: str, grace_minutes: int = 10) -> DataFrame:
    """Per manufacturer and event hour: vehicles a real-time view misses because their data came late."""
    d = ops.with_plausible_time(_with_vin(monitored(spark, data_dir)))
    d = d.withColumn("hour_start", act.epoch_hour())
    deadline = F.timestamp_add("MINUTE", F.lit(60 + grace_minutes), F.col("hour_start"))
    return (
        d.groupBy("vehicleFactory", "hour_start")
        .agg(F.count_distinct("vin").alias("vehicles_all"),
             F.count_distinct(F.when(F.col("arrival_ts") < deadline, F.col("vin"))).alias("vehicles_on_time"))
        .withColumn("missed", F.col("vehicles_all") - F.col("vehicles_on_time"))
    )


def vin_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each VIN on the bus and the manufacturer it first came under."""
    first = F.min(F.struct("arrival_ts", "vehicleFactory"))
    return (
        _with_vin(monitored(spark, data_dir))
        .groupBy("vin")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("messages"))
        .select("vin", F.col("_f.arrival_ts").alias("first_seen"),
                F.col("_f.vehicleFactory").alias("first_factory"), "messages")
    )


def silent_vehicles(spark: SparkSession, data_dir: str, as_of: str = "2025-06-08 12:00:00",
                    silence_hours: int = 24) -> DataFrame:
    """Vehicles whose last message is more than ``silence_hours`` before ``as_of``."""
    t = ntz_literal(as_of)
    last = (
        _with_vin(monitored(spark, data_dir)).where(F.col("arrival_ts") <= t)
        .groupBy("vin").agg(F.max("arrival_ts").alias("last_seen"))
    )
    quiet = F.timestamp_diff("MICROSECOND", F.col("last_seen"), t) > silence_hours * 3_600_000_000
    return last.where(quiet).withColumn("silent_hours", F.timestamp_diff("HOUR", F.col("last_seen"), t))


def vin_multi_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """VINs reported under two or more manufacturer spellings."""
    per_pair = _with_vin(monitored(spark, data_dir)).groupBy("vin", "vehicleFactory").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("vin")
        .agg(F.array_sort(F.collect_list("vehicleFactory")).alias("factories"), F.sum("n").cast("bigint").alias("messages"))
        .where(F.size("factories") >= 2)
    )


def invalid_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIN values that are not 17 characters of A-Z (without I, O, Q) and digits."""
    bad = _with_vin(monitored(spark, data_dir)).where(~is_well_formed_vin(F.col("vin")))
    return bad.groupBy("vin").agg(F.count(F.lit(1)).alias("messages"),
                                  F.count_distinct("vehicleFactory").alias("factories"))


def vehicle_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 600) -> DataFrame:
    """Reporting sessions per VIN, split by more than ``gap_seconds`` of silence."""
    positions = ops.once_per_position(_with_vin(monitored(spark, data_dir)).select("topic", "partition_id", "msg_offset", "vin", "arrival_ts"))
    return act.sessions(positions, gap_seconds)


def top_vins_per_factory_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` chattiest VINs per manufacturer and arrival day, with their traffic share.

    Ranking is a two-phase top-k spread by a hash of the VIN, so a
    manufacturer-day with millions of vehicles never sorts them all in one task;
    the day's total (null VINs included) is a plain aggregate.
    """
    p = ops.once_per_position(monitored(spark, data_dir).select("topic", "partition_id", "msg_offset", "vehicleFactory", "vin", "arrival_ts"))
    per_vin = p.withColumn("day", F.to_date("arrival_ts")).groupBy("vehicleFactory", "day", "vin").agg(F.count(F.lit(1)).alias("messages"))
    totals = per_vin.groupBy("vehicleFactory", "day").agg(F.sum("messages").alias("_total"))
    ranked = act.top_k(per_vin.where(F.col("vin").isNotNull()), ["vehicleFactory", "day"],
                       [F.col("messages").desc(), F.col("vin")], k, F.pmod(F.xxhash64("vin"), F.lit(64)))
    return (
        ranked.join(totals, ["vehicleFactory", "day"])
        .select("vehicleFactory", "day", "rank", "vin", "messages", (F.col("messages") / F.col("_total")).alias("share"))
    )


def heavy_hitter_vins(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """VINs sending more than ``threshold`` of their manufacturer's messages.

    Counts are exact: a hash aggregate keyed by (manufacturer, VIN) with
    map-side combining, which spills instead of growing without bound, so the
    share has no estimation error at all.
    """
    p = ops.once_per_position(_with_vin(monitored(spark, data_dir)).select("topic", "partition_id", "msg_offset", "vehicleFactory", "vin"))
    # A VIN is stored once with its count, so both uses below read one small table.
    per_vin = p.groupBy("vehicleFactory", "vin").agg(F.count(F.lit(1)).alias("n"))
    path = new_work_dir(spark, "vin-counts")
    per_vin.write.parquet(path)
    per_vin = spark.read.schema(per_vin.schema).parquet(path)
    totals = per_vin.groupBy("vehicleFactory").agg(F.sum("n").alias("total"))
    return (
        per_vin.join(totals, "vehicleFactory")
        .withColumn("share_est", F.col("n") / F.col("total"))
        .where(F.col("share_est") > threshold)
        .select("vehicleFactory", "vin", "share_est")
    )


def ingest_window_counts(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Distinct vehicles per manufacturer and tumbling window of arrival (the ingest watch's numbers)."""
    return act.tumbling_counts(monitored(spark, data_dir), window_seconds)


def factory_gap_windows(spark: SparkSession, data_dir: str, window_seconds: int = 60,
                        min_windows: int = 10) -> DataFrame:
    """Runs of at least ``min_windows`` empty ingest windows between a manufacturer's active ones."""
    active = ingest_window_counts(spark, data_dir, window_seconds).select("vehicleFactory", "window_start")
    nxt = F.lead("window_start").over(Window.partitionBy("vehicleFactory").orderBy("window_start"))
    gaps = active.withColumn("_next", nxt).where(F.col("_next").isNotNull())
    missing = (F.timestamp_diff("SECOND", F.col("window_start"), F.col("_next")) / window_seconds - 1).cast("bigint")
    return (
        gaps.withColumn("missing_windows", missing).where(F.col("missing_windows") >= min_windows)
        .select("vehicleFactory",
                F.timestamp_add("SECOND", F.lit(window_seconds), F.col("window_start")).alias("gap_start"),
                F.col("_next").alias("gap_end"), "missing_windows")
    )


def hourly_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled hourly active vehicles per manufacturer up to the archive's last arrival hour.

    Each active hour expands into itself plus the empty hours before the
    manufacturer's next active hour (or the last hour), so the grid needs no
    join and the messages are decoded once.
    """
    hourly = distinct_vehicles_hourly(spark, data_dir).select(
        "vehicleFactory", F.col("window_start").alias("hour_start"), "vehicles")
    last_hour = read_messages(spark, data_dir).agg(F.max("arrival_ts").alias("_m")).select(
        floor_to("_m", 3600).alias("_last"))
    nxt = F.lead("hour_start").over(Window.partitionBy("vehicleFactory").orderBy("hour_start"))
    seg = hourly.crossJoin(F.broadcast(last_hour)).withColumn(
        "_to", F.coalesce(F.timestamp_add("HOUR", F.lit(-1), nxt), F.col("_last")))
    grid = seg.select(
        "vehicleFactory", "vehicles",
        F.posexplode(F.sequence(F.col("hour_start"), F.col("_to"), F.expr("INTERVAL 1 HOUR"))).alias("_i", "_h"))
    return grid.select(
        "vehicleFactory", F.col("_h").alias("hour_start"),
        F.when(F.col("_i") == 0, F.col("vehicles")).otherwise(F.lit(0)).cast("bigint").alias("vehicles"))


def count_drop_alerts(spark: SparkSession, data_dir: str, min_baseline: float = 5.0, ratio: float = 0.5,
                      history_hours: int = 24) -> DataFrame:
    """Hours whose active vehicles fall below ``ratio`` of the trailing ``history_hours`` mean."""
    g = hourly_activity_grid(spark, data_dir)
    w = Window.partitionBy("vehicleFactory").orderBy("hour_start").rowsBetween(-history_hours, -1)
    g = g.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("baseline", F.avg(F.col("vehicles").cast("double")).over(w))
    return (
        g.where((F.col("_n") == history_hours) & (F.col("baseline") >= min_baseline)
                & (F.col("vehicles") < ratio * F.col("baseline")))
        .select("vehicleFactory", "hour_start", "vehicles", "baseline")
    )


def count_ewma_baseline(spark: SparkSession, data_dir: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted running baseline of hourly active vehicles per manufacturer.

    ewma_0 = x_0 and ewma_t = alpha x_t + (1 - alpha) ewma_(t-1) over the
    zero-filled hourly grid, exact for any ``alpha``.
    """
    return act.ewma(hourly_activity_grid(spark, data_dir), alpha)


def count_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend line of each manufacturer's hourly active vehicles."""
    return act.trend_fit(hourly_activity_grid(spark, data_dir))


def prototype_sliding_counts(spark: SparkSession, data_dir: str, pattern: str = "ods-.*",
                             max_age_seconds: int = 20, size_seconds: int = 40, slide_seconds: int = 10,
                             warmup_windows: int = 3) -> DataFrame:
    """Distinct vehicles per 40 s window sliding by 10 s over recent events, warm-up windows suppressed."""
    from fleetpulse.sources.bus import match_topics
    from fleetpulse.functions.timecols import as_text

    d = ops.keep_recent(ops.accepted(match_topics(read_messages(spark, data_dir), pattern)), max_age_seconds)
    counts = act.sliding_counts(d, size_seconds, slide_seconds)
    kept = act.drop_first_windows(counts, warmup_windows)
    return kept.select("vehicleFactory", "count", as_text("window_end").alias("ctime"))


def count_anomaly_model(spark: SparkSession, data_dir: str, z_threshold: float = 3.0) -> DataFrame:
    """Every manufacturer-hour scored against its normal activity for that weekday and hour of day."""
    return act.anomaly_scores(hourly_activity_grid(spark, data_dir), z_threshold)

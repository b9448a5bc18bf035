"""Streaming and incremental jobs run over the archived bus and layers.

Each function streams the archive table through the live job with an
``availableNow`` trigger, into a fresh folder under ``spark.checkpoint.dir``,
and returns the table the job maintains. The same ``start_*`` functions run
against Kafka on a cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import messages as ops
from fleetpulse.plans.activity import monitored
from fleetpulse.sinks.merged import MergedTable, insert_absent
from fleetpulse.sources.bus import DEFAULT_TOPICS, select_topics
from fleetpulse.sources.layers import stream_layers
from fleetpulse.sources.tables import ALARMS, read_table, stream_messages
from fleetpulse.streaming import bus_streams as bs
from fleetpulse.streaming.layer_times import read_layer_times, start_layer_times
from fleetpulse.streaming.vehicle_bitmaps import distinct_vehicles, start_vehicle_bitmaps
from fleetpulse.workspace import new_work_dir

# Part files of the archive that one micro-batch reads.
FILES_PER_BATCH = 64


def _archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_messages(spark, data_dir, FILES_PER_BATCH)


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive streamed through position de-duplication into a table, read back."""
    work = new_work_dir(spark, "dedup_messages")
    q = bs.start_dedup_messages(_archive_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return bs.read_messages_once(spark, f"{work}/table")


def stream_decode_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive streamed into the decoded table (partitioned by event date), read back."""
    work = new_work_dir(spark, "decoded_stream")
    q = bs.start_decode_to_table(_archive_stream(spark, data_dir), f"{work}/decoded", f"{work}/quarantine", f"{work}/checkpoint")
    q.awaitTermination()
    return bs.read_decoded_table(spark, f"{work}/decoded").select(
        "topic", "partition_id", "msg_offset", "arrival_ts", "vehicleFactory", "vin", "ctime_epoch", "event_date")


def event_time_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact vehicles and messages per manufacturer and event hour, merged batch by batch."""
    work = new_work_dir(spark, "event_hour_counts")
    q = bs.start_event_hour_counts(_archive_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return bs.read_vehicle_counts(spark, f"{work}/table").withColumnRenamed("window_start", "hour_start")


def vehicle_last_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-VIN last-seen table maintained from the stream."""
    work = new_work_dir(spark, "last_seen")
    q = bs.start_vehicle_last_seen(_archive_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return bs.read_vehicle_last_seen(spark, f"{work}/table")


def recent_vehicle_counts(spark: SparkSession, data_dir: str, max_age_seconds: int = 30) -> DataFrame:
    """Vehicles with current data per manufacturer and minute of arrival, kept by a stream."""
    work = new_work_dir(spark, "recent_vehicles")
    q = bs.start_arrival_counts(_archive_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint", max_age_seconds=max_age_seconds)
    q.awaitTermination()
    return bs.read_arrival_counts(spark, f"{work}/table")


def event_time_windows(spark: SparkSession, data_dir: str, delay_s: int = 600) -> DataFrame:
    """Per-minute distinct vehicles by event time, with late rows dropped by a watermark."""
    work = new_work_dir(spark, "event_windows")
    q = bs.start_event_time_windows(_archive_stream(spark, data_dir), f"{work}/state", f"{work}/checkpoint", delay_s=delay_s)
    q.awaitTermination()
    return bs.read_event_time_windows(spark, f"{work}/state", delay_s)


def event_time_windows_batch(spark: SparkSession, data_dir: str, delay_s: int = 600, window_s: int = 60) -> DataFrame:
    """The same windows computed in one batch pass over the archive."""
    rows = bs.eligible_for_event_windows(monitored(spark, data_dir))
    marked = bs.mark_late(rows, F.lit(None).cast("bigint"), delay_s)
    return bs.closed_windows(bs.window_sightings(marked, window_s), rows.agg(F.max("ctime_epoch")).first()[0], delay_s, window_s)


def layer_newest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest record time per manufacturer, layer, storage day and minute, which freshness polls read instead of the layers."""
    work = new_work_dir(spark, "layer_times")
    start_layer_times(stream_layers(spark, data_dir, max_files_per_trigger=FILES_PER_BATCH), f"{work}/table", f"{work}/checkpoint") \
        .awaitTermination()
    return read_layer_times(spark, f"{work}/table")


def vehicle_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct vehicles per manufacturer and event hour, day and week, all merged from hourly bitmaps."""
    work = new_work_dir(spark, "vehicle_bitmaps")
    decoded = ops.with_plausible_time(ops.accepted(select_topics(_archive_stream(spark, data_dir), DEFAULT_TOPICS)))
    start_vehicle_bitmaps(decoded, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    day = F.to_date("hour_start")
    starts = {"hour": F.col("hour_start"), "day": day.cast("timestamp_ntz"), "week": F.date_sub(day, F.weekday(day)).cast("timestamp_ntz")}
    periods = [distinct_vehicles(spark, f"{work}/table", start).withColumn("period", F.lit(name)) for name, start in starts.items()]
    return reduce(DataFrame.unionByName, periods).select("vehicleFactory", "period", "period_start", "vehicles")


ALARM_SCHEMA = (
    "alarm_id BIGINT, vehicle_factory STRING, vin STRING, alarm_time TIMESTAMP_NTZ, day_of_year DATE, "
    "alarm_type STRING, alarm_level INT, alarm_value DOUBLE, alarm_desc STRING"
)


def merge_alarm_days(alarms: DataFrame, table_path: str) -> MergedTable:
    """Merge alarm rows into a table that holds each ``alarm_id`` once, one storage day per batch, in day order.

    Copies of an alarm share its storage day, so each merge searches that day alone. Only
    the list of days is collected to the driver.
    """
    table = MergedTable(table_path, ALARM_SCHEMA, "day_of_year")
    days = [r[0] for r in alarms.select("day_of_year").distinct().orderBy("day_of_year").collect()]
    for batch_id, day in enumerate(days):
        insert_absent(table, alarms.where(F.col("day_of_year") == F.lit(day)), ["alarm_id"], batch_id)
    return table


def alarm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm rows merged day by day into a table that holds each alarm once."""
    return merge_alarm_days(read_table(spark, data_dir, ALARMS), new_work_dir(spark, "alarms") + "/table").read(spark)


def weekly_distinct_vehicles_sketch(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct vehicles per manufacturer over the span, answered from stored per-day HLL sketches."""
    work = new_work_dir(spark, "vin_sketches")
    daily = (
        monitored(spark, data_dir).where(F.col("vin").isNotNull())
        .withColumn("day", F.to_date("arrival_ts"))
        .groupBy("vehicleFactory", "day").agg(F.hll_sketch_agg("vin", lg_config_k).alias("sketch"))
    )
    daily.write.mode("overwrite").partitionBy("day").parquet(f"{work}/daily")
    stored = spark.read.parquet(f"{work}/daily")
    return stored.groupBy("vehicleFactory").agg(
        F.count(F.lit(1)).alias("days_active"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles_est"))

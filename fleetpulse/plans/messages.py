"""Jobs over the bus archive: decoding, quarantine and bus-health reports.

Each job takes the session and the directory holding the tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.battery import battery_frames
from fleetpulse.operators import messages as ops
from fleetpulse.sources.tables import read_messages


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted bus message as (position, arrival, factory, VIN, event epoch)."""
    return ops.accepted(read_messages(spark, data_dir))


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message the decoder cannot accept, unchanged, with the first reason that applies."""
    return ops.rejected(read_messages(spark, data_dir))


def write_decoded(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Decode the archive once and write accepted rows and the quarantine side by side.

    The payload is parsed once: the decoded batch is persisted while both
    outputs are written.
    """
    decoded = ops.decode(read_messages(spark, data_dir)).persist()
    try:
        acc = f"{out_dir}/decoded"
        rej = f"{out_dir}/quarantine"
        decoded.where(F.col("reject_reason").isNull()).select(*ops.DECODED_COLUMNS) \
            .write.mode("overwrite").parquet(acc)
        decoded.where(F.col("reject_reason").isNotNull()).withColumnRenamed("reject_reason", "reason") \
            .select(*ops.REJECT_COLUMNS).write.mode("overwrite").parquet(rej)
    finally:
        decoded.unpersist()
    return acc, rej


def filter_recent(spark: SparkSession, data_dir: str, max_age_seconds: int = 30) -> DataFrame:
    """Decoded messages whose event time is within ``max_age_seconds`` of their arrival (or later)."""
    return ops.keep_recent(decode_telemetry(spark, data_dir), max_age_seconds)


def dedup_messages_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive with each (topic, partition, offset) once; the streaming job is in ``streaming``."""
    return ops.once_per_position(read_messages(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads a producer sent more than once to a topic, with copies and time span."""
    return ops.redeliveries(read_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: archived offset range and how many offsets are missing in it."""
    return ops.offset_ranges(read_messages(spark, data_dir))


def decode_battery_frames(spark: SparkSession, data_dir: str, topic: str = "ods-battery") -> DataFrame:
    """Per battery frame (once per position): cell-voltage and probe-temperature extremes."""
    m = read_messages(spark, data_dir).where(F.col("topic") == topic)
    return battery_frames(m).dropDuplicates(["partition_id", "msg_offset"])


def message_volume_by_window(spark: SparkSession, data_dir: str, window_seconds: int = 3600) -> DataFrame:
    """Per topic and hour of arrival: messages, payload bytes, tombstones, rejects, keyless rows."""
    return ops.volume_by_window(read_messages(spark, data_dir), window_seconds)


def arrival_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and manufacturer: how far arrival trails event time, with late and future counts."""
    return ops.delay_summary(ops.arrival_delays(decode_telemetry(spark, data_dir)))


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of arrival delay per topic and manufacturer."""
    return ops.delay_quantiles(ops.arrival_delays(decode_telemetry(spark, data_dir)), accuracy)


def future_event_times(spark: SparkSession, data_dir: str, ahead_seconds: int = 60) -> DataFrame:
    """Decoded messages stamped more than ``ahead_seconds`` after they arrived (clock running ahead)."""
    return ops.ahead_of_arrival(decode_telemetry(spark, data_dir), ahead_seconds)


def battery_frame_daily(spark: SparkSession, data_dir: str, limit_mv: int = 300) -> DataFrame:
    """Daily battery-pack health per vehicle from the frames on the bus.

    Per VIN and UTC day of the frame time: frames, cell-voltage extremes and
    the widest spread, frames whose spread exceeds ``limit_mv``, probe
    temperature extremes, the lowest insulation resistance and the state-of-
    charge range. It reads the raw frames, independently of the detail layer,
    so a pack problem is visible even before the warehouse has loaded the day.
    Frames count once per message position; frames without a time are left out.
    """
    f = decode_battery_frames(spark, data_dir).where(F.col("frame_time").isNotNull())
    return f.groupBy("vin", F.to_date("frame_time").alias("day")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.max("max_cell_mv").alias("max_cell_mv"), F.min("min_cell_mv").alias("min_cell_mv"),
        F.max("spread_mv").alias("max_spread_mv"),
        F.count(F.when(F.col("spread_mv") > limit_mv, 1)).alias("frames_over_limit"),
        F.max("max_probe_c").alias("max_probe_c"), F.min("min_probe_c").alias("min_probe_c"),
        F.min("insulation_ohm").alias("min_insulation_ohm"), F.min("soc").alias("min_soc"), F.max("soc").alias("max_soc"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level fields and JSON types producers send per topic, how often and since when."""
    return ops.field_profile(read_messages(spark, data_dir))

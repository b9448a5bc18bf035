"""Operators over decoded bus messages (DataFrame -> DataFrame).

All of them keep the work inside Spark's built-in expressions and aggregates:
grouping keys are spread by VIN or message position before any per-group
step, so a manufacturer or test-rig vehicle that sends a third of all messages
is pre-aggregated map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.decode import with_decoded
from fleetpulse.functions.timecols import (
    PLAUSIBLE_EPOCH_HIGH,
    PLAUSIBLE_EPOCH_LOW,
    epoch_seconds,
    from_epoch_seconds,
)

POSITION = ["topic", "partition_id", "msg_offset"]
DECODED_COLUMNS = ["topic", "partition_id", "msg_offset", "arrival_ts", "vehicleFactory", "vin", "ctime_epoch"]
REJECT_COLUMNS = ["topic", "partition_id", "msg_offset", "msg_key", "value", "arrival_ts", "reason"]


def decode(messages: DataFrame) -> DataFrame:
    """Messages with decoder outputs and ``reject_reason`` (null when accepted)."""
    return with_decoded(messages)


def accepted(messages: DataFrame) -> DataFrame:
    """Accepted messages in the decoded shape; repeats are kept."""
    return decode(messages).where(F.col("reject_reason").isNull()).select(*DECODED_COLUMNS)


def rejected(messages: DataFrame) -> DataFrame:
    """Messages the decoder cannot accept, unchanged, with the reason."""
    return (
        decode(messages).where(F.col("reject_reason").isNotNull())
        .withColumnRenamed("reject_reason", "reason").select(*REJECT_COLUMNS)
    )


def keep_recent(decoded: DataFrame, max_age_seconds: int = 30) -> DataFrame:
    """Keep messages whose event time is strictly newer than arrival - max_age.

    The clock is the message's own arrival second, so the filter is repeatable.
    Future event times pass; the 0 sentinel of a broken time never does.
    """
    now = epoch_seconds("arrival_ts")
    return decoded.where(F.col("ctime_epoch") > now - F.lit(max_age_seconds))


def with_plausible_time(decoded: DataFrame) -> DataFrame:
    """Keep event times within the years 2000 to 2099."""
    c = F.col("ctime_epoch")
    return decoded.where((c >= PLAUSIBLE_EPOCH_LOW) & (c < PLAUSIBLE_EPOCH_HIGH))


def with_event_date(decoded: DataFrame, name: str = "event_date") -> DataFrame:
    """UTC date of the event time, null outside the years 2000 to 2099."""
    c = F.col("ctime_epoch")
    ok = (c >= PLAUSIBLE_EPOCH_LOW) & (c < PLAUSIBLE_EPOCH_HIGH)
    return decoded.withColumn(name, F.when(ok, F.to_date(from_epoch_seconds(c))))


def once_per_position(df: DataFrame) -> DataFrame:
    """One row per (topic, partition_id, msg_offset); archive copies are identical."""
    return df.dropDuplicates(POSITION)


def redeliveries(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once to a topic.

    The grouping runs on a SHA-256 fingerprint of the payload, so only 32 bytes
    per message cross the shuffle; the payload text is fetched back only for the
    groups that are redelivered.
    """
    m = (
        messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .withColumn("_fp", F.sha2(F.col("value"), 256))
    )
    positions = (
        m.groupBy("topic", "_fp", "partition_id", "msg_offset")
        .agg(F.min("arrival_ts").alias("_first"), F.max("arrival_ts").alias("_last"))
    )
    groups = (
        positions.groupBy("topic", "_fp")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_first").alias("first_arrival"),
             F.max("_last").alias("last_arrival"))
        .where(F.col("copies") >= 2)
    )
    texts = m.select("topic", "_fp", "value").join(groups.select("topic", "_fp"), ["topic", "_fp"], "left_semi")
    texts = texts.groupBy("topic", "_fp").agg(F.any_value("value").alias("value"))
    return groups.join(texts, ["topic", "_fp"]).select(
        "topic", "value", F.col("copies").cast("bigint"), "first_arrival", "last_arrival"
    )


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Archived offset range per topic partition and how many offsets are missing."""
    per_offset = messages.select("topic", "partition_id", "msg_offset").distinct()
    return (
        per_offset.groupBy("topic", "partition_id")
        .agg(F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
             F.count(F.lit(1)).alias("messages"))
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
    )


def arrival_delays(decoded: DataFrame) -> DataFrame:
    """Decoded messages with a usable event time and ``delay_s`` = arrival - event."""
    return (
        decoded.where(F.col("ctime_epoch") != 0)
        .withColumn("delay_s", epoch_seconds("arrival_ts") - F.col("ctime_epoch"))
    )


def delay_summary(delays: DataFrame, late_after_s: int = 300) -> DataFrame:
    d = F.col("delay_s")
    return delays.groupBy("topic", "vehicleFactory").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(d).alias("min_delay_s"),
        F.max(d).alias("max_delay_s"),
        F.avg(d.cast("double")).alias("mean_delay_s"),
        F.count(F.when(d > late_after_s, 1)).alias("late_messages"),
        F.count(F.when(d < 0, 1)).alias("future_messages"),
    )


def delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of ``delay_s``; rank error at most n / accuracy."""
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return (
        delays.groupBy("topic", "vehicleFactory")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
        .select("topic", "vehicleFactory", "messages",
                F.col("_q")[0].cast("bigint").alias("p50_s"),
                F.col("_q")[1].cast("bigint").alias("p90_s"),
                F.col("_q")[2].cast("bigint").alias("p99_s"))
    )


def ahead_of_arrival(decoded: DataFrame, ahead_s: int = 60) -> DataFrame:
    """Messages whose event time is more than ``ahead_s`` after their arrival."""
    ahead = F.col("ctime_epoch") - epoch_seconds("arrival_ts")
    return (
        decoded.withColumn("ahead_s", ahead).where(F.col("ahead_s") > ahead_s)
        .select("topic", "partition_id", "msg_offset", "vehicleFactory", "vin", "ctime_epoch", "arrival_ts", "ahead_s")
    )


def volume_by_window(messages: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Messages, payload bytes, tombstones, rejects and keyless rows per topic window."""
    from fleetpulse.functions.timecols import floor_to

    d = decode(messages)
    return (
        d.withColumn("window_start", floor_to("arrival_ts", window_seconds))
        .groupBy("topic", "window_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("payload_bytes"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
            F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejects"),
            F.count(F.when(F.col("msg_key").isNull(), 1)).alias("keyless"),
        )
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Messages per topic, top-level payload field and JSON type, with their share of the topic and time range.

    Payloads that are no JSON object are left out. Of a repeated field the last value counts.
    """
    objects = decode(messages).where("reject_reason IS NULL OR reject_reason IN ('no_factory', 'bad_part')")

    def typed(entries: Column, json_type: Callable[[Column], Column]) -> Column:
        return F.transform(entries, lambda e: F.struct(e["key"].alias("name"), json_type(e["value"]).alias("json_type")))

    def of_variant(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string")
                .when(kind == "BOOLEAN", "boolean").when(kind.startswith("ARRAY"), "array")
                .when(kind.startswith("OBJECT"), "object").otherwise("number"))

    def of_text(value: Column) -> Column:
        return (F.when(value.isNull(), "null").when(value.startswith("s"), "string").when(value.isin("true", "false"), "boolean")
                .when(value.startswith("["), "array").when(value.startswith("{"), "object").otherwise("number"))

    # Variants refuse objects that repeat a name further down. There the text of a value tells its type, once every
    # quoted text, names included, begins with an s of its own.
    marked = F.regexp_replace("value", r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    texts = F.transform(F.map_entries(F.from_json(marked, "map<string, string>")),
                        lambda e: F.struct(F.substring(e["key"], 2, 2 ** 31 - 1).alias("key"), e["value"].alias("value")))
    fields = F.coalesce(typed(F.map_entries(F.from_json("value", "map<string, variant>")), of_variant), typed(texts, of_text))
    last_of_name = F.filter("fields", lambda e, i: ~F.exists(
        F.slice("fields", i + 2, F.size("fields")), lambda later: later["name"] == e["name"]))
    # One entry without a field per message counts the topic's messages in the same pass.
    whole = F.array(F.lit(None).cast("struct<name: string, json_type: string>"))
    rows = objects.select("topic", "arrival_ts", fields.alias("fields")) \
        .select("topic", "arrival_ts", F.explode(F.concat(whole, last_of_name)).alias("field"))
    counted = rows.groupBy("topic", F.col("field.name").alias("field"), "field.json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"))
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("topic"))
    return counted.withColumn("share", F.col("messages") / total).where("field IS NOT NULL") \
        .select("topic", "field", "json_type", "messages", "share", "first_seen", "last_seen")

"""Structured Streaming jobs over the bus.

Each ``start_*`` function takes a streaming DataFrame of bus messages (from
Kafka via :mod:`fleetpulse.sources.bus` or from archive files via
:func:`fleetpulse.sources.tables.stream_messages`), output folders and a
checkpoint folder, and starts a query. Restarting with the same checkpoint
continues where the query stopped: source offsets and operator state come
from the checkpoint, and every ``foreachBatch`` write is keyed by batch id
and overwritten on replay, so a restart adds no copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.timecols import as_text, epoch_seconds, floor_to, from_epoch_seconds
from fleetpulse.operators import messages as ops
from fleetpulse.operators.activity import distinct_with_null, epoch_hour
from fleetpulse.operators.envelope import ingest_rows
from fleetpulse.sinks.merged import MergedTable, greatest, insert_absent, last_version, newest, summed
from fleetpulse.sinks.monitoring_table import MonitoringTable
from fleetpulse.sources.bus import DEFAULT_TOPICS, select_topics
from fleetpulse.sources.tables import MESSAGE_SCHEMA


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "60 seconds")


def with_arrival_watermark(messages: DataFrame, delay: str) -> DataFrame:
    """Add ``_arrival`` (TIMESTAMP, as watermarks need) and a watermark on it."""
    return messages.withColumn("_arrival", F.col("arrival_ts").cast("timestamp")).withWatermark("_arrival", delay)


COMPACT_EVERY = 100     # batches after which a table's changed parts are folded

POSITIONS = "topic STRING, partition_id INT, msg_offset BIGINT, arrival_date DATE"


def first_deliveries(batch: DataFrame, batch_id: int, log_path: str) -> DataFrame:
    """Messages of a micro-batch whose (topic, partition, offset) no earlier batch held, however late they come.

    The positions seen so far are kept by arrival date. Repeats of a message share its
    arrival time, so a batch searches only the days it holds: today's, as a rule, and an
    older day when messages of that day come late. Nothing is dropped for being late.
    """
    log = MergedTable(log_path, POSITIONS, "arrival_date")
    log.compact(batch.sparkSession, batch_id, COMPACT_EVERY)
    positions = batch.select(*ops.POSITION, F.to_date("arrival_ts").alias("arrival_date"))
    new = insert_absent(log, positions, ops.POSITION, batch_id)
    return batch.dropDuplicates(ops.POSITION).join(new, ops.POSITION, "left_semi")


# --- de-duplicated archive -------------------------------------------------

def start_dedup_messages(messages: DataFrame, out_path: str, checkpoint: str,
                         once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Write the stream with each message position once to a Parquet table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            new = first_deliveries(batch, batch_id, f"{out_path}/positions")
            new.write.mode("overwrite").parquet(f"{out_path}/messages/batch={batch_id}")
        finally:
            batch.unpersist()

    w = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


def read_messages_once(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``start_dedup_messages`` writes."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{path}/messages").drop("batch")


# --- decoded table with quarantine -------------------------------------------

def start_decode_to_table(messages: DataFrame, out_path: str, quarantine_path: str, checkpoint: str,
                          once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Decode the stream into a table partitioned by event date, rejects into a quarantine table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        decoded = ops.decode(first_deliveries(batch, batch_id, f"{quarantine_path}-positions")).persist()
        try:
            acc = ops.with_event_date(decoded.where(F.col("reject_reason").isNull()).select(*ops.DECODED_COLUMNS))
            acc.write.mode("overwrite").partitionBy("event_date").parquet(f"{out_path}/batch={batch_id}")
            rej = decoded.where(F.col("reject_reason").isNotNull()).withColumnRenamed("reject_reason", "reason")
            rej.select(*ops.REJECT_COLUMNS).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            decoded.unpersist()
            batch.unpersist()

    w = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


DECODED_TABLE_SCHEMA = (
    "topic STRING, partition_id INT, msg_offset BIGINT, arrival_ts TIMESTAMP_NTZ, vehicleFactory STRING, "
    "vin STRING, ctime_epoch BIGINT"
)


def read_decoded_table(spark: SparkSession, out_path: str) -> DataFrame:
    return (
        spark.read.option("basePath", out_path)
        .schema(DECODED_TABLE_SCHEMA + ", batch BIGINT, event_date DATE")
        .parquet(f"{out_path}/batch=*").drop("batch")
    )


# --- exact vehicle counts, corrected as late data arrives -----------------------

WINDOW_VINS = "vehicleFactory STRING, window_start TIMESTAMP_NTZ, vin STRING, messages BIGINT, day DATE"
WINDOW_COUNTS = "vehicleFactory STRING, window_start TIMESTAMP_NTZ, vehicles BIGINT, messages BIGINT, day DATE"


def _window_tables(table_path: str) -> tuple[MergedTable, MergedTable]:
    """Messages per manufacturer, window and VIN, and the counts made from them, by day of the window."""
    return (MergedTable(f"{table_path}/vins", WINDOW_VINS, "day", summed(["vehicleFactory", "window_start", "vin", "day"], "messages")),
            MergedTable(f"{table_path}/counts", WINDOW_COUNTS, "day", newest(["vehicleFactory", "window_start", "day"])))


def start_vehicle_counts(decoded: DataFrame, window_start: F.Column, table_path: str, checkpoint: str,
                         once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Distinct vehicles and messages per manufacturer and window, exact in any order of arrival.

    ``window_start`` gives the window of each row of ``decoded``. Each batch adds its
    messages per VIN to a table, then counts the windows it touched anew from the days
    they lie in and appends the results, of which the latest counts. The stream itself
    holds no state, so a stop at any point loses nothing and leaves nothing half counted.
    A missing VIN counts as one vehicle.
    """
    vins, counts = _window_tables(table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        vins.compact(spark, batch_id, COMPACT_EVERY)
        counts.compact(spark, batch_id, COMPACT_EVERY)
        new = batch.withColumn("window_start", window_start).withColumn("day", F.to_date("window_start")) \
            .groupBy("vehicleFactory", "window_start", "vin", "day").agg(F.count("*").alias("messages")).persist()
        try:
            vins.add(new, batch_id)
            touched = new.select("day", "window_start").distinct().persist()
            days = [r[0] for r in touched.select("day").distinct().collect()]
            current = (vins.read(spark, days, batch_id + 1).join(touched, ["day", "window_start"], "left_semi")
                       .groupBy("vehicleFactory", "window_start", "day")
                       .agg(F.count("*").alias("vehicles"), F.sum("messages").alias("messages")))
            counts.add(current, batch_id)
            touched.unpersist()
        finally:
            new.unpersist()

    w = decoded.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


def read_vehicle_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current ``vehicleFactory, window_start, vehicles, messages`` of every window."""
    return _window_tables(table_path)[1].read(spark).drop("day")


def start_event_hour_counts(messages: DataFrame, table_path: str, checkpoint: str,
                            topics: Sequence[str] | None = DEFAULT_TOPICS, once: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    """Vehicle counts per manufacturer and hour of event time; data re-sent days late still corrects its hour."""
    decoded = ops.with_plausible_time(ops.accepted(select_topics(messages, topics)))
    return start_vehicle_counts(decoded, epoch_hour("ctime_epoch"), table_path, checkpoint, once, interval)


def start_arrival_counts(messages: DataFrame, table_path: str, checkpoint: str, window_seconds: int = 60,
                         max_age_seconds: int | None = None, topics: Sequence[str] | None = DEFAULT_TOPICS,
                         once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Vehicle counts per manufacturer and window of arrival; ``max_age_seconds`` leaves out messages with older data."""
    decoded = ops.accepted(select_topics(messages, topics))
    if max_age_seconds is not None:
        decoded = ops.keep_recent(decoded, max_age_seconds)
    return start_vehicle_counts(decoded, floor_to("arrival_ts", window_seconds), table_path, checkpoint, once, interval)


def read_arrival_counts(spark: SparkSession, table_path: str, window_seconds: int = 60) -> DataFrame:
    """``vehicleFactory, count, ctime`` per window, where ``ctime`` is the end of the window as text."""
    end = F.timestamp_add("SECOND", F.lit(window_seconds), F.col("window_start"))
    return read_vehicle_counts(spark, table_path).select("vehicleFactory", F.col("vehicles").alias("count"), as_text(end).alias("ctime"))


def append_arrival_counts(spark: SparkSession, table_path: str, table: MonitoringTable, batch_id: int,
                          after: str = "", until: str = "9999", window_seconds: int = 60) -> None:
    """Append the counts of the windows that ended later than ``after`` and not later than ``until`` (times as text).

    A job that is stopped leaves its open window for the next call, so each result is appended once.
    """
    end = F.timestamp_add("SECOND", F.lit(window_seconds), F.col("window_start"))
    ended = read_vehicle_counts(spark, table_path).withColumn("window_end", end) \
        .where((as_text("window_end") > after) & (as_text("window_end") <= until))
    table.write_batch(ingest_rows(ended), "ingest", batch_id)


# --- per-vehicle last seen -----------------------------------------------------

LAST_SEEN_SCHEMA = (
    "vin STRING, last_arrival TIMESTAMP_NTZ, topic STRING, partition_id INT, msg_offset BIGINT, "
    "vehicleFactory STRING, last_ctime_epoch BIGINT, bucket INT"
)
VIN_BUCKETS = 16
LAST_SEEN_ORDER = ["last_arrival", "topic", "partition_id", "msg_offset"]


def last_seen_per_vin(decoded: DataFrame) -> DataFrame:
    """The newest message per VIN: greatest arrival, then topic, partition and offset."""
    best = F.max(F.struct(
        F.col("arrival_ts").alias("last_arrival"), "topic", "partition_id", "msg_offset", "vehicleFactory",
        F.col("ctime_epoch").alias("last_ctime_epoch")))
    return decoded.groupBy("vin").agg(best.alias("_b")).select("vin", "_b.*")


def vin_bucket() -> F.Column:
    """The part of the last-seen table that holds a VIN."""
    return F.pmod(F.xxhash64("vin"), F.lit(VIN_BUCKETS)).cast("int")


def _last_seen_table(table_path: str) -> MergedTable:
    return MergedTable(table_path, LAST_SEEN_SCHEMA, "bucket", newest(["vin", "bucket"], LAST_SEEN_ORDER))


def start_vehicle_last_seen(messages: DataFrame, table_path: str, checkpoint: str,
                            topics: Sequence[str] | None = DEFAULT_TOPICS, once: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    """Merge each batch's newest message per VIN into the last-seen table."""
    d = ops.accepted(select_topics(messages, topics)).where(F.col("vin").isNotNull())
    table = _last_seen_table(table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.compact(batch.sparkSession, batch_id, COMPACT_EVERY)
        table.add(last_seen_per_vin(batch).withColumn("bucket", vin_bucket()), batch_id)

    w = d.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


def read_vehicle_last_seen(spark: SparkSession, table_path: str) -> DataFrame:
    return _last_seen_table(table_path).read(spark).select(
        "vin", "vehicleFactory", "last_arrival", "last_ctime_epoch", "topic", "partition_id", "msg_offset")


# --- event-time windows with a per-row watermark ------------------------------

DECIDED = "vehicleFactory STRING, window_start TIMESTAMP_NTZ, vin STRING, late BOOLEAN, messages BIGINT, arrival_hour BIGINT"


def eligible_for_event_windows(decoded: DataFrame, max_ahead_s: int = 300) -> DataFrame:
    """Rows with a usable event time at most ``max_ahead_s`` after arrival."""
    return decoded.where((F.col("ctime_epoch") != 0) & (F.col("ctime_epoch") <= epoch_seconds("arrival_ts") + max_ahead_s))


def mark_late(rows: DataFrame, carried_max: F.Column, delay_s: int = 600) -> DataFrame:
    """Flag rows whose event time is below the watermark in force when they arrived.

    The watermark for a row is the greatest event time among rows with a
    strictly earlier arrival (and ``carried_max`` from earlier batches), minus
    ``delay_s``. A row dropped as late is below that maximum, so it never
    raises it: the maximum over all eligible rows equals the maximum over kept
    rows. The prefix maximum is built in three levels so no task scans more
    than one second of arrivals: maxima per arrival second, a running maximum
    over minutes (one row per minute of the span), a running maximum over the
    seconds of each minute, and finally a scan of the rows within one second.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    r = rows.withColumn("_arr", F.timestamp_diff("MICROSECOND", epoch, F.col("arrival_ts")))
    r = r.withColumn("_sec", F.floor(F.col("_arr") / F.lit(1_000_000))).withColumn("_min", F.floor(F.col("_sec") / F.lit(60)))
    per_sec = r.groupBy("_min", "_sec").agg(F.max("ctime_epoch").alias("_smax"))
    per_min = per_sec.groupBy("_min").agg(F.max("_smax").alias("_mmax"))
    before_min = per_min.withColumn(
        "_bmin", F.max("_mmax").over(Window.orderBy("_min").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_min", "_bmin")
    before_sec = per_sec.withColumn(
        "_bsec", F.max("_smax").over(Window.partitionBy("_min").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1))
    ).join(before_min, "_min").select("_sec", F.greatest("_bmin", "_bsec").alias("_before"))
    within = Window.partitionBy("_sec").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    r = r.join(before_sec, "_sec").withColumn("_within", F.max("ctime_epoch").over(within))
    seen = F.greatest(F.col("_before"), F.col("_within"), carried_max)
    return r.withColumn("late", F.coalesce(F.col("ctime_epoch") < seen - delay_s, F.lit(False))).drop(
        "_arr", "_sec", "_min", "_before", "_within")


def window_sightings(marked: DataFrame, window_s: int, *keep: str) -> DataFrame:
    """Messages per manufacturer, window of event time, VIN and lateness."""
    start = from_epoch_seconds(F.col("ctime_epoch") - F.pmod(F.col("ctime_epoch"), F.lit(window_s)))
    return marked.groupBy("vehicleFactory", start.alias("window_start"), "vin", "late", *keep).agg(F.count("*").alias("messages"))


def closed_windows(sightings: DataFrame, newest_event: int | None, delay_s: int = 600, window_s: int = 60) -> DataFrame:
    """Distinct vehicles per manufacturer and window that the watermark has passed; late messages do not count."""
    end = F.timestamp_add("SECOND", F.lit(window_s), F.col("window_start"))
    closed = end <= from_epoch_seconds(F.lit(newest_event).cast("bigint") - delay_s)
    return sightings.where(~F.col("late") & closed).groupBy("vehicleFactory", "window_start").agg(distinct_with_null("vin").alias("vehicles"))


def _event_window_tables(work_path: str) -> tuple[MergedTable, MergedTable, MergedTable]:
    """By hour of arrival: the rows read so far, their greatest event time, and what was decided about them."""
    return (MergedTable(f"{work_path}/rows", f"{DECODED_TABLE_SCHEMA}, arrival_hour BIGINT", "arrival_hour"),
            MergedTable(f"{work_path}/greatest", "arrival_hour BIGINT, event BIGINT, arrival_day BIGINT", "arrival_day",
                        greatest(["arrival_hour", "arrival_day"], "event")),
            MergedTable(f"{work_path}/decided", DECIDED, "arrival_hour", last_version("arrival_hour")))


def hours_to_decide(known: dict[int, int], new: dict[int, int]) -> dict[int, int | None]:
    """Hours of arrival whose rows a batch decides anew, each with the greatest event time of all hours before it.

    ``known`` and ``new`` hold the greatest event time per hour, before the batch and in
    it. Besides the hours of the batch, these are later hours which it gives a newer past.
    """
    found, past, past_known = {}, None, None
    for hour in sorted({*known, *new}):
        if hour in new or past != past_known:
            found[hour] = past
        event = max(t[hour] for t in (known, new) if hour in t)
        past = event if past is None else max(past, event)
        if hour in known:
            past_known = known[hour] if past_known is None else max(past_known, known[hour])
    return found


def start_event_time_windows(messages: DataFrame, work_path: str, checkpoint: str,
                             topics: Sequence[str] | None = DEFAULT_TOPICS, delay_s: int = 600,
                             window_s: int = 60, once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Per-minute distinct vehicles by event time; what arrives behind the watermark is counted as late.

    Whether a message is late depends on the event times that arrived before it, not on
    the batch that brought it. So the greatest event time per hour of arrival is kept, and
    a batch decides about its own hours and those whose past it changed. Files read in any
    order, or cut into any batches, end in the same windows.
    """
    rows, times, decided = _event_window_tables(work_path)
    d = eligible_for_event_windows(ops.accepted(select_topics(messages, topics)))
    hour = F.floor(epoch_seconds("arrival_ts") / 3600)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for table in (rows, times, decided):
            table.compact(spark, batch_id, COMPACT_EVERY)
        rows.add(batch.withColumn("arrival_hour", hour), batch_id)
        added = rows.read_batch(spark, batch_id).groupBy("arrival_hour").agg(F.max("ctime_epoch").alias("event")) \
            .withColumn("arrival_day", F.floor(F.col("arrival_hour") / 24)).persist()
        times.add(added, batch_id)
        # One number for each hour of the archive.
        hours = hours_to_decide(*({r.arrival_hour: r.event for r in t.collect()} for t in (times.read(spark, before=batch_id), added)))
        added.unpersist()
        if hours:
            past = spark.createDataFrame(list(hours.items()), "arrival_hour BIGINT, past BIGINT")
            again = rows.read(spark, hours, batch_id + 1).join(F.broadcast(past), "arrival_hour")
            decided.add(window_sightings(mark_late(again, F.col("past"), delay_s), window_s, "arrival_hour"), batch_id)

    w = d.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()


def read_event_time_windows(spark: SparkSession, work_path: str, delay_s: int = 600, window_s: int = 60) -> DataFrame:
    """The windows closed so far."""
    _, times, decided = _event_window_tables(work_path)
    return closed_windows(decided.read(spark), times.read(spark).agg(F.max("event")).first()[0], delay_s, window_s)


def read_late_counts(spark: SparkSession, work_path: str) -> DataFrame:
    """Messages left out as late, per manufacturer and window they would have belonged to."""
    late = _event_window_tables(work_path)[2].read(spark).where("late")
    return late.groupBy("vehicleFactory", "window_start").agg(F.sum("messages").alias("messages"))


# --- ingest watch -------------------------------------------------------------

def start_ingest_watch(messages: DataFrame, table: MonitoringTable, checkpoint: str,
                         topics: Sequence[str] | None = DEFAULT_TOPICS, window: str = "60 seconds",
                         delay: str = "0 seconds", once: bool = False, interval: str | None = None,
                         max_age_seconds: int | None = None) -> StreamingQuery:
    """Distinct vehicles per manufacturer per tumbling arrival window, appended to the monitoring table.

    With ``max_age_seconds``, messages whose event time is that much older than their arrival do not count.

    Windows are emitted once the watermark passes their end (append mode).
    The state is kept in two chained aggregates: one row per (window,
    manufacturer, VIN), spread across partitions by VIN, then a count of those
    rows per (window, manufacturer); no single state row holds a fleet's VIN
    set. A missing VIN is one group of the first aggregate, so it counts once.
    """
    d = ops.accepted(select_topics(messages, topics))
    if max_age_seconds is not None:
        d = ops.keep_recent(d, max_age_seconds)
    d = with_arrival_watermark(d, delay)
    per_vin = d.groupBy(F.window("_arrival", window).alias("w"), "vehicleFactory", "vin").agg(
        F.count(F.lit(1)).alias("messages"))
    counts = (
        per_vin.groupBy(F.window(F.window_time("w"), window).alias("w"), "vehicleFactory")
        .agg(F.count(F.lit(1)).alias("vehicles"))
        .select("vehicleFactory", F.col("w.end").cast("timestamp_ntz").alias("window_end"), "vehicles")
    )
    w = counts.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: table.write_batch(ingest_rows(df), "ingest", bid)).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).start()

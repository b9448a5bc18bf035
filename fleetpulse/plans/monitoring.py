"""The two monitors and the monitoring table they share.

* Ingest watch: distinct vehicles per manufacturer per 60-second arrival
  window, one ``dataInputMonitor`` row per (manufacturer, window).
* Freshness watch: at each poll, a nested report of every manufacturer's and
  layer's lag, one ``tableMonitor`` row per poll.

Batch forms replay archived data; the live forms are in
:mod:`fleetpulse.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import as_text, ntz_literal
from fleetpulse.operators import envelope, freshness as fr, report
from fleetpulse.plans.activity import ingest_window_counts
from fleetpulse.plans.layers import DEFAULT_AS_OF, HISTORY_FIRST_POLL, HISTORY_LAST_POLL, freshness_lag_flat, stored_span
from fleetpulse.sinks.monitoring_table import MonitoringTable, latest_by_key
from fleetpulse.sources.layers import read_layers
from fleetpulse.workspace import new_work_dir


def ingest_vehicle_counts(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Ingest-watch rows: distinct vehicles per manufacturer per tumbling arrival window."""
    return envelope.ingest_rows(ingest_window_counts(spark, data_dir, window_seconds))


def freshness_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One freshness-watch row: the nested lag report of a single poll."""
    lags = freshness_lag_flat(spark, data_dir, as_of).withColumn("processTime", F.lit(as_of))
    polls = spark.range(1).select(F.lit(as_of).alias("processTime"))
    return envelope.freshness_rows(report.nest_reports(lags, polls))


def _replayed(spark: SparkSession, data_dir: str, first_poll: str, last_poll: str) -> tuple[DataFrame, DataFrame]:
    """Lag rows of every whole-minute poll, and the polls, with times as text."""
    first, last = ntz_literal(first_poll), ntz_literal(last_poll)
    history = fr.poll_history(read_layers(spark, data_dir), first, last)
    lags = history.select(as_text("poll_time").alias("processTime"), "vehicleFactory", "sourceType",
                          as_text("ctime").alias("ctime"), "diffMinutes")
    polls = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("p")) \
        .select(as_text("p").alias("processTime"))
    return lags, polls


def freshness_live_polls(spark: SparkSession, data_dir: str, first_poll: str = HISTORY_FIRST_POLL,
                         last_poll: str = HISTORY_LAST_POLL) -> DataFrame:
    """Freshness-watch rows for every whole-minute poll, as the live watch would have written them."""
    return envelope.freshness_rows(report.nest_reports(*_replayed(spark, data_dir, first_poll, last_poll)))


def delay_report_history(spark: SparkSession, data_dir: str, first_poll: str = HISTORY_FIRST_POLL,
                         last_poll: str = HISTORY_LAST_POLL, delay_minutes: int = 30) -> DataFrame:
    """The nested report of every minute poll with a ``delayed`` flag per manufacturer and layer, stored and read back."""
    lags, polls = _replayed(spark, data_dir, first_poll, last_poll)
    reports = report.nest_reports(fr.flag_delayed(lags, delay_minutes), polls,
                                  ("ctime", "delayed", "diffMinutes", "sourceType", "vehicleFactory"), stamp_last=False)
    table = MonitoringTable(new_work_dir(spark, "delay-reports"))
    table.write_batch(envelope.freshness_rows(reports), "freshness", 0)
    return table.read(spark).select("day_of_year", "processTime", F.col("monitoring_values").alias("report"))


def all_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both monitors' rows over the whole archive in the monitoring table's shape, told apart by ``monitoring_type``."""
    return ingest_vehicle_counts(spark, data_dir).unionByName(
        freshness_live_polls(spark, data_dir, *stored_span(spark, data_dir)))


def freshness_report_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness reports written to the monitoring table, read back as flat rows."""
    table = MonitoringTable(new_work_dir(spark, "monitoring"))
    table.write_batch(freshness_live_polls(spark, data_dir), "freshness", 0)
    rows = table.read(spark).where(F.col("monitoring_type") == envelope.FRESHNESS_TYPE)
    return report.flatten_reports(rows)


def ingest_counts_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest-watch rows written to the monitoring table, read back as manufacturer, window time and count."""
    table = MonitoringTable(new_work_dir(spark, "monitoring"))
    table.write_batch(ingest_vehicle_counts(spark, data_dir), "ingest", 0)
    return envelope.parse_ingest_rows(table.read(spark))


def counts_across_stop(rows: DataFrame, stop_at: str, resume_at: str) -> DataFrame:
    """Ingest counts of the monitoring table; ``caught_up`` marks windows that ended while the job was stopped."""
    counts = envelope.parse_ingest_rows(rows).select("vehicleFactory", "count", "ctime")
    return counts.withColumn("caught_up", (F.col("ctime") > stop_at) & (F.col("ctime") <= resume_at))


def monitoring_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per watch type and, for the ingest watch, manufacturer (a current-status view)."""
    rows = all_monitors(spark, data_dir)
    ingest = F.col("monitoring_type") == envelope.INGEST_TYPE
    factory = F.when(ingest, F.from_json("monitoring_values", envelope.INGEST_PAYLOAD_SCHEMA)["vehiclefactory"])
    return latest_by_key(rows.withColumn("vehicleFactory", factory), ["monitoring_type", "vehicleFactory"],
                         "monitoring_values", "processTime")

"""Monitoring rows: the one table both monitors write to.

Every row has four text columns, ``day_of_year, processTime, monitoring_type,
monitoring_values``; ``monitoring_values`` is the watch's JSON payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import as_text

MONITORING_COLUMNS = ["day_of_year", "processTime", "monitoring_type", "monitoring_values"]
MONITORING_SCHEMA = "day_of_year STRING, processTime STRING, monitoring_type STRING, monitoring_values STRING"
INGEST_TYPE = "dataInputMonitor"
FRESHNESS_TYPE = "tableMonitor"

INGEST_PAYLOAD_SCHEMA = "vehiclefactory STRING, count BIGINT, ctime STRING"


def ingest_rows(counts: DataFrame, stamp_col: str = "window_end", count_col: str = "vehicles") -> DataFrame:
    """Wrap (manufacturer, window, count) results as ingest-watch rows.

    The payload keys are ``vehiclefactory`` (lower-case f), ``count`` and
    ``ctime``, in that order; ``ctime`` is the window end, which is when the
    window fires, so a day's last window is stamped on the next day.
    """
    ctime = as_text(stamp_col)
    payload = F.to_json(F.struct(
        F.col("vehicleFactory").alias("vehiclefactory"), F.col(count_col).cast("bigint").alias("count"),
        ctime.alias("ctime")))
    return counts.select(
        F.substring(ctime, 1, 10).alias("day_of_year"), ctime.alias("processTime"),
        F.lit(INGEST_TYPE).alias("monitoring_type"), payload.alias("monitoring_values"))


def freshness_rows(reports: DataFrame) -> DataFrame:
    """Wrap (processTime, report JSON) as freshness-watch rows."""
    return reports.select(
        F.substring("processTime", 1, 10).alias("day_of_year"), "processTime",
        F.lit(FRESHNESS_TYPE).alias("monitoring_type"), F.col("report").alias("monitoring_values"))


def parse_ingest_rows(rows: DataFrame) -> DataFrame:
    """Ingest-watch rows back as (manufacturer, window time, count), once per pair.

    A retried write may leave a row twice; the (manufacturer, ctime) pair is
    the identity of a window result, so repeats collapse.
    """
    p = F.from_json("monitoring_values", INGEST_PAYLOAD_SCHEMA)
    parsed = rows.where(F.col("monitoring_type") == INGEST_TYPE).select(
        p["vehiclefactory"].alias("vehicleFactory"), p["ctime"].alias("ctime"),
        p["count"].alias("count"), "day_of_year")
    return parsed.dropDuplicates(["vehicleFactory", "ctime"])

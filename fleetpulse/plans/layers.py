"""Freshness and data-quality jobs over the warehouse layers (raw, detail, alarm)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import floor_to, ntz_literal, whole_minutes
from fleetpulse.operators import freshness as fr
from fleetpulse.operators import messages as ops
from fleetpulse.operators.report import last_per_cell
from fleetpulse.sources.layers import LAYERS, read_layer, read_layers
from fleetpulse.sources.tables import read_table
from fleetpulse.workspace import new_work_dir

DEFAULT_AS_OF = "2025-06-05 12:00:00"
# Minute polls replayed over the archived week.
HISTORY_FIRST_POLL = "2025-06-02 00:01:00"
HISTORY_LAST_POLL = "2025-06-09 00:00:00"


def freshness_lag_flat(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One poll: newest time today and whole minutes behind, per manufacturer and layer.

    Each layer is filtered on its day and aggregated before the union, so only
    one row per manufacturer and layer leaves each scan.
    """
    t = ntz_literal(as_of)
    latest = None
    for name in LAYERS:
        one = fr.latest_per_factory(read_layer(spark, data_dir, name), t)
        latest = one if latest is None else latest.unionByName(one)
    return fr.lag_table(latest, t)


def flag_delayed(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, delay_minutes: int = 30) -> DataFrame:
    """One poll's lag table with ``delayed`` = 1 where a layer is at least ``delay_minutes`` behind."""
    return fr.flag_delayed(freshness_lag_flat(spark, data_dir, as_of), delay_minutes)


def freshness_poll_history(spark: SparkSession, data_dir: str, first_poll: str = HISTORY_FIRST_POLL,
                           last_poll: str = HISTORY_LAST_POLL) -> DataFrame:
    """The freshness poll replayed at every whole minute, as flat rows."""
    return fr.poll_history(read_layers(spark, data_dir), ntz_literal(first_poll), ntz_literal(last_poll))


def layer_status_board(spark: SparkSession, data_dir: str, as_of: str = "2025-06-08 00:10:00") -> DataFrame:
    """Last freshness record of every manufacturer and layer up to ``as_of``.

    A layer without data today drops out of the report of the day. Here it stays, with the
    poll that last reported it and the minutes since then.
    """
    now = ntz_literal(as_of)
    last = F.least(floor_to(now, 60), ntz_literal(HISTORY_LAST_POLL))
    polls = fr.last_polls(read_layers(spark, data_dir).where(F.col("day_of_year") <= F.to_date(now)), ntz_literal(HISTORY_FIRST_POLL), last)
    board = last_per_cell(polls, "poll_time", ["vehicleFactory", "sourceType"])
    return board.withColumn("missing_minutes", whole_minutes(F.col("poll_time"), now))


def freshness_as_loaded(spark: SparkSession, data_dir: str, first_poll: str = HISTORY_FIRST_POLL,
                        last_poll: str = HISTORY_LAST_POLL) -> DataFrame:
    """Freshness replay counting only rows already written at each poll (raw and detail layers)."""
    rows = read_layers(spark, data_dir, ("ods", "dwd"))
    return fr.poll_history(rows, ntz_literal(first_poll), ntz_literal(last_poll), count_loaded_only=True)


def freshness_daily_worst(spark: SparkSession, data_dir: str, delay_minutes: int = 30) -> DataFrame:
    """Per day, manufacturer and layer: worst lag over all minute polls and how many were delayed."""
    return fr.daily_worst(freshness_poll_history(spark, data_dir), delay_minutes)


def layer_propagation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each minute poll, how many minutes the detail layer trails the raw layer."""
    rows = read_layers(spark, data_dir, ("ods", "dwd"))
    history = fr.poll_history(rows, ntz_literal(HISTORY_FIRST_POLL), ntz_literal(HISTORY_LAST_POLL))
    return fr.propagation_delay(history)


def layer_stall_periods(spark: SparkSession, data_dir: str, min_gap_seconds: int = 3600) -> DataFrame:
    """Periods of an hour or more in which a layer stored no record time for a manufacturer."""
    return fr.stalls(read_layers(spark, data_dir), min_gap_seconds)


def layer_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct vehicles, repeated rows and time range per layer, manufacturer and day.

    Repeated rows compare every column of the layer's own table. Each row is
    reduced to a SHA-256 fingerprint of its JSON form (field names included,
    so a null in one column never equals a value in another), and distinct
    rows are counted on the fingerprint: 32 bytes per row cross the shuffle
    instead of long free-text columns.
    """
    out = None
    for layer in LAYERS.values():
        raw = read_table(spark, data_dir, layer.table)
        # Adding 0.0 turns -0.0 into 0.0, which SQL equality already treats as equal.
        cols = [(F.col(c) + F.lit(0.0)).alias(c) if t in ("double", "float") else F.col(c) for c, t in raw.dtypes]
        fp = F.sha2(F.to_json(F.struct(*cols), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256)
        g = raw.select(
            F.lit(layer.name).alias("sourceType"), F.col(layer.factory).alias("vehicleFactory"),
            "day_of_year", "vin", F.col(layer.time).alias("_t"), fp.alias("_fp"),
        ).groupBy("sourceType", "vehicleFactory", "day_of_year").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("vin").alias("vehicles"),
            (F.count(F.lit(1)) - F.count_distinct("_fp")).alias("repeated_rows"),
            F.min("_t").alias("first_time"), F.max("_t").alias("last_time"),
        )
        out = g if out is None else out.unionByName(g)
    return out


def layer_quality_daily(spark: SparkSession, data_dir: str, future_after_s: int = 60, late_after_s: int = 3600) -> DataFrame:
    """Misfiled days, future times and late writes per layer, manufacturer and day."""
    r = read_layers(spark, data_dir)
    ahead = F.timestamp_diff("MICROSECOND", F.col("load_ts"), F.col("ctime"))
    has_load = F.col("sourceType") != F.lit("alarm")

    def count_if(cond):
        return F.when(has_load, F.count(F.when(cond, 1)))

    return r.groupBy("sourceType", "vehicleFactory", "day_of_year").agg(
        F.count(F.when(F.col("day_of_year") != F.to_date("ctime"), 1)).alias("misfiled"),
        count_if(ahead > future_after_s * 1_000_000).alias("future"),
        count_if(-ahead > late_after_s * 1_000_000).alias("late"),
    )


def layer_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer rows filed under a storage day other than the date of their own time."""
    r = read_layers(spark, data_dir)
    return r.where(F.col("day_of_year") != F.to_date("ctime")).select(
        "sourceType", "vehicleFactory", "vin", "ctime", "day_of_year", "load_ts")


def ods_dwd_missing_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles in the raw layer on a day but absent from the detail layer that day."""
    keys = ["day_of_year", "vehicleFactory", "vin"]
    ods = (
        read_layer(spark, data_dir, "ods").where(F.col("vehicleFactory").isNotNull() & F.col("vin").isNotNull())
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("ods_rows"))
    )
    dwd = read_layer(spark, data_dir, "dwd").select(*keys).distinct()
    return ods.join(dwd, keys, "left_anti")


def ingest_vs_ods_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manufacturer and day: vehicles seen only on the bus, only in the raw layer, or in both.

    Both sides are tagged and unioned, then grouped once by (manufacturer, day,
    VIN); no join is needed.
    """
    from fleetpulse.plans.activity import monitored

    bus = ops.with_plausible_time(monitored(spark, data_dir).where(F.col("vin").isNotNull()))
    bus = ops.with_event_date(bus, "day").select("vehicleFactory", "day", "vin", F.lit(1).alias("_bus"), F.lit(0).alias("_ods"))
    raw = (
        read_layer(spark, data_dir, "ods").where(F.col("vehicleFactory").isNotNull() & F.col("vin").isNotNull())
        .select("vehicleFactory", F.col("day_of_year").alias("day"), "vin", F.lit(0).alias("_bus"), F.lit(1).alias("_ods"))
    )
    per_vin = bus.unionByName(raw).groupBy("vehicleFactory", "day", "vin").agg(
        F.max("_bus").alias("b"), F.max("_ods").alias("o"))
    return per_vin.groupBy("vehicleFactory", "day").agg(
        F.count(F.when((F.col("b") == 1) & (F.col("o") == 0), 1)).alias("bus_only"),
        F.count(F.when((F.col("b") == 0) & (F.col("o") == 1), 1)).alias("ods_only"),
        F.count(F.when((F.col("b") == 1) & (F.col("o") == 1), 1)).alias("both"),
    )


def layer_write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from record time to write, per layer, manufacturer and day: p50, p95, max, negatives."""
    r = read_layers(spark, data_dir, ("ods", "dwd")).where(F.col("vehicleFactory").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("ctime"), F.col("load_ts"))
    r = r.withColumn("latency_s", (F.signum(micros) * F.floor(F.abs(micros) / F.lit(1_000_000))).cast("bigint"))
    keys = ["sourceType", "vehicleFactory", "day_of_year"]
    return fr.nearest_rank_percentiles(
        r, keys, "latency_s", {"p50_s": 50, "p95_s": 95},
        [F.sum("_c").alias("rows"), F.max("latency_s").alias("max_s"),
         F.coalesce(F.sum(F.when(F.col("latency_s") < 0, F.col("_c"))), F.lit(0)).alias("negative")],
    ).select(*keys, "rows", "p50_s", "p95_s", "max_s", "negative")


def stored_span(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """First and last minute poll that can see the days stored in the layers."""
    days = read_layers(spark, data_dir).agg(F.min("day_of_year").alias("first"), F.max("day_of_year").alias("last")).first()
    if days.first is None:
        return HISTORY_FIRST_POLL, HISTORY_LAST_POLL
    return f"{days.first} 00:01:00", f"{days.last + timedelta(days=1)} 00:00:00"


def freshness_lag_forecast(spark: SparkSession, data_dir: str, delay_minutes: int = 30) -> DataFrame:
    """Forecast each layer's lag at the end of the next hour, per manufacturer, from the poll replay."""
    history = freshness_poll_history(spark, data_dir, *stored_span(spark, data_dir))
    return fr.lag_forecast(history, delay_minutes)


def repair_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer rewritten with each record once, under the day of its own time."""
    raw = read_table(spark, data_dir, LAYERS["ods"].table)
    repaired = raw.withColumn("day_of_year", F.to_date("ctime")).distinct()
    path = new_work_dir(spark, "raw-layer")
    # Spark gathers each day for few files, and splits days that are large.
    repaired.hint("rebalance", "day_of_year").write.partitionBy("day_of_year").parquet(path)
    return spark.read.schema(repaired.schema).parquet(path).select(*raw.columns)

"""Battery-alarm jobs over the alarm and detail layers.

Alarm rows may be delivered more than once; a repeated ``alarm_id`` repeats the
whole row, so distinct counts on ``alarm_id`` make repeats harmless without a
separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import floor_to
from fleetpulse.sources.tables import ALARMS, DWD, read_table


def alarm_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms per 100 active vehicles, per manufacturer and day."""
    alarms = read_table(spark, data_dir, ALARMS).select(
        F.col("vehicle_factory").alias("vehicleFactory"), "day_of_year", "alarm_id", "vin")
    a = alarms.groupBy("vehicleFactory", "day_of_year").agg(
        F.count_distinct("alarm_id").alias("alarms"), F.count_distinct("vin").alias("alarm_vehicles"))
    d = read_table(spark, data_dir, DWD).groupBy("vehicleFactory", "day_of_year").agg(
        F.count_distinct("vin").alias("active_vehicles"))
    j = a.join(d, ["vehicleFactory", "day_of_year"], "full")
    zero = F.lit(0).cast("bigint")
    j = j.select(
        "vehicleFactory", "day_of_year",
        F.coalesce("alarms", zero).alias("alarms"),
        F.coalesce("alarm_vehicles", zero).alias("alarm_vehicles"),
        F.coalesce("active_vehicles", zero).alias("active_vehicles"),
    )
    rate = F.when(F.col("active_vehicles") > 0, F.lit(100.0) * F.col("alarms") / F.col("active_vehicles"))
    return j.withColumn("alarms_per_100", rate)


def alarm_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly alarms per manufacturer, type and level, each alarm counted once."""
    a = read_table(spark, data_dir, ALARMS).withColumn("hour_start", floor_to("alarm_time", 3600))
    return a.groupBy("vehicle_factory", "alarm_type", "alarm_level", "hour_start").agg(
        F.count_distinct("alarm_id").alias("alarms"), F.count_distinct("vin").alias("vehicles"),
        F.max("alarm_value").alias("max_value"))


def alarm_without_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms raised for a vehicle with no detail-layer record on the same storage day."""
    cols = ["alarm_id", "vehicle_factory", "vin", "alarm_time", "alarm_type", "alarm_level", "day_of_year"]
    alarms = read_table(spark, data_dir, ALARMS).select(*cols).dropDuplicates(["alarm_id"])
    detail = read_table(spark, data_dir, DWD).select("vin", "day_of_year").distinct()
    return alarms.join(detail, ["vin", "day_of_year"], "left_anti").select(*cols[:-1])


def alarm_repeat_vehicles(spark: SparkSession, data_dir: str, min_alarms: int = 5) -> DataFrame:
    """Vehicles raising the same alarm type at least ``min_alarms`` times."""
    a = read_table(spark, data_dir, ALARMS)
    return (
        a.groupBy("vin", "alarm_type").agg(
            F.min("vehicle_factory").alias("vehicle_factory"), F.count_distinct("alarm_id").alias("alarms"),
            F.min("alarm_time").alias("first_alarm"), F.max("alarm_time").alias("last_alarm"),
            F.max("alarm_level").alias("max_level"))
        .where(F.col("alarms") >= min_alarms)
    )


def battery_cell_imbalance(spark: SparkSession, data_dir: str, limit_mv: int = 300) -> DataFrame:
    """Vehicle-days whose detail records show a cell-voltage spread above ``limit_mv``."""
    d = read_table(spark, data_dir, DWD).where(F.col("max_cell_mv").isNotNull() & F.col("min_cell_mv").isNotNull())
    d = d.withColumn("spread", F.col("max_cell_mv") - F.col("min_cell_mv"))
    return (
        d.groupBy("vehicleFactory", "vin", "day_of_year").agg(
            F.max("spread").alias("max_spread_mv"),
            F.count(F.when(F.col("spread") > limit_mv, 1)).alias("rows_over"),
            F.count(F.lit(1)).alias("rows_checked"))
        .where(F.col("rows_over") > 0)
    )


def alarm_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alarm with the vehicle's state in its last detail record up to the alarm.

    Alarms and records meet per vehicle and hour; an alarm without an earlier record in
    its hour takes the last one of the hours before. So no task orders a vehicle's whole
    history, only its hours.
    """
    state = {"soc": F.min, "max_cell_mv": F.max, "min_cell_mv": F.min, "max_temp_c": F.max, "min_temp_c": F.min}
    detail = read_table(spark, data_dir, DWD).where("vin IS NOT NULL AND ctime IS NOT NULL").groupBy("vin", "ctime") \
        .agg(*(least_or_greatest(c).alias(c) for c, least_or_greatest in state.items()))
    alarm_columns = ["alarm_id", "vin", "alarm_time", "alarm_type", "alarm_level"]
    alarms = read_table(spark, data_dir, ALARMS).select(*alarm_columns).dropDuplicates(["alarm_id"])
    rows = detail.select("vin", F.col("ctime").alias("at"), F.struct(F.col("ctime").alias("detail_time"), *state).alias("known")) \
        .unionByName(alarms.select("vin", F.col("alarm_time").alias("at"), F.struct(*alarm_columns).alias("alarm")), True) \
        .withColumn("hour", floor_to("at", 3600))
    # A record of the alarm's own moment counts, so records come first.
    so_far = Window.partitionBy("vin", "hour").orderBy("at", F.col("alarm").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    in_hour = rows.withColumn("known", F.last("known", True).over(so_far)).where("alarm IS NOT NULL")
    before = Window.partitionBy("vin").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("vin", "hour").agg(F.max("known").alias("newest"), F.max(F.col("alarm").isNotNull()).alias("alarmed"))
    earlier = hours.withColumn("earlier", F.last("newest", True).over(before)).where("alarmed").select("vin", "hour", "earlier")
    found = in_hour.join(earlier, ["vin", "hour"], "left").select("alarm.*", F.coalesce("known", "earlier").alias("known"))
    return found.select(*alarm_columns, "known.detail_time",
                        F.timestamp_diff("SECOND", F.col("known.detail_time"), F.col("alarm_time")).alias("age_s"),
                        *(f"known.{c}" for c in state))


def alarm_risk_next_day(spark: SparkSession, data_dir: str, as_of: str = "2025-06-07",
                        memory_days: int = 7, training_days: int = 28) -> DataFrame:
    """Probability of an alarm on the day after ``as_of`` for every vehicle known by then, and whether it came.

    A vehicle is described by its alarm days and detail records of the last
    ``memory_days``. The risk is how often vehicles of the same description raised an
    alarm on the next day during the ``training_days`` before ``as_of``; rare
    descriptions lean on all vehicles with as many alarm days, and these on the fleet.
    """
    today = F.lit(as_of).cast("date")
    days = read_table(spark, data_dir, DWD).select("vin", "day_of_year", F.lit(1).alias("records"), F.lit(0).alias("alarmed")) \
        .unionAll(read_table(spark, data_dir, ALARMS).select("vin", "day_of_year", F.lit(0), F.lit(1))) \
        .where(F.col("vin").isNotNull() & (F.col("day_of_year") <= F.date_add(today, 1))) \
        .groupBy("vin", "day_of_year").agg(F.sum("records").alias("records"), F.max("alarmed").alias("alarmed"))
    # Each day is the next day of the one before it, and part of the memory of the following days.
    age = F.explode(F.sequence(F.lit(-1), F.lit(memory_days - 1)))
    past = F.col("age") >= 0
    recent = days.select("*", age.alias("age")).withColumn("day", F.date_add("day_of_year", F.col("age"))) \
        .where(F.col("day").between(F.date_sub(today, training_days), today)).groupBy("vin", "day").agg(
            F.sum(F.when(past, F.col("alarmed"))).alias("alarm_days"), F.sum(F.when(past, F.col("records"))).alias("records"),
            F.max(F.when(~past, F.col("alarmed"))).alias("next"))
    known = days.where(F.col("day_of_year") <= today).select("vin").distinct().withColumn("day", today)
    described = recent.where((F.col("day") < today) & F.col("alarm_days").isNotNull()).unionByName(
        known.join(recent, ["vin", "day"], "left")).select(
            "vin", (F.col("day") < today).alias("learn"), F.coalesce("next", F.lit(0)).alias("alarmed"),
            F.least(F.coalesce("alarm_days", F.lit(0)), F.lit(5)).alias("alarm_days"),
            F.floor(F.log2(F.coalesce("records", F.lit(0)) + 1)).alias("activity"))
    kinds = ["alarm_days", "activity"]
    cells = described.groupBy(*kinds).agg(F.count(F.when(F.col("learn"), 1)).alias("n"),
                                          F.count(F.when(F.col("learn") & (F.col("alarmed") == 1), 1)).alias("hits"))
    risk = F.lit(0.5)
    for group in (Window.partitionBy(F.lit(0)), Window.partitionBy("alarm_days"), Window.partitionBy(*kinds)):
        risk = (F.sum("hits").over(group) + 10 * risk) / (F.sum("n").over(group) + 10)
    return described.where("NOT learn").join(cells.select(*kinds, risk.alias("risk")), kinds).select("vin", "alarmed", "risk")

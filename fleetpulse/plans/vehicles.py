"""Jobs that follow vehicles and manufacturers from the bus through all layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.names import plain_name
from fleetpulse.functions.timecols import floor_to
from fleetpulse.functions.vin import is_well_formed_vin
from fleetpulse.plans.activity import monitored
from fleetpulse.sources.layers import read_layer


def _sightings(spark: SparkSession, data_dir: str, layers: tuple[str, ...]) -> DataFrame:
    """``stage, vehicleFactory, vin, seen`` of every bus message and layer row; ``seen`` is when that stage got it."""
    found = [monitored(spark, data_dir).select(F.lit("bus").alias("stage"), "vehicleFactory", "vin", F.col("arrival_ts").alias("seen"))]
    for name in layers:
        found.append(read_layer(spark, data_dir, name).select(
            F.col("sourceType").alias("stage"), "vehicleFactory", "vin", F.col("load_ts").alias("seen")))
    return reduce(DataFrame.unionByName, found).withColumn("vehicleFactory", plain_name("vehicleFactory"))


def vehicle_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per well-formed VIN: its most frequent manufacturer, and where and when it was seen.

    Rows are first counted per (VIN, manufacturer), so a vehicle that sends much
    reaches the second grouping as a handful of rows.
    """
    rows = _sightings(spark, data_dir, ("ods", "dwd", "alarm")).withColumn("vin", plain_name("vin"))
    stages = {"on_bus": "bus", "in_ods": "ods", "in_dwd": "dwd", "in_alarm": "alarm"}
    pairs = rows.where(is_well_formed_vin(F.col("vin"))).groupBy("vin", "vehicleFactory").agg(
        F.count(F.lit(1)).alias("n"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"),
        *(F.max(F.col("stage") == stage).alias(flag) for flag, stage in stages.items()))
    most = F.min(F.when(F.col("vehicleFactory").isNotNull(), F.struct(-F.col("n"), F.col("vehicleFactory").alias("name"))))
    return pairs.groupBy("vin").agg(
        most["name"].alias("vehicleFactory"), F.count("vehicleFactory").alias("factories"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        *(F.max(flag).alias(flag) for flag in stages))


def loader_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours in which a layer got nothing for a manufacturer although the stage before it did.

    All sightings are reduced to one row per (manufacturer, hour, VIN) first; hours and
    runs are found on rows per manufacturer and hour, whose number the time span bounds.
    """
    order = ("bus", "ods", "dwd")
    rows = _sightings(spark, data_dir, order[1:]).where(F.col("vehicleFactory").isNotNull())
    seen = rows.withColumn("hour", floor_to("seen", 3600)).groupBy("vehicleFactory", "hour", "vin").agg(
        *(F.max(F.col("stage") == stage).alias(stage) for stage in order))
    hours = seen.groupBy("vehicleFactory", "hour").agg(*(F.max(stage).alias(stage) for stage in order))
    ever = Window.partitionBy("vehicleFactory")
    down = [F.when(F.col(before) & ~F.col(stage) & F.max(stage).over(ever), F.lit(stage))
            for before, stage in zip(order, order[1:])]
    down = hours.select("vehicleFactory", "hour", F.array_compact(F.array(*down)).alias("stages")) \
        .where(F.col("hour").isNotNull()).select("vehicleFactory", "hour", F.explode("stages").alias("stage"))
    # Within a run, the hour and its place among the down hours grow together.
    place = F.row_number().over(Window.partitionBy("vehicleFactory", "stage").orderBy("hour"))
    runs = down.withColumn("run", F.timestamp_add("HOUR", -place, F.col("hour")))
    vins = seen.where(F.col("vin").isNotNull()).select("vehicleFactory", "hour", "vin", *order[:-1])
    waits = F.when(F.col("stage") == "ods", F.col("bus")).otherwise(F.col("ods"))
    return runs.join(vins, ["vehicleFactory", "hour"], "left").groupBy("vehicleFactory", "stage", "run").agg(
        F.min("hour").alias("outage_start"), F.timestamp_add("HOUR", F.lit(1), F.max("hour")).alias("outage_end"),
        F.count_distinct(F.when(waits, F.col("vin"))).alias("waiting_vehicles")).drop("run")

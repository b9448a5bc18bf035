"""Exact distinct vehicles of any span, from stored hourly bitmaps.

Distinct counts do not add up: a vehicle seen in two hours is one vehicle of the day.
Sets of VINs would have to be merged, and for a large fleet they are as large as the data.
Here every VIN gets a number once, and an hour stores one bit per vehicle. Hours merge by
OR into days, weeks or any other span, exactly and without reading a message again; data
that arrives late only sets further bits in its own hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.activity import epoch_hour
from fleetpulse.sinks.merged import MergedTable, newest

GROUPS = 64         # VINs are numbered side by side in this many groups
NUMBERS = "vin STRING, number BIGINT, vin_group INT"
BITMAPS = "vehicleFactory STRING, hour_start TIMESTAMP_NTZ, bucket BIGINT, seen BINARY, day DATE"


def _merge_bits(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vehicleFactory", "hour_start", "bucket", "day").agg(
        F.bitmap_or_agg("seen").alias("seen"), F.max("batch").alias("batch"))


def _tables(path: str) -> tuple[MergedTable, MergedTable]:
    return (MergedTable(f"{path}/numbers", NUMBERS, "vin_group", newest(["vin", "vin_group"])),
            MergedTable(f"{path}/bitmaps", BITMAPS, "day", _merge_bits))


def number_vins(vins: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers for the VINs that ``known`` lacks: each group goes on counting where it stands.

    Group g of n groups uses the numbers g, g + n, g + 2n and so on, so no task numbers the whole fleet and hardly
    any number stays unused.
    """
    new = vins.select("vin").distinct().withColumn("vin_group", F.pmod(F.xxhash64("vin"), F.lit(GROUPS)).cast("int")) \
        .join(known.select("vin", "vin_group"), ["vin", "vin_group"], "left_anti")
    last = known.groupBy("vin_group").agg(F.max("number").alias("last"))
    place = F.row_number().over(Window.partitionBy("vin_group").orderBy("vin"))
    return new.withColumn("place", place).join(F.broadcast(last), "vin_group", "left").select(
        "vin", (F.coalesce(F.col("last"), F.col("vin_group") - GROUPS) + F.col("place") * GROUPS).alias("number"), "vin_group")


def start_vehicle_bitmaps(decoded: DataFrame, table_path: str, checkpoint: str, once: bool = True,
                          interval: str = "60 seconds", compact_every: int = 100) -> StreamingQuery:
    """Set a bit per vehicle, manufacturer and hour of event time; rows without a VIN are left out."""
    numbers, bitmaps = _tables(table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for table in (numbers, bitmaps):
            table.compact(spark, batch_id, compact_every)
        seen = batch.select("vehicleFactory", epoch_hour("ctime_epoch").alias("hour_start"), "vin").distinct().persist()
        try:
            numbers.add(number_vins(seen, numbers.read(spark, before=batch_id)), batch_id)
            numbered = seen.join(numbers.read(spark, before=batch_id + 1), "vin")
            bits = numbered.groupBy("vehicleFactory", "hour_start", F.bitmap_bucket_number("number").alias("bucket")) \
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("seen"))
            bitmaps.add(bits.withColumn("day", F.to_date("hour_start")), batch_id)
        finally:
            seen.unpersist()

    w = decoded.where("vin IS NOT NULL").writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)).start()


def distinct_vehicles(spark: SparkSession, table_path: str, period: Column) -> DataFrame:
    """``vehicleFactory, period_start, vehicles`` for spans of whole hours, each named by ``period`` of ``hour_start``."""
    merged = _tables(table_path)[1].read(spark).groupBy("vehicleFactory", period.alias("period_start"), "bucket") \
        .agg(F.bitmap_or_agg("seen").alias("seen"))
    return merged.groupBy("vehicleFactory", "period_start").agg(F.sum(F.bitmap_count("seen")).alias("vehicles"))

"""Newest record times of the warehouse layers, kept up to date from new rows only.

A freshness poll needs the newest time per manufacturer and layer among today's rows that
are not after the poll. Finding it in the layers means reading the whole day again at
every poll. Here a stream folds new rows into one row per manufacturer, layer and minute,
so a poll reads at most 1,440 rows per manufacturer and layer, however full the day is.
Minutes are kept apart because some times lie in the future and count only later.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.timecols import ceil_to_minute
from fleetpulse.sinks.merged import MergedTable, greatest

LAYER_TIMES = "vehicleFactory STRING, sourceType STRING, seen_from TIMESTAMP_NTZ, ctime TIMESTAMP_NTZ, day_of_year DATE"
_KEYS = ["vehicleFactory", "sourceType", "seen_from", "day_of_year"]


def _table(path: str) -> MergedTable:
    return MergedTable(path, LAYER_TIMES, "day_of_year", greatest(_KEYS, "ctime"))


def start_layer_times(rows: DataFrame, table_path: str, checkpoint: str, once: bool = True,
                      interval: str = "60 seconds", compact_every: int = 100) -> StreamingQuery:
    """Fold a stream of normalized layer rows into the table; ``seen_from`` is the first whole minute that sees a time."""
    table = _table(table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.compact(batch.sparkSession, batch_id, compact_every)
        newest = batch.withColumn("seen_from", ceil_to_minute("ctime")).groupBy(*_KEYS).agg(F.max("ctime").alias("ctime"))
        table.add(newest, batch_id)

    w = rows.where("vehicleFactory IS NOT NULL").writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)).start()


def read_layer_times(spark: SparkSession, table_path: str) -> DataFrame:
    """The table, in the shape of layer rows: polls at whole minutes find in it what they would find in the layers."""
    return _table(table_path).read(spark)


def tracked_layers(table_path: str, names: Sequence[str] = ("ods", "dwd", "alarm")) -> dict[str, Callable[[SparkSession], DataFrame]]:
    """Readers for the freshness watch that look into the table instead of the layers."""
    return {name: lambda spark, name=name: read_layer_times(spark, table_path).where(F.col("sourceType") == name) for name in names}

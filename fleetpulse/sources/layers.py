"""The warehouse layers the freshness watch watches.

Each layer is a table with a manufacturer column, a time column and a
``day_of_year`` storage-day column; the names differ per layer, so every layer
is first normalized to one shape: ``vehicleFactory, vin, ctime, day_of_year,
load_ts, sourceType`` (``load_ts`` is null where the layer has none).

Layers can be read from Parquet (by directory) or over JDBC (for an external
warehouse); a day filter on ``day_of_year`` is pushed into either scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.tables import ALARMS, DWD, ODS, read_table, stream_table


@dataclass(frozen=True)
class Layer:
    name: str
    table: str
    factory: str
    time: str
    load_ts: str | None


# Raw, detail and battery-alarm layers, with their column names.
LAYERS = {
    "ods": Layer("ods", ODS, "vehicleFactory", "ctime", "load_ts"),
    "dwd": Layer("dwd", DWD, "vehicleFactory", "ctime", "load_ts"),
    "alarm": Layer("alarm", ALARMS, "vehicle_factory", "alarm_time", None),
}

NORMALIZED = ["sourceType", "vehicleFactory", "vin", "ctime", "day_of_year", "load_ts"]


def normalize(df: DataFrame, layer: Layer) -> DataFrame:
    """One layer's rows in the common shape, tagged with the layer name."""
    load = F.col(layer.load_ts) if layer.load_ts else F.lit(None).cast("timestamp_ntz")
    return df.select(
        F.lit(layer.name).alias("sourceType"),
        F.col(layer.factory).alias("vehicleFactory"),
        F.col("vin"),
        F.col(layer.time).alias("ctime"),
        F.col("day_of_year"),
        load.alias("load_ts"),
    )


def read_layer(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Normalized rows of one layer stored as Parquet."""
    layer = LAYERS[name]
    return normalize(read_table(spark, data_dir, layer.table), layer)


def read_layers(spark: SparkSession, data_dir: str, names=("ods", "dwd", "alarm")) -> DataFrame:
    """Normalized rows of several layers, as one bag (``UNION ALL``)."""
    out = None
    for n in names:
        df = read_layer(spark, data_dir, n)
        out = df if out is None else out.unionByName(df)
    return out


def stream_layers(spark: SparkSession, data_dir: str, names=("ods", "dwd", "alarm"),
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Normalized rows of several layers as one stream: what is stored now, then what is added."""
    streams = [normalize(stream_table(spark, data_dir, LAYERS[n].table, read_table(spark, data_dir, LAYERS[n].table).schema,
                                      max_files_per_trigger), LAYERS[n]) for n in names]
    return reduce(DataFrame.unionByName, streams)


def read_layer_jdbc(spark: SparkSession, url: str, layer: Layer, table: str | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Normalized rows of a layer held in an external database.

    Filters on the normalized columns map back to the source columns and are
    pushed into the database's ``WHERE`` clause.
    """
    df = spark.read.jdbc(url, table or layer.table, properties=properties or {})
    return normalize(df, layer)

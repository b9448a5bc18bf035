"""Decoding of battery frames.

A frame is ``{"vin":S, "cellVoltages":[mV...], "probeTemperatures":[C...],
"time":epoch ms, "soc":N, "insulationResistance":N, "current":N}``. Arrays are
reduced to their extremes with higher-order functions, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import epoch_ntz

FRAME_SCHEMA = (
    "vin VARIANT, cellVoltages VARIANT, probeTemperatures VARIANT, time VARIANT, "
    "soc VARIANT, insulationResistance VARIANT, current VARIANT"
)

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def _integer(v: Column, target: str = "int") -> Column:
    return F.when(F.schema_of_variant(v).rlike(_INTEGER_TYPE), F.try_variant_get(v, "$", target))


def _int_elements(arr: Column) -> Column:
    """Integer elements of a variant array, as ``array<int>``."""
    elems = F.try_variant_get(arr, "$", "array<variant>")
    ints = F.filter(elems, lambda e: F.schema_of_variant(e).rlike(_INTEGER_TYPE))
    return F.transform(ints, lambda e: F.try_variant_get(e, "$", "int"))


def battery_frames(messages: DataFrame) -> DataFrame:
    """Per-frame cell-voltage and probe-temperature extremes of battery messages.

    A frame needs a string ``vin`` and an array ``cellVoltages``; other messages
    give nothing. Missing fields or empty arrays give nulls.
    """
    j = F.from_json(F.col("value"), FRAME_SCHEMA)
    f = messages.select("partition_id", "msg_offset", j.alias("f"))
    vin_ok = F.schema_of_variant(F.col("f.vin")) == F.lit("STRING")
    cells_ok = F.schema_of_variant(F.col("f.cellVoltages")).startswith("ARRAY")
    f = f.where(F.col("f").isNotNull() & vin_ok & cells_ok)
    cells = _int_elements(F.col("f.cellVoltages"))
    probes = _int_elements(F.col("f.probeTemperatures"))
    frame_ms = _integer(F.col("f.time"), "bigint")
    out = f.select(
        "partition_id",
        "msg_offset",
        F.try_variant_get(F.col("f.vin"), "$", "string").alias("vin"),
        F.timestamp_add("MILLISECOND", frame_ms, epoch_ntz()).alias("frame_time"),
        F.size(F.try_variant_get(F.col("f.cellVoltages"), "$", "array<variant>")).cast("int").alias("cell_count"),
        F.array_max(cells).alias("max_cell_mv"),
        F.array_min(cells).alias("min_cell_mv"),
        F.array_max(probes).alias("max_probe_c"),
        F.array_min(probes).alias("min_probe_c"),
        _integer(F.col("f.soc")).alias("soc"),
        _integer(F.col("f.insulationResistance")).alias("insulation_ohm"),
        _integer(F.col("f.current")).alias("current_raw"),
    )
    out = out.withColumn("spread_mv", F.col("max_cell_mv") - F.col("min_cell_mv"))
    return out.select(
        "partition_id", "msg_offset", "vin", "frame_time", "cell_count", "max_cell_mv", "min_cell_mv",
        "spread_mv", "max_probe_c", "min_probe_c", "soc", "insulation_ohm", "current_raw",
    )

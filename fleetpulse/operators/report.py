"""The freshness report: one nested JSON document per poll.

Shape: ``{factory: {layer: {ctime, diffMinutes, sourceType, vehicleFactory}},
..., "processTime": "yyyy-MM-dd HH:mm:ss"}``. Factory and layer keys are sorted
so the text is repeatable; ``processTime`` comes last. A poll without any rows
gives ``{"processTime": ...}``.

The report's size is manufacturers x layers per poll, independent of the rows scanned; the
flat lag table is the form to use when that product is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF_FIELDS = "ctime: STRING, diffMinutes: BIGINT, sourceType: STRING, vehicleFactory: STRING"
LEAF_COLUMNS = ("ctime", "diffMinutes", "sourceType", "vehicleFactory")
REPORT_KEY = "processTime"


def last_per_cell(lags: DataFrame, order_col: str, keys: Sequence[str] = ("processTime", "vehicleFactory", "sourceType")) -> DataFrame:
    """Keep one lag row per cell, by default (poll, manufacturer, layer): the one with the greatest ``order_col``."""
    rest = [c for c in lags.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.col(order_col))
    return lags.groupBy(*keys).agg(best.alias("_b")).select(*keys, *(F.col(f"_b.{c}").alias(c) for c in rest))


def _member(key: str, value: Column) -> Column:
    """``"key":value`` as it stands in a JSON object."""
    whole = F.to_json(F.create_map(F.col(key), value))
    return F.substring(whole, F.lit(2), F.length(whole) - 2)


def nest_reports(lags: DataFrame, polls: DataFrame | None = None, leaf: Sequence[str] = LEAF_COLUMNS,
                 stamp_last: bool = True) -> DataFrame:
    """Fold flat lag rows into one report per poll.

    ``lags`` has ``processTime, vehicleFactory, sourceType`` and the ``leaf`` columns, at
    most one row per (poll, manufacturer, layer); add ``delayed`` to ``leaf`` to report it.
    ``polls`` (a ``processTime`` column) lists polls that must get a report even when no
    layer has rows. The poll's time comes last in its report, or among the sorted
    manufacturers if not ``stamp_last``. A manufacturer named ``processTime`` or null
    cannot be a key of the report and is left out.
    """
    usable = lags.where(F.col("vehicleFactory").isNotNull() & (F.col("vehicleFactory") != REPORT_KEY))
    layers = F.map_from_entries(F.array_sort(F.collect_list(F.struct("sourceType", F.struct(*leaf)))))
    factories = usable.groupBy("processTime", "vehicleFactory").agg(layers.alias("layers")).select(
        "processTime", F.lit(False).alias("last"), F.col("vehicleFactory").alias("key"),
        _member("vehicleFactory", F.col("layers")).alias("member"))
    stamps = (usable if polls is None else polls).select("processTime").distinct().withColumn("key", F.lit(REPORT_KEY))
    stamps = stamps.select("processTime", F.lit(stamp_last).alias("last"), "key", _member("key", F.col("processTime")).alias("member"))
    members = F.array_sort(F.collect_list(F.struct("last", "key", "member")))["member"]
    return factories.unionAll(stamps).groupBy("processTime").agg(
        F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("report"))


def flatten_reports(rows: DataFrame) -> DataFrame:
    """Freshness rows back as flat (processTime, manufacturer, layer, ctime, diffMinutes) rows."""
    top = F.from_json("monitoring_values", "MAP<STRING, STRING>")
    entries = rows.select("processTime", F.explode(top).alias("k", "v")).where(F.col("k") != REPORT_KEY)
    layers = entries.select("processTime", F.explode(F.from_json("v", f"MAP<STRING, STRUCT<{LEAF_FIELDS}>>")).alias("layer", "leaf"))
    return layers.select(
        "processTime", F.col("leaf.vehicleFactory").alias("vehicleFactory"),
        F.col("leaf.sourceType").alias("sourceType"), F.col("leaf.ctime").alias("ctime"),
        F.col("leaf.diffMinutes").alias("diffMinutes"))

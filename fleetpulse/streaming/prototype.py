"""Streaming form of the prototype watch: sliding windows with warm-up suppression.

Spark does not allow a stateful pandas operator after a streaming aggregate
in append mode, so the job is two queries:

1. sliding-window distinct-vehicle counts (40 s every 10 s by default) over
   recent events of topics matching a pattern, appended to a staging table as
   windows close under the watermark;
2. a per-manufacturer counter (``applyInPandasWithState``) over the staged
   windows that drops each manufacturer's first ``warmup`` windows and passes
   the rest. The counter lives in the state store and never resets.

Each state group is one manufacturer and each call sees only that
manufacturer's windows from one micro-batch, so memory per call is bounded by
the batch, not by history.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetpulse.operators import messages as ops
from fleetpulse.sources.bus import PROTOTYPE_TOPIC_PATTERN, match_topics
from fleetpulse.streaming.bus_streams import with_arrival_watermark

STAGED_SCHEMA = "vehicleFactory STRING, window_end TIMESTAMP, count BIGINT"
OUTPUT_SCHEMA = "vehicleFactory STRING, count BIGINT, ctime STRING"


def start_window_staging(messages: DataFrame, staging_path: str, checkpoint: str,
                         pattern: str = PROTOTYPE_TOPIC_PATTERN, max_age_seconds: int = 20,
                         size: str = "40 seconds", slide: str = "10 seconds", delay: str = "0 seconds",
                         once: bool = True) -> StreamingQuery:
    """Append each closed sliding window's distinct-vehicle count to the staging table."""
    d = ops.keep_recent(ops.accepted(match_topics(messages, pattern)), max_age_seconds)
    d = with_arrival_watermark(d, delay)
    # State is spread by VIN: one row per (window, manufacturer, VIN), then a
    # count per (window, manufacturer). A tumbling window of the slide length
    # over window_time (end minus one microsecond) maps each sliding window to
    # itself, because window ends are distinct multiples of the slide.
    per_vin = d.groupBy(F.window("_arrival", size, slide).alias("w"), "vehicleFactory", "vin").agg(
        F.count(F.lit(1)).alias("messages"))
    counts = (
        per_vin.groupBy(F.window(F.window_time("w"), slide).alias("w"), "vehicleFactory")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("vehicleFactory", F.col("w.end").alias("window_end"), "count")
    )
    w = counts.writeStream.format("parquet").option("path", staging_path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return (w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")).start()


def _suppress_warmup(warmup: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("window_end")
        order = seen + pd.RangeIndex(1, len(pdf) + 1)
        state.update((int(seen + len(pdf)),))
        kept = pdf[order.to_numpy() > warmup]
        yield pd.DataFrame({
            "vehicleFactory": kept["vehicleFactory"],
            "count": kept["count"].astype("int64"),
            "ctime": kept["window_end"].dt.strftime("%Y-%m-%d %H:%M:%S"),
        })
    return run


def start_warmup_filter(spark: SparkSession, staging_path: str, out_path: str, checkpoint: str,
                        warmup: int = 3, once: bool = True) -> StreamingQuery:
    """Drop each manufacturer's first ``warmup`` staged windows; append the rest to ``out_path``."""
    staged = spark.readStream.schema(STAGED_SCHEMA).parquet(staging_path)
    kept = staged.groupBy("vehicleFactory").applyInPandasWithState(
        _suppress_warmup(warmup), OUTPUT_SCHEMA, "seen LONG", "append", GroupStateTimeout.NoTimeout)
    w = kept.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return (w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")).start()



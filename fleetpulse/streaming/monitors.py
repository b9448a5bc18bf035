"""The live monitors: both write to one monitoring table.

* :func:`start_freshness_watch` polls the layers on a fixed-rate trigger.
  Every micro-batch picks one ``as_of`` from the clock, builds the layer
  readers anew (so new files or rows are seen), computes each layer's newest
  time per manufacturer for that day and writes one report row. Optional
  layers that cannot be read are skipped with a warning; a required layer's
  failure fails the batch.
* :func:`start_all_monitors` runs the ingest watch and the freshness watch
  side by side, each with its own checkpoint, into the same table.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.timecols import ntz_literal
from fleetpulse.operators import envelope, freshness as fr, report
from fleetpulse.sinks.monitoring_table import MonitoringTable
from fleetpulse.streaming.bus_streams import start_ingest_watch

log = logging.getLogger(__name__)

LayerReader = Callable[[SparkSession], DataFrame]


def wall_clock_minute() -> dt.datetime:
    """The current UTC time, truncated to the minute."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, second=0, microsecond=0)


def snapshot_row(spark: SparkSession, required: dict[str, LayerReader], optional: dict[str, LayerReader],
                 as_of: dt.datetime) -> DataFrame:
    """One freshness-watch row for the poll at ``as_of``.

    Each layer is filtered on the poll's day and aggregated to one row per
    manufacturer before anything is combined. An optional layer's aggregate is
    evaluated on its own first, because a lazy read fails only when an action
    runs; its rows (one per manufacturer) are then kept as a small local table.
    """
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    t = ntz_literal(stamp)
    parts = [fr.latest_per_factory(read(spark), t) for read in required.values()]
    for name, read in optional.items():
        try:
            latest = fr.latest_per_factory(read(spark), t)
            parts.append(spark.createDataFrame(latest.collect(), latest.schema))
        except Exception as err:  # an unreadable optional layer leaves the report without it
            log.warning("freshness poll %s: skipping layer %s: %s", stamp, name, err)
    lags = None
    for p in parts:
        lags = p if lags is None else lags.unionByName(p)
    polls = spark.range(1).select(F.lit(stamp).alias("processTime"))
    if lags is None:
        flat = spark.createDataFrame([], "processTime string, vehicleFactory string, sourceType string, "
                                         "ctime string, diffMinutes bigint")
    else:
        flat = fr.lag_table(lags, t).withColumn("processTime", F.lit(stamp))
    return envelope.freshness_rows(report.nest_reports(flat, polls))


def start_freshness_watch(spark: SparkSession, table: MonitoringTable, checkpoint: str,
                            required: dict[str, LayerReader], optional: dict[str, LayerReader] | None = None,
                            interval: str = "60 seconds", clock: Callable[[], dt.datetime] = wall_clock_minute,
                            once: bool = False) -> StreamingQuery:
    """Poll the layers every ``interval`` and append one report row per poll."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def poll(_: DataFrame, batch_id: int) -> None:
        table.write_batch(snapshot_row(spark, required, optional or {}, clock()), "freshness", batch_id)

    w = ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)
    return w.start()


def start_all_monitors(spark: SparkSession, messages: DataFrame, table: MonitoringTable, checkpoint_root: str,
                       required: dict[str, LayerReader], optional: dict[str, LayerReader] | None = None,
                       topics: Sequence[str] | None = None, window: str = "60 seconds",
                       interval: str = "60 seconds") -> list[StreamingQuery]:
    """Start both monitors into one table; wait on them with ``spark.streams.awaitAnyTermination()``."""
    kwargs = {} if topics is None else {"topics": topics}
    ingest = start_ingest_watch(messages, table, f"{checkpoint_root}/ingest", window=window, interval=interval, **kwargs)
    fresh = start_freshness_watch(spark, table, f"{checkpoint_root}/freshness", required, optional, interval)
    return [ingest, fresh]

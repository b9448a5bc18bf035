"""The monitoring table: one Parquet table that several monitors append to.

Two streaming file sinks cannot share a directory (each owns its own commit
log), so every writer goes through ``foreachBatch`` and writes its batch to
``<table>/writer=<name>/batch=<id>`` with overwrite. A batch that is replayed
after a failure rewrites the same folder, so each batch lands exactly once.
Readers see the four monitoring columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.envelope import MONITORING_COLUMNS, MONITORING_SCHEMA


class MonitoringTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, rows: DataFrame, writer: str, batch_id: int) -> None:
        """Write one batch of monitoring rows; idempotent per (writer, batch_id)."""
        rows.select(*MONITORING_COLUMNS).write.mode("overwrite").parquet(
            f"{self.path}/writer={writer}/batch={batch_id}")

    def batch_writer(self, writer: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that appends a stream's rows under ``writer``."""
        def write(rows: DataFrame, batch_id: int) -> None:
            self.write_batch(rows, writer, batch_id)
        return write

    def read(self, spark: SparkSession) -> DataFrame:
        """All monitoring rows written so far."""
        df = spark.read.option("basePath", self.path).schema(
            MONITORING_SCHEMA + ", writer STRING, batch BIGINT").parquet(f"{self.path}/writer=*/batch=*")
        return df.select(*(F.col(c).cast("string").alias(c) for c in MONITORING_COLUMNS))


def latest_by_key(rows: DataFrame, keys: Sequence[str], value: str, order: str) -> DataFrame:
    """Current status per key: the value with the greatest ``order``, the greatest value if several have it."""
    newest = F.max(F.struct(order, value))
    return rows.groupBy(*keys).agg(newest.alias("_newest")).select(*keys, f"_newest.{value}", f"_newest.{order}")

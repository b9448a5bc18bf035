"""Readers for the stored tables the monitors work on.

Every reader takes the directory that holds the tables as an argument and
returns a lazily evaluated DataFrame, so Spark prunes columns and pushes
filters into the Parquet scan. Tables are stored as ``<dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MESSAGES = "telemetry_messages"
ODS = "ods_records"
DWD = "dwd_records"
ALARMS = "alarm_records"

# Schema of the bus archive: one row per message, as a bus source hands it over.
MESSAGE_SCHEMA = (
    "topic STRING, partition_id INT, msg_offset BIGINT, msg_key STRING, "
    "value STRING, arrival_ts TIMESTAMP_NTZ"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bus archive as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, MESSAGES))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str | StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a streaming DataFrame, stored as one file or as a folder of part files.

    Part files added later are picked up by later micro-batches; the streaming
    checkpoint remembers which files were already processed.
    """
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, unlike a plain path, may name a single file.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def stream_messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bus archive as a streaming DataFrame."""
    return stream_table(spark, data_dir, MESSAGES, MESSAGE_SCHEMA, max_files_per_trigger)

"""Message-bus sources.

On a cluster the monitors read Kafka with Spark's built-in ``kafka`` source; the
archive table has the same columns, so every job runs unchanged over live
topics or the archive. The Kafka connector package must be on the classpath
(``spark.jars.packages``) for :func:`kafka_messages` to start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Telemetry topics the ingest watch subscribes to by default: the real-time
# feed, re-sent old data, battery frames and login/logout events.
DEFAULT_TOPICS = ("ods-realtime", "ods-reissue", "ods-battery", "ods-login")

# Topic pattern of the prototype watch, matched against the whole topic name.
PROTOTYPE_TOPIC_PATTERN = "ods-.*"


def kafka_options(bootstrap_servers: str, *, topics: Sequence[str] | None = None,
                  pattern: str | None = None, group_id: str | None = None,
                  starting_offsets: str = "latest", session_timeout_ms: int = 60_000) -> dict[str, str]:
    """Source options for a topic list or a topic pattern (exactly one of them)."""
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or pattern")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": starting_offsets,
        "kafka.session.timeout.ms": str(session_timeout_ms),
        "failOnDataLoss": "true",
    }
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    else:
        opts["subscribePattern"] = pattern
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Reshape Kafka source rows into the archive's message columns."""
    return records.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
    )


def kafka_messages(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A live message stream from Kafka, in the archive's shape."""
    return from_kafka_records(spark.readStream.format("kafka").options(**options).load())


def select_topics(messages: DataFrame, topics: Sequence[str] | None = DEFAULT_TOPICS) -> DataFrame:
    """Keep messages of the given topics (all topics when ``None``).

    ``topic IN (...)`` is pushed into the Parquet scan.
    """
    if topics is None:
        return messages
    return messages.where(F.col("topic").isin(list(topics)))


def match_topics(messages: DataFrame, pattern: str) -> DataFrame:
    """Keep messages whose whole topic name matches a regular expression."""
    return messages.where(F.col("topic").rlike(f"^(?:{pattern})$"))

"""The live ingest watch emits, for every window the watermark closed, the batch watch's row."""

import tempfile

from pyspark.sql import functions as F

from fleetpulse.plans.activity import monitored
from fleetpulse.plans.monitoring import ingest_vehicle_counts
from fleetpulse.sinks.monitoring_table import MonitoringTable
from fleetpulse.sources.tables import MESSAGES, stream_messages
from fleetpulse.streaming.bus_streams import start_ingest_watch
from tests.conftest import data_dir


def test_stream_equals_batch_on_closed_windows(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="ingest-")
    table = MonitoringTable(f"{work}/table")
    msgs = stream_messages(spark, d)
    start_ingest_watch(msgs, table, f"{work}/ckpt", once=True).awaitTermination()
    got = sorted(tuple(r) for r in table.read(spark).collect())

    last = monitored(spark, d).agg(F.max("arrival_ts")).first()[0].strftime("%Y-%m-%d %H:%M:%S")
    batch = ingest_vehicle_counts(spark, d).where(F.col("processTime") <= F.lit(last))
    expected = sorted(tuple(r) for r in batch.collect())
    assert got == expected and len(expected) > 0

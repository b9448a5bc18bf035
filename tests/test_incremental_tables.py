"""Tables that live jobs keep from new rows only answer like the full data."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetpulse.functions.timecols import ntz_literal
from fleetpulse.operators import freshness as fr
from fleetpulse.sinks.monitoring_table import MonitoringTable
from fleetpulse.sources.layers import LAYERS, read_layers, stream_layers
from fleetpulse.sources.tables import MESSAGES, read_messages, stream_messages
from fleetpulse.streaming.bus_streams import start_ingest_watch
from fleetpulse.streaming.layer_times import read_layer_times, start_layer_times, tracked_layers
from fleetpulse.streaming.monitors import snapshot_row
from fleetpulse.streaming.vehicle_bitmaps import GROUPS, NUMBERS, number_vins
from tests.conftest import data_dir


def content(df):
    return sorted(tuple(r) for r in df.collect())


def test_polls_find_the_same_in_the_table_of_times(spark):
    d, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="times-")
    times = f"{work}/times"
    for early in (True, False):             # rows written in the first half of the week come first
        for layer in LAYERS.values():
            rows = spark.read.parquet(f"{d}/{layer.table}.parquet")
            part = F.col("day_of_year") < "2025-06-05"
            rows.where(part if early else ~part).write.mode("append").parquet(f"{work}/layers/{layer.table}.parquet")
        start_layer_times(stream_layers(spark, f"{work}/layers"), times, f"{work}/ckpt").awaitTermination()
    # Future-dated rows count only once their time has come, so several polls are compared.
    for poll in ("2025-06-02 00:00:00", "2025-06-04 17:31:00", "2025-06-05 12:00:00", "2025-06-08 23:59:00"):
        t = ntz_literal(poll)
        assert content(fr.latest_per_factory(read_layer_times(spark, times), t)) == content(fr.latest_per_factory(read_layers(spark, d), t))
    as_of = dt.datetime(2025, 6, 5, 12)
    full = {name: lambda s, name=name: read_layers(s, d, [name]) for name in LAYERS}
    assert content(snapshot_row(spark, tracked_layers(times), {}, as_of)) == content(snapshot_row(spark, full, {}, as_of))
    plan = fr.latest_per_factory(read_layer_times(spark, times), t)._jdf.queryExecution().executedPlan().toString()
    assert "2025-06-08" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_vins_keep_their_numbers(spark):
    first = spark.createDataFrame([(f"V{i}",) for i in range(1000)] * 2, "vin string")
    known = number_vins(first, spark.createDataFrame([], NUMBERS))
    known = spark.createDataFrame(known.collect(), known.schema)
    more = number_vins(spark.createDataFrame([(f"V{i}",) for i in range(900, 1500)], "vin string"), known)
    assert more.count() == 500 and known.count() == 1000
    numbers = [r.number for r in known.unionByName(more).collect()]
    assert len(set(numbers)) == 1500 and min(numbers) >= 0 and max(numbers) < 3 * 1500 and GROUPS < 1000


def test_ingest_watch_writes_after_a_stop_what_it_would_have_written_without(spark):
    d, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="restart-")
    tables = {}
    for name, stops in (("unbroken", []), ("stopped", ["2025-06-03 07:10:30", "2025-06-05 00:00:00"])):
        tables[name] = MonitoringTable(f"{work}/{name}/table")
        edges = ["0001-01-01", *stops, "9999-01-01"]
        for start, end in zip(edges, edges[1:]):        # messages wait on the bus while the job is down
            read_messages(spark, d).where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < end)) \
                .write.mode("append").parquet(f"{work}/{name}/bus/{MESSAGES}.parquet")
            start_ingest_watch(stream_messages(spark, f"{work}/{name}/bus"), tables[name], f"{work}/{name}/ckpt", once=True).awaitTermination()
    written = content(tables["stopped"].read(spark))
    assert len(written) > 1000 and written == content(tables["unbroken"].read(spark))
    assert len(os.listdir(f"{work}/stopped/table/writer=ingest")) >= 3

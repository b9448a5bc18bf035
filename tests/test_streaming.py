"""Streaming jobs survive restarts and end where one batch pass over the same data ends."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import messages as ops
from fleetpulse.plans import streams
from fleetpulse.plans.activity import monitored
from fleetpulse.plans.reference_sql import reference_sql
from fleetpulse.sinks.merged import MergedTable
from fleetpulse.sources.tables import read_messages, stream_messages
from fleetpulse.streaming import bus_streams as bs
from tests.compare import diff
from tests.conftest import data_dir


def _split_archive(spark, d, folder):
    """Write the archive as three files by arrival time, plus a file of archive repeats."""
    m = read_messages(spark, d)
    cut1, cut2 = "2025-06-04 00:00:00", "2025-06-06 12:00:00"
    parts = [
        m.where(F.col("arrival_ts") < cut1),
        m.where((F.col("arrival_ts") >= cut1) & (F.col("arrival_ts") < cut2)),
        m.where(F.col("arrival_ts") >= cut2),
        m.where(F.col("msg_offset") % 7 == 0),
    ]
    paths = []
    for i, p in enumerate(parts):
        tmp = f"{folder}/staging-{i}"
        p.coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append((f"{tmp}/{name}", f"part-{i}.parquet"))
    return paths


def _drop_in(src_dst, folder):
    """A new file lands in the watched folder."""
    src, dst = src_dst
    shutil.copyfile(src, f"{folder}/telemetry_messages.parquet/{dst}")


def test_decoded_table_restart_adds_no_copies(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    incoming = f"{work}/incoming"
    os.makedirs(f"{incoming}/telemetry_messages.parquet")
    files = _split_archive(spark, d, work)
    out, quarantine, ckpt = f"{work}/decoded", f"{work}/quarantine", f"{work}/ckpt"
    for f in files[:2]:
        _drop_in(f, incoming)
    bs.start_decode_to_table(stream_messages(spark, incoming, max_files_per_trigger=1), out, quarantine, ckpt).awaitTermination()
    for f in files[2:]:
        _drop_in(f, incoming)
    bs.start_decode_to_table(stream_messages(spark, incoming, max_files_per_trigger=1), out, quarantine, ckpt).awaitTermination()
    got = bs.read_decoded_table(spark, out)
    n_exp, n_got, missing, extra = diff(got.select("topic", "partition_id", "msg_offset", "arrival_ts", "vehicleFactory",
                                                   "vin", "ctime_epoch", "event_date"), d, reference_sql()["stream_decode_to_table"])
    assert not missing and not extra, (n_exp, n_got, missing, extra)
    rejects = spark.read.parquet(quarantine)
    assert rejects.count() == ops.rejected(read_messages(spark, d)).dropDuplicates(ops.POSITION).count()


def test_counts_upsert_and_last_seen_across_restart(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    incoming = f"{work}/incoming"
    os.makedirs(f"{incoming}/telemetry_messages.parquet")
    files = _split_archive(spark, d, work)
    _drop_in(files[2], incoming)   # the newest data arrives first
    bs.start_event_hour_counts(stream_messages(spark, incoming), f"{work}/counts", f"{work}/c1").awaitTermination()
    bs.start_vehicle_last_seen(stream_messages(spark, incoming), f"{work}/seen", f"{work}/c2").awaitTermination()
    for f in (files[0], files[1], files[3]):
        _drop_in(f, incoming)
    bs.start_event_hour_counts(stream_messages(spark, incoming, max_files_per_trigger=1), f"{work}/counts", f"{work}/c1").awaitTermination()
    bs.start_vehicle_last_seen(stream_messages(spark, incoming, max_files_per_trigger=1), f"{work}/seen", f"{work}/c2").awaitTermination()
    sql = reference_sql()
    # Repeated archive rows count as messages, so compare against the archive plus its repeats.
    for table, name in ((bs.read_vehicle_counts(spark, f"{work}/counts").withColumnRenamed("window_start", "hour_start"), "event_time_counts_upsert"),
                        (bs.read_vehicle_last_seen(spark, f"{work}/seen"), "vehicle_last_seen_upsert")):
        expected_source = f"{work}/expected-{name}"
        spark.read.parquet(f"{incoming}/telemetry_messages.parquet").write.parquet(f"{expected_source}/telemetry_messages.parquet")
        for t in ("ods_records", "dwd_records", "alarm_records"):
            spark.read.parquet(f"{d}/{t}.parquet").write.parquet(f"{expected_source}/{t}.parquet")
        n_exp, n_got, missing, extra = diff(table, expected_source, sql[name])
        assert not missing and not extra, (name, n_exp, n_got, missing, extra)


def test_event_windows_stream_equals_batch(spark):
    d = data_dir("sf0.001")
    got = streams.event_time_windows(spark, d)
    batch = streams.event_time_windows_batch(spark, d)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_messages_stored_once_from_a_folder_in_any_order(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    incoming = f"{work}/incoming"
    os.makedirs(f"{incoming}/telemetry_messages.parquet")
    for f in reversed(_split_archive(spark, d, work)):     # newest first, one file a batch
        _drop_in(f, incoming)
        bs.start_dedup_messages(stream_messages(spark, incoming), f"{work}/table", f"{work}/ckpt").awaitTermination()
    got = bs.read_messages_once(spark, f"{work}/table")
    assert got.count() == got.dropDuplicates(ops.POSITION).count() == read_messages(spark, d).dropDuplicates(ops.POSITION).count()


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 1, 0, 3), (1, 3, 2, 0)])
def test_event_windows_do_not_depend_on_the_order_of_files(spark, order):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    incoming = f"{work}/incoming"
    os.makedirs(f"{incoming}/telemetry_messages.parquet")
    files = _split_archive(spark, d, work)
    for i in order:                     # each file is a batch of its own, after a restart
        _drop_in(files[i], incoming)
        bs.start_event_time_windows(stream_messages(spark, incoming), f"{work}/state", f"{work}/ckpt").awaitTermination()
    got = bs.read_event_time_windows(spark, f"{work}/state")
    n_exp, n_got, missing, extra = diff(got, d, reference_sql()["event_time_windows"])
    assert n_exp and not missing and not extra, (n_exp, n_got, missing, extra)
    # Late messages, repeats of the archive included, are those that one pass over all files finds.
    rows = bs.eligible_for_event_windows(monitored(spark, incoming))
    late = bs.mark_late(rows, F.lit(None).cast("bigint")).where("late").count()
    assert late and bs.read_late_counts(spark, f"{work}/state").agg(F.sum("messages")).first()[0] == late


def test_only_hours_with_a_new_past_are_decided_again():
    assert bs.hours_to_decide({}, {5: 50, 7: 70}) == {5: None, 7: 50}
    assert bs.hours_to_decide({5: 50, 7: 70}, {8: 80}) == {8: 70}
    assert bs.hours_to_decide({5: 50, 7: 70, 9: 90}, {6: 60}) == {6: 50, 7: 60}
    assert bs.hours_to_decide({5: 50, 7: 70}, {6: 40}) == {6: 50}


def test_a_batch_searches_only_its_own_days_for_repeats(spark):
    messages = read_messages(spark, data_dir("sf0.001"))
    log = tempfile.mkdtemp(prefix="positions-")
    bs.first_deliveries(messages, 0, log)
    late = messages.where("to_date(arrival_ts) = '2025-06-03'")
    assert bs.first_deliveries(late, 1, log).count() == 0
    table = MergedTable(log, bs.POSITIONS, "arrival_date")
    files = table.read(spark, [dt.date(2025, 6, 3)], 1).inputFiles()
    plan = table.read(spark, [dt.date(2025, 6, 3)], 1)._jdf.queryExecution().executedPlan().toString()
    assert files and "2025-06-03" in plan.split("PartitionFilters: [")[1].split("]")[0]

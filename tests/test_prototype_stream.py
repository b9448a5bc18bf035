"""The two-query streaming prototype watch equals the batch computation on closed windows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fleetpulse.operators import activity as act
from fleetpulse.operators import messages as ops
from fleetpulse.sources.tables import MESSAGE_SCHEMA
from fleetpulse.streaming.prototype import start_warmup_filter, start_window_staging


def _payload(f, vin, t):
    return (f'{{"vehicleFactory":"{f}","vin":"{vin}","year":{t.year - 2000},"month":{t.month},"day":{t.day},'
            f'"hours":{t.hour},"minutes":{t.minute},"seconds":{t.second}}}')


def test_streamed_warmup_matches_batch(spark):
    base = dt.datetime(2025, 6, 2, 10, 0, 0)
    rows, off = [], 0
    # Made-up traffic: two manufacturers, a quiet gap, and a late closer row on another factory.
    for f, secs in (("F1", [5, 15, 17, 42, 300, 305]), ("F2", [1, 33, 70, 71])):
        for i, s in enumerate(secs):
            t = base + dt.timedelta(seconds=s)
            rows.append(("ods-realtime", 0, off, None, _payload(f, f"V{i % 3}", t), t))
            off += 1
    closer = base + dt.timedelta(hours=1)
    rows.append(("ods-realtime", 0, off, None, _payload("ZZ", "V", closer), closer))
    folder = tempfile.mkdtemp(prefix="proto-")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/in")
    msgs = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder}/in")
    start_window_staging(msgs, f"{folder}/staged", f"{folder}/c1").awaitTermination()
    # A second run lets the watermark from the first batch close the windows.
    start_window_staging(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder}/in"),
                         f"{folder}/staged", f"{folder}/c1").awaitTermination()
    start_warmup_filter(spark, f"{folder}/staged", f"{folder}/out", f"{folder}/c2").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/out").where("vehicleFactory <> 'ZZ'").collect())

    batch = ops.keep_recent(ops.accepted(spark.read.parquet(f"{folder}/in")), 20).where(F.col("vehicleFactory") != "ZZ")
    expected = act.drop_first_windows(act.sliding_counts(batch, 40, 10), 3)
    exp = sorted((r.vehicleFactory, r["count"], r.window_end.strftime("%Y-%m-%d %H:%M:%S")) for r in expected.collect())
    assert got == exp and len(exp) > 0

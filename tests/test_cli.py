"""The command-line runner lists jobs and writes a job's result."""

import tempfile

from fleetpulse.__main__ import jobs, main
from tests.conftest import data_dir


def test_lists_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("ingest_vehicle_counts", "freshness_lag_flat", "decode_rejects", "alarm_upsert"):
        assert name in out
    assert "monitored" in jobs()


def test_runs_a_job_with_parameters(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/lags"
    assert main(["flag_delayed", data_dir("sf0.001"), out, "--param", "delay_minutes=45"]) == 0
    df = spark.read.parquet(out)
    assert df.columns == ["vehicleFactory", "ctime", "sourceType", "diffMinutes", "delayed"]
    assert df.where("delayed <> CAST(diffMinutes >= 45 AS INT)").count() == 0

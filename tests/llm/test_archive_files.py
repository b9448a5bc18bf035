"""Archive files stay small enough to read back, whatever pages follow each other."""

import hashlib
import os

from pyspark.sql import functions as F

from fleetpulse.llm import web_archive
from fleetpulse.workspace import new_work_dir


def test_a_run_of_large_pages_is_spread_over_files(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "FILE_BYTES", 1 << 20)
    monkeypatch.setattr(web_archive, "MOST_BYTES", 8 << 20)
    # `payload_bytes` and `original` clash with names of the archive's own.
    pages = spark.range(0, 5030, 1, 1).select(
        F.col("id").alias("page_id"), F.lit("http://a/").alias("url"), F.lit(1).alias("payload_bytes"), F.lit(2).alias("original"),
        F.concat(F.col("id").cast("string"), F.expr("repeat('x', IF(id BETWEEN 2000 AND 2029, 3000000, 200))")).alias("html"))
    path = new_work_dir(spark, "test-large-pages")
    web_archive.write_archives(pages, path)
    folder = path.removeprefix("file:")
    assert max(os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder)) < 8 << 20
    found = web_archive.read_headers(spark, path)
    assert found.count() == 5030 and found.select("page_id").distinct().count() == 5030
    large = {r.page_id: r for r in found.where("payload_bytes > 1000").collect()}
    assert set(large) == set(range(2000, 2030))
    assert large[2007].payload_digest == hashlib.sha1(b"2007" + b"x" * 3_000_000).hexdigest()


def test_no_pages_make_no_records(spark):
    path = new_work_dir(spark, "test-no-pages")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archive.read_headers(spark, path).count() == 0

"""Write web pages as WARC archives that store every payload once, and read them back.

The archives follow WARC 1.1: a page whose payload equals that of another page
becomes a ``revisit`` record, which names the ``response`` record that holds the
payload. Only digests travel between executors; page contents go from the scan
straight into the archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored

FILE_BYTES = 32 << 20      # usual size of an archive file
MOST_BYTES = 256 << 20     # no file is larger, unless one page is: a reader holds a file in memory
SIZE_BORDERS = [64 << 10, 2 << 20]      # payloads of very different sizes go to files of their own
BATCH_BYTES = 16 << 20     # payloads that a reader hands on together
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("page_id long, record_id string, record_type string, payload_bytes long, "
            "payload_digest string, refers_to_record string, html binary")


def resolve_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Pages that repeat the payload of a page with a larger id: ``page_id, original``.

    ``headers`` holds ``page_id, payload_bytes, payload_digest``. Payloads under
    ``min_bytes`` are always stored in full.
    """
    large = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = stored(large.groupBy("payload_digest").agg(F.max("page_id").alias("original"),
                                                           F.count(F.lit(1)).alias("pages"))
                       .where("pages > 1").select("payload_digest", "original"), "original-responses")
    return large.join(originals, "payload_digest").where("page_id < original").select("page_id", "original")


def _record_id(page_id: Column) -> Column:
    digits = F.md5(F.concat(F.lit("page:"), page_id.cast("string")))
    cuts = [F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(page: dict[str, Column]) -> Column:
    """The text of one record, without the blank lines that end it."""
    revisit = page["original"].isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    page["payload_bytes"].cast("string"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, page["html"]))
    uri = F.coalesce(F.regexp_replace(page["url"], r"[\s\p{Cntrl}]+", "%20"),
                     F.concat(F.lit("urn:page:"), page["page_id"].cast("string")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(page["page_id"])),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                                     "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), page["payload_digest"]),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(page["original"]))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.concat(F.lit("Page-Id: "), page["page_id"].cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. A
    null ``html`` is an empty payload; a null ``url`` becomes a name made of the id.
    Rows without ``page_id`` cannot be named and are refused by the reader, so they
    get the id -1. Among equal payloads of at least ``min_bytes`` bytes, the page with
    the largest id is the response. An empty table writes no record.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"), "url", html.alias("html")) \
        .withColumn("payload_bytes", F.octet_length("html").cast("long")).withColumn("payload_digest", F.sha1("html"))
    headers = stored(rows.drop("url", "html"), "payload-headers")
    revisits = stored(resolve_revisits(headers, min_bytes).distinct(), "revisits")
    records = rows.join(revisits.withColumnRenamed("page_id", "repeat_id"), F.col("page_id") == F.col("repeat_id"), "left")
    named = {c: records[c] for c in ("page_id", "url", "html", "payload_bytes", "payload_digest", "original")}
    # The separator between lines of text is what WARC puts after each record.
    lines = records.select(_record(named).alias("value"), "payload_bytes")
    for i, (low, high, per_file) in enumerate(_file_plan(headers)):
        lines.where((F.col("payload_bytes") >= low) & (F.col("payload_bytes") < high)).select("value") \
            .write.mode("append" if i else "error").option("lineSep", _END).option("maxRecordsPerFile", per_file).text(path)


def _file_plan(headers: DataFrame) -> list[tuple[int, int, int]]:
    """Ranges of payload sizes that are written together, and how many records a file of each holds."""
    def records_per_file(mean: float, largest: int) -> tuple[int, int]:
        usual = max(1, int(FILE_BYTES // (mean + 1000)))
        return usual, min(usual, max(1, MOST_BYTES // (largest + 1000)))

    borders = [0, *SIZE_BORDERS, 1 << 62]
    level = sum((F.col("payload_bytes") >= b).cast("int") for b in SIZE_BORDERS)
    found = headers.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("payload_bytes").alias("total"), F.max("payload_bytes").alias("largest")) \
        .orderBy("level").collect()
    usual, safe = records_per_file(sum(r.total for r in found) / max(1, sum(r.n for r in found)),
                                   max((r.largest for r in found), default=0))
    if usual == safe:
        return [(0, borders[-1], usual)]
    return [(borders[r.level], borders[r.level + 1], records_per_file(r.total / r.n, r.largest)[1]) for r in found]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split(" ")[0] for c in _RECORDS.split(", ")]
    for batch in batches:
        for content in batch.column("content"):
            data, at, rows, held = memoryview(content.as_buffer()), 0, [], 0
            while at < len(data):
                text = bytes(data[at:at + 8192])
                head = text[:text.index(b"\r\n\r\n")] if b"\r\n\r\n" in text else \
                    bytes(data[at:]).split(b"\r\n\r\n", 1)[0]
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                start = at + len(head) + 4
                at = start + int(fields["Content-Length"])
                block = bytes(data[start:at])
                payload = block[block.index(b"\r\n\r\n") + 4:]
                response = fields["WARC-Type"] == "response"
                rows.append((int(fields["Page-Id"]), fields["WARC-Record-ID"], fields["WARC-Type"],
                             len(payload) if response else None,
                             hashlib.sha1(payload).hexdigest() if response
                             else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             fields.get("WARC-Refers-To"), payload if response else None))
                at += 4
                held += len(payload)
                if len(rows) == 500 or held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names) \
                        .cast(_ARROW)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names).cast(_ARROW)


_ARROW = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("refers_to_record", pa.string()), ("html", pa.binary())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``; size and digest of responses are taken from the payload itself."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _RECORDS)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives without payload, each revisit joined to its response.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    (the response's page id for revisits, else null).
    """
    records = stored(read_records(spark, path).drop("html"), "archive-records")
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("original_bytes"))
    revisits = records.where("record_type = 'revisit'").join(responses, "refers_to_record", "left")
    return records.where("record_type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to")) \
        .unionAll(revisits.select("page_id", "original_bytes", "payload_digest", "record_type", "refers_to"))

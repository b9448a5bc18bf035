"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ("telemetry_messages", "ods_records", "dwd_records", "alarm_records")


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    picked = [names.index(c) for c in columns]
    return [tuple(r[i] for i in picked) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    # Timestamps beyond the Python datetime range are compared as text.
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType, TimestampType

    sel = [F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c)
           if isinstance(df.schema[c].dataType, (TimestampNTZType, TimestampType)) else F.col(c) for c in cols]
    return cols, [tuple(r) for r in df.select(*sel).collect()]


def _ts_text(v):
    if isinstance(v, str) and len(v) == 26 and v[10] == " ":
        return v.rstrip("0").rstrip(".") if v.endswith(".000000") else v
    return v


def _norm_row(row):
    out = []
    for v in row:
        n = _norm(v)
        if isinstance(n, str) and len(n) >= 19 and n[10] == " " and n[4] == "-":
            n = n if "." in n else n + ".000000"
            n = n.ljust(26, "0")
        out.append(n)
    return tuple(out)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    cols, got = spark_rows(spark_df)
    exp = duck_rows(data_dir, sql, cols)
    g = collections.Counter(_norm_row(r) for r in got)
    e = collections.Counter(_norm_row(r) for r in exp)
    missing = list((e - g).elements())[:limit]
    extra = list((g - e).elements())[:limit]
    return len(exp), len(got), missing, extra

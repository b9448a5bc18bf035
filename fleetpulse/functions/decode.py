"""Decoding of telemetry payloads carried on the bus.

A payload is a JSON object such as::

    {"vehicleFactory":"F1","vin":"V1","year":23,"month":6,"day":19,
     "hours":14,"minutes":35,"seconds":29, ...signals}

The decoder reads only the manufacturer, the VIN and six calendar parts and
ignores every other field. It is lenient in the way the original producer's
consumers are: a calendar part may be a JSON integer or a string holding a
signed decimal integer, an absent part counts as 0, and out-of-range parts roll
over (month 13 is January of the next year). Messages it cannot accept get a
reason instead of raising, so they can be quarantined.

Everything here is a Column expression evaluated inside the JVM: the payload is
parsed once by ``from_json`` with ``VARIANT`` fields, which keeps the JSON type
of each field (string, number, boolean, ...) without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import epoch_ntz

CALENDAR_PARTS = ("year", "month", "day", "hours", "minutes", "seconds")

# Only the fields the decoder needs; unknown fields are skipped by the parser.
# Every field is read as text: Spark renders a JSON number as its literal text,
# so "25", 25 and "+25" pass the signed-integer pattern of a calendar part while
# 25.0, true, {} and "x" do not, and JSON null reads as null like an absent part.
PAYLOAD_SCHEMA = (
    "vehicleFactory STRING, vin STRING, "
    + ", ".join(f"{p} STRING" for p in CALENDAR_PARTS)
    + ", _corrupt_record STRING"
)

# The manufacturer must be a JSON string or number and the VIN a string. Text
# alone cannot tell the string "true" from the boolean true, or "12" from 12,
# so payloads whose text is ambiguous are parsed a second time with these two
# fields as variants, which keep the JSON type. Ordinary payloads never take
# that path.
TYPED_SCHEMA = "vehicleFactory VARIANT, vin VARIANT"
_AMBIGUOUS_FACTORY = r"^(true|false|\[.*|\{.*)$"
_AMBIGUOUS_VIN = r"^(true|false|-?[0-9].*|\[.*|\{.*)$"

REJECT_REASONS = ("null_value", "empty", "bad_json", "no_factory", "bad_part")

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


_STRICT = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(value: Column | str = "value") -> Column:
    """Array of the JSON objects in a payload, each with the decoder's fields as text; null for malformed text.

    The parser stops after the first value and ignores what follows. Inside the
    brackets of an array nothing may follow, so trailing text makes the payload
    malformed, and a second object shows as a second element.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(F.concat(F.lit("["), v, F.lit("]")), f"array<struct<{PAYLOAD_SCHEMA}>>", _STRICT)


def _part_ok(text: Column) -> Column:
    """True when a part is absent or null, a JSON integer, or a string holding a signed integer."""
    return text.isNull() | text.rlike(_SIGNED_INTEGER_TEXT)


def event_time_from_parts(year: Column, month: Column, day: Column,
                          hours: Column, minutes: Column, seconds: Column) -> Column:
    """Epoch seconds from six integer calendar parts, 0 when they cannot form a time.

    The calendar year is the text ``"20"`` followed by the two-digit year
    (25 -> 2025, 2025 -> 202025). Months and days are added to 1 January of that
    year and the clock parts after that, so out-of-range values roll over. Any
    negative part, or a time that overflows, gives the sentinel 0.
    """
    parts = [year, month, day, hours, minutes, seconds]
    any_negative = F.lit(False)
    for p in parts:
        any_negative = any_negative | (p < 0)
    calendar_year = F.when(year < 100, year + 2000).otherwise(
        F.concat(F.lit("20"), year.cast("string")).try_cast("int"))
    jan_first = F.try_make_timestamp_ntz(calendar_year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    def as_int(c: Column) -> Column:
        return c.try_cast("int")

    offset = F.try_make_interval(
        F.lit(0), as_int(month - 1), F.lit(0), as_int(day - 1),
        as_int(hours), as_int(minutes), as_int(seconds),
    )
    ts = F.try_add(jan_first, offset)
    epoch = F.timestamp_diff("SECOND", epoch_ntz(), ts)
    return F.when(any_negative, F.lit(0).cast("bigint")).otherwise(F.coalesce(epoch, F.lit(0).cast("bigint")))


def with_decoded(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoder's outputs to a message DataFrame.

    Adds ``vehicleFactory`` (string, or a number's decimal text), ``vin`` (the
    string, else null), ``ctime_epoch`` (bigint) and ``reject_reason`` (null for
    accepted messages, else one of :data:`REJECT_REASONS`, the first that applies).

    Each payload is parsed once as text; only payloads whose manufacturer or VIN
    text is ambiguous about its JSON type are parsed again (see TYPED_SCHEMA).
    """
    p = F.get("_p", F.lit(0))
    raw = F.col(value)
    staged = df.withColumn("_p", parse_payload(value)).select(
        "*",
        p["vehicleFactory"].alias("_f"),
        p["vin"].alias("_v"),
        *(p[f].alias(f"_s_{f}") for f in CALENDAR_PARTS),
        (F.col("_p").isNull() | (F.size("_p") != 1) | p["_corrupt_record"].isNotNull()
         | ~raw.rlike(r"^\s*\{") | ~raw.rlike(r"\}\s*\z")).alias("_bad_json"),
    )
    typed = F.from_json(raw, TYPED_SCHEMA)
    f, v = F.col("_f"), F.col("_v")
    factory_ok = f.isNotNull() & F.when(
        f.rlike(_AMBIGUOUS_FACTORY),
        F.coalesce(F.schema_of_variant(typed["vehicleFactory"]).isin("STRING") |
                   F.schema_of_variant(typed["vehicleFactory"]).rlike(_NUMBER_TYPE), F.lit(False)),
    ).otherwise(F.lit(True))
    vin_is_text = v.isNotNull() & F.when(
        v.rlike(_AMBIGUOUS_VIN), F.coalesce(F.schema_of_variant(typed["vin"]) == F.lit("STRING"), F.lit(False))
    ).otherwise(F.lit(True))
    parts_ok = F.lit(True)
    for part in CALENDAR_PARTS:
        parts_ok = parts_ok & _part_ok(F.col(f"_s_{part}"))
    reason = (
        F.when(raw.isNull(), F.lit("null_value"))
        .when(raw.rlike(r"^\s*$"), F.lit("empty"))
        .when(F.col("_bad_json"), F.lit("bad_json"))
        .when(~factory_ok, F.lit("no_factory"))
        .when(~parts_ok, F.lit("bad_part"))
    )
    accepted = F.col("_reason").isNull()
    part_values = [
        F.coalesce(F.col(f"_s_{part}").try_cast("bigint"), F.when(F.col(f"_s_{part}").isNull(), F.lit(0).cast("bigint")))
        for part in CALENDAR_PARTS
    ]
    decoded = staged.withColumn("_reason", reason).withColumn("_d", F.struct(
        F.col("_reason").alias("reject_reason"),
        F.when(accepted, f).alias("vehicleFactory"),
        F.when(accepted & vin_is_text, v).alias("vin"),
        F.when(accepted, event_time_from_parts(*part_values)).alias("ctime_epoch"),
    ))
    # The decoded struct goes through a one-element generator. Catalyst cannot
    # push filters on generator output below it, so a later filter such as
    # "accepted only" reads the decoded columns instead of re-running the JSON
    # parse once per field reference.
    keep = [c for c in df.columns if c not in ("reject_reason", "vehicleFactory", "vin", "ctime_epoch")]
    return decoded.select(*keep, F.inline(F.array(F.col("_d"))))

"""Time-column helpers that do not depend on the session time zone.

All stored times are wall-clock UTC ``TIMESTAMP_NTZ`` values. Epoch arithmetic
is done against the NTZ epoch literal so the answers are the same whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """The Unix epoch as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Event times outside [2000-01-01, 2100-01-01) are treated as broken clocks by
# the day- and hour-based reports.
PLAUSIBLE_EPOCH_LOW = 946684800
PLAUSIBLE_EPOCH_HIGH = 4102444800


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds(ts: Column | str) -> Column:
    """Floor of the epoch seconds of a ``TIMESTAMP_NTZ`` column, as bigint."""
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), _c(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` for a bigint of epoch seconds."""
    return F.timestamp_add("SECOND", _c(seconds), epoch_ntz())


def epoch_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.to_date(from_epoch_seconds(seconds))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` containing ``ts``."""
    e = epoch_seconds(ts)
    return from_epoch_seconds(e - F.pmod(e, F.lit(seconds)))


def ceil_to_minute(ts: Column | str) -> Column:
    """The first whole minute at or after ``ts``."""
    e = F.timestamp_diff("MICROSECOND", epoch_ntz(), _c(ts))
    minute = F.lit(60_000_000)
    up = F.when(F.pmod(e, minute) == 0, e).otherwise(e - F.pmod(e, minute) + minute)
    return F.timestamp_add("MICROSECOND", up, epoch_ntz())


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero.

    Both sides are truncated to seconds first, so 10:00:59 to 10:01:00 is 0.
    """
    return F.timestamp_diff("MINUTE", trunc_seconds(start), trunc_seconds(end))


def trunc_seconds(ts: Column | str) -> Column:
    """``ts`` with its fraction of a second removed (toward the past)."""
    return from_epoch_seconds(epoch_seconds(ts))


def as_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss")


def ntz_literal(value: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp_ntz")

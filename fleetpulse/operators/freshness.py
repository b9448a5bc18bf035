"""Freshness of the warehouse layers: how far each layer's newest row lags a poll.

A poll at time ``p`` looks at rows stored under the day of ``p`` whose time is
not after ``p``, takes the newest time per manufacturer and layer, and reports
whole minutes from it to ``p``. A manufacturer without rows that day is absent
rather than shown as late.

Replaying many polls does not join polls against rows. Each row is assigned to
the first poll that can see it; rows are aggregated per (manufacturer, layer,
day, poll minute), a running maximum over those minutes gives the newest time
seen so far, and each run of minutes between two changes is expanded into its
polls. The expansion is bounded by polls x manufacturers x layers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import as_text, ceil_to_minute, floor_to, whole_minutes


def latest_per_factory(rows: DataFrame, as_of: Column) -> DataFrame:
    """Newest time per (manufacturer, layer) among today's rows not after ``as_of``."""
    today = rows.where(
        (F.col("day_of_year") == F.to_date(as_of)) & (F.col("ctime") <= as_of) & F.col("vehicleFactory").isNotNull()
    )
    return today.groupBy("vehicleFactory", "sourceType").agg(F.max("ctime").alias("ctime"))


def lag_table(latest: DataFrame, as_of: Column) -> DataFrame:
    """Flat lag rows: ``vehicleFactory, ctime`` (text), ``sourceType, diffMinutes``."""
    return latest.select(
        "vehicleFactory",
        as_text("ctime").alias("ctime"),
        "sourceType",
        whole_minutes(F.col("ctime"), as_of).alias("diffMinutes"),
    )


def flag_delayed(lags: DataFrame, delay_minutes: int = 30) -> DataFrame:
    """Add ``delayed`` = 1 where the lag is at least ``delay_minutes``."""
    return lags.withColumn("delayed", (F.col("diffMinutes") >= delay_minutes).cast("int"))


def poll_history(rows: DataFrame, first_poll: Column, last_poll: Column, count_loaded_only: bool = False) -> DataFrame:
    """Lag per manufacturer and layer at every whole-minute poll in [first_poll, last_poll].

    With ``count_loaded_only`` a row is visible only from the first poll at or
    after its ``load_ts`` (what a live watch would have seen), and
    ``seen_rows`` counts the visible rows.
    """
    day_start = F.col("day_of_year").cast("timestamp_ntz")
    day_last_poll = F.least(F.timestamp_add("MINUTE", F.lit(1439), day_start), last_poll)
    visible_from = [ceil_to_minute("ctime"), day_start, first_poll]
    if count_loaded_only:
        visible_from.append(ceil_to_minute("load_ts"))
    r = (
        rows.where(F.col("vehicleFactory").isNotNull())
        .withColumn("_p0", F.greatest(*visible_from))
        .withColumn("_pend", day_last_poll)
        .where(F.col("_p0") <= F.col("_pend"))
    )
    keys = ["vehicleFactory", "sourceType", "day_of_year"]
    events = r.groupBy(*keys, "_p0").agg(
        F.max("ctime").alias("_m"), F.count(F.lit(1)).alias("_n"), F.first("_pend").alias("_pend"))
    w = Window.partitionBy(*keys).orderBy("_p0")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    seg = (
        events.withColumn("ctime", F.max("_m").over(upto))
        .withColumn("seen_rows", F.sum("_n").over(upto).cast("bigint"))
        .withColumn("_next", F.lead("_p0").over(w))
        .withColumn("_to", F.coalesce(F.timestamp_add("MINUTE", F.lit(-1), F.col("_next")), F.col("_pend")))
    )
    polls = seg.select(
        F.explode(F.sequence(F.col("_p0"), F.col("_to"), F.expr("INTERVAL 1 MINUTE"))).alias("poll_time"),
        "vehicleFactory", "sourceType", "ctime", "seen_rows",
    )
    out = polls.withColumn("diffMinutes", whole_minutes(F.col("ctime"), F.col("poll_time")))
    cols = ["poll_time", "vehicleFactory", "sourceType", "ctime", "diffMinutes"]
    return out.select(*cols, "seen_rows") if count_loaded_only else out.select(*cols)


def last_polls(rows: DataFrame, first_poll: Column, last_poll: Column) -> DataFrame:
    """Per storage day, manufacturer and layer: the day's last poll that reports it, with its lag.

    That poll sees all of the day's rows up to it, so no other poll needs to be replayed.
    """
    day_start = F.col("day_of_year").cast("timestamp_ntz")
    poll = F.least(F.timestamp_add("MINUTE", F.lit(1439), day_start), last_poll)
    seen = rows.where(F.col("vehicleFactory").isNotNull() & (F.greatest(ceil_to_minute("ctime"), day_start, first_poll) <= poll))
    return (
        seen.groupBy("day_of_year", "vehicleFactory", "sourceType").agg(F.max("ctime").alias("ctime"))
        .select("vehicleFactory", "sourceType", poll.alias("poll_time"), "ctime", whole_minutes(F.col("ctime"), poll).alias("diffMinutes"))
    )


def daily_worst(history: DataFrame, delay_minutes: int = 30) -> DataFrame:
    """Worst lag per day, manufacturer and layer over all polls, with the earliest poll having it."""
    worst = F.min(F.struct((-F.col("diffMinutes")).alias("neg"), F.col("poll_time").alias("p")))
    return (
        history.withColumn("poll_day", F.to_date("poll_time"))
        .groupBy("poll_day", "vehicleFactory", "sourceType")
        .agg(F.max("diffMinutes").alias("max_diff_minutes"), worst.alias("_w"),
             F.count(F.lit(1)).alias("polls_reported"),
             F.count(F.when(F.col("diffMinutes") >= delay_minutes, 1)).alias("polls_delayed"))
        .select("poll_day", "vehicleFactory", "sourceType", "max_diff_minutes",
                F.col("_w.p").alias("worst_poll"), "polls_reported", "polls_delayed")
    )


def propagation_delay(history: DataFrame, upstream: str = "ods", downstream: str = "dwd") -> DataFrame:
    """At each poll, whole minutes the downstream layer's newest time trails the upstream one."""
    up = F.max(F.when(F.col("sourceType") == upstream, F.col("ctime")))
    down = F.max(F.when(F.col("sourceType") == downstream, F.col("ctime")))
    return (
        history.where(F.col("sourceType").isin(upstream, downstream))
        .groupBy("poll_time", "vehicleFactory")
        .agg(up.alias(f"{upstream}_ctime"), down.alias(f"{downstream}_ctime"))
        .where(F.col(f"{upstream}_ctime").isNotNull() & F.col(f"{downstream}_ctime").isNotNull())
        .withColumn(f"{downstream}_behind_minutes",
                    F.timestamp_diff("MINUTE", F.col(f"{downstream}_ctime"), F.col(f"{upstream}_ctime")))
    )


def stalls(rows: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Gaps of at least ``min_gap_seconds`` between consecutive distinct times per manufacturer and layer.

    Times are folded into buckets of ``min_gap_seconds`` first: two times in one
    bucket are closer than the gap, so a stall can only span buckets, and the
    ordered scan runs over bucket rows bounded by the time span.
    """
    from fleetpulse.functions.timecols import epoch_seconds

    b = (
        rows.where(F.col("vehicleFactory").isNotNull())
        .withColumn("_b", F.floor(epoch_seconds("ctime") / F.lit(min_gap_seconds)))
        .groupBy("vehicleFactory", "sourceType", "_b")
        .agg(F.min("ctime").alias("_lo"), F.max("ctime").alias("_hi"))
    )
    w = Window.partitionBy("vehicleFactory", "sourceType").orderBy("_b")
    s = b.withColumn("stall_start", F.lag("_hi").over(w)).withColumnRenamed("_lo", "stall_end")
    gap = F.timestamp_diff("MICROSECOND", F.col("stall_start"), F.col("stall_end"))
    return (
        s.where(F.col("stall_start").isNotNull() & (gap >= min_gap_seconds * 1_000_000))
        .select("vehicleFactory", "sourceType", "stall_start", "stall_end",
                whole_minutes(F.col("stall_start"), F.col("stall_end")).alias("stall_minutes"))
    )


def nearest_rank_percentiles(values: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                             others: Sequence[Column] = ()) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at position ceil(p/100 x n).

    Values are first counted per (group, value), so a hot group is reduced to a
    histogram of its distinct values before the ordered scan. ``others`` are further
    aggregates over that histogram, whose column ``_c`` holds the rows of a value.
    """
    hist = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    hist = (
        hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    )
    aggs = [*others]
    for name, pct in percents.items():
        rank = F.floor((F.col("_n") * pct + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return hist.groupBy(*keys).agg(*aggs)


def lag_forecast(history: DataFrame, delay_minutes: int = 30) -> DataFrame:
    """Lag per manufacturer and layer expected at the end of the next hour, from the polls up to now.

    A layer either gets data in the next hour and ends it about as fresh as it usually
    is, or it gets none and falls 60 minutes further behind. How often it gets none
    (``p_stall``) and how fresh it usually is are averages over the earlier hours of the
    same hour of day, or over all earlier hours where there are none; an hour is never
    learned from before it is over. A report covers its own day only, so a layer without
    data in the hour after midnight has no lag then, and only the fresh case counts.
    ``actual_lag_minutes`` is what came, and ``warn`` is set from ``delay_minutes`` on.
    """
    keys = ["vehicleFactory", "sourceType"]
    # The poll at a full hour closes the hour before it.
    hour = floor_to(F.timestamp_add("MINUTE", F.lit(-1), F.col("poll_time")), 3600)
    hourly = history.where(F.to_date(F.timestamp_add("MINUTE", F.lit(-1), F.col("poll_time"))) == F.to_date("ctime")) \
        .groupBy(*keys, hour.alias("hour")).agg(
            F.max_by("diffMinutes", "poll_time").alias("lag"), F.max("ctime").alias("newest"))
    hourly = hourly.withColumn("fresh", F.col("newest") >= F.col("hour"))
    now = hourly.select(*keys, F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("hour"), F.col("lag").alias("lag_now"))
    target = hourly.join(now, [*keys, "hour"], "full").withColumn("hour_of_day", F.hour("hour"))

    def earlier(value: Column) -> Column:
        past = [Window.partitionBy(*k).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
                for k in ([*keys, "hour_of_day"], keys)]
        return F.coalesce(*(F.avg(value).over(w) for w in past))

    stalled = F.col("lag_now") + 60.0
    after_midnight = F.col("hour_of_day") == 0
    p_stall = F.when(after_midnight, 0.0).otherwise(F.coalesce(earlier((~F.col("fresh")).cast("double")), F.lit(0.0)))
    usual = F.coalesce(earlier(F.when(F.col("fresh"), F.col("lag").cast("double"))),
                       F.least(F.col("lag_now").cast("double"), F.lit(59.0)))
    return target.withColumn("p_stall", p_stall).withColumn("usual", usual).where("lag_now IS NOT NULL").select(
        *keys, F.timestamp_add("HOUR", F.lit(-1), F.col("hour")).alias("hour_start"),
        F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("forecast_for"), "lag_now", "p_stall",
        (F.col("p_stall") * stalled + (1 - F.col("p_stall")) * F.col("usual")).alias("predicted_lag_minutes"),
        F.col("lag").alias("actual_lag_minutes")).withColumn("warn", F.col("predicted_lag_minutes") >= delay_minutes)

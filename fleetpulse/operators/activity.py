"""Vehicle-activity operators: exact and approximate distinct-vehicle counts.

Exact distinct counts are planned by Spark as a two-level aggregate: a partial
aggregate keyed by (group, window, VIN) runs map-side, the shuffle is spread by
VIN, and only then are VINs counted per group. A manufacturer that holds a
third of all messages therefore never lands whole in one task.

A missing VIN counts as one vehicle where the monitors say so (the ingest
watch's set semantics); ``count_distinct`` ignores nulls, so the null is added
back as a flag.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import epoch_seconds, floor_to, from_epoch_seconds


def distinct_with_null(col: str = "vin") -> Column:
    """Distinct values of ``col`` where null counts as one more value."""
    return (F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))).cast("bigint")


def approx_distinct_with_null(col: str = "vin", rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct values, null counting once."""
    return (F.approx_count_distinct(F.col(col), rsd) + F.max(F.col(col).isNull().cast("int"))).cast("bigint")


def tumbling_counts(decoded: DataFrame, window_seconds: int, time_col: str = "arrival_ts",
                    group: str = "vehicleFactory") -> DataFrame:
    """Distinct vehicles and messages per group and epoch-aligned window of ``time_col``."""
    return (
        decoded.withColumn("window_start", floor_to(time_col, window_seconds))
        .groupBy(group, "window_start")
        .agg(distinct_with_null("vin").alias("vehicles"), F.count(F.lit(1)).alias("messages"))
        .withColumn("window_end", F.timestamp_add("SECOND", F.lit(window_seconds), F.col("window_start")))
    )


def sliding_counts(decoded: DataFrame, size_seconds: int, slide_seconds: int,
                   time_col: str = "arrival_ts", group: str = "vehicleFactory") -> DataFrame:
    """Distinct vehicles per group and sliding window [s, s+size) for s a multiple of slide.

    Time is cut into panes as long as the slide. One number per vehicle and block of panes
    has a bit for each pane the vehicle was seen in; it is built before the shuffle, and
    shifting it tells in which windows the vehicle counts. So a message is never copied
    into all its windows. ``size_seconds`` must be at most 32 whole slides.
    """
    panes = size_seconds // slide_seconds
    if size_seconds % slide_seconds or not 1 <= panes <= 32:
        raise ValueError(f"a window must be 1 to 32 slides long: {size_seconds} s by {slide_seconds} s")
    block = 64 - panes
    pane = F.floor(epoch_seconds(time_col) / slide_seconds)
    # The first panes of a block also belong to windows that start in the block before, as its last bits.
    places = F.array(F.struct(F.floor(pane / block).alias("block"), F.pmod(pane, F.lit(block)).alias("bit")),
                     F.when(F.pmod(pane, F.lit(block)) < panes - 1, F.struct(
                         (F.floor(pane / block) - 1).alias("block"), (F.pmod(pane, F.lit(block)) + block).alias("bit"))))
    seen = decoded.select(group, "vin", F.explode(F.array_compact(places)).alias("place")) \
        .groupBy(group, "vin", "place.block").agg(F.bit_or(F.expr("shiftleft(1L, cast(place.bit AS int))")).alias("seen"))
    windows = reduce(Column.bitwiseOR, (F.shiftright("seen", i) for i in range(panes)))
    start = from_epoch_seconds((F.col("block") * block + F.col("bit")) * slide_seconds)
    return (
        seen.select(group, "block", F.explode(F.filter(F.sequence(F.lit(0), F.lit(block - 1)), lambda i: F.getbit(windows, i) == 1)).alias("bit"))
        .groupBy(group, "block", "bit").agg(F.count("*").alias("count"))
        .select(group, start.alias("window_start"), F.timestamp_add("SECOND", F.lit(size_seconds), start).alias("window_end"), "count")
    )


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, spread: Column) -> DataFrame:
    """The first ``k`` rows per group under ``order`` (a total order), with their rank.

    Exact and two-phase: rows are first ranked within (group, ``spread``)
    sub-groups and only each sub-group's first ``k`` survive, so the final
    ranking per group sorts at most k x sub-groups rows even when one group
    holds most of the data.
    """
    local = F.row_number().over(Window.partitionBy(*group, spread).orderBy(*order))
    survivors = df.withColumn("_local", local).where(F.col("_local") <= k).drop("_local")
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return survivors.withColumn("rank", rank).where(F.col("rank") <= k)


def drop_first_windows(counts: DataFrame, n: int, group: str = "vehicleFactory",
                       order: str = "window_end") -> DataFrame:
    """Drop each group's first ``n`` windows (the partly filled warm-up windows).

    The counter never resets, even after a gap. A group has one row per window, so its
    number of rows is bounded by the time covered, not by its messages.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return counts.withColumn("_place", place).where(F.col("_place") > n).drop("_place")


def trend_fit(grid: DataFrame, group: str = "vehicleFactory") -> DataFrame:
    """Ordinary least-squares line through each group's hourly series (t = 0, 1, ...)."""
    t0 = F.min("hour_start").over(Window.partitionBy(group))
    g = grid.withColumn("t", (F.timestamp_diff("HOUR", t0, F.col("hour_start"))).cast("double")) \
            .withColumn("y", F.col("vehicles").cast("double"))
    s = g.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    n = F.col("n_hours").cast("double")
    sxx = F.col("stt") - F.col("st") * F.col("st") / n
    sxy = F.col("sty") - F.col("st") * F.col("sy") / n
    syy = F.col("syy") - F.col("sy") * F.col("sy") / n
    slope = F.when(F.col("n_hours") > 1, sxy / sxx).otherwise(F.lit(0.0))
    return s.select(
        group,
        "n_hours",
        ((F.col("sy") - slope * F.col("st")) / n).alias("intercept"),
        slope.alias("slope"),
        F.when(syy > 0, (slope * sxy) / syy).alias("r2"),
    )


def anomaly_scores(grid: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Score every manufacturer-hour against its normal activity for that weekday and hour of day.

    The model is a profile of the zero-filled hourly grid: for each
    (manufacturer, weekday, hour of day) the mean and spread of active
    vehicles. Each hour is scored leave-one-out, against the other hours with
    the same weekday and hour, falling back to the same hour of day on any
    weekday when it has no such peers. The spread has a Poisson floor
    (sqrt of the expectation, at least 1), so quiet hours do not flag on noise.
    ``is_anomaly`` is |z| >= ``z_threshold``; ``direction`` says which way.
    """
    g = (
        grid.withColumn("weekday", F.dayofweek("hour_start"))
        .withColumn("hour_of_day", F.hour("hour_start"))
        .withColumn("x", F.col("vehicles").cast("double"))
    )

    def profile(keys, tag):
        w = Window.partitionBy(*keys)
        return [F.count(F.lit(1)).over(w).alias(f"n_{tag}"), F.sum("x").over(w).alias(f"s_{tag}"),
                F.sum(F.col("x") * F.col("x")).over(w).alias(f"q_{tag}")]

    # Profiles are window aggregates over the one grid (rows per window
    # partition = weeks or days in the span), so the grid is computed once.
    scored = g.select("*", *profile(["vehicleFactory", "weekday", "hour_of_day"], "wh"),
                      *profile(["vehicleFactory", "hour_of_day"], "h"))

    def loo(tag):
        n = F.col(f"n_{tag}") - 1
        mean = (F.col(f"s_{tag}") - F.col("x")) / n
        var = (F.col(f"q_{tag}") - F.col("x") * F.col("x")) / n - mean * mean
        return n, mean, var

    n_wh, mean_wh, var_wh = loo("wh")
    n_h, mean_h, var_h = loo("h")
    expected = F.when(n_wh >= 1, mean_wh).when(n_h >= 1, mean_h)
    var = F.when(n_wh >= 2, var_wh).when(n_h >= 2, var_h).otherwise(F.lit(0.0))
    sigma = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.sqrt(F.greatest(expected, F.lit(0.0))), F.lit(1.0))
    z = (F.col("x") - expected) / sigma
    out = scored.withColumn("expected", expected).withColumn("z_score", z)
    return out.select(
        "vehicleFactory", "hour_start", "weekday", "hour_of_day", "vehicles", "expected", "z_score",
        F.coalesce(F.abs("z_score") >= z_threshold, F.lit(False)).alias("is_anomaly"),
        F.when(F.col("z_score") >= z_threshold, "high").when(F.col("z_score") <= -z_threshold, "low").alias("direction"),
    )


def ewma(grid: DataFrame, alpha: float = 0.2, group: str = "vehicleFactory", order: str = "hour_start",
         value: str = "vehicles", block: int = 128) -> DataFrame:
    """Exponentially weighted moving average per group: e_0 = x_0, e_t = alpha x_t + (1 - alpha) e_(t-1).

    Exact for any ``alpha``: rows are cut into blocks of ``block`` hours, each block is
    folded into how much it keeps of the average before it and what it adds, and these
    pairs carry the average to the start of every block.
    """
    step = lambda acc, x: F.lit(1.0 - alpha) * acc + F.lit(alpha) * x
    in_order = Window.partitionBy(group).orderBy(order)
    rows = grid.select(group, order, value).withColumn("_x", F.col(value).cast("double")) \
        .withColumn("_block", F.floor((F.row_number().over(in_order) - 1) / block))
    sums = rows.groupBy(group, "_block").agg(F.array_sort(F.collect_list(F.struct(order, "_x"))).alias("_rows")).select(
        group, "_block", F.col("_rows")[0]["_x"].alias("_first"), F.pow(F.lit(1.0 - alpha), F.size("_rows")).alias("_keeps"),
        F.aggregate(F.col("_rows._x"), F.lit(0.0), step).alias("_adds"))
    blocks = Window.partitionBy(group).orderBy("_block")
    before = F.collect_list(F.struct("_keeps", "_adds")).over(blocks.rowsBetween(Window.unboundedPreceding, -1))
    start = F.aggregate("_before", F.first("_first").over(blocks), lambda acc, b: b["_keeps"] * acc + b["_adds"])
    starts = sums.withColumn("_before", before).select(F.col(group).alias("_group"), F.col("_block").alias("_of"),
                                                       start.alias("_start"))
    inside = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_recent", F.collect_list("_x").over(inside))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
            .select(group, order, value, F.aggregate("_recent", F.col("_start"), step).alias("ewma")))


def sessions(positions: DataFrame, gap_seconds: int, key: str = "vin", time_col: str = "arrival_ts") -> DataFrame:
    """Split each key's arrivals into sessions separated by more than ``gap_seconds``.

    Arrivals are first folded into buckets of ``gap_seconds``: two arrivals in
    one bucket are less than the gap apart, so a session boundary can only fall
    between buckets. The ordered scan then runs over (key, bucket) rows, which
    a single chatty vehicle cannot blow up beyond its span / gap buckets.
    """
    e = epoch_seconds(time_col)
    buckets = (
        positions.withColumn("_b", F.floor(e / F.lit(gap_seconds)))
        .groupBy(key, "_b")
        .agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(key).orderBy("_b")
    gap = F.timestamp_diff("MICROSECOND", F.lag("_hi").over(w), F.col("_lo"))
    starts = buckets.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    starts = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        starts.groupBy(key, "_sid")
        .agg(F.min("_lo").alias("session_start"), F.max("_hi").alias("session_end"),
             F.sum("_n").cast("bigint").alias("messages"))
        .drop("_sid")
    )


def epoch_hour(col: str = "ctime_epoch") -> Column:
    """Start of the epoch-aligned hour of epoch seconds, as TIMESTAMP_NTZ."""
    e = F.col(col)
    return from_epoch_seconds(e - F.pmod(e, F.lit(3600)))

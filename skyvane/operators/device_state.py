"""What each device reports over time: status, series, episodes and health.

Device names may be shared by many units, so one name can hold a large share of
all readings. Everything here first shrinks readings to one row per device and
minute, window or value in map-side combined aggregations; only those rows are
ordered, and their number follows the time span, not the volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyvane.operators.coverage import DAY_SECONDS, UNSET_CLOCK_BEFORE
from skyvane.operators.joins import SmallTable
from skyvane.schemas import MEASURES


def number_or_null(measure: str) -> Column:
    """The measure, with NaN read as missing."""
    return F.when(~F.isnan(measure), F.col(measure))


def current_state(parsed: DataFrame) -> DataFrame:
    """Per device, the event time of its newest reading and the newest value of each measure.

    ``parsed`` holds parsed records with partition, offset and append_time.
    Newest means the greatest payload time, then append time, partition and
    offset. Readings without a device or an event time, and those stamped after
    their arrival, are ignored. The greatest of a set does not depend on the
    order of arrival, so the same aggregation serves tables and streams.
    """
    order = [F.col(c) for c in ("timestamp", "append_time", "partition", "offset")]
    usable = parsed.where(F.col("device").isNotNull() & (F.col("event_time") <= F.col("append_time")))
    newest = [F.max(F.struct(*order, "event_time")).alias("last")]
    for m in MEASURES:
        newest.append(F.max(F.when(number_or_null(m).isNotNull(), F.struct(*order, m))).alias(f"last_{m}"))
    return usable.groupBy("device").agg(*newest).select(
        "device", F.col("last.event_time").alias("last_event_time"), *[F.col(f"last_{m}.{m}").alias(m) for m in MEASURES]
    )


def minute_series(readings: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Per device and minute, the mean of each measure, with short gaps filled on a straight line.

    A gap is filled when the values around it are at most ``max_gap_minutes``
    apart. ``filled`` counts the filled measures of a row.
    """
    minute = F.floor(F.unix_seconds("event_time") / 60).alias("minute")
    means = (
        readings.where(F.col("device").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("device", minute)
        .agg(*[F.avg(number_or_null(m)).alias(m) for m in MEASURES])
    )
    values = means.unpivot(["device", "minute"], list(MEASURES), "measure", "value").where("value IS NOT NULL")
    following = Window.partitionBy("device", "measure").orderBy("minute")
    pairs = values.select(
        "*", (F.lead("minute").over(following) - F.col("minute")).alias("gap"), F.lead("value").over(following).alias("next")
    )
    last = F.when(F.col("gap") <= max_gap_minutes, F.col("gap") - 1).otherwise(0)
    steps = pairs.withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    slope = (F.col("next") - F.col("value")) / F.col("gap")
    points = steps.select(
        "device", "measure", (F.col("minute") + F.col("step")).alias("minute"), "step",
        F.when(F.col("step") == 0, F.col("value")).otherwise(F.col("value") + slope * F.col("step")).alias("value"),
    )
    return points.groupBy("device", "minute").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in MEASURES],
        F.count_if(F.col("step") > 0).cast("int").alias("filled"),
    ).select("device", F.timestamp_seconds(F.col("minute") * 60).alias("minute"), *MEASURES, "filled")


def alert_episodes(means: DataFrame, profiles: SmallTable, sds: float = 3.0, slide_seconds: int = 5) -> DataFrame:
    """Unbroken runs of windows whose mean lies more than ``sds`` standard deviations off nominal.

    ``means`` holds one row per device and window. A window that is missing or
    back in range ends the episode. Missing means, unusable profiles and devices
    without one raise nothing.
    """
    known = profiles.join_to(means, "device")
    sides = [
        F.struct(
            F.lit(m).alias("measure"), number_or_null(m).alias("mean"),
            number_or_null(f"{m}_mean").alias("nominal"), number_or_null(f"{m}_sd").alias("sd"),
        )
        for m in MEASURES
    ]
    off = known.select("device", "period_start", "period_end", F.inline(F.array(*sides))).where("sd > 0")
    distance = F.col("mean") - F.col("nominal")
    off = off.withColumn("distance", F.abs(distance)).where(F.col("distance") > sds * F.col("sd"))
    off = off.withColumn("side", F.when(distance > 0, "high").otherwise("low"))
    run = ("device", "measure", "side")
    position = F.row_number().over(Window.partitionBy(*run).orderBy("period_start"))
    islands = off.withColumn("island", F.unix_seconds("period_start") - slide_seconds * position)
    return islands.groupBy(*run, "island").agg(
        F.min("period_start").alias("started_at"),
        F.max("period_end").alias("ended_at"),
        F.count(F.lit(1)).alias("windows"),
        F.max_by("mean", "distance").alias("peak"),
    ).drop("island")


def _silence(appends: DataFrame, min_gap_seconds: int) -> DataFrame:
    """Silent seconds per device and day, from the first and last append of each minute.

    Two appends in one minute are never more than 60 s apart, so longer
    stretches lie between minutes.
    """
    minutes = appends.groupBy("device", "day", F.floor(F.unix_seconds("append_time") / 60).alias("minute")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    in_day = Window.partitionBy("device", "day").orderBy("minute")
    midnight = F.col("day").cast("long") * DAY_SECONDS * 1_000_000
    edges = minutes.select(
        "device", "day",
        (F.col("first") - F.coalesce(F.lag("last").over(in_day), midnight)).alias("before"),
        F.when(F.lead("first").over(in_day).isNull(), midnight + DAY_SECONDS * 1_000_000 - F.col("last")).alias("after"),
    )
    gaps = edges.select("device", "day", F.explode(F.array("before", "after")).alias("gap"))
    long_gap = F.when(F.col("gap") > min_gap_seconds * 1_000_000, F.col("gap")).otherwise(0)
    return gaps.groupBy("device", "day").agg((F.sum(long_gap) / 1_000_000).alias("silent_seconds"))


def _medians(readings: DataFrame) -> DataFrame:
    """Exact median of each measure per device and day, from counts per distinct value."""
    values = readings.select("device", "day", *[number_or_null(m).alias(m) for m in MEASURES]).unpivot(
        ["device", "day"], list(MEASURES), "measure", "value"
    )
    key = ("device", "day", "measure")
    counts = values.where("value IS NOT NULL").groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*key)
    upto = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.groupBy(*key).agg(F.sum("n").alias("total"))
    ranked = counts.withColumn("upto", F.sum("n").over(upto)).join(totals, list(key))
    # The middle is one value, or the mean of two: the first to reach half, and the first to pass it.
    half = F.col("total") / 2
    reaches = F.min(F.when(F.col("upto") >= half, F.col("value")))
    passes = F.min(F.when(F.col("upto") > half, F.col("value")))
    return ranked.groupBy("device", "day").pivot("measure", list(MEASURES)).agg(((reaches + passes) / 2).alias("median"))


def health_scores(parsed: DataFrame, profiles: SmallTable, min_gap_seconds: int = 60) -> DataFrame:
    """One score per profiled device and day: 1 is a unit that reports on time and near nominal.

    ``parsed`` holds parsed records with partition, offset, append_time and
    ``digest``, a hash of the value bytes. The score is 1 minus the mean of five
    shares between 0 and 1: silence, clock faults, late records, resends and the
    drift of the daily medians from the profile, in standard deviations.
    Shares that are undefined are left out. A day without records scores 0.
    """
    at = F.unix_micros("append_time")
    timed = parsed.where(F.col("event_time").isNotNull()).dropDuplicates(["partition", "offset"])
    timed = timed.withColumn("at", at).withColumn("day", F.floor(F.unix_seconds("append_time") / DAY_SECONDS))
    mine = profiles.join_to(timed, "device", "left_semi", columns=["device"])
    fault = (F.col("event_time") < F.lit(UNSET_CLOCK_BEFORE)) | (F.col("event_time") > F.col("append_time"))
    lag = at - F.unix_micros("event_time")
    counts = mine.groupBy("device", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(fault).alias("clock_faults"),
        F.count_if(~fault & (lag >= 60_000_000)).alias("late"),
        (F.count(F.lit(1)) - F.count_distinct("digest")).alias("resends"),
    )
    # One row per device and day from here on.
    days = timed.agg(F.collect_set("day")).scalar()
    every_day = counts.select("device").distinct().withColumn("day", F.explode(days))
    out = every_day.join(counts, ["device", "day"], "left").join(_silence(mine, min_gap_seconds), ["device", "day"], "left")
    out = profiles.join_to(out.join(_medians(mine), ["device", "day"], "left"), "device")
    drift = F.greatest(*[
        F.when(number_or_null(f"{m}_sd") > 0, F.abs(F.col(m) - number_or_null(f"{m}_mean")) / F.col(f"{m}_sd"))
        for m in MEASURES
    ])
    out = out.select(
        "device", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "clock_faults", "late", "resends")],
        F.coalesce("silent_seconds", F.lit(float(DAY_SECONDS))).alias("silent_seconds"), drift.alias("drift"),
    )
    shares = F.array_compact(F.array(
        F.col("silent_seconds") / DAY_SECONDS,
        *[F.try_divide(F.col(c), F.col("records")) for c in ("clock_faults", "late", "resends")],
        F.when(F.col("drift").isNotNull(), F.least("drift", F.lit(1.0))),
    ))
    mean = F.aggregate(shares, F.lit(0.0), lambda total, share: total + share) / F.size(shares)
    return out.select(
        "device", "day", "records", "silent_seconds", "clock_faults", "late", "resends", "drift",
        (1 - mean).alias("health_score"),
    )

"""How completely devices report: offline gaps and per-window reading coverage.

Gaps are found per device between consecutive distinct event seconds. A
device may hold a large share of all readings, so the ordering is done per
(device, day) block, which holds at most 86,400 distinct seconds, and across
blocks only over one summary row per device and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvane.operators.windows import window_reading_counts

DAY_SECONDS = 86_400
#: Readings stamped before this instant come from a device whose clock is unset.
UNSET_CLOCK_BEFORE = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def reporting_gaps(readings: DataFrame, min_gap_seconds: int = 60, block_seconds: int = DAY_SECONDS) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` in which a device sent no timed reading.

    Output: device, last_seen (event time before the gap), next_seen (event
    time that ends it), gap_seconds. Null devices are left out.
    """
    secs = (
        readings.where(F.col("event_time").isNotNull() & F.col("device").isNotNull())
        .select("device", F.unix_seconds("event_time").alias("s"))
        .distinct()
    )
    size = F.lit(int(block_seconds))
    blocked = secs.withColumn("block", ((F.col("s") - F.pmod("s", size)) / size).cast("long"))
    inner = blocked.withColumn(
        "next_s", F.lead("s").over(Window.partitionBy("device", "block").orderBy("s"))
    )
    blocks = blocked.groupBy("device", "block").agg(F.min("s").alias("first"), F.max("s").alias("last"))
    edges = blocks.withColumn(
        "next_s", F.lead("first").over(Window.partitionBy("device").orderBy("block"))
    ).select("device", F.col("last").alias("s"), "next_s")
    pairs = inner.select("device", "s", "next_s").unionByName(edges)
    gaps = pairs.where(F.col("next_s").isNotNull() & (F.col("next_s") - F.col("s") > min_gap_seconds))
    return gaps.select(
        "device",
        F.timestamp_seconds("s").alias("last_seen"),
        F.timestamp_seconds("next_s").alias("next_seen"),
        (F.col("next_s") - F.col("s")).alias("gap_seconds"),
    )


def window_completeness(
    readings: DataFrame,
    size_seconds: int = 10,
    slide_seconds: int = 5,
    reading_interval_seconds: float = 0.5,
) -> DataFrame:
    """Readings per device and window against the number expected at one
    reading every ``reading_interval_seconds``; completeness may exceed 1 when
    readings repeat."""
    expected = int(round(size_seconds / reading_interval_seconds))
    counts = window_reading_counts(readings, f"{size_seconds} seconds", f"{slide_seconds} seconds")
    return counts.select(
        "device", "period_start", "period_end", "readings",
        F.lit(expected).cast("long").alias("expected"),
        (F.col("readings") / F.lit(float(expected))).alias("completeness"),
    )


def late_bursts(readings: DataFrame, min_lag_seconds: int = 60, interval_seconds: int = 10) -> DataFrame:
    """Readings delivered late in one go: per device, partition and trigger
    batch, the timed readings appended at least ``min_lag_seconds`` after their
    event time (devices that buffered offline and flushed).

    ``readings`` needs partition, append_time, event_time and device. Output:
    device, partition, batch_id, readings, first_event, last_event, min_lag,
    max_lag (seconds).
    """
    from skyvane.operators.offsets import trigger_batch_id

    lag = (F.unix_micros("append_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    late = readings.where(F.col("event_time").isNotNull()).withColumn("lag", lag).where(
        F.col("lag") >= min_lag_seconds
    )
    batched = late.withColumn("batch_id", trigger_batch_id("append_time", interval_seconds))
    return batched.groupBy("device", "partition", "batch_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
    )


def clock_report(readings: DataFrame, unset_before: dt.datetime = UNSET_CLOCK_BEFORE) -> DataFrame:
    """Per device, signs of a wrong clock among its timed readings.

    ``ahead``: readings whose event time is later than their append time, and
    the largest such lead in seconds; ``unset``: readings stamped before
    ``unset_before``, as a device with an unset clock reports near 1970.
    ``readings`` needs device, append_time and event_time.
    """
    lead = (F.unix_micros("event_time") - F.unix_micros("append_time")) / F.lit(1_000_000.0)
    bound = F.lit(unset_before).cast("timestamp")
    timed = readings.where(F.col("event_time").isNotNull())
    return timed.groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(lead > 0, 1)).alias("ahead"),
        F.max(F.when(lead > 0, lead)).alias("max_ahead_seconds"),
        F.count(F.when(F.col("event_time") < bound, 1)).alias("unset"),
    )


def resend_rate(readings: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per device and epoch-aligned window: timed readings, distinct payloads
    among them, the readings that repeat an earlier payload, and their share.

    ``readings`` needs device, event_time and value. Distinct payloads are
    counted exactly in two map-side combined aggregations over a 32-byte
    digest of the value bytes.
    """
    digest = F.unhex(F.sha2(F.col("value"), 256))
    timed = readings.where(F.col("event_time").isNotNull())
    per_payload = timed.groupBy(
        "device", F.window("event_time", size).alias("window"), digest.alias("_digest"), F.length("value").alias("_n")
    ).agg(F.count(F.lit(1)).alias("copies"))
    per_window = per_payload.groupBy("device", "window").agg(
        F.sum("copies").alias("readings"), F.count(F.lit(1)).alias("distinct_payloads")
    )
    resent = F.col("readings") - F.col("distinct_payloads")
    return per_window.select(
        "device",
        F.col("window.start").alias("period_start"),
        F.col("window.end").alias("period_end"),
        "readings",
        "distinct_payloads",
        resent.alias("resent"),
        (resent / F.col("readings")).alias("resent_share"),
    )


def inventory(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per device seen in the readings or listed in the profiles: whether it has
    a profile, its timed readings, first and last event and append times, and
    the number of topic partitions its records came through.

    ``readings`` needs device, partition, append_time and event_time; null
    devices are left out. Profile devices without readings (retired units) get
    zero readings and null times.
    """
    seen = (
        readings.where(F.col("event_time").isNotNull() & F.col("device").isNotNull())
        .groupBy("device")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.min("append_time").alias("first_append"),
            F.max("append_time").alias("last_append"),
            F.count_distinct("partition").alias("partitions"),
        )
    )
    listed = profiles.select("device", F.lit(True).alias("profiled"))
    # Both sides are tagged, unioned and grouped once per device: no join.
    both = seen.withColumn("profiled", F.lit(False)).unionByName(listed, allowMissingColumns=True)
    merged = both.groupBy("device").agg(
        F.max("profiled").alias("profiled"),
        *[F.max(c).alias(c) for c in ("readings", "first_event", "last_event", "first_append", "last_append", "partitions")],
    )
    return merged.select(
        "device",
        "profiled",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "first_event", "last_event", "first_append", "last_append",
        F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
    )

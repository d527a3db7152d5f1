"""Windowed means and counts over the topic archive, in batch form.

``telemetry_batch_means`` is the core job: mean temperature, humidity and
pressure per device over 10 s windows sliding every 5 s. The others vary the
window, add counts or ids, or run on stand-in readings built from events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.functions.ids import stable_window_id, time_uuid

from skyvane.operators.dedupe import drop_resent
from skyvane.operators.windows import (
    pane_means,
    assign_windows,
    device_means,
    summary_columns,
    window_means,
    window_reading_counts,
)
from skyvane.plans.common import READINGS_SQL, records, table, timed, windows_sql


def telemetry_batch_means(
    spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Per-device means over sliding windows of every timed reading, repeats counted."""
    return summary_columns(window_means(timed(spark, data_dir), size, slide))


def tumbling_window_means(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per-device means over non-overlapping epoch-aligned windows."""
    return summary_columns(window_means(timed(spark, data_dir), size, None))


def hourly_sliding_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device means over 1-hour windows sliding every 30 minutes."""
    return telemetry_batch_means(spark, data_dir, "1 hour", "30 minutes")


def sliding_window_assign(
    spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Every (timed reading, window holding it) pair, with the reading's position."""
    rows = assign_windows(timed(spark, data_dir), size, slide)
    return rows.select("partition", "offset", "event_time", "device", "period_start", "period_end")


def window_reading_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and non-null measure counts per device and sliding window."""
    return window_reading_counts(timed(spark, data_dir))


def device_measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure per device over all its timed readings."""
    return device_means(timed(spark, data_dir)).select("device", "readings", "temp", "humd", "pres")


def rolling_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the last hour for each device, renewed every minute."""
    return pane_means(timed(spark, data_dir), 3600, 60)


def deduped_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window means counting each distinct payload once."""
    distinct = drop_resent(records(spark, data_dir))
    means = window_means(distinct, extra_aggs=[F.count(F.lit(1)).alias("readings")])
    return summary_columns(means, "readings")


def time_uuid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch means with a fresh version-1 id per row, stamped at processing time."""
    return telemetry_batch_means(spark, data_dir).withColumn("uuid", time_uuid())


def stable_window_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch means with an id derived from device and window, equal on every run."""
    return telemetry_batch_means(spark, data_dir).withColumn("uuid", stable_window_id())


#: The cast to a double also reads forms that JSON doesn't know, such as 1d.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def events_readings(events: DataFrame) -> DataFrame:
    """Stand-in readings from the shared events table.

    Event time is ``ts`` read as UTC wall-clock time, cut to whole seconds;
    device is the event type; temp is ``round(value * 100)``; humd is the
    top-level ``k`` of the JSON props as a number; pres is
    ``1000 + user_id % 50``. The whole-number measures make sums exact.
    """
    ts = F.col("ts")
    seconds = (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
    k = F.get_json_object("props", "$.k")
    humd = F.when(k.rlike(JSON_NUMBER), k.try_cast("double"))
    return events.where(ts.isNotNull()).select(
        F.timestamp_seconds(seconds).alias("event_time"),
        F.col("event_type").alias("device"),
        F.round(F.col("value") * 100).alias("temp"),
        humd.alias("humd"),
        (F.lit(1000) + F.col("user_id") % 50).cast("double").alias("pres"),
    )


def events_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core windowed means over stand-in readings built from events."""
    return summary_columns(window_means(events_readings(table(spark, data_dir, "events"))))


_MEANS = 'avg("temp") AS "temp", avg(humd) AS humd, avg(pres) AS pres'

#: Reference SQL (DuckDB): one-hour means that start every minute.
ROLLING_HOUR_MEANS_SQL = (
    READINGS_SQL + windows_sql(3600, 60) + f"""
SELECT device, {_MEANS}, period_start, period_end FROM windowed GROUP BY device, period_start, period_end"""
)

#: Reference SQL (DuckDB): per-device means over 10 s windows sliding 5 s.
TELEMETRY_BATCH_MEANS_SQL = (
    READINGS_SQL
    + windows_sql(10, 5)
    + f"""
SELECT device, {_MEANS}, period_start, period_end
FROM windowed GROUP BY device, period_start, period_end"""
)

#: Reference SQL (DuckDB): per-device means over tumbling 10 s windows.
TUMBLING_WINDOW_MEANS_SQL = (
    READINGS_SQL
    + windows_sql(10, 10)
    + f"""
SELECT device, {_MEANS}, period_start, period_end
FROM windowed GROUP BY device, period_start, period_end"""
)

#: Reference SQL (DuckDB): per-device means over 1 h windows sliding 30 min.
HOURLY_SLIDING_MEANS_SQL = (
    READINGS_SQL
    + windows_sql(3600, 1800)
    + f"""
SELECT device, {_MEANS}, period_start, period_end
FROM windowed GROUP BY device, period_start, period_end"""
)

#: Reference SQL (DuckDB): every (timed reading, window) pair.
SLIDING_WINDOW_ASSIGN_SQL = (
    READINGS_SQL
    + windows_sql(10, 5)
    + """
SELECT "partition", "offset", event_time, device, period_start, period_end FROM windowed"""
)

#: Reference SQL (DuckDB): readings and non-null measure counts per window.
WINDOW_READING_COUNTS_SQL = (
    READINGS_SQL
    + windows_sql(10, 5)
    + """
SELECT device, period_start, period_end, count(*) AS readings,
       count("temp") AS temp_n, count(humd) AS humd_n, count(pres) AS pres_n
FROM windowed GROUP BY device, period_start, period_end"""
)

#: Reference SQL (DuckDB): per-device means over all timed readings.
DEVICE_MEASURE_MEANS_SQL = (
    READINGS_SQL
    + f"""
SELECT device, count(*) AS readings, {_MEANS}
FROM readings WHERE event_time IS NOT NULL GROUP BY device"""
)


#: Reference SQL (DuckDB): windowed means over distinct payloads.
DEDUPED_WINDOW_MEANS_SQL = (
    READINGS_SQL
    + """, distinct_readings AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn
        FROM readings WHERE event_time IS NOT NULL
    ) WHERE rn = 1
)"""
    + windows_sql(10, 5, "distinct_readings")
    + f"""
SELECT device, {_MEANS}, period_start, period_end, count(*) AS readings
FROM windowed GROUP BY device, period_start, period_end"""
)

#: Reference SQL (DuckDB): batch means with the stable window id.
STABLE_WINDOW_IDS_SQL = (
    READINGS_SQL
    + windows_sql(10, 5)
    + f""", means AS (
    SELECT device, {_MEANS}, period_start, period_end
    FROM windowed GROUP BY device, period_start, period_end
), hashed AS (
    SELECT *, md5(CAST(epoch_us(period_start) AS VARCHAR) || '|' || CAST(epoch_us(period_end) AS VARCHAR)
                  || CASE WHEN device IS NULL THEN '' ELSE '|' || device END) AS h
    FROM means
)
SELECT device, "temp", humd, pres, period_start, period_end,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-8' || substr(h, 18, 3)
       || '-' || substr(h, 21, 12) AS uuid
FROM hashed"""
)


#: Reference SQL (DuckDB): the stand-in readings' windowed means over events.
EVENTS_WINDOW_MEANS_SQL = """
WITH readings AS (
    SELECT epoch_us(CAST(ts AS TIMESTAMP)) // 1000000 AS sec, event_type AS device,
           round(value * 100) AS "temp",
           TRY_CAST(json_extract_string(props, '$.k') AS DOUBLE) AS humd,
           CAST(1000 + user_id % 50 AS DOUBLE) AS pres
    FROM events WHERE ts IS NOT NULL
), assigned AS (
    SELECT *, sec - ((sec % 5) + 5) % 5 - 5 * i AS ws FROM readings, range(2) t(i)
)
SELECT device, avg("temp") AS "temp", avg(humd) AS humd, avg(pres) AS pres,
       to_timestamp(ws) AS period_start, to_timestamp(ws + 10) AS period_end
FROM assigned GROUP BY device, ws"""

"""Jobs on how completely and how punctually devices report.

Offline gaps, per-window coverage, late bursts, clock faults, arrival lag
and the number of reporting devices over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.operators.coverage import (
    clock_report,
    inventory,
    late_bursts,
    reporting_gaps,
    resend_rate,
    window_completeness,
)
from skyvane.operators.readings import timed_readings
from skyvane.operators.windows import window_means
from skyvane.plans.common import PROFILES, READINGS_SQL, RECORDS, table, timed, windows_sql
from skyvane.schemas import MEASURES
from skyvane.sources.topic import read_archive


def archive_path(data_dir: str) -> str:
    """Path of the topic archive in a data folder."""
    return f"{data_dir.rstrip('/')}/{RECORDS}.parquet"


def approx_devices_per_window(
    spark: SparkSession, data_dir: str, size: str = "1 hour", rsd: float = 0.01
) -> DataFrame:
    """Exact readings and approximate distinct devices per epoch-aligned window.

    The distinct count is a HyperLogLog++ sketch merged across partitions, so a
    hot window never gathers its device names in one place.
    """
    agg = (
        timed(spark, data_dir)
        .groupBy(F.window("event_time", size).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("device", rsd).alias("devices"),
        )
    )
    return agg.select(
        F.col("window.start").alias("period_start"),
        F.col("window.end").alias("period_end"),
        "readings",
        "devices",
    )


def arrival_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 and exact maximum of arrival lag per partition.

    Lag is append time minus event time in seconds. ``percentile_approx`` keeps
    a mergeable sketch per partition; its rank error is 1/accuracy of the count.
    """
    rows = timed(spark, data_dir, keep=("partition", "append_time"))
    lag = (F.unix_micros("append_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("q"), F.max(lag).alias("lag_max")
    )
    return agg.select(
        "partition",
        "readings",
        F.col("q")[0].alias("lag_p50"),
        F.col("q")[1].alias("lag_p90"),
        F.col("q")[2].alias("lag_p99"),
        "lag_max",
    )


def device_reporting_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 60) -> DataFrame:
    """Offline periods per device: more than ``min_gap_seconds`` without a timed reading."""
    return reporting_gaps(timed(spark, data_dir), min_gap_seconds)


def window_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per device and sliding window against the 20 a 0.5 s cadence gives."""
    return window_completeness(timed(spark, data_dir))


def late_burst_report(spark: SparkSession, data_dir: str, min_lag_seconds: int = 60) -> DataFrame:
    """Bursts of readings arriving a minute or more late, per device, partition and batch."""
    return late_bursts(timed(spark, data_dir, keep=("partition", "append_time")), min_lag_seconds)


def device_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, readings stamped ahead of their arrival and readings with an unset clock."""
    return clock_report(timed(spark, data_dir, keep=("append_time",)))


#: Reference SQL (DuckDB): reporting gaps longer than 60 s per device.
DEVICE_REPORTING_GAPS_SQL = READINGS_SQL + """
SELECT device, to_timestamp(s) AS last_seen, to_timestamp(next_s) AS next_seen, next_s - s AS gap_seconds
FROM (
    SELECT device, s, lead(s) OVER (PARTITION BY device ORDER BY s) AS next_s
    FROM (SELECT DISTINCT device, epoch_us(event_time) // 1000000 AS s FROM readings
          WHERE event_time IS NOT NULL AND device IS NOT NULL)
) WHERE next_s - s > 60"""


#: Reference SQL (DuckDB): readings per window against 20 expected.
WINDOW_COMPLETENESS_SQL = (
    READINGS_SQL
    + windows_sql(10, 5)
    + """
SELECT device, period_start, period_end, count(*) AS readings, CAST(20 AS BIGINT) AS expected,
       count(*) / 20.0 AS completeness
FROM windowed GROUP BY device, period_start, period_end"""
)


#: Reference SQL (DuckDB): late bursts per device, partition and trigger batch.
LATE_BURST_REPORT_SQL = READINGS_SQL + """
SELECT device, "partition", epoch_us(append_time) // 10000000 AS batch_id, count(*) AS readings,
       min(event_time) AS first_event, max(event_time) AS last_event, min(lag) AS min_lag, max(lag) AS max_lag
FROM (SELECT *, (epoch_us(append_time) - epoch_us(event_time)) / 1000000.0 AS lag
      FROM readings WHERE event_time IS NOT NULL)
WHERE lag >= 60
GROUP BY device, "partition", batch_id"""


#: Reference SQL (DuckDB): clock-ahead and unset-clock readings per device.
DEVICE_CLOCK_REPORT_SQL = READINGS_SQL + """
SELECT device, count(*) AS readings, count(*) FILTER (WHERE lead > 0) AS ahead,
       max(lead) FILTER (WHERE lead > 0) AS max_ahead_seconds,
       count(*) FILTER (WHERE event_time < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS unset
FROM (SELECT *, (epoch_us(event_time) - epoch_us(append_time)) / 1000000.0 AS lead
      FROM readings WHERE event_time IS NOT NULL)
GROUP BY device"""


def producer_resend_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and hour, how many timed readings repeat an earlier payload byte for byte."""
    return resend_rate(timed(spark, data_dir, keep=("value",)))


#: Reference SQL (DuckDB): readings, distinct payloads and resends per device and hour.
PRODUCER_RESEND_RATE_SQL = READINGS_SQL + """
SELECT device, to_timestamp(h * 3600) AS period_start, to_timestamp(h * 3600 + 3600) AS period_end,
       count(*) AS readings, count(DISTINCT value) AS distinct_payloads,
       count(*) - count(DISTINCT value) AS resent,
       CAST(count(*) - count(DISTINCT value) AS DOUBLE) / count(*) AS resent_share
FROM (SELECT *, (epoch_us(event_time) // 1000000 - (((epoch_us(event_time) // 1000000) % 3600) + 3600) % 3600) // 3600 AS h
      FROM readings WHERE event_time IS NOT NULL)
GROUP BY device, h"""


def firmware_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window means per device and firmware version (the records' fw header).

    Records without an fw header form their own group (null firmware), so a
    firmware release that shifts readings shows up next to older units.
    """
    fw = F.filter("headers", lambda h: h["key"] == "fw")
    firmware = F.when(F.size(fw) > 0, fw[0]["value"].cast("string"))
    records = read_archive(spark, archive_path(data_dir)).withColumn("firmware", firmware)
    readings = timed_readings(records, keep=("firmware",))
    means = window_means(readings, keys=("device", "firmware"))
    return means.select("device", "firmware", *MEASURES, "period_start", "period_end")


#: Reference SQL (DuckDB): window means per device and firmware version.
FIRMWARE_WINDOW_MEANS_SQL = (
    READINGS_SQL.replace(
        'SELECT "partition", "offset", "timestamp" AS append_time, value,',
        'SELECT "partition", "offset", "timestamp" AS append_time, value, '
        "CASE WHEN len(list_filter(headers, lambda h: h.key = 'fw')) > 0 "
        "THEN decode(list_filter(headers, lambda h: h.key = 'fw')[1].value) END AS firmware,",
    ).replace(
        'SELECT "partition", "offset", append_time, value, txt, j,',
        'SELECT "partition", "offset", append_time, value, txt, j, firmware,',
    )
    + windows_sql(10, 5)
    + """
SELECT device, firmware, avg("temp") AS "temp", avg(humd) AS humd, avg(pres) AS pres, period_start, period_end
FROM windowed GROUP BY device, firmware, period_start, period_end"""
)


def fleet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and retired units: per device, profile presence, readings and first/last times."""
    readings = timed(spark, data_dir, keep=("partition", "append_time"))
    return inventory(readings, table(spark, data_dir, PROFILES))


#: Reference SQL (DuckDB): fleet inventory per device.
FLEET_INVENTORY_SQL = READINGS_SQL + """, seen AS (
    SELECT device, count(*) AS readings, min(event_time) AS first_event, max(event_time) AS last_event,
           min(append_time) AS first_append, max(append_time) AS last_append,
           count(DISTINCT "partition") AS partitions
    FROM readings WHERE event_time IS NOT NULL AND device IS NOT NULL GROUP BY device
), listed AS (SELECT DISTINCT device FROM device_profiles)
SELECT coalesce(s.device, l.device) AS device, l.device IS NOT NULL AS profiled,
       coalesce(s.readings, 0) AS readings, s.first_event, s.last_event, s.first_append, s.last_append,
       coalesce(s.partitions, 0) AS partitions
FROM seen s FULL OUTER JOIN listed l ON s.device = l.device"""

"""Jobs on single devices: status, minute series, alerts, health and trust in their windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.operators.dedupe import drop_resent
from skyvane.operators.device_state import health_scores, minute_series
from skyvane.operators.joins import SmallTable
from skyvane.operators.readings import parse_records
from skyvane.operators.replay import Replay
from skyvane.operators.sink_history import settling_times
from skyvane.plans.common import PROFILES, READINGS_SQL, RECORDS, WRITES, records, table, windows_sql
from skyvane.plans.replay import LATE_READING_DROPS_SQL
from skyvane.session import new_work_dir
from skyvane.sources.sinks import SummaryTable
from skyvane.sources.topic import stream_table_file
from skyvane.streaming.devices import read_alerts, read_status, start_alert_stream, start_status_stream


def _hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive with a fixed-size hash of each record's value bytes."""
    return records(spark, data_dir).withColumn("digest", F.unhex(F.sha2("value", 256)))


def _archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table_file(spark, f"{data_dir.rstrip('/')}/{RECORDS}.parquet")


def device_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a status table and return it: the newest values of each device."""
    work = new_work_dir(spark, "device-status")
    status = SummaryTable.parquet(f"{work}/status")
    start_status_stream(
        _archive_stream(spark, data_dir), status, f"{work}/checkpoint", {"availableNow": True}
    ).awaitTermination()
    return read_status(spark, status)


def device_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into an alert table and return it: when devices left their nominal range."""
    work = new_work_dir(spark, "device-alerts")
    alerts = SummaryTable.parquet(f"{work}/alerts")
    start_alert_stream(
        _archive_stream(spark, data_dir), table(spark, data_dir, PROFILES), alerts, f"{work}/checkpoint",
        {"availableNow": True},
    ).awaitTermination()
    return read_alerts(spark, alerts)


def device_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly spaced series of each device's measures, resends removed and short gaps filled."""
    return minute_series(drop_resent(records(spark, data_dir)))


def device_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank units for maintenance: one score per profiled device and day."""
    parsed = parse_records(_hashed(spark, data_dir), keep=("partition", "offset", "append_time", "digest"))
    return health_scores(parsed, SmallTable(table(spark, data_dir, PROFILES)))


def window_means_with_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window means with completeness, resend share and late rows beside them."""
    return Replay(_hashed(spark, data_dir), keep=("digest",)).means_with_quality()


def window_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the stored means of each window kept changing."""
    return settling_times(table(spark, data_dir, WRITES))


#: Reference SQL (DuckDB): the newest value of each measure per device.
DEVICE_CURRENT_STATE_SQL = READINGS_SQL + """, usable AS (
    SELECT *, row_number() OVER (ORDER BY ts, append_time, "partition", "offset") AS place
    FROM readings WHERE device IS NOT NULL AND event_time <= append_time
)
SELECT device, arg_max(event_time, place) AS last_event_time,
       arg_max("temp", place) FILTER (WHERE NOT isnan("temp")) AS "temp",
       arg_max(humd, place) FILTER (WHERE NOT isnan(humd)) AS humd,
       arg_max(pres, place) FILTER (WHERE NOT isnan(pres)) AS pres
FROM usable GROUP BY device"""

_SIDE_SQL = " UNION ALL ".join(
    f"""SELECT m.device, '{m}' AS measure, period_start, period_end, m."{m}" AS mean, {m}_mean AS nominal, {m}_sd AS sd
    FROM means m JOIN device_profiles p ON m.device = p.device"""
    for m in ("temp", "humd", "pres")
)

#: Reference SQL (DuckDB): unbroken runs of windows off the nominal range.
DEVICE_ALERT_EPISODES_SQL = READINGS_SQL + windows_sql(10, 5) + f""", means AS (
    SELECT device, period_start, period_end, avg("temp") AS "temp", avg(humd) AS humd, avg(pres) AS pres
    FROM windowed GROUP BY ALL
), sides AS ({_SIDE_SQL}), outside AS (
    SELECT *, CASE WHEN mean > nominal THEN 'high' ELSE 'low' END AS side FROM sides
    WHERE sd > 0 AND NOT isnan(sd) AND NOT isnan(mean) AND NOT isnan(nominal) AND abs(mean - nominal) > 3 * sd
), starts AS (
    SELECT *, CASE WHEN lag(period_start) OVER w = period_start - INTERVAL 5 SECOND THEN 0 ELSE 1 END AS opens
    FROM outside WINDOW w AS (PARTITION BY device, measure, side ORDER BY period_start)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY device, measure, side ORDER BY period_start) AS episode FROM starts
)
SELECT device, measure, side, min(period_start) AS started_at, max(period_end) AS ended_at, count(*) AS windows,
       arg_max(mean, abs(mean - nominal)) AS peak
FROM numbered GROUP BY device, measure, side, episode"""

_FILLED_SQL = " UNION ALL ".join(
    f"""SELECT device, '{m}' AS measure, minute + k AS minute, k,
           CASE WHEN k = 0 THEN v ELSE v + (next_v - v) * k / gap END AS v
    FROM (
        SELECT *, lead(minute) OVER w - minute AS gap, lead(v) OVER w AS next_v
        FROM (SELECT device, minute, "{m}" AS v FROM minutes WHERE "{m}" IS NOT NULL)
        WINDOW w AS (PARTITION BY device ORDER BY minute)
    ), range(10) t(k)
    WHERE k = 0 OR (gap <= 10 AND k < gap)"""
    for m in ("temp", "humd", "pres")
)

#: Reference SQL (DuckDB): per-minute means with gaps of up to ten minutes filled.
DEVICE_MINUTE_SERIES_SQL = READINGS_SQL + f""", minutes AS (
    SELECT device, epoch_us(event_time) // 60000000 AS minute,
           avg("temp") FILTER (WHERE NOT isnan("temp")) AS "temp", avg(humd) FILTER (WHERE NOT isnan(humd)) AS humd,
           avg(pres) FILTER (WHERE NOT isnan(pres)) AS pres
    FROM (SELECT DISTINCT ON (value) * FROM readings WHERE event_time IS NOT NULL AND device IS NOT NULL)
    GROUP BY ALL
), points AS ({_FILLED_SQL})
SELECT device, to_timestamp(minute * 60) AS minute, max(v) FILTER (WHERE measure = 'temp') AS "temp",
       max(v) FILTER (WHERE measure = 'humd') AS humd, max(v) FILTER (WHERE measure = 'pres') AS pres,
       CAST(count(*) FILTER (WHERE k > 0) AS INTEGER) AS filled
FROM points GROUP BY device, points.minute"""

_DRIFT_SQL = ", ".join(
    f"""CASE WHEN {m}_sd > 0 AND NOT isnan({m}_sd) AND NOT isnan({m}_mean) THEN abs(c.{m}_median - {m}_mean) / {m}_sd END"""
    for m in ("temp", "humd", "pres")
)

#: Reference SQL (DuckDB): health of each profiled device and day.
DEVICE_HEALTH_SCORE_SQL = READINGS_SQL + f""", once AS (
    SELECT DISTINCT ON ("partition", "offset") *, epoch_us(append_time) AS at_us,
           epoch_us(append_time) // 86400000000 AS day
    FROM readings WHERE event_time IS NOT NULL
), mine AS (
    SELECT *, event_time < TIMESTAMPTZ '2000-01-01 00:00:00+00' OR event_time > append_time AS fault
    FROM once SEMI JOIN device_profiles USING (device)
), counts AS (
    SELECT device, day, count(*) AS records, count(*) FILTER (WHERE fault) AS clock_faults,
           count(*) FILTER (WHERE NOT fault AND at_us - epoch_us(event_time) >= 60000000) AS late,
           count(*) - count(DISTINCT value) AS resends,
           median("temp") FILTER (WHERE NOT isnan("temp")) AS temp_median,
           median(humd) FILTER (WHERE NOT isnan(humd)) AS humd_median,
           median(pres) FILTER (WHERE NOT isnan(pres)) AS pres_median
    FROM mine GROUP BY device, day
), marks AS (
    SELECT device, day, at_us FROM mine
    UNION ALL SELECT device, day, day * 86400000000 FROM counts
    UNION ALL SELECT device, day, (day + 1) * 86400000000 FROM counts
), silence AS (
    SELECT device, day, sum(CASE WHEN gap > 60000000 THEN gap ELSE 0 END) / 1000000.0 AS silent_seconds
    FROM (SELECT device, day, at_us - lag(at_us) OVER (PARTITION BY device, day ORDER BY at_us) AS gap FROM marks)
    GROUP BY device, day
), grid AS (
    SELECT * FROM (SELECT DISTINCT device FROM counts), (SELECT DISTINCT day FROM once)
), scored AS (
    SELECT g.device, g.day, coalesce(records, 0) AS records, coalesce(silent_seconds, 86400.0) AS silent_seconds,
           coalesce(clock_faults, 0) AS clock_faults, coalesce(late, 0) AS late, coalesce(resends, 0) AS resends,
           greatest({_DRIFT_SQL}) AS drift
    FROM grid g LEFT JOIN counts c ON g.device = c.device AND g.day = c.day
    LEFT JOIN silence s ON g.device = s.device AND g.day = s.day
    JOIN device_profiles p ON g.device = p.device
)
SELECT device, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, records, silent_seconds, clock_faults, late, resends, drift,
       1 - list_avg([silent_seconds / 86400, clock_faults / nullif(records, 0), late / nullif(records, 0),
                     resends / nullif(records, 0), CASE WHEN drift > 1 THEN 1 ELSE drift END]) AS health_score
FROM scored"""

#: Reference SQL (DuckDB): window means with the figures that tell how far to trust them.
WINDOW_MEANS_WITH_QUALITY_SQL = READINGS_SQL + windows_sql(10, 5) + f""", late AS (
    SELECT device, period_start, count(*) AS n FROM ({LATE_READING_DROPS_SQL}) GROUP BY ALL
), means AS (
    SELECT device, avg("temp") AS "temp", avg(humd) AS humd, avg(pres) AS pres, period_start, period_end,
           count(*) AS readings, count(DISTINCT value) / 20 AS completeness,
           1 - count(DISTINCT value) / count(DISTINCT ("partition", "offset")) AS resend_share
    FROM windowed GROUP BY device, period_start, period_end
)
SELECT m.*, coalesce(n, 0) AS late_rows
FROM means m LEFT JOIN late l ON m.device IS NOT DISTINCT FROM l.device AND m.period_start = l.period_start"""

#: Reference SQL (DuckDB): revisions of each stored window and the time of the last.
WINDOW_SETTLING_TIMES_SQL = """
WITH ordered AS (
    SELECT *, row_number() OVER w AS n, lag("temp") OVER w AS t, lag(humd) OVER w AS h, lag(pres) OVER w AS p
    FROM window_writes
    WINDOW w AS (PARTITION BY device, period_start, period_end ORDER BY written_at, uuid)
), marked AS (
    SELECT *, n > 1 AND ("temp" IS DISTINCT FROM t OR humd IS DISTINCT FROM h OR pres IS DISTINCT FROM p) AS revised
    FROM ordered
), windows AS (
    SELECT device, period_start, period_end, count(*) AS writes, count(*) FILTER (WHERE revised) AS revisions,
           min(written_at) AS first_written_at,
           coalesce(max(written_at) FILTER (WHERE revised), min(written_at)) AS settled_at
    FROM marked GROUP BY device, period_start, period_end
)
SELECT *, (epoch_us(settled_at) - epoch_us(period_end)) / 1000000.0 AS settle_seconds FROM windows"""

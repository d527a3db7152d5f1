"""Jobs that show what a streaming run over the archive does per micro-batch.

Micro-batches follow a 10 s processing-time trigger over append time; the
watermark delay is 10 s and windows are 10 s sliding 5 s, as in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyvane.functions.ids import stable_window_id
from skyvane.operators.replay import Replay
from skyvane.plans.common import READINGS_SQL, records, windows_sql
from skyvane.session import new_work_dir
from skyvane.sources.sinks import SummaryTable, write_side_table


def replay(spark: SparkSession, data_dir: str, delay_seconds: int = 10) -> Replay:
    """The micro-batch replay model over the archive of a data folder."""
    return Replay(records(spark, data_dir), delay_seconds=delay_seconds)


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: records, timed readings, max event time, watermark and late rows."""
    return replay(spark, data_dir).progress()


def late_reading_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading-window pairs an update-mode run drops behind the watermark.

    They are written to a late-data table (a fresh Parquet folder here, with
    the batch id as a column: one folder per trigger batch would make
    thousands of small files), which is read back.
    """
    path = new_work_dir(spark, "late-data")
    late = replay(spark, data_dir).late_rows()
    write_side_table(late, path)
    return spark.read.parquet(path).select(*late.columns)


def update_mode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, each window that gained a counted reading, with its means so far.

    All batches are appended at once to a keyed summary table (a fresh Parquet
    table here, with the batch id as a column; ``keyed_view`` of it is the
    current row per window); the written rows are read back.
    """
    changes = replay(spark, data_dir).update_changes().withColumn("uuid", stable_window_id())
    sink = SummaryTable.parquet(new_work_dir(spark, "update-mode"))
    sink.append(changes)
    return sink.read(spark).select("device", "temp", "humd", "pres", "period_start", "period_end", "batch_id")


def append_mode_final_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows append mode writes once, with final means, behind the final watermark."""
    return replay(spark, data_dir).final_windows()


def state_size_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """State rows after each batch in complete and in update mode."""
    return replay(spark, data_dir).state_sizes()


def complete_mode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, new windows and updated windows of each complete-mode snapshot."""
    return replay(spark, data_dir).snapshots()


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late window rows of an update-mode run for several watermark delays."""
    return replay(spark, data_dir).delay_sweep()


_BATCHED_SQL = (
    READINGS_SQL
    + """, batched AS (
    SELECT *, epoch_us(append_time) // 10000000 AS batch_id FROM readings
), per_batch AS (
    SELECT batch_id, count(*) AS records, count(event_time) AS timed, max(event_time) AS max_event_time
    FROM batched GROUP BY batch_id
), marks AS (
    SELECT *, prior_max - INTERVAL 10 SECOND AS watermark FROM (
        SELECT *, max(max_event_time) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
        FROM per_batch)
)"""
    + windows_sql(10, 5, "batched")
    + """, flagged AS (
    SELECT w.*, m.watermark, m.prior_max, coalesce(w.period_end <= m.watermark, false) AS late
    FROM windowed w JOIN marks m USING (batch_id)
), counted AS (SELECT * FROM flagged WHERE NOT late)"""
)

#: Reference SQL (DuckDB): watermark and late rows per batch.
WATERMARK_PROGRESS_SQL = _BATCHED_SQL + """
SELECT m.batch_id, m.records, m.timed, m.max_event_time, m.watermark, coalesce(l.late_rows, 0) AS late_rows
FROM marks m LEFT JOIN (SELECT batch_id, count(*) AS late_rows FROM flagged WHERE late GROUP BY batch_id) l USING (batch_id)"""

#: Reference SQL (DuckDB): reading-window rows dropped behind the watermark.
LATE_READING_DROPS_SQL = _BATCHED_SQL + """
SELECT batch_id, "partition", "offset", device, event_time, period_start, period_end, watermark
FROM flagged WHERE late"""

#: Reference SQL (DuckDB): update-mode output rows per batch.
UPDATE_MODE_CHANGES_SQL = _BATCHED_SQL + """, per_key_batch AS (
    SELECT device, period_start, period_end, batch_id,
           sum("temp") AS ts_, count("temp") AS tn, sum(humd) AS hs, count(humd) AS hn, sum(pres) AS ps_, count(pres) AS pn
    FROM counted GROUP BY ALL
), running AS (
    SELECT *,
        sum(ts_) OVER w AS cts, sum(tn) OVER w AS ctn, sum(hs) OVER w AS chs,
        sum(hn) OVER w AS chn, sum(ps_) OVER w AS cps, sum(pn) OVER w AS cpn
    FROM per_key_batch
    WINDOW w AS (PARTITION BY device, period_start ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT device, CASE WHEN ctn > 0 THEN cts / ctn END AS "temp", CASE WHEN chn > 0 THEN chs / chn END AS humd,
       CASE WHEN cpn > 0 THEN cps / cpn END AS pres, period_start, period_end, batch_id
FROM running"""

#: Reference SQL (DuckDB): what append mode writes over the finite archive.
APPEND_MODE_FINAL_WINDOWS_SQL = _BATCHED_SQL + """
SELECT device, avg("temp") AS "temp", avg(humd) AS humd, avg(pres) AS pres, period_start, period_end
FROM counted
WHERE period_end <= (SELECT max(event_time) FROM readings) - INTERVAL 10 SECOND
GROUP BY device, period_start, period_end"""

#: Reference SQL (DuckDB): state rows per batch in complete and update mode.
STATE_SIZE_PER_BATCH_SQL = _BATCHED_SQL + """, firsts AS (
    SELECT device, period_start, period_end, min(batch_id) AS fb FROM windowed GROUP BY ALL
), counted_firsts AS (
    SELECT device, period_start, period_end, min(batch_id) AS fc FROM counted GROUP BY ALL
)
SELECT m.batch_id,
       (SELECT count(*) FROM firsts f WHERE f.fb <= m.batch_id) AS complete_rows,
       (SELECT count(*) FROM counted_firsts c WHERE c.fc <= m.batch_id
           AND (m.watermark IS NULL OR c.period_end > m.watermark)) AS update_rows
FROM marks m"""

#: Reference SQL (DuckDB): complete-mode snapshot sizes per batch.
COMPLETE_MODE_SNAPSHOTS_SQL = _BATCHED_SQL + """, firsts AS (
    SELECT device, period_start, period_end, min(batch_id) AS fb FROM windowed GROUP BY ALL
), pair_list AS (
    SELECT DISTINCT w.device, w.period_start, w.batch_id, f.fb FROM windowed w JOIN firsts f
      ON w.device IS NOT DISTINCT FROM f.device AND w.period_start = f.period_start AND w.period_end = f.period_end
)
SELECT m.batch_id,
       (SELECT count(*) FROM firsts f WHERE f.fb <= m.batch_id) AS rows,
       (SELECT count(*) FROM firsts f WHERE f.fb = m.batch_id) AS new_windows,
       (SELECT count(*) FROM pair_list p WHERE p.batch_id = m.batch_id AND p.fb < m.batch_id) AS updated_windows
FROM marks m"""

#: Reference SQL (DuckDB): late window rows for several watermark delays.
WATERMARK_DELAY_SWEEP_SQL = _BATCHED_SQL + """
SELECT d.delay_seconds, count(*) AS window_rows,
       count(*) FILTER (WHERE w.prior_max IS NOT NULL AND w.period_end <= w.prior_max - to_seconds(d.delay_seconds)) AS late_rows,
       CAST(late_rows AS DOUBLE) / count(*) AS late_share
FROM flagged w, (VALUES (10), (60), (600), (3600), (21600)) d(delay_seconds)
GROUP BY d.delay_seconds"""

#: Reference SQL (DuckDB): final content of the bounded run with stable ids.
TELEMETRY_BOUNDED_STREAM_SQL = _BATCHED_SQL + """, means AS (
    SELECT device, avg("temp") AS "temp", avg(humd) AS humd, avg(pres) AS pres, period_start, period_end
    FROM counted GROUP BY device, period_start, period_end
), hashed AS (
    SELECT *, md5(CAST(epoch_us(period_start) AS VARCHAR) || '|' || CAST(epoch_us(period_end) AS VARCHAR)
                  || CASE WHEN device IS NULL THEN '' ELSE '|' || device END) AS h
    FROM means
)
SELECT device, "temp", humd, pres, period_start, period_end,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-8' || substr(h, 18, 3)
       || '-' || substr(h, 21, 12) AS uuid
FROM hashed"""

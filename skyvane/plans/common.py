"""Shared inputs of the named jobs: the tables of a data folder, read lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyvane.operators.readings import readings, timed_readings
from skyvane.sources.topic import read_archive, read_table

RECORDS = "weather_records"
PROFILES = "device_profiles"
WRITES = "window_writes"
PROGRESS = "stream_progress"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic archive with the fixed record schema."""
    return read_archive(spark, f"{data_dir.rstrip('/')}/{RECORDS}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return read_table(spark, data_dir, name)


def all_readings(spark: SparkSession, data_dir: str, keep=("partition", "offset")) -> DataFrame:
    """Every record of the archive as a reading, timed or not."""
    return readings(records(spark, data_dir), keep)


def timed(spark: SparkSession, data_dir: str, keep=("partition", "offset")) -> DataFrame:
    """The archive's readings that have an event time."""
    return timed_readings(records(spark, data_dir), keep)


def _number_sql(field: str) -> str:
    """DuckDB: a payload field as a double, null unless it is a JSON number."""
    path = f"'$.{field}'"
    return f"""CASE json_type(j, {path})
        WHEN 'DOUBLE' THEN CAST(json_extract(j, {path}) AS DOUBLE)
        WHEN 'BIGINT' THEN CAST(json_extract(j, {path}) AS DOUBLE)
        WHEN 'UBIGINT' THEN CAST(json_extract(j, {path}) AS DOUBLE)
        END"""


#: Reference SQL (DuckDB) for the parsed readings of ``weather_records``: one
#: row per record with position, append time, raw value, the five payload
#: fields and the whole-second event time. Later SQL builds on ``readings``.
READINGS_SQL = f"""
WITH raw_text AS (
    SELECT "partition", "offset", "timestamp" AS append_time, value,
           CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
    FROM weather_records
), objects AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
    FROM raw_text
), fields AS (
    SELECT "partition", "offset", append_time, value, txt, j,
        {_number_sql('timestamp')} AS ts,
        CASE json_type(j, '$.device')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.device')
            WHEN 'NULL' THEN NULL
            ELSE CAST(json_extract(j, '$.device') AS VARCHAR) END AS device,
        {_number_sql('temp')} AS "temp",
        {_number_sql('humd')} AS humd,
        {_number_sql('pres')} AS pres
    FROM objects
), readings AS (
    SELECT *, CASE WHEN ts BETWEEN -62135596800 AND 253402300799
                   THEN to_timestamp(trunc(ts)) END AS event_time
    FROM fields
)"""


def windows_sql(size_seconds: int = 10, slide_seconds: int = 5, source: str = "readings") -> str:
    """Reference SQL (DuckDB) CTE ``windowed``: timed rows of ``source`` times
    the epoch-aligned windows holding them, with ``ws`` the start in seconds."""
    copies = -(-size_seconds // slide_seconds)
    return f""", windowed AS (
    SELECT s.*, to_timestamp(ws) AS period_start, to_timestamp(ws + {size_seconds}) AS period_end
    FROM (
        SELECT r.*, (sec - ((sec % {slide_seconds}) + {slide_seconds}) % {slide_seconds}) - {slide_seconds} * k AS ws, sec
        FROM (SELECT *, epoch_us(event_time) // 1000000 AS sec FROM {source} WHERE event_time IS NOT NULL) r,
             range({copies}) t(k)
    ) s
    WHERE sec >= ws AND sec < ws + {size_seconds}
)"""

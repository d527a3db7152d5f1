"""Jobs on single records: decoding, event time, validation, clamping, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyvane.functions.names import normal_name_udf
from skyvane.functions.payload import clamp_measure, decode_value
from skyvane.operators.readings import classify_records, parse_records, quarantine
from skyvane.plans.common import READINGS_SQL, records
from skyvane.session import new_work_dir
from skyvane.sources.sinks import write_side_table


def decode_record_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text; null for null or invalid bytes."""
    return records(spark, data_dir).select("partition", "offset", decode_value("value").alias("text"))


def payload_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload epoch seconds and the whole-second UTC event time of each record."""
    return parse_records(records(spark, data_dir)).select("partition", "offset", "timestamp", "event_time")


def drop_untimed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that have an event time; nothing else is filtered."""
    parsed = parse_records(records(spark, data_dir))
    return parsed.where(F.col("event_time").isNotNull()).select(
        "partition", "offset", "event_time", "device", "temp", "humd", "pres"
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without an event time, with raw value and first failing check.

    They are written to their own quarantine table (a fresh Parquet folder
    here, partitioned by reason), which is read back.
    """
    path = new_work_dir(spark, "quarantine")
    write_side_table(quarantine(records(spark, data_dir)), path, ("reason",))
    schema = "partition int, offset long, append_time timestamp, value binary, reason string"
    return spark.read.schema(schema).parquet(path).select("partition", "offset", "append_time", "value", "reason")


def parse_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per partition and reason ('ok' for timed), with append-time range."""
    classified = classify_records(records(spark, data_dir), ("partition", "append_time"))
    return classified.groupBy("partition", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("append_time").alias("first_append"),
        F.max("append_time").alias("last_append"),
    )


def clamp_humidity(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Parsed humidity of every record next to its clamped value."""
    parsed = parse_records(records(spark, data_dir))
    return parsed.select("partition", "offset", "humd", clamp_measure("humd", lo, hi).alias("humd_clamped"))


def device_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw device names that share a normal form with another raw name.

    Records are first counted per raw name (a map-side combined aggregate), so
    the normalising UDF sees each distinct name once. Groups per normal form
    hold only the distinct spellings of one name.
    """
    per_name = (
        parse_records(records(spark, data_dir))
        .where(F.col("device").isNotNull())
        .groupBy("device")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    named = per_name.withColumn("norm", normal_name_udf("device"))
    forms = named.withColumn("forms", F.count(F.lit(1)).over(Window.partitionBy("norm")))
    return forms.where(F.col("forms") > 1).select("norm", "device", "records", "forms")


#: Reference SQL (DuckDB): record values as UTF-8 text.
DECODE_RECORD_VALUE_SQL = """
SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS text
FROM weather_records"""

#: Reference SQL (DuckDB): payload seconds and event time of every record.
PAYLOAD_EVENT_TIME_SQL = READINGS_SQL + """
SELECT "partition", "offset", ts AS "timestamp", event_time FROM readings"""

#: Reference SQL (DuckDB): readings that have an event time.
DROP_UNTIMED_READINGS_SQL = READINGS_SQL + """
SELECT "partition", "offset", event_time, device, "temp", humd, pres
FROM readings WHERE event_time IS NOT NULL"""

_REASON_SQL = """CASE WHEN event_time IS NOT NULL THEN 'ok'
    WHEN value IS NULL THEN 'null_value'
    WHEN octet_length(value) = 0 THEN 'empty_value'
    WHEN txt IS NULL THEN 'bad_utf8'
    WHEN j IS NULL THEN 'malformed'
    WHEN ts IS NULL THEN 'no_time'
    ELSE 'bad_time' END"""

#: Reference SQL (DuckDB): records without event time and the first failing check.
PAYLOAD_QUARANTINE_SQL = READINGS_SQL + f"""
SELECT "partition", "offset", append_time, value, {_REASON_SQL} AS reason
FROM readings WHERE event_time IS NULL"""

#: Reference SQL (DuckDB): records per partition and reason.
PARSE_ERROR_COUNTS_SQL = READINGS_SQL + f"""
SELECT "partition", reason, count(*) AS records, min(append_time) AS first_append, max(append_time) AS last_append
FROM (SELECT *, {_REASON_SQL} AS reason FROM readings)
GROUP BY "partition", reason"""

#: Reference SQL (DuckDB): humidity clamped to [0, 100].
CLAMP_HUMIDITY_SQL = READINGS_SQL + """
SELECT "partition", "offset", humd,
       CASE WHEN humd IS NULL THEN NULL WHEN isnan(humd) OR humd < 0 THEN 0.0
            WHEN humd > 100 THEN 100.0 ELSE humd END AS humd_clamped
FROM readings"""


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and the five parsed payload fields of every record."""
    return parse_records(records(spark, data_dir)).select(
        "partition", "offset", "timestamp", "device", "temp", "humd", "pres"
    )


#: Reference SQL (DuckDB): parsed payload fields of every record.
PARSE_PAYLOAD_SQL = (
    READINGS_SQL
    + """
SELECT "partition", "offset", ts AS "timestamp", device, "temp", humd, pres FROM readings"""
)

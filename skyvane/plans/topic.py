"""Jobs on the topic archive as a log: reading, positions, copies, gaps, backlog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyvane.functions.payload import encode_reading_json
from skyvane.operators import offsets
from skyvane.operators.dedupe import dedupe_positions, drop_resent
from skyvane.plans.common import PROGRESS, READINGS_SQL, RECORDS, records, table, timed
from skyvane.schemas import RECORD_SCHEMA
from skyvane.session import new_work_dir
from skyvane.sources.sinks import publish, topic_records
from skyvane.sources.topic import from_offsets, stream_table_file


def read_topic_records(spark: SparkSession, data_dir: str, as_stream: bool = False) -> DataFrame:
    """The archive with the topic record schema, read once or drained as a stream.

    As a stream, the records go through an available-now file stream into a
    fresh Parquet folder, which is then read back.
    """
    if not as_stream:
        return records(spark, data_dir)
    out = new_work_dir(spark, "topic-read")
    stream = stream_table_file(spark, f"{data_dir.rstrip('/')}/{RECORDS}.parquet")
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/data")


def records_from_offsets(
    spark: SparkSession, data_dir: str, start: str | Mapping[int, int] = "earliest"
) -> DataFrame:
    """Records at or after the configured start of each partition."""
    return from_offsets(records(spark, data_dir), start)


def dedupe_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic position; producer resends at new offsets stay."""
    return dedupe_positions(records(spark, data_dir))


def drop_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed readings with byte-identical payloads counted once."""
    return drop_resent(records(spark, data_dir))


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing inside each partition."""
    return offsets.offset_gaps(records(spark, data_dir))


def trigger_batches(spark: SparkSession, data_dir: str, interval_seconds: int = 10) -> DataFrame:
    """Micro-batches a processing-time trigger would have seen, per partition."""
    return offsets.trigger_batches(records(spark, data_dir), interval_seconds)


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume point and remaining records per partition of a stopped run."""
    return offsets.backlog(records(spark, data_dir), table(spark, data_dir, PROGRESS))


def clean_records(readings: DataFrame, topic: str = "weather-clean") -> DataFrame:
    """Timed readings as clean JSON topic records with a null key."""
    encoded = readings.select(encode_reading_json("event_time").alias("value"))
    return topic_records(encoded, "value", topic)


def publish_clean_readings(spark: SparkSession, data_dir: str, target: str = "weather-clean") -> DataFrame:
    """Every timed reading re-published as a clean JSON record.

    The records are written to an archive folder (a fresh one under the
    checkpoint directory; ``sources.sinks.publish`` also takes a Kafka
    cluster) and read back.
    """
    return publish_to_archive(spark, data_dir, target)


#: Reference SQL (DuckDB): the archive as it is.
READ_TOPIC_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", headers FROM weather_records"""

#: Reference SQL (DuckDB): one row per topic position.
DEDUPE_TOPIC_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", headers FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM weather_records
) WHERE rn = 1"""

#: Reference SQL (DuckDB): micro-batches of a 10 s trigger per partition.
TRIGGER_BATCHES_SQL = """
SELECT epoch_us("timestamp") // 10000000 AS batch_id, "partition",
       min("offset") AS start_offset, max("offset") + 1 AS end_offset, count(*) AS records
FROM weather_records GROUP BY 1, 2"""

#: Reference SQL (DuckDB): runs of absent offsets inside each partition.
PARTITION_OFFSET_GAPS_SQL = """
SELECT "partition", "offset" + 1 AS first_missing, next_offset AS next_present, next_offset - "offset" - 1 AS missing
FROM (
    SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS next_offset
    FROM (SELECT DISTINCT "partition", "offset" FROM weather_records)
) WHERE next_offset > "offset" + 1"""

#: Reference SQL (DuckDB): resume point and backlog per partition.
CONSUMER_BACKLOG_SQL = """
WITH committed AS (
    SELECT "partition", arg_max(end_offset, batch_id) AS resume_offset, max(batch_id) AS last_committed
    FROM stream_progress WHERE committed_at IS NOT NULL GROUP BY "partition"
), open_batches AS (
    SELECT "partition", max(batch_id) AS open_batch FROM stream_progress WHERE committed_at IS NULL GROUP BY "partition"
), parts AS (
    SELECT "partition" FROM stream_progress UNION SELECT "partition" FROM weather_records
), points AS (
    SELECT p."partition", c.resume_offset,
           CASE WHEN o.open_batch IS NOT NULL AND (c.last_committed IS NULL OR o.open_batch > c.last_committed)
                THEN o.open_batch END AS pending_batch
    FROM parts p LEFT JOIN committed c USING ("partition") LEFT JOIN open_batches o USING ("partition")
)
SELECT p."partition", p.resume_offset, p.pending_batch,
       (SELECT max(w."offset") + 1 FROM weather_records w WHERE w."partition" = p."partition") AS end_of_log,
       (SELECT count(*) FROM weather_records w WHERE w."partition" = p."partition"
          AND (p.resume_offset IS NULL OR w."offset" >= p.resume_offset)) AS pending_records,
       (SELECT min(w."timestamp") FROM weather_records w WHERE w."partition" = p."partition"
          AND (p.resume_offset IS NULL OR w."offset" >= p.resume_offset)) AS oldest_pending
FROM points p"""


def records_after_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records from each partition's committed position in the offset log onwards."""
    return offsets.records_after_resume(records(spark, data_dir), table(spark, data_dir, PROGRESS))


def publish_to_archive(spark: SparkSession, data_dir: str, target: str = "weather-clean") -> DataFrame:
    """Publish clean records to an archive folder with the record columns and read them back."""
    out = new_work_dir(spark, "publish")
    publish(clean_records(timed(spark, data_dir), target), path=out)
    return spark.read.parquet(out)


#: Reference SQL (DuckDB): records at or after each partition's committed offset.
RECORDS_AFTER_COMMITTED_OFFSETS_SQL = """
WITH points AS (
    SELECT "partition", arg_max(end_offset, batch_id) AS resume_offset
    FROM stream_progress WHERE committed_at IS NOT NULL GROUP BY "partition"
)
SELECT w.key, w.value, w.topic, w."partition", w."offset", w."timestamp", w."timestampType", w.headers
FROM weather_records w LEFT JOIN points p USING ("partition")
WHERE p.resume_offset IS NULL OR w."offset" >= p.resume_offset"""


#: Reference SQL (DuckDB): one reading per distinct value (smallest position).
DROP_RESENT_READINGS_SQL = (
    READINGS_SQL
    + """
SELECT "partition", "offset", append_time, event_time, device, "temp", humd, pres
FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn
    FROM readings WHERE event_time IS NOT NULL
) WHERE rn = 1"""
)

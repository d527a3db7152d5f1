"""Jobs that run the telemetry stream over the archive and read back its sink.

Each run gets fresh checkpoint and sink folders under the session's shared
checkpoint directory and runs with an available-now trigger, so it processes
everything present and stops.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.operators.dedupe import dedupe_positions
from skyvane.operators.readings import classify_records
from skyvane.operators.replay import Replay
from skyvane.plans.common import PROGRESS, RECORDS, records, table
from skyvane.schemas import MEASURES, RECORD_SCHEMA, SUMMARY_COLUMNS
from skyvane.session import new_work_dir, session_settings
from skyvane.sources.archive_stream import ScheduledArchive, schedule_by_time, schedule_of_restart
from skyvane.sources.sinks import SummaryTable, keyed_view
from skyvane.streaming.pipeline import (
    BOUNDED,
    SNAPSHOT,
    ArchiveSource,
    StreamSettings,
    late_windows,
    run_through,
    run_to_end,
)
from skyvane.streaming.progress import ProgressLog, logged_to, read_log
from skyvane.streaming.relay import start_relay
from skyvane.streaming.state import state_snapshot
from skyvane.streaming.writers import BatchWrite, snapshot_writer


log = logging.getLogger("skyvane.plans")

#: Append time that one micro-batch of a replayed archive covers.
STEP_SECONDS = 12 * 3600
#: Micro-batches follow each other without a pause while an archive is replayed.
NO_PAUSE = {"processingTime": "0 seconds"}


def archive_path(data_dir: str) -> str:
    """Path of the topic archive in a data folder."""
    return f"{data_dir.rstrip('/')}/{RECORDS}.parquet"


def last_snapshot(spark: SparkSession, sink: SummaryTable, with_batch_id: bool = False) -> DataFrame:
    """The rows of the highest batch id in a snapshot sink."""
    hist = sink.read(spark).withColumn("batch_id", F.col("batch_id").cast("long"))
    last = hist.where(F.col("batch_id") == hist.agg(F.max("batch_id")).scalar())
    extra = ("batch_id", "uuid") if with_batch_id else ("uuid",)
    return last.select(*SUMMARY_COLUMNS, *extra)


def snapshot_settings(spark: SparkSession, source_path: str, name: str) -> StreamSettings:
    """Snapshot-preset settings with fresh sink and checkpoint folders."""
    work = new_work_dir(spark, name)
    return StreamSettings(
        source=ArchiveSource(source_path),
        sink=SummaryTable.parquet(f"{work}/sink", partition_by=("batch_id",)),
        preset=SNAPSHOT,
        checkpoint=f"{work}/checkpoint",
    )


def telemetry_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot stream over the archive; returns its last complete snapshot."""
    settings = snapshot_settings(spark, archive_path(data_dir), "snapshot-stream")
    settings.source = ScheduledArchive(archive_path(data_dir), schedule_by_time(records(spark, data_dir), 2 * STEP_SECONDS))
    settings.trigger = NO_PAUSE
    run_through(spark, settings)
    return last_snapshot(spark, settings.sink)


def snapshot_stream_file_sink(spark: SparkSession, data_dir: str, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """The snapshot stream into a Parquet folder partitioned by batch id.

    The archive is read in steps of append time. Each step's snapshot holds the
    means of all records so far and is stored under the last 10 s trigger
    interval that it includes, so the last one carries the archive's last batch.
    """
    settings = snapshot_settings(spark, archive_path(data_dir), "snapshot-file-sink")
    settings.source = ScheduledArchive(archive_path(data_dir), schedule_by_time(records(spark, data_dir), step_seconds))
    settings.trigger = NO_PAUSE
    run_through(spark, settings)
    return last_snapshot(spark, settings.sink, with_batch_id=True)


def available_now_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on every record present, stop, and run again on the same checkpoint.

    The second run finds nothing new and writes nothing; the last snapshot is
    the one the first run left.
    """
    settings = snapshot_settings(spark, archive_path(data_dir), "catch-up")
    run_to_end(spark, settings)
    run_to_end(spark, settings)
    return last_snapshot(spark, settings.sink)


def snapshots_past_failures(
    spark: SparkSession, data_dir: str, writer: Callable[[SummaryTable], BatchWrite] = snapshot_writer
) -> DataFrame:
    """The snapshot stream in two runs on one checkpoint, going on when a write fails.

    The archive arrives in two halves by append time. A failed write is logged
    and its batch skipped; the next snapshot carries every window and makes up
    for it. Returns the last snapshot with the ids of the failed batches.
    """
    work = new_work_dir(spark, "past-failures")
    archive = records(spark, data_dir)
    middle = archive.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).scalar()
    sink = SummaryTable.parquet(f"{work}/sink", partition_by=("batch_id",))
    settings = StreamSettings(
        source=ArchiveSource(f"{work}/feed"), sink=sink, preset=SNAPSHOT, checkpoint=f"{work}/checkpoint", write=writer(sink)
    )
    early = F.unix_micros("timestamp") < middle
    for half in (archive.where(early), archive.where(~early)):
        half.write.mode("append").parquet(f"{work}/feed")
        run_to_end(spark, settings)
    failed = [F.lit(int(b)).cast("long") for b, _ in settings.write_log.failed]
    out = last_snapshot(spark, sink, with_batch_id=True)
    return out.withColumn("failed_batches", F.array(*failed).cast("array<bigint>"))


def restart_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the stopped run of the offset log and finish it.

    The first run reads the archive up to the offsets that the log has committed
    and leaves them, with its state, in the checkpoint. The restart goes on from
    there: first the planned range of the uncommitted batch, then the remaining
    records. The last snapshot equals the batch means over all records.
    """
    schedule = schedule_of_restart(records(spark, data_dir), table(spark, data_dir, PROGRESS))
    settings = snapshot_settings(spark, archive_path(data_dir), "restart")
    settings.trigger = NO_PAUSE
    for positions in (schedule[:1], schedule):
        settings.source = ScheduledArchive(archive_path(data_dir), positions)
        run_through(spark, settings)
    return last_snapshot(spark, settings.sink).drop("uuid")


def ingest_archive(spark: SparkSession, archive: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Land records as a readings table and a quarantine, one row per position.

    Positions already in either table are skipped, so a rerun over the same
    or a grown archive adds only new positions.
    """
    fresh = dedupe_positions(archive)
    for path in (readings_path, quarantine_path):
        sink = SummaryTable.parquet(path)
        if sink.exists(spark):
            seen = spark.read.parquet(path).select("partition", "offset")
            fresh = fresh.join(seen, ["partition", "offset"], "left_anti")
    classified = classify_records(fresh, ("partition", "offset", "append_time", "value"))
    classified = classified.checkpoint(eager=True)
    timed = classified.where(F.col("reason") == "ok").select(
        "partition", "offset", "append_time", "event_time", "device", *MEASURES
    )
    bad = classified.where(F.col("reason") != "ok").select(
        "partition", "offset", "append_time", "value", "reason"
    )
    timed.write.mode("append").parquet(readings_path)
    bad.write.mode("append").parquet(quarantine_path)


def topic_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive twice into fresh tables; the rerun adds no position."""
    work = new_work_dir(spark, "ingest")
    archive = spark.read.schema(RECORD_SCHEMA).parquet(archive_path(data_dir))
    for _ in range(2):
        ingest_archive(spark, archive, f"{work}/readings", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/readings")


def bounded_settings(spark: SparkSession, data_dir: str, name: str, step_seconds: int = STEP_SECONDS) -> StreamSettings:
    """Bounded-preset settings that replay an archive step by step, with fresh
    sink and checkpoint folders and the state in RocksDB."""
    work = new_work_dir(spark, name)
    return StreamSettings(
        source=ScheduledArchive(archive_path(data_dir), schedule_by_time(records(spark, data_dir), step_seconds)),
        sink=SummaryTable.parquet(f"{work}/sink", partition_by=("batch_id",)),
        preset=BOUNDED,
        checkpoint=f"{work}/checkpoint",
        trigger=NO_PAUSE,
        state_store="rocksdb",
    )


def telemetry_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bounded run over the archive: late readings dropped, one row a window.

    Each 10 s interval of append time has its own watermark, 10 s behind the
    greatest event time before it; readings behind it are counted and dropped.
    Every micro-batch upserts its changed windows under their stable ids.
    """
    settings = bounded_settings(spark, data_dir, "bounded-stream")
    settings.interval_marks = Replay(records(spark, data_dir)).marks_table
    query = run_through(spark, settings)
    log.info("dropped %s late pairs of a reading and a window", late_windows(query))
    return keyed_view(settings.sink.read(spark)).select(*SUMMARY_COLUMNS, "uuid")


def telemetry_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with the bounded preset: archive in, keyed summary table out.

    The archive arrives as one backlog, so nothing is late for its windows. The
    run upserts the windows under their stable ids; the keyed view of the sink is
    returned.
    """
    settings = bounded_settings(spark, data_dir, "pipeline")
    settings.source.schedule = settings.source.schedule[-1:]
    run_through(spark, settings)
    return keyed_view(settings.sink.read(spark)).select(*SUMMARY_COLUMNS, "uuid")


def snapshots_from_state(spark: SparkSession, data_dir: str, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """All means as they stood after each step of the archive, read from the state.

    The stream writes changed windows only and keeps the state of every step.
    ``batch_id`` is the last 10 s trigger interval of the step.
    """
    settings = bounded_settings(spark, data_dir, "state-snapshots", step_seconds)
    settings.watermark = None
    with session_settings(spark, {"spark.sql.streaming.minBatchesToRetain": str(len(settings.source.schedule) + 1)}):
        run_through(spark, settings)
    steps = [
        state_snapshot(spark, settings.checkpoint, n).withColumn("batch_id", F.lit(position["label"]).cast("long"))
        for n, position in enumerate(settings.source.schedule)
    ]
    return reduce(DataFrame.unionByName, steps)


def interval_stream_log(
    spark: SparkSession, data_dir: str, interval: str = "10 seconds", step_seconds: int = 48 * 3600
) -> DataFrame:
    """The snapshot stream on its interval trigger, and the log of its micro-batches.

    A micro-batch is due every ``interval`` and reads ``step_seconds`` of append
    time. A failed write is logged and the stream goes on.
    """
    settings = snapshot_settings(spark, archive_path(data_dir), "interval-stream")
    settings.source = ScheduledArchive(archive_path(data_dir), schedule_by_time(records(spark, data_dir), step_seconds))
    settings.trigger = {"processingTime": interval}
    path = new_work_dir(spark, "progress")
    run_logged(spark, settings, path)
    return read_log(spark, path)


def run_logged(spark: SparkSession, settings: StreamSettings, path: str) -> None:
    """Run a stream through all records present and log its micro-batches to a table."""
    settings.query_name = settings.query_name or f"telemetry-{uuid.uuid4().hex}"
    with logged_to(ProgressLog(spark, path, settings.query_name, settings.write_log)) as progress:
        for report in run_through(spark, settings).recentProgress:  # those that the listener has not seen yet
            progress.store(report)


def live_topic_relay(spark: SparkSession, data_dir: str, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """The archive relayed as a stream, and all records that it publishes.

    The job is stopped half-way and started again on its checkpoint.
    """
    work = new_work_dir(spark, "relay")
    schedule = schedule_by_time(records(spark, data_dir), step_seconds)
    for positions in (schedule[: len(schedule) // 2], schedule):
        stream = ScheduledArchive(archive_path(data_dir), positions).read_stream(spark)
        query = start_relay(stream, f"{work}/checkpoint", f"{work}/published", trigger=NO_PAUSE)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return spark.read.parquet(f"{work}/published").select("partition", "offset", "topic", "value", "reason")

"""The telemetry stream: topic records in, windowed means per device out.

``start_telemetry_stream`` runs source, parse, watermark, sliding-window means,
ids and sink as one configured Structured Streaming query. Two presets cover
the output-mode choice:

* ``snapshot`` - complete mode. Every trigger re-emits every window with a new
  time-based id and appends it; nothing is dropped for lateness and state is
  never evicted. A failed write is logged and the stream goes on.
* ``bounded`` (default) - update mode. Readings behind the watermark are
  dropped, finished windows leave state, and each batch's changed windows are
  upserted under a stable id. A failed write fails the query; a checkpoint is
  required.

The caller owns the session and waits on (or stops) the returned query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import functions as F

from skyvane.operators.joins import SmallTable
from skyvane.operators.offsets import trigger_batch_id
from skyvane.operators.readings import drop_untimed, readings, timed_readings
from skyvane.operators.windows import assign_windows, measure_aggs, summary_columns, window_means
from skyvane.session import session_settings
from skyvane.sources.archive_stream import ScheduledArchive
from skyvane.sources.sinks import SummaryTable
from skyvane.sources.topic import KafkaSource, stream_table_file
from skyvane.streaming.writers import (
    BatchWrite,
    WriteLog,
    guarded,
    position_label,
    snapshot_writer,
    upsert_writer,
)


@dataclass(frozen=True)
class Preset:
    """Output mode, id scheme and write-failure policy of a telemetry stream."""

    name: str
    output_mode: str
    ids: str
    on_write_error: str
    checkpoint_required: bool


#: Processing-time trigger of the job on one machine and on a cluster.
LOCAL_TRIGGER = {"processingTime": "10 seconds"}
CLUSTER_TRIGGER = {"processingTime": "60 seconds"}

IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Names of counts in a query's progress: records read and those with a time,
#: windows of the result, and (reading, window) pairs dropped as late.
READ, SUMMARIES, LATE_WINDOWS = "read", "summaries", "late_windows"

SNAPSHOT = Preset("snapshot", "complete", "time", "log", False)
BOUNDED = Preset("bounded", "update", "stable", "raise", True)
PRESETS = {p.name: p for p in (SNAPSHOT, BOUNDED)}


@dataclass
class ArchiveSource:
    """A folder (or single Parquet file) of archived topic records, streamed."""

    path: str
    max_files_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The archive as a stream of topic records."""
        return stream_table_file(spark, self.path, max_files_per_trigger=self.max_files_per_trigger)


@dataclass
class StreamSettings:
    """Everything a telemetry stream needs, as plain arguments.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords: a processing-time
    interval (10 s locally, 60 s on a cluster) or ``availableNow`` for a
    finite catch-up run.
    """

    source: KafkaSource | ArchiveSource | ScheduledArchive
    sink: SummaryTable
    preset: Preset = BOUNDED
    checkpoint: str | None = None
    trigger: dict = field(default_factory=lambda: dict(LOCAL_TRIGGER))
    #: None keeps every window in the state and drops nothing.
    watermark: str | None = "10 seconds"
    size: str = "10 seconds"
    slide: str = "5 seconds"
    query_name: str | None = None
    write_log: WriteLog = field(default_factory=WriteLog)
    #: A batch write to use instead of the preset's writer for ``sink``.
    write: BatchWrite | None = None
    #: Batches of a keyed Parquet sink that are merged into one folder.
    merge_every: int = 10
    #: Watermarks of an archive's own trigger intervals (``batch_id``,
    #: ``watermark``), by which a replay decides what came too late.
    interval_marks: SmallTable | None = None
    #: Shuffle partitions of the stateful aggregation. A checkpoint fixes the
    #: number at the first start, so size it for the largest expected state.
    shuffle_partitions: int | None = None
    #: 'rocksdb' keeps aggregation state off the JVM heap (large state).
    state_store: str | None = None
    #: Whether Spark also runs micro-batches without records to move the
    #: watermark. A late-data stream beside this one counts on having none.
    idle_batches: bool = True


def summary_stream(records: DataFrame, settings: StreamSettings) -> DataFrame:
    """Records to per-device window means, with the event-time watermark."""
    if settings.interval_marks is not None:
        return replayed_summaries(records, settings)
    read = readings(records).observe(READ, F.count("*").alias("records"), F.count("event_time").alias("timed"))
    timed = drop_untimed(read)
    if settings.watermark:
        timed = timed.withWatermark("event_time", settings.watermark)
    means = summary_columns(window_means(timed, settings.size, settings.slide))
    return means.observe(SUMMARIES, F.count("*").alias("windows"))


def replayed_summaries(records: DataFrame, settings: StreamSettings) -> DataFrame:
    """Window means of a replayed archive that drop what the live run dropped.

    A micro-batch of a replay holds many trigger intervals. Whether a reading
    came too late for a window is therefore decided by the watermark of its own
    interval, and the dropped pairs are counted (``late_windows`` in the query's
    progress). The stream's watermark stands on the window end, so it only
    removes finished windows from the state: it stays behind every interval's
    watermark by being delayed by the window's length on top.
    """
    timed = timed_readings(records, keep=("append_time",)).withColumn("batch_id", trigger_batch_id("append_time"))
    pairs = settings.interval_marks.join_to(
        assign_windows(timed, settings.size, settings.slide), "batch_id", "left", columns=["batch_id", "watermark"]
    )
    late = F.coalesce(F.col("period_end") <= F.col("watermark"), F.lit(False))
    counted = pairs.withColumn("late", late).observe(LATE_WINDOWS, F.count_if("late").alias("dropped")).where("not late")
    behind = f"{settings.watermark} {settings.size}"  # interval texts add up
    means = counted.withWatermark("period_end", behind).groupBy("device", "period_start", "period_end")
    return summary_columns(means.agg(*measure_aggs()))


def start_telemetry_stream(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Start the configured telemetry stream and return the running query.

    Restarting with the same checkpoint resumes offsets and state; Spark first
    re-runs a planned but uncommitted batch with exactly its planned offsets.
    """
    preset = settings.preset
    if preset.checkpoint_required and not settings.checkpoint:
        raise ValueError(f"the {preset.name} preset needs a checkpoint location")
    if preset.on_write_error == "log" and preset.output_mode != "complete":
        raise ValueError("skipping failed writes is only safe in complete mode, where the next batch rewrites all")
    summary = summary_stream(settings.source.read_stream(spark), settings)
    if settings.write is not None:
        base = settings.write
    elif preset.ids == "time":
        replayed = isinstance(settings.source, ScheduledArchive) and settings.checkpoint
        base = snapshot_writer(settings.sink, position_label(settings.checkpoint) if replayed else None)
    else:
        base = upsert_writer(settings.sink, settings.merge_every)
    write = guarded(base, preset.on_write_error, settings.write_log)
    writer = summary.writeStream.outputMode(preset.output_mode).foreachBatch(write).trigger(**settings.trigger)
    if settings.checkpoint:
        writer = writer.option("checkpointLocation", settings.checkpoint)
    if settings.query_name:
        writer = writer.queryName(settings.query_name)
    wanted = {
        "spark.sql.shuffle.partitions": str(settings.shuffle_partitions) if settings.shuffle_partitions else None,
        IDLE_BATCHES: None if settings.idle_batches else "false",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER if settings.state_store == "rocksdb" else None,
    }
    with session_settings(spark, {k: v for k, v in wanted.items() if v}):
        return writer.start()


def run_to_end(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Run over everything available now, then stop; raises if the query failed."""
    settings.trigger = {"availableNow": True}
    q = start_telemetry_stream(spark, settings)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def run_through(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Run micro-batches at the set interval until all records present are read.

    An available-now run takes a scheduled archive's next position for its end;
    this run takes one position after the other.
    """
    q = start_telemetry_stream(spark, settings)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return q


def late_windows(query: StreamingQuery) -> int:
    """The (reading, window) pairs that a replay dropped, over its recent batches."""
    metrics = [p.observedMetrics.get(LATE_WINDOWS) for p in query.recentProgress]
    return sum(m["dropped"] for m in metrics if m)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Window rows the query's aggregation dropped as late, over its recent batches."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total

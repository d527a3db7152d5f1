"""The telemetry stream end to end: presets, sinks, failures, catch-up, restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from skyvane.operators.readings import timed_readings
from skyvane.operators.windows import summary_columns, window_means
from skyvane.plans.streams import last_snapshot
from skyvane.sources.sinks import SummaryTable, keyed_view
from skyvane.sources.topic import read_archive
from skyvane.streaming.pipeline import (
    BOUNDED,
    SNAPSHOT,
    ArchiveSource,
    StreamSettings,
    run_to_end,
    start_telemetry_stream,
)
from streamfeed import write_batches

BATCHES = [[(1, 10), (6, 20)], [(60, 30)], [(61, 50)], [(2, 90), (56, 70)]]


def batch_means(spark, folder):
    return summary_columns(window_means(timed_readings(read_archive(spark, folder))))


def split_archive(spark, data_root, scale, folder, parts=3):
    """Write an archive as several files, in append-time order."""
    recs = read_archive(spark, f"{data_root}/{scale}/weather_records.parquet")
    ordered = recs.withColumn("t", F.unix_micros("timestamp"))
    qs = ordered.approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *qs, None]
    for i in range(parts):
        part = ordered
        if bounds[i] is not None:
            part = part.where(F.col("t") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("t") < bounds[i + 1])
        part.drop("t").coalesce(1).write.mode("append").parquet(folder)


def test_snapshot_stream_last_snapshot_equals_batch_means(spark, data_root, scratch):
    feed = os.path.join(scratch, "feed")
    split_archive(spark, data_root, "sf0.001", feed)
    sink = SummaryTable.parquet(os.path.join(scratch, "sink"), partition_by=("batch_id",))
    settings = StreamSettings(
        ArchiveSource(feed, max_files_per_trigger=1), sink, SNAPSHOT, os.path.join(scratch, "cp")
    )
    run_to_end(spark, settings)
    history = sink.read(spark)
    assert history.select("batch_id").distinct().count() == 3
    last = last_snapshot(spark, sink)
    assert_same_rows(last.drop("uuid").collect(), batch_means(spark, feed).collect())
    ids = [r.uuid for r in history.select("uuid").collect()]
    assert len(ids) == len(set(ids)) and all(u[14] == "1" and u[19] in "89ab" for u in ids)


def test_second_available_now_run_writes_nothing_then_picks_up_new_files(spark, scratch):
    feed = os.path.join(scratch, "feed")
    write_batches(feed, BATCHES[:2])
    sink = SummaryTable.parquet(os.path.join(scratch, "sink"), partition_by=("batch_id",))
    settings = StreamSettings(ArchiveSource(feed), sink, SNAPSHOT, os.path.join(scratch, "cp"))
    run_to_end(spark, settings)
    before = sink.read(spark).count()
    run_to_end(spark, settings)
    assert sink.read(spark).count() == before
    write_batches(feed, BATCHES[2:], start_batch=2)
    run_to_end(spark, settings)
    assert_same_rows(last_snapshot(spark, sink).drop("uuid").collect(), batch_means(spark, feed).collect())


def test_raise_policy_fails_the_query(spark, scratch):
    feed = os.path.join(scratch, "feed")
    write_batches(feed, BATCHES[:1])
    sink = SummaryTable.parquet(os.path.join(scratch, "sink"))

    def broken(batch, batch_id):
        raise OSError("summary table unavailable")

    settings = StreamSettings(ArchiveSource(feed), sink, BOUNDED, os.path.join(scratch, "cp"), write=broken)
    with pytest.raises(Exception):
        run_to_end(spark, settings)


def test_bounded_preset_needs_a_checkpoint(spark, scratch):
    settings = StreamSettings(ArchiveSource(scratch), SummaryTable.parquet(scratch), BOUNDED)
    with pytest.raises(ValueError):
        start_telemetry_stream(spark, settings)


def test_file_sink_snapshot_is_labelled_with_the_last_trigger_batch(spark, data_root):
    from skyvane.plans.streams import snapshot_stream_file_sink
    from skyvane.plans.topic import trigger_batches
    from skyvane.plans.windowed import telemetry_batch_means

    folder = f"{data_root}/sf0.001"
    out = snapshot_stream_file_sink(spark, folder)
    last = trigger_batches(spark, folder).agg(F.max("batch_id")).collect()[0][0]
    assert {r.batch_id for r in out.select("batch_id").distinct().collect()} == {last}
    assert_same_rows(out.drop("batch_id", "uuid").collect(), telemetry_batch_means(spark, folder).collect())


def test_bounded_stream_on_rocksdb_state(spark, scratch):
    feed = os.path.join(scratch, "feed")
    write_batches(feed, BATCHES)
    sink = SummaryTable.parquet(os.path.join(scratch, "sink"), partition_by=("batch_id",))
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    try:
        settings = StreamSettings(
            ArchiveSource(feed), sink, BOUNDED, os.path.join(scratch, "cp"), state_store="rocksdb", shuffle_partitions=3
        )
        run_to_end(spark, settings)
    finally:
        spark.conf.set(key, before)
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    stored = keyed_view(sink.read(spark)).select("device", "temp", "humd", "pres", "period_start", "period_end")
    assert_same_rows(stored.collect(), batch_means(spark, feed).collect())


def test_dropped_by_watermark_counts_late_window_rows(spark, scratch):
    from skyvane.streaming.pipeline import dropped_by_watermark

    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        feed = os.path.join(scratch, "feed")
        write_batches(feed, BATCHES)
        sink = SummaryTable.parquet(os.path.join(scratch, "sink"), partition_by=("batch_id",))
        settings = StreamSettings(
            ArchiveSource(feed, max_files_per_trigger=1), sink, BOUNDED, os.path.join(scratch, "cp")
        )
        query = run_to_end(spark, settings)
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    assert dropped_by_watermark(query) == 2


def test_skipping_failed_writes_needs_complete_mode(spark, scratch):
    from skyvane.streaming.pipeline import Preset

    lossy = Preset("lossy", "update", "stable", "log", False)
    settings = StreamSettings(ArchiveSource(scratch), SummaryTable.parquet(scratch), lossy, os.path.join(scratch, "cp"))
    with pytest.raises(ValueError):
        start_telemetry_stream(spark, settings)


def test_stream_read_equals_table_read(spark, data_root):
    from skyvane.plans.topic import read_topic_records

    folder = f"{data_root}/odd"
    streamed = read_topic_records(spark, folder, as_stream=True)
    table = read_topic_records(spark, folder)
    assert streamed.schema == table.schema
    assert streamed.exceptAll(table).count() == 0 and table.exceptAll(streamed).count() == 0


def test_every_snapshot_equals_the_means_so_far(spark, scratch):
    feed = os.path.join(scratch, "feed")
    write_batches(feed, BATCHES)
    sink = SummaryTable.parquet(os.path.join(scratch, "sink"), partition_by=("batch_id",))
    settings = StreamSettings(
        ArchiveSource(feed, max_files_per_trigger=1), sink, SNAPSHOT, os.path.join(scratch, "cp")
    )
    run_to_end(spark, settings)
    history = sink.read(spark)
    files = sorted(os.listdir(feed))
    assert sorted(r.batch_id for r in history.select("batch_id").distinct().collect()) == [0, 1, 2, 3]
    for b in range(4):
        so_far = os.path.join(scratch, f"upto{b}")
        for name in files[: b + 1]:
            spark.read.parquet(os.path.join(feed, name)).write.mode("append").parquet(so_far)
        snapshot = history.where(F.col("batch_id") == b).select(
            "device", "temp", "humd", "pres", "period_start", "period_end")
        assert_same_rows(snapshot.collect(), batch_means(spark, so_far).collect())

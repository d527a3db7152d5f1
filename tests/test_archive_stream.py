"""Replaying an archive: positions, snapshots of each batch, late data, the log and the relay."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from skyvane.operators.offsets import trigger_batch_id
from skyvane.operators.readings import quarantine, timed_readings
from skyvane.operators.windows import summary_columns, window_means
from skyvane.plans import streams
from skyvane.plans.common import records, table
from skyvane.session import session_settings
from skyvane.sources.files import open_store
from streamfeed import write_batches


def collected(spark, source, checkpoint):
    """Run a stream through a source; the (partition, offset) pairs of each micro-batch."""
    batches = {}

    def keep(batch, batch_id):
        batches[batch_id] = [tuple(r) for r in batch.select("partition", "offset").collect()]

    writer = source.read_stream(spark).writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    query = writer.trigger(**streams.NO_PAUSE).start()
    query.processAllAvailable()
    query.stop()
    return batches


def test_state_holds_the_snapshot_of_each_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = streams.snapshots_from_state(spark, folder, 12 * 3600).collect()
    labels = sorted({r.batch_id for r in out})
    assert len(labels) > 3
    for label in labels:
        so_far = records(spark, folder).where(trigger_batch_id("timestamp") <= label)
        stored = [tuple(r)[:-1] for r in out if r.batch_id == label]
        assert_same_rows(stored, summary_columns(window_means(timed_readings(so_far))).collect())


def test_state_of_every_step_is_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    with session_settings(spark, {"spark.sql.streaming.minBatchesToRetain": "1"}):
        assert streams.snapshots_from_state(spark, folder, 12 * 3600).select("batch_id").distinct().count() > 3


def test_an_archive_that_ends_in_a_broken_record_keeps_its_last_batch(spark, scratch):
    write_batches(f"{scratch}/in", [[(1, 10)], [(60, 30)]])
    archive = spark.read.parquet(f"{scratch}/in")
    broken = archive.limit(1).withColumns(
        {"value": F.lit(b"no json"), "offset": F.lit(9).cast("long"), "timestamp": F.lit(dt.datetime(2025, 1, 1))}
    )
    archive.unionByName(broken).write.parquet(f"{scratch}/weather_records.parquet")
    last = records(spark, scratch).agg(F.max(trigger_batch_id("timestamp"))).first()[0]
    out = streams.snapshot_stream_file_sink(spark, scratch, 10).collect()
    assert {r.batch_id for r in out} == {last} and len(out) == 4


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relay_publishes_each_position_once(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    out = streams.live_topic_relay(spark, folder).collect()
    archive = records(spark, folder)
    assert len(out) == len({(r.partition, r.offset) for r in out}) == archive.select("partition", "offset").distinct().count()
    rejects = {(r.partition, r.offset): (r.value, r.reason) for r in quarantine(archive).collect()}
    assert {(r.partition, r.offset): (r.value, r.reason) for r in out if r.topic == "weather-rejected"} == rejects
    clean = spark.createDataFrame([(r.partition, r.offset, r.value) for r in out if r.reason is None], "partition int, offset long, value binary")
    again = timed_readings(clean.withColumn("timestamp", F.current_timestamp()))
    assert_same_rows(again.collect(), timed_readings(archive.dropDuplicates(["partition", "offset"])).collect())


def test_store_names():
    assert open_store("/a b/c")[1] == open_store("file:/a b/c")[1] == open_store("file:///a b/c")[1] == "/a b/c"
    with pytest.raises(ValueError, match="dbfs"):
        open_store("dbfs:/folder")

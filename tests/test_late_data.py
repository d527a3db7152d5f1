"""The late-data sequence in complete, update and append output modes.

One device, 10 s windows sliding 5 s, a 10 s watermark; one file per batch.
Times are seconds after 2024-01-01T00:00:00Z; outputs are window start: mean.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from skyvane.sources.topic import stream_archive
from skyvane.streaming.pipeline import StreamSettings, summary_stream
from streamfeed import BASE_EPOCH, write_batches

BATCHES = [[(1, 10), (6, 20)], [(60, 30)], [(61, 50)], [(2, 90), (56, 70)]]

EXPECTED = {
    "complete": [
        {-5: 10, 0: 15, 5: 20},
        {-5: 10, 0: 15, 5: 20, 55: 30, 60: 30},
        {-5: 10, 0: 15, 5: 20, 55: 40, 60: 40},
        {-5: 50, 0: 40, 5: 20, 50: 70, 55: 50, 60: 40},
    ],
    "update": [{-5: 10, 0: 15, 5: 20}, {55: 30, 60: 30}, {55: 40, 60: 40}, {50: 70, 55: 50}],
    "append": [{}, {}, {-5: 10, 0: 15, 5: 20}, {}],
}
STATE_ROWS = {"complete": [3, 5, 5, 6], "update": [3, 5, 2, 3]}


def run_mode(spark, folder, checkpoint, mode):
    outputs = {}

    def collect(batch, batch_id):
        rows = batch.select(
            (F.unix_seconds("period_start") - F.lit(BASE_EPOCH)).alias("s"), "temp"
        ).collect()
        outputs[batch_id] = {r.s: r.temp for r in rows}

    settings = StreamSettings(source=None, sink=None)
    records = stream_archive(spark, folder, max_files_per_trigger=1)
    q = (
        summary_stream(records, settings)
        .writeStream.outputMode(mode)
        .foreachBatch(collect)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    progress = [p for p in q.recentProgress if p["numInputRows"] > 0]
    return outputs, progress


@pytest.fixture()
def no_empty_batches(spark):
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("mode", ["complete", "update", "append"])
def test_output_modes(spark, scratch, no_empty_batches, mode):
    folder = os.path.join(scratch, "feed")
    write_batches(folder, BATCHES)
    outputs, progress = run_mode(spark, folder, os.path.join(scratch, "cp"), mode)
    got = [outputs.get(b, {}) for b in range(4)]
    assert got == EXPECTED[mode]
    if mode in STATE_ROWS:
        assert [p["stateOperators"][0]["numRowsTotal"] for p in progress] == STATE_ROWS[mode]
    if mode == "update":
        assert progress[3]["stateOperators"][0]["numRowsDroppedByWatermark"] == 2


def records_of(spark, batches):
    """Topic records with the given values; each list arrives in a 10 s interval of its own."""
    rows = [(v, 0, n, BASE_EPOCH + 1000 + 10 * b) for b, values in enumerate(batches) for n, v in enumerate(values)]
    table = spark.createDataFrame(rows, "value binary, partition int, offset long, seconds long")
    return table.select("value", "partition", "offset", F.timestamp_seconds("seconds").alias("timestamp"))


def test_live_late_data_agrees_with_the_stream_beside_it(spark, scratch):
    """In a session with default settings, where Spark runs idle batches."""
    from skyvane.sources.sinks import SummaryTable
    from skyvane.streaming.late import LateDataTables, start_late_data_stream
    from skyvane.streaming.pipeline import ArchiveSource, StreamSettings, dropped_by_watermark, run_to_end

    folder = os.path.join(scratch, "feed")
    write_batches(folder, [*BATCHES, [(3, 1), (200, 5)], [(130, 2), (50, 7)]])
    source = ArchiveSource(folder, max_files_per_trigger=1)
    sink = SummaryTable.parquet(f"{scratch}/sink", partition_by=("batch_id",))
    query = run_to_end(spark, StreamSettings(source, sink, checkpoint=f"{scratch}/cp", idle_batches=False))
    tables = LateDataTables(f"{scratch}/late", f"{scratch}/marks")
    start_late_data_stream(source.read_stream(spark), tables, f"{scratch}/cp2", {"availableNow": True}).awaitTermination()
    assert tables.read_late(spark).count() == dropped_by_watermark(query) > 2

"""Streams that keep a table about devices up to date: their status and their alerts.

Both read topic records, keep their state in the checkpoint and write each
micro-batch under its id, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyvane.operators.device_state import alert_episodes, current_state
from skyvane.operators.joins import SmallTable
from skyvane.operators.readings import parse_records, timed_readings
from skyvane.operators.windows import window_means
from skyvane.sources.sinks import SummaryTable, keyed_view, upsert_windows

EVERY_TEN_SECONDS = {"processingTime": "10 seconds"}


def start_status_stream(
    records: DataFrame, table: SummaryTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert the status of every device that reported in a micro-batch.

    State is one row per device, however long the stream runs.
    """
    status = current_state(parse_records(records, keep=("partition", "offset", "append_time")))
    writer = status.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda rows, batch_id: upsert_windows(table, rows, batch_id)).trigger(
        **(trigger or EVERY_TEN_SECONDS)
    ).start()


def read_status(spark: SparkSession, table: SummaryTable) -> DataFrame:
    """The status table: the last row written for each device."""
    return keyed_view(table.read(spark), key="device").drop("batch_id")


def start_alert_stream(
    records: DataFrame, profiles: DataFrame, table: SummaryTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Rewrite the alert episodes after every micro-batch.

    A late reading can open, close, join or split episodes, so they are derived
    from all window means each time. A row without a measure marks each batch as
    written, even when no episode is left.
    """
    nominal = SmallTable(profiles)

    def write(means: DataFrame, batch_id: int) -> None:
        episodes = alert_episodes(means, nominal)
        mark = means.sparkSession.range(1).select(F.lit(0).cast("long").alias("windows"))
        rows = episodes.unionByName(mark, allowMissingColumns=True)
        table.replace_partitions(rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long")))

    writer = window_means(timed_readings(records)).writeStream.outputMode("complete")
    return writer.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(
        **(trigger or EVERY_TEN_SECONDS)
    ).start()


def read_alerts(spark: SparkSession, table: SummaryTable) -> DataFrame:
    """The episodes as the last micro-batch left them."""
    written = table.read(spark)
    last = written.agg(F.max("batch_id")).scalar()
    return written.where((F.col("batch_id") == last) & F.col("measure").isNotNull()).drop("batch_id")

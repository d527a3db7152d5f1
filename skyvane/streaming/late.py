"""A live side output of the readings an update-mode run drops as late.

Spark's aggregation drops rows behind the watermark without handing them
out. This second query reads the same records and applies the same rule per
micro-batch. A batch's watermark is the greatest event time of all earlier
batches minus the delay; Spark's stateful operators judge late rows by the
watermark of the previous micro-batch (``late_rule='previous'``, the
default), and a (reading, window) row whose window ends at or before that
cut is late. ``late_rule='batch'`` uses the batch's own watermark instead. The greatest event time of each batch is kept in a small
marks table (one row per batch), so the rule survives restarts; both tables
replace their batch's folder on a replay, so a replayed batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyvane.operators.readings import timed_readings
from skyvane.operators.windows import assign_windows
from skyvane.session import session_settings
from skyvane.sources.sinks import SummaryTable


LATE_SCHEMA = (
    "partition int, offset long, device string, event_time timestamp, period_start timestamp, "
    "period_end timestamp, watermark timestamp, batch_id long"
)


@dataclass
class LateDataTables:
    """Where late rows and the per-batch event-time marks are kept."""

    late_path: str
    marks_path: str
    delay_seconds: int = 10
    size: str = "10 seconds"
    slide: str = "5 seconds"
    late_rule: str = "previous"

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        """Write the late window rows of one micro-batch of topic records."""
        spark = records.sparkSession
        readings = timed_readings(records).persist()
        try:
            marks = SummaryTable.parquet(self.marks_path, partition_by=("batch_id",))
            if marks.exists(spark):
                earlier = marks.read(spark).where(F.col("batch_id") < batch_id)
                if self.late_rule == "previous":
                    previous = earlier.agg(F.max("batch_id")).scalar()
                    earlier = earlier.where(F.col("batch_id") < previous)
                prior = earlier.agg(F.max("max_event_time")).scalar()
                watermark = F.timestamp_micros(F.unix_micros(prior) - F.lit(self.delay_seconds * 1_000_000))
                rows = assign_windows(readings, self.size, self.slide).withColumn("watermark", watermark)
                late = rows.where(F.col("period_end") <= F.col("watermark")).select(
                    F.lit(int(batch_id)).cast("long").alias("batch_id"),
                    "partition", "offset", "device", "event_time", "period_start", "period_end", "watermark",
                )
                SummaryTable.parquet(self.late_path, partition_by=("batch_id",)).replace_partitions(late)
            mark = readings.agg(F.max("event_time").alias("max_event_time")).select(
                F.lit(int(batch_id)).cast("long").alias("batch_id"), "max_event_time"
            )
            marks.replace_partitions(mark)
        finally:
            readings.unpersist()

    def read_late(self, spark: SparkSession) -> DataFrame:
        """The late rows written so far."""
        if not SummaryTable.parquet(self.late_path).exists(spark):
            return spark.createDataFrame([], LATE_SCHEMA)
        return spark.read.schema(LATE_SCHEMA).parquet(self.late_path)


def start_late_data_stream(
    records: DataFrame, tables: LateDataTables, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run the late-data side output over a stream of topic records.

    Spark judges late rows by the previous micro-batch, with or without records.
    So that both queries count the same batches, neither may run idle ones: start
    the telemetry stream with ``idle_batches`` off.
    """
    writer = (
        records.writeStream.foreachBatch(tables.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    with session_settings(records.sparkSession, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        return writer.start()

"""A log of a stream's micro-batches, kept in a table.

Spark reports each micro-batch to the listeners of a session and keeps only the
last hundred reports. The log stores one row for each, so operators see load,
slow batches and failed writes over the whole life of a job, restarts included.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from skyvane.streaming.pipeline import READ, SUMMARIES
from skyvane.streaming.writers import WriteLog

LOG_SCHEMA = (
    "batch_id long, started_at timestamp, finished_at timestamp, records long, timed long, windows long, written boolean"
)


class ProgressLog(StreamingQueryListener):
    """Appends a row to a Parquet table for each micro-batch that read records.

    ``writes`` tells which batch writes failed. Only the query with the given
    name is logged.
    """

    def __init__(self, spark: SparkSession, path: str, query_name: str, writes: WriteLog):
        self.spark, self.path, self.query_name, self.writes = spark, path, query_name, writes
        self.logged: set[int] = set()
        self.lock = threading.Lock()

    def store(self, progress: StreamingQueryProgress) -> None:
        """Log a micro-batch, unless it is logged or read nothing."""
        read, out = (progress.observedMetrics.get(name) for name in (READ, SUMMARIES))
        with self.lock:
            if progress.batchId in self.logged or not (read and read["records"]):
                return
            start = dt.datetime.fromisoformat(progress.timestamp)
            end = start + dt.timedelta(milliseconds=progress.durationMs["triggerExecution"])
            written = progress.batchId not in {b for b, _ in self.writes.failed}
            row = (progress.batchId, start, end, read["records"], read["timed"], out["windows"], written)
            self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
            self.logged.add(progress.batchId)

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.query_name:
            self.store(event.progress)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


@contextmanager
def logged_to(log: ProgressLog) -> Iterator[ProgressLog]:
    """Log the session's streams while the block runs."""
    log.spark.streams.addListener(log)
    try:
        yield log
    finally:
        log.spark.streams.removeListener(log)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The logged micro-batches."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)

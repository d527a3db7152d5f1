"""Summaries read from a stream's state instead of its output.

The state of the windowed means holds a sum and a count of each measure for
every open window. Spark keeps the state of the last micro-batches, a hundred unless
``spark.sql.streaming.minBatchesToRetain`` says otherwise, so the summary table can
be read as it stood after any of them, while the stream writes changed windows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.operators.windows import summary_columns, window_bounds
from skyvane.schemas import MEASURES


def state_snapshot(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The means of all windows in state after a micro-batch, by default the last.

    Windows that a watermark has removed from the state are not in it; a stream
    without a watermark keeps them all.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    parts = [f"{part}_{m}" for m in MEASURES for part in ("sum", "n")]  # in the state, all are named sum and count
    state = reader.load(checkpoint).selectExpr("key.device", "key.window", f"inline(array(value)) as ({', '.join(parts)})")
    means = [F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(m) for m in MEASURES]
    return summary_columns(window_bounds(state.select("device", "window", *means)))

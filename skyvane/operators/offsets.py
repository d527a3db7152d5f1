"""Positions in the topic: trigger batches, gaps, resume points and backlog.

A topic partition can hold a large share of all records, so nothing here
orders a whole partition in one task: gaps are found inside fixed-size offset
blocks (bounded sorts), and only one summary row per block is ordered per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyvane.operators.joins import join_small

#: Offsets per block when looking for gaps (2^20).
GAP_BLOCK_BITS = 20


def trigger_batch_id(time_col: str | Column = "timestamp", interval_seconds: int = 10) -> Column:
    """Batch a processing-time trigger puts a record in: floor(micros / interval)."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    micros = F.unix_micros(t)
    step = F.lit(int(interval_seconds * 1_000_000))
    return ((micros - F.pmod(micros, step)) / step).cast("long")


def trigger_batches(records: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """Per batch and partition: least offset, greatest offset + 1 and records."""
    batched = records.select(
        trigger_batch_id("timestamp", interval_seconds).alias("batch_id"), "partition", "offset"
    )
    return batched.groupBy("batch_id", "partition").agg(
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def offset_gaps(records: DataFrame, block_bits: int = GAP_BLOCK_BITS) -> DataFrame:
    """Maximal runs of absent offsets between present ones, per partition.

    Inside a block of 2^block_bits offsets, the next present offset comes from
    a sort bounded by the block size; across blocks, from the next non-empty
    block's first offset. Output: partition, first_missing, next_present,
    missing.
    """
    present = records.select("partition", "offset").distinct()
    blocked = present.withColumn("block", F.shiftright("offset", block_bits))
    in_block = Window.partitionBy("partition", "block").orderBy("offset")
    inner = blocked.withColumn("next_offset", F.lead("offset").over(in_block))
    blocks = blocked.groupBy("partition", "block").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    across = Window.partitionBy("partition").orderBy("block")
    edges = blocks.withColumn("next_offset", F.lead("first").over(across)).select(
        "partition", F.col("last").alias("offset"), "next_offset"
    )
    pairs = inner.where(F.col("next_offset").isNotNull()).select("partition", "offset", "next_offset")
    pairs = pairs.unionByName(edges.where(F.col("next_offset").isNotNull()))
    gaps = pairs.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select(
        "partition",
        (F.col("offset") + 1).alias("first_missing"),
        F.col("next_offset").alias("next_present"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def resume_points(progress: DataFrame) -> DataFrame:
    """Where a stopped run resumes, per partition of its offset log.

    resume_offset: end_offset of the highest committed batch (null if none);
    pending_batch: the highest uncommitted batch when above the last committed
    one, with its planned offsets pending_start and pending_end.
    """
    committed = F.col("committed_at").isNotNull()
    agg = progress.groupBy("partition").agg(
        F.max(F.when(committed, F.struct("batch_id", "end_offset"))).alias("c"),
        F.max(F.when(~committed, F.struct("batch_id", "start_offset", "end_offset"))).alias("u"),
    )
    pending = F.col("u").isNotNull() & (F.col("c").isNull() | (F.col("u.batch_id") > F.col("c.batch_id")))
    return agg.select(
        "partition",
        F.col("c.end_offset").alias("resume_offset"),
        F.col("c.batch_id").alias("committed_batch"),
        F.when(pending, F.col("u.batch_id")).alias("pending_batch"),
        F.when(pending, F.col("u.start_offset")).alias("pending_start"),
        F.when(pending, F.col("u.end_offset")).alias("pending_end"),
    )


def backlog(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Per partition in either table: resume point, end of log, pending records.

    pending_records counts archive rows (repeats included) at or after the
    resume offset, all rows when there is none; oldest_pending is the least
    append time among them.
    """
    points = resume_points(progress)
    tagged = join_small(
        records.select("partition", "offset", "timestamp"),
        points.select("partition", "resume_offset"),
        "partition",
        "left",
    )
    pending = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    per_partition = tagged.groupBy("partition").agg(
        (F.max("offset") + 1).alias("end_of_log"),
        F.count(F.when(pending, 1)).alias("pending_records"),
        F.min(F.when(pending, F.col("timestamp"))).alias("oldest_pending"),
    )
    # One row per partition on each side: tag, union and group once, no join.
    both = points.select("partition", "resume_offset", "pending_batch").unionByName(
        per_partition, allowMissingColumns=True
    )
    cols = ("resume_offset", "pending_batch", "end_of_log", "pending_records", "oldest_pending")
    out = both.groupBy("partition").agg(*[F.max(c).alias(c) for c in cols])
    return out.select(
        "partition",
        "resume_offset",
        "pending_batch",
        "end_of_log",
        F.coalesce("pending_records", F.lit(0)).alias("pending_records"),
        "oldest_pending",
    )


def records_after_resume(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Records a consumer reads when it starts at the offset log's resume points.

    Each partition starts at the end offset of its last committed batch; one
    without a committed batch, or missing from the log, starts at its earliest
    record. Offsets that no longer exist are skipped without error.
    """
    points = resume_points(progress).select("partition", "resume_offset")
    tagged = join_small(records, points, "partition", "left")
    keep = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return tagged.where(keep).select(*records.columns)

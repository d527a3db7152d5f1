"""Removing copies: archive duplicates of a position, and producer resends.

Both are hash aggregations, not window functions: Spark combines copies in
each task before the shuffle, so even a group of copies holding a large share
of the archive leaves each task with one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.operators.readings import parse_records

POSITION = ("topic", "partition", "offset")


def dedupe_positions(records: DataFrame, position=POSITION) -> DataFrame:
    """One row per topic position; copies of a position are equal in every column."""
    return records.dropDuplicates(list(position)).select(*records.columns)


def drop_resent(records: DataFrame) -> DataFrame:
    """Timed readings counted once per distinct value bytes.

    Among records with identical values, the one with the smallest partition,
    then offset, is kept. Values differing in any byte are different readings.
    Output: partition, offset, append_time, event_time, device and measures.

    Rows are grouped by the SHA-256 digest and length of the value bytes, so
    the shuffle carries a fixed 36-byte key instead of payloads that may run
    to kilobytes; equal bytes always share a key.
    """
    parsed = parse_records(records, keep=("partition", "offset", "append_time", "value"))
    timed = parsed.where(F.col("event_time").isNotNull())
    first = F.min(
        F.struct("partition", "offset", "append_time", "event_time", "device", "temp", "humd", "pres")
    ).alias("r")
    key = [F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"), F.length("value").alias("_bytes")]
    return timed.groupBy(*key).agg(first).select("r.*")

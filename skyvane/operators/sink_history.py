"""The summary table's write history and views of it.

In snapshot mode the sink appends every window on every trigger, so the table
is a history. A keyed store keeps one row per key: the last write. All views
here are hash aggregations keyed by window (device, period_start,
period_end); a null device is one key because ``groupBy`` groups nulls.
Where stored and computed rows meet, both sides are tagged, unioned and
grouped once, which avoids a join on a nullable key and skew in a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyvane.functions.ids import time_uuid
from skyvane.schemas import MEASURES

WINDOW_KEY = ("device", "period_start", "period_end")
HISTORY_COLUMNS = (
    "uuid", "batch_id", "device", "temp", "humd", "pres", "period_start", "period_end", "written_at",
)


def _values(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_writes(history: DataFrame, key: Sequence[str] = WINDOW_KEY) -> DataFrame:
    """What a keyed store keeps: per key the write with the greatest written_at.

    Ties go to the greatest uuid in text order. ``versions`` counts the writes
    of the key. Null and NaN means are copied as they are.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in ("written_at", "uuid")]
    last = F.max(_values("written_at", "uuid", *rest)).alias("w")
    agg = history.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).agg(
        last, F.count(F.lit(1)).alias("versions")
    )
    return agg.select(*[F.col(f"w.{c}") for c in HISTORY_COLUMNS], "versions")


def first_write_per_batch(history: DataFrame) -> DataFrame:
    """Drop batches written twice: per batch and window, the first write stays.

    First means least written_at, then least uuid in text order.
    """
    rest = [c for c in HISTORY_COLUMNS if c not in ("written_at", "uuid")]
    first = F.min(_values("written_at", "uuid", *rest)).alias("w")
    keys = [F.col("batch_id").alias("_b")] + [F.col(k).alias(f"_k{i}") for i, k in enumerate(WINDOW_KEY)]
    return history.groupBy(*keys).agg(first).select(*[F.col(f"w.{c}") for c in HISTORY_COLUMNS])


def growth_per_batch(history: DataFrame) -> DataFrame:
    """Rows, distinct windows, new windows and write times per batch.

    Every count is a map-side combined aggregation: a window rewritten in every
    batch never gathers its history in one task. The per-batch pieces are
    joined on batch id, one row per batch on each side.
    """
    per_batch = history.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    windows = (
        history.select("batch_id", *WINDOW_KEY).distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("windows"))
    )
    first_seen = history.groupBy(*WINDOW_KEY).agg(F.min("batch_id").alias("batch_id"))
    new = first_seen.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_windows"))
    out = per_batch.join(windows, "batch_id").join(new, "batch_id", "left")
    return out.select(
        "batch_id", "rows", "windows",
        F.coalesce("new_windows", F.lit(0)).alias("new_windows"),
        "first_written", "last_written",
    )


def stored_and_computed(history: DataFrame, computed: DataFrame) -> DataFrame:
    """Per window key: the stored view's means and the computed means.

    Output: key columns, ``stored`` and ``computed`` structs of (temp, humd,
    pres), each null where that side has no row. The stored view of a key is
    its write with the greatest written_at, ties to the greatest uuid.
    """
    hist = history.select(
        *WINDOW_KEY,
        F.struct("written_at", "uuid", *MEASURES).alias("s"),
        F.lit(None).cast("struct<temp:double,humd:double,pres:double>").alias("c"),
    )
    comp = computed.select(
        *WINDOW_KEY,
        F.lit(None).cast("struct<written_at:timestamp,uuid:string,temp:double,humd:double,pres:double>").alias("s"),
        F.struct(*MEASURES).alias("c"),
    )
    both = hist.unionByName(comp)
    agg = both.groupBy(*WINDOW_KEY).agg(F.max("s").alias("s"), F.max("c").alias("c"))
    stored = F.when(F.col("s").isNotNull(), F.struct(*[F.col(f"s.{m}").alias(m) for m in MEASURES]))
    return agg.select(*WINDOW_KEY, stored.alias("stored"), F.col("c").alias("computed"))


def merge_computed(history: DataFrame, computed: DataFrame) -> DataFrame:
    """Current view after merging computed means: computed rows replace stored ones.

    ``origin`` is 'both', 'computed' or 'stored' by where the key appears.
    """
    sc = stored_and_computed(history, computed)
    has_s, has_c = F.col("stored").isNotNull(), F.col("computed").isNotNull()
    origin = F.when(has_s & has_c, "both").when(has_c, "computed").otherwise("stored")
    chosen = F.when(has_c, F.col("computed")).otherwise(F.col("stored"))
    return sc.select(
        "device",
        *[chosen[m].alias(m) for m in MEASURES],
        "period_start",
        "period_end",
        origin.alias("origin"),
    )


def backfill_range(
    history: DataFrame, computed: DataFrame, start: Column, end: Column
) -> DataFrame:
    """New current view after recomputing windows whose start lies in [start, end).

    Recomputed rows in the range replace the range; stored rows outside it stay;
    stored rows inside it are dropped even when nothing replaces them.
    ``source`` is 'backfill' or 'sink'.
    """
    in_range = (F.col("period_start") >= start) & (F.col("period_start") < end)
    fresh = computed.where(in_range).select(
        *WINDOW_KEY, *MEASURES, F.lit("backfill").alias("source")
    )
    kept = latest_writes(history).where(~in_range).select(
        *WINDOW_KEY, *MEASURES, F.lit("sink").alias("source")
    )
    return fresh.unionByName(kept).select(
        "device", *MEASURES, "period_start", "period_end", "source"
    )


def _agree(a: Column, b: Column, rel: float) -> Column:
    both_null = a.isNull() & b.isNull()
    both_nan = F.isnan(a) & F.isnan(b)
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    close = finite & (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return F.coalesce(both_null | both_nan | (a == b) | close, F.lit(False))


def reconcile(history: DataFrame, computed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Keys on one side only, or whose three means disagree beyond ``rel``.

    Two means agree when both are null, both NaN, or equal within relative
    ``rel``. ``status`` is 'stored_only', 'computed_only' or 'differs'.
    """
    sc = stored_and_computed(history, computed)
    has_s, has_c = F.col("stored").isNotNull(), F.col("computed").isNotNull()
    agree = None
    for m in MEASURES:
        term = _agree(F.col(f"stored.{m}"), F.col(f"computed.{m}"), rel)
        agree = term if agree is None else agree & term
    status = (
        F.when(~has_c, "stored_only").when(~has_s, "computed_only").when(~agree, "differs")
    )
    out = sc.select(
        *WINDOW_KEY,
        *[F.col(f"stored.{m}").alias(f"stored_{m}") for m in MEASURES],
        *[F.col(f"computed.{m}").alias(f"computed_{m}") for m in MEASURES],
        status.alias("status"),
    )
    return out.where(F.col("status").isNotNull())


def next_batch_rows(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Summary rows of one batch, ready to append to the history.

    They get batch_id = greatest existing batch_id + 1 (0 for an empty
    history), a new version-1 uuid and the write time. The next batch id is a
    scalar subquery, so nothing is collected to the driver.
    """
    next_id = F.coalesce(history.agg(F.max("batch_id")).scalar() + 1, F.lit(0)).cast("long")
    return batch.select(
        time_uuid().alias("uuid"),
        next_id.alias("batch_id"),
        "device", *MEASURES, "period_start", "period_end",
        F.current_timestamp().alias("written_at"),
    )


def append_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """The history after appending one batch; earlier rows are untouched."""
    return history.select(*HISTORY_COLUMNS).unionByName(next_batch_rows(history, batch))


def settling_times(history: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """Per window, how often its stored means changed and when they last did.

    Writes are ordered by written_at, then uuid. A window may be rewritten in
    every batch, so its writes are compared within blocks of a day, and then
    each block's first write with the last one before it.
    """
    write = F.struct("written_at", "uuid", F.struct(*MEASURES).alias("means"))
    block = F.floor(F.unix_seconds("written_at") / block_seconds)
    writes = history.select(*WINDOW_KEY, block.alias("block"), write.alias("w"))
    before = F.lag("w.means").over(Window.partitionBy(*WINDOW_KEY, "block").orderBy("w.written_at", "w.uuid"))
    changed = before.isNotNull() & ~before.eqNullSafe(F.col("w.means"))
    blocks = writes.withColumn("changed", changed).groupBy(*WINDOW_KEY, "block").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_if("changed").alias("revisions"),
        F.max(F.when(F.col("changed"), F.col("w.written_at"))).alias("revised_at"),
        F.min("w").alias("first"),
        F.max("w").alias("last"),
    )
    earlier = F.lag("last.means").over(Window.partitionBy(*WINDOW_KEY).orderBy("block"))
    blocks = blocks.withColumn("changed", earlier.isNotNull() & ~earlier.eqNullSafe(F.col("first.means")))
    edge = F.when(F.col("changed"), F.col("first.written_at"))
    out = blocks.groupBy(*WINDOW_KEY).agg(
        F.sum("writes").alias("writes"),
        (F.sum("revisions") + F.count_if("changed")).alias("revisions"),
        F.min("first.written_at").alias("first_written_at"),
        F.max(F.greatest("revised_at", edge)).alias("revised_at"),
    )
    settled = F.coalesce("revised_at", "first_written_at")
    seconds = (F.unix_micros(settled) - F.unix_micros("period_end")) / 1_000_000
    return out.select(
        *WINDOW_KEY, "writes", "revisions", "first_written_at", settled.alias("settled_at"), seconds.alias("settle_seconds")
    )

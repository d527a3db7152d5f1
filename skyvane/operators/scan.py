"""Ordered scans (running maxima and sums, next marker) without a single task.

An ordered window over a whole table runs in one task. These scans split the
order into blocks of bounded size: each block is scanned by its own window
partition, and only one summary row per block is scanned in order, then
broadcast back. With blocks of a day of trigger batches, a year of archive
time leaves a single-task scan over 365 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": F.max, "sum": F.sum, "min": F.min}


def _block_of(order_col: str, block_size: int) -> Column:
    size = F.lit(int(block_size))
    c = F.col(order_col)
    return ((c - F.pmod(c, size)) / size).cast("long")


def running(
    df: DataFrame,
    order_col: str,
    value_col: str | list[str],
    out_col: str | list[str],
    how: str = "max",
    inclusive: bool = True,
    block_size: int = 8640,
) -> DataFrame:
    """Add running ``how`` aggregates of value columns in ``order_col`` order.

    ``value_col`` and ``out_col`` may be lists of equal length: all columns are
    scanned in the same pass. ``inclusive`` includes the current row;
    otherwise only earlier rows count (null when there are none).
    ``order_col`` is a whole number unique per row.
    """
    values = [value_col] if isinstance(value_col, str) else list(value_col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    agg = _AGGS[how]
    blocked = df.withColumn("_block", _block_of(order_col, block_size))
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
    local = blocked.select("*", *[agg(v).over(within).alias(f"_local{i}") for i, v in enumerate(values)])
    totals = blocked.groupBy("_block").agg(*[agg(v).alias(f"_total{i}") for i, v in enumerate(values)])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "_block", *[agg(f"_total{i}").over(before).alias(f"_carry{i}") for i in range(len(values))]
    )
    joined = local.join(F.broadcast(carried), "_block", "left")
    results = []
    for i, out in enumerate(outs):
        carry, part = F.col(f"_carry{i}"), F.col(f"_local{i}")
        if how == "sum":
            value = F.coalesce(carry, F.lit(0)) + F.coalesce(part, F.lit(0))
            if not inclusive:
                value = F.when(carry.isNull() & part.isNull(), F.lit(None)).otherwise(value)
        else:
            value = (F.greatest if how == "max" else F.least)(carry, part)
        results.append(value.alias(out))
    helpers = {"_block"} | {f"_{k}{i}" for k in ("local", "carry") for i in range(len(values))}
    return joined.select(*[c for c in joined.columns if c not in helpers], *results)


def first_marker_at_or_after(
    points: DataFrame,
    markers: DataFrame,
    time_col: str,
    marker_col: str,
    out_col: str,
    block_seconds: int = 86_400,
) -> DataFrame:
    """For each point time, the first marker whose time is at or after it.

    ``points`` has ``time_col``; ``markers`` has ``time_col`` and
    ``marker_col``, ordered so that a later time never has a smaller marker.
    Ties in time go to the smallest marker. Returns the points with ``out_col``
    (null when no marker follows).
    """
    size = F.lit(int(block_seconds))
    secs = F.unix_seconds(F.col("t"))
    p = points.select(F.col(time_col).alias("t"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_m"))
    m = markers.select(F.col(time_col).alias("t"), F.lit(1).alias("_kind"), F.col(marker_col).cast("long").alias("_m"))
    both = p.unionByName(m).withColumn("_block", ((secs - F.pmod(secs, size)) / size).cast("long"))
    after = Window.partitionBy("_block").orderBy("t", "_kind", "_m").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    local = both.withColumn("_local", F.first("_m", ignorenulls=True).over(after))
    firsts = both.where(F.col("_kind") == 1).groupBy("_block").agg(F.min("_m").alias("_first"))
    later = Window.orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    blocks = both.select("_block").distinct().join(firsts, "_block", "left")
    carried = blocks.withColumn("_carry", F.first("_first", ignorenulls=True).over(later)).select("_block", "_carry")
    joined = local.where(F.col("_kind") == 0).join(F.broadcast(carried), "_block", "left")
    return joined.select(F.col("t").alias(time_col), F.coalesce("_local", "_carry").alias(out_col))


def previous_value(
    df: DataFrame, order_col: str, value_col: str, out_col: str, block_size: int = 8640
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row in ``order_col`` order.

    Inside a block the previous row comes from its window partition; the
    first row of a block takes the last row of the nearest earlier block,
    found over one summary row per block.
    """
    blocked = df.withColumn("_block", _block_of(order_col, block_size))
    within = Window.partitionBy("_block").orderBy(order_col)
    local = blocked.withColumn("_prev", F.lag(value_col).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    lasts = blocked.groupBy("_block").agg(F.max_by(value_col, order_col).alias("_last"))
    before = Window.orderBy("_block")
    carried = lasts.select("_block", F.lag("_last").over(before).alias("_carry"))
    joined = local.join(F.broadcast(carried), "_block", "left")
    value = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out_col, value).drop("_block", "_prev", "_first", "_carry")

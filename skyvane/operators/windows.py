"""Event-time windows and the per-device measure means over them.

Windows are epoch-aligned ``[start, start + size)`` intervals starting every
``slide``; Spark expands each reading into its ``ceil(size / slide)`` windows
and plans the means as a partial (map-side) and a final hash aggregate, so a
hot device is combined before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvane.schemas import MEASURES


def sliding_window(
    time_col: str | Column = "event_time", size: str = "10 seconds", slide: str | None = "5 seconds"
) -> Column:
    """Window struct column; a slide equal to the size gives tumbling windows."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    if slide is None or slide == size:
        return F.window(c, size)
    return F.window(c, size, slide)


def window_bounds(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace the window struct with ``period_start`` and ``period_end``."""
    others = [c for c in df.columns if c != window_col]
    return df.select(
        *others,
        F.col(f"{window_col}.start").alias("period_start"),
        F.col(f"{window_col}.end").alias("period_end"),
    )


def assign_windows(
    df: DataFrame,
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    time_col: str = "event_time",
) -> DataFrame:
    """One row per input row and window holding its time; untimed rows drop out."""
    windowed = df.where(F.col(time_col).isNotNull()).withColumn(
        "window", sliding_window(time_col, size, slide)
    )
    return window_bounds(windowed)


def pane_start(size: str, slide: str | None, time_col: str = "event_time") -> Column:
    """Epoch microseconds at which the pane of a time starts; null without a time.

    Panes are the longest equal stretches that no window start or end cuts, so
    all times of a pane lie in the same windows.
    """
    micros = [pd.Timedelta(text) // pd.Timedelta(microseconds=1) for text in (size, slide or size)]
    time = F.unix_micros(time_col)
    return time - F.pmod(time, F.lit(math.gcd(*micros)))


def measure_aggs(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Unweighted means that keep each measure's name; nulls skipped, NaN kept."""
    return [F.avg(m).alias(m) for m in measures]


def window_means(
    df: DataFrame,
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    keys: Sequence[str] = ("device",),
    measures: Sequence[str] = MEASURES,
    time_col: str = "event_time",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Means of each measure per key and window holding at least one reading.

    A null key is its own group; empty windows give no row. Output columns:
    keys, measures, extra aggregates, ``period_start``, ``period_end``.
    """
    grouped = df.where(F.col(time_col).isNotNull()).groupBy(
        *keys, sliding_window(time_col, size, slide).alias("window")
    )
    agg = grouped.agg(*measure_aggs(measures), *extra_aggs)
    return window_bounds(agg)


def pane_means(
    df: DataFrame, size_seconds: int, slide_seconds: int, measures: Sequence[str] = MEASURES, time_col: str = "event_time"
) -> DataFrame:
    """The means of ``window_means`` for windows much longer than their slide.

    Readings are first summed per device and pane of one slide. Only these sums
    are copied into the windows that hold the pane, so a reading moves once,
    however many windows it counts for. The size must be a multiple of the slide.
    """
    if size_seconds % slide_seconds:
        raise ValueError("the window size must be a multiple of the slide")
    parts = [agg(m).alias(f"{name}_{m}") for m in measures for name, agg in (("sum", F.sum), ("n", F.count))]
    pane = F.window(time_col, f"{slide_seconds} seconds")
    panes = df.where(F.col(time_col).isNotNull()).groupBy("device", pane.alias("pane")).agg(*parts)
    start = F.unix_seconds("pane.start")
    first = start - (size_seconds - slide_seconds)
    copies = panes.withColumn("start", F.explode(F.sequence(first, start, F.lit(slide_seconds))))
    means = [(F.sum(f"sum_{m}") / F.nullif(F.sum(f"n_{m}"), F.lit(0))).alias(m) for m in measures]
    return copies.groupBy("device", "start").agg(*means).select(
        "device",
        *measures,
        F.timestamp_seconds("start").alias("period_start"),
        F.timestamp_seconds(F.col("start") + size_seconds).alias("period_end"),
    )


def summary_columns(df: DataFrame, *extra: str) -> DataFrame:
    """Fix the summary column order: device, means, window bounds, extras."""
    return df.select("device", *MEASURES, "period_start", "period_end", *extra)


def window_reading_counts(
    df: DataFrame,
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Readings per device and window, with non-null counts per measure.

    NaN counts as a value; only null is skipped.
    """
    grouped = df.where(F.col("event_time").isNotNull()).groupBy(
        "device", sliding_window("event_time", size, slide).alias("window")
    )
    agg = grouped.agg(
        F.count(F.lit(1)).alias("readings"), *[F.count(m).alias(f"{m}_n") for m in measures]
    )
    return window_bounds(agg).select(
        "device", "period_start", "period_end", "readings", *[f"{m}_n" for m in measures]
    )


def device_means(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Readings and the mean of each measure per device, with no windowing."""
    return df.where(F.col("event_time").isNotNull()).groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"), *measure_aggs(measures)
    )

"""Joining a large table with a small side whose size is checked first.

Per-batch and per-partition tables (one row per trigger interval or topic
partition) are small next to the readings, but their size is a property of
the data, not a constant. ``join_small`` counts the small side, broadcasts it
only under a row bound and otherwise falls back to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest small side that is broadcast, in rows and in estimated bytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

_WIDTHS = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4}


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough width of a row: 8 bytes per fixed field, 32 per variable one."""
    total = 0
    for f in df.schema.fields:
        name = f.dataType.typeName()
        total += _WIDTHS.get(name, 8 if name in ("long", "double", "timestamp", "timestamp_ntz", "decimal") else 32)
    return max(total, 8)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute a derived table once and cut its lineage.

    A reliable checkpoint writes it to the shared checkpoint folder, so a lost
    executor does not force recomputing it from the whole input, and later
    branches of a plan read it instead of recomputing it.
    """
    from skyvane.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a small derived table once (see ``cut_lineage``)."""
    return cut_lineage(df)


class SmallTable:
    """A derived table computed once (lineage cut) with its counted rows."""

    def __init__(self, df: DataFrame):
        self.df = materialize_small(df)
        self.rows = self.df.count()

    def broadcastable(self, max_rows: int = BROADCAST_ROW_LIMIT, columns=None) -> bool:
        """True while the table's rows and estimated bytes stay under the limits."""
        df = self.df if columns is None else self.df.select(*columns)
        return self.rows <= max_rows and self.rows * estimated_row_bytes(df) <= BROADCAST_BYTE_LIMIT

    def join_to(self, big: DataFrame, on, how: str = "inner", columns=None) -> DataFrame:
        """Join ``big`` with (some ``columns`` of) this table, broadcasting it
        only while its rows and estimated bytes stay under the limits."""
        small = self.df if columns is None else self.df.select(*columns)
        if self.broadcastable(columns=columns):
            return big.join(F.broadcast(small), on, how)
        return big.join(small, on, how)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only while its counted
    rows and estimated bytes stay under the limits; a shuffle join otherwise."""
    table = SmallTable(small)
    if table.broadcastable(max_rows):
        return big.join(F.broadcast(table.df), on, how)
    return big.join(table.df, on, how)

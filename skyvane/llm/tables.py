"""Tables of a corpus folder, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.operators.joins import BROADCAST_BYTE_LIMIT
from skyvane.session import new_work_dir


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation of
    the steps before, and several readers share one computation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Bytes of text in a table, from which numbers of buckets are chosen."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int, limit: int = BROADCAST_BYTE_LIMIT // 16) -> DataFrame:
    """Mark a counted table for broadcast while it stays under ``limit`` bytes."""
    return F.broadcast(df) if rows * row_bytes <= limit else df

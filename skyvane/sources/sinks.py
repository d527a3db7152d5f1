"""Sinks: the summary table (Cassandra or Parquet) and topic publishing.

The summary table is written with ``DataFrameWriter``; the format is a
parameter, so a Parquet folder and a Cassandra table take the same calls.
Cassandra upserts natively by primary key. A Parquet folder is append-only,
so its keyed view is read back as the last write per key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


@dataclass
class CassandraAuth:
    """Connection settings of a Cassandra cluster, as session options."""

    host: str
    port: int = 9042
    user: str | None = None
    password: str | None = None
    consistency: str = "LOCAL_QUORUM"

    def session_conf(self) -> dict[str, str]:
        """Connector settings for the session or the writer."""
        conf = {
            "spark.cassandra.connection.host": self.host,
            "spark.cassandra.connection.port": str(self.port),
            "spark.cassandra.output.consistency.level": self.consistency,
        }
        if self.user is not None:
            conf["spark.cassandra.auth.username"] = self.user
        if self.password is not None:
            conf["spark.cassandra.auth.password"] = self.password
        return conf


@dataclass
class SummaryTable:
    """Where window summaries go: a Cassandra table or a Parquet folder.

    ``partition_by`` applies to Parquet only (``batch_id`` for snapshot
    histories, so that a replayed batch can replace its own folder).
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    partition_by: tuple[str, ...] = ()

    @classmethod
    def cassandra(cls, keyspace: str, table: str, auth: CassandraAuth | None = None) -> "SummaryTable":
        """A Cassandra table, with connection and authentication settings."""
        opts = {"keyspace": keyspace, "table": table}
        if auth is not None:
            opts.update(auth.session_conf())
        return cls(CASSANDRA_FORMAT, opts)

    @classmethod
    def parquet(cls, path: str, partition_by: tuple[str, ...] = ()) -> "SummaryTable":
        """A Parquet folder, optionally partitioned."""
        return cls("parquet", {}, path, partition_by)

    def _writer(self, df: DataFrame, mode: str):
        w = df.write.format(self.format).options(**self.options).mode(mode)
        if self.partition_by and self.format == "parquet":
            w = w.partitionBy(*self.partition_by)
        return w

    def append(self, df: DataFrame) -> None:
        """Insert rows; earlier rows stay (Cassandra upserts rows with equal keys)."""
        w = self._writer(df, "append")
        w.save(self.path) if self.path else w.save()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (replay-safe batches).

        A Parquet table without partition columns is partitioned by
        ``batch_id``; without that column there is nothing to replace by.
        """
        if self.format != "parquet":
            self.append(df)
            return
        keys = self.partition_by or tuple(c for c in ("batch_id",) if c in df.columns)
        if not keys:
            raise ValueError("replacing part of a Parquet table needs partition columns or a batch_id column")
        w = df.write.format(self.format).options(**self.options).mode("overwrite").partitionBy(*keys)
        w.option("partitionOverwriteMode", "dynamic").save(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's current content."""
        r = spark.read.format(self.format).options(**self.options)
        return r.load(self.path) if self.path else r.load()

    def exists(self, spark: SparkSession) -> bool:
        """True when a Parquet folder already holds data (always true otherwise)."""
        if self.format != "parquet":
            return True
        try:
            spark.read.parquet(self.path)
        except AnalysisException:
            return False
        return True


def keyed_view(history: DataFrame, key: str = "uuid", order: str = "batch_id") -> DataFrame:
    """What a store keyed by ``key`` holds after the writes: the last per key."""
    cols = [c for c in history.columns if c != key]
    last = F.max_by(F.struct(*cols), F.col(order)).alias("r")
    return history.groupBy(key).agg(last).select(key, *[F.col(f"r.{c}") for c in cols])


def topic_records(
    df: DataFrame,
    value: str = "value",
    topic: str = "weather",
    key: str | None = None,
    content_type: str = "application/json",
) -> DataFrame:
    """Records to publish: key (null unless given), value, topic and one header."""
    header = F.array(
        F.struct(F.lit("Content-Type").alias("key"), F.lit(content_type).cast("binary").alias("value"))
    )
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.col(value).alias("value"), F.lit(topic).alias("topic"), header.alias("headers"))


def publish(records: DataFrame, bootstrap_servers: str | None = None, path: str | None = None) -> None:
    """Write records to Kafka (headers included) or to an archive folder.

    The archive is packed with zstd: JSON payloads are mostly digits, which codecs
    that only replace repeats leave at a byte each.
    """
    if bootstrap_servers:
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .save()
        )
    elif path:
        records.write.mode("append").option("compression", "zstd").parquet(path)
    else:
        raise ValueError("give bootstrap_servers or path")


def upsert_windows(sink: SummaryTable, rows: DataFrame, batch_id: int | None = None) -> None:
    """Upsert window rows under their stable id (``uuid``).

    Cassandra replaces rows with equal keys. A Parquet table stores the write
    under ``batch_id`` (replacing that batch on a rerun); ``keyed_view`` reads
    the current row per id.
    """
    if sink.format != "parquet":
        sink.append(rows)
        return
    tagged = rows if batch_id is None else rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    sink.replace_partitions(tagged)


def write_side_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append rows to a side table (quarantine, late data) in a Parquet folder."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)

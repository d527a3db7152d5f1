"""Topic records from Kafka, or from a Parquet archive of the same records.

Both give the topic record schema, as a table or as a stream, so the same
parsing and windowing code runs on either.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.schemas import RECORD_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive of topic records with the fixed record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_archive(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Stream an archive folder of topic record files, oldest files first.

    A file stream needs a folder: to stream one file, pass its folder and the
    file name as ``glob``. Missing files are skipped, as a consumer that
    tolerates lost data skips expired offsets.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever file system it lies."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.exists(at) and system.getFileStatus(at).isDirectory()


def stream_table_file(spark: SparkSession, table_path: str, **kwargs) -> DataFrame:
    """Stream a single Parquet table file (or folder) of topic records."""
    if table_path.endswith(".parquet") and not is_folder(spark, table_path):
        folder, name = os.path.split(table_path.rstrip("/"))
        return stream_archive(spark, folder, glob=name, **kwargs)
    return stream_archive(spark, table_path, **kwargs)


@dataclass
class KafkaSource:
    """Settings of a Kafka topic subscription.

    ``starting_offsets`` is 'earliest', 'latest', or a map from partition to
    offset. With ``fail_on_data_loss`` off, offsets that expired are skipped.
    """

    bootstrap_servers: str
    topic: str = "weather"
    starting_offsets: str | Mapping[int, int] = "earliest"
    fail_on_data_loss: bool = False
    min_partitions: int | None = None
    max_offsets_per_trigger: int | None = None
    extra_options: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Reader options for ``format('kafka')``."""
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets_option(self.topic, self.starting_offsets),
            "includeHeaders": "true",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        opts.update(self.extra_options)
        return opts

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream."""
        return spark.readStream.format("kafka").options(**self.options()).load()

    def read(self, spark: SparkSession) -> DataFrame:
        """The topic as a table (a bounded read)."""
        return spark.read.format("kafka").options(**self.options()).load()


def starting_offsets_option(topic: str, start: str | Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` value: a keyword or the per-partition JSON map.

    Spark's Kafka source needs a map to name every partition of the topic; in
    it, -2 stands for the earliest offset and -1 for the latest.
    """
    if isinstance(start, str):
        return start
    return json.dumps({topic: {str(p): int(o) for p, o in start.items()}})


def from_offsets(records: DataFrame, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Records at or after each partition's start, as a consumer would read them.

    'earliest' keeps every record; 'latest' starts one past the last record, so
    a fixed archive gives nothing; a map gives per-partition offsets, raised to
    the first present offset (rows below it do not exist), and unmapped
    partitions start at the earliest. Absent offsets are skipped silently.
    """
    if isinstance(start, str):
        if start == "earliest":
            return records
        if start == "latest":
            return records.where(F.lit(False))
        raise ValueError(f"unknown start position: {start!r}")
    if not start:
        return records
    pairs: list[Column] = []
    for p, o in start.items():
        pairs += [F.lit(int(p)), F.lit(int(o)).cast("long")]
    bound = F.create_map(*pairs)[F.col("partition")]
    return records.where(bound.isNull() | (F.col("offset") >= bound))

"""Relaying the topic: timed readings go on as clean records, the rest as rejects.

Each micro-batch is published under its id and replaces its own records when it
runs again, so a folder holds every record once, however often the job stops. A
Kafka topic can get a batch twice when the job fails between publishing and the
commit; its consumers tell copies by the position in the record's headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyvane.functions.payload import encode_reading_json
from skyvane.operators.readings import classify_records
from skyvane.sources.sinks import SummaryTable, publish

CLEAN_TOPIC, REJECTED_TOPIC = "weather-clean", "weather-rejected"


def relayed_records(records: DataFrame, clean: str = CLEAN_TOPIC, rejected: str = REJECTED_TOPIC) -> DataFrame:
    """The record to publish for each position of the topic.

    A clean record carries the reading as JSON and its content type, a reject the
    value as it came and the first check that it fails. Copies of a position
    count once.
    """
    ok = F.col("reason") == "ok"
    header = lambda key, value: F.struct(F.lit(key).alias("key"), F.encode(value, "UTF-8").alias("value"))
    position = F.concat_ws(":", "partition", "offset")
    once = classify_records(records.dropDuplicates(["partition", "offset"]), ("partition", "offset", "value"))
    return once.select(
        "partition",
        "offset",
        F.when(ok, clean).otherwise(rejected).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.when(ok, encode_reading_json("event_time")).otherwise(F.col("value")).alias("value"),
        F.when(ok, F.array(header("Content-Type", F.lit("application/json")), header("Position", position)))
        .otherwise(F.array(header("Reason", F.col("reason")), header("Position", position)))
        .alias("headers"),
        F.when(~ok, F.col("reason")).alias("reason"),
    )


def start_relay(
    records: DataFrame,
    checkpoint: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Relay a stream of topic records to a folder of records or a Kafka cluster.

    All copies of a position must come in the same micro-batch, as they do from
    Kafka, which has none, and from a scheduled archive.
    """
    if bool(path) == bool(bootstrap_servers):
        raise ValueError("give either a path or bootstrap_servers")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = relayed_records(batch)
        if path:
            SummaryTable.parquet(path).replace_partitions(out.withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
        else:
            publish(out.select("topic", "key", "value", "headers"), bootstrap_servers)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()

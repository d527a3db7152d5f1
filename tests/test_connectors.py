"""Connector settings: Kafka source and Cassandra sink options, as plain dicts.

The broker, host and credentials below are made up for the test.
"""

from __future__ import annotations

import json

from skyvane.sources.sinks import CASSANDRA_FORMAT, CassandraAuth, SummaryTable, topic_records
from skyvane.sources.topic import KafkaSource, starting_offsets_option


def test_kafka_source_options():
    src = KafkaSource("broker:9093", topic="weather", min_partitions=8, max_offsets_per_trigger=100000)
    assert src.options() == {
        "kafka.bootstrap.servers": "broker:9093",
        "subscribe": "weather",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "100000",
    }


def test_per_partition_starting_offsets():
    text = starting_offsets_option("weather", {0: 42, 3: -2})
    assert json.loads(text) == {"weather": {"0": 42, "3": -2}}
    assert starting_offsets_option("weather", "latest") == "latest"


def test_cassandra_sink_options():
    auth = CassandraAuth("cassandra.local", user="writer", password="not-a-real-secret")
    table = SummaryTable.cassandra("stuff", "weather", auth)
    assert table.format == CASSANDRA_FORMAT and table.path is None
    assert table.options == {
        "keyspace": "stuff",
        "table": "weather",
        "spark.cassandra.connection.host": "cassandra.local",
        "spark.cassandra.connection.port": "9042",
        "spark.cassandra.output.consistency.level": "LOCAL_QUORUM",
        "spark.cassandra.auth.username": "writer",
        "spark.cassandra.auth.password": "not-a-real-secret",
    }


def test_topic_records_have_a_null_key_and_one_json_header(spark):
    df = spark.createDataFrame([(b"{}",)], "value binary")
    row = topic_records(df, topic="weather").collect()[0]
    assert row.key is None and row.topic == "weather"
    assert [(h.key, bytes(h.value)) for h in row.headers] == [("Content-Type", b"application/json")]


def test_command_line_runs_the_stream(spark, scratch):
    import os

    from skyvane.cli import main, parse_args, settings_from
    from streamfeed import write_batches

    feed = os.path.join(scratch, "feed")
    write_batches(feed, [[(1, 10), (6, 20)], [(60, 30)]])
    sink = os.path.join(scratch, "sink")
    late = os.path.join(scratch, "late")
    argv = ["--archive", feed, "--sink-path", sink, "--preset", "snapshot", "--trigger", "available-now",
            "--checkpoint", os.path.join(scratch, "cp"), "--late-path", late]
    assert main(argv) == 0
    assert spark.read.parquet(sink).count() == 5
    assert spark.read.parquet(late + "_marks").count() >= 1
    kafka = settings_from(parse_args(["--kafka", "b:1", "--starting-offsets", '{"0": 5}', "--cassandra-host", "h",
                                      "--cassandra-user", "u", "--cassandra-password-env", "NO_SUCH_VARIABLE"]))
    assert kafka.source.options()["startingOffsets"] == '{"weather": {"0": 5}}'
    assert kafka.sink.options["spark.cassandra.auth.username"] == "u"
    assert "spark.cassandra.auth.password" not in kafka.sink.options


def test_keyed_upserts_replace_rows_and_replays_change_nothing(spark, scratch):
    import datetime as dt
    import os

    from skyvane.functions.ids import stable_window_id
    from skyvane.sources.sinks import keyed_view, upsert_windows

    t0, t1 = dt.datetime(2026, 5, 4, 0, 0, 0), dt.datetime(2026, 5, 4, 0, 0, 10)
    schema = "device string, temp double, humd double, pres double, period_start timestamp, period_end timestamp"
    first = spark.createDataFrame([("a", 1.0, 2.0, 3.0, t0, t1), (None, 5.0, None, 7.0, t0, t1)], schema)
    later = spark.createDataFrame([("a", 9.0, 2.0, 3.0, t0, t1)], schema)
    sink = SummaryTable.parquet(os.path.join(scratch, "keyed"), partition_by=("batch_id",))
    upsert_windows(sink, first.withColumn("uuid", stable_window_id()), batch_id=0)
    upsert_windows(sink, first.withColumn("uuid", stable_window_id()), batch_id=0)
    assert sink.read(spark).count() == 2
    upsert_windows(sink, later.withColumn("uuid", stable_window_id()), batch_id=1)
    view = {r.device: r.temp for r in keyed_view(sink.read(spark)).collect()}
    assert view == {"a": 9.0, None: 5.0}

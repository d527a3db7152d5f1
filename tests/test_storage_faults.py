"""Folders given by URI, keyed Parquet sinks, odd payload endings, empty results.

All payloads and rows are made up for these tests.
"""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from skyvane.functions.payload import parse_json
from skyvane.operators.readings import parse_records
from skyvane.operators.sink_history import _agree
from skyvane.plans.payload import payload_quarantine
from skyvane.schemas import RECORD_SCHEMA
from skyvane.sources.sinks import SummaryTable
from skyvane.sources.topic import stream_table_file
from skyvane.streaming.devices import read_status, start_status_stream
from skyvane.streaming.late import LateDataTables


def test_folder_by_uri_streams_like_the_plain_path(spark, data_root, scratch):
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "weather_records.parquet"))
    folder = f"{scratch}/weather_records.parquet"
    records.repartition(2).write.parquet(folder)
    for n, path in enumerate((folder, f"file://{folder}")):
        query = stream_table_file(spark, path).writeStream.format("memory").queryName(f"seen{n}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"seen{n}").count() == records.count()


def test_keyed_parquet_sink_keeps_earlier_batches(spark, scratch):
    sink = SummaryTable.parquet(f"{scratch}/sink")
    for batch in (1, 2, 2):
        sink.replace_partitions(spark.createDataFrame([("a", batch)], "device string, batch_id long"))
    assert sorted(r.batch_id for r in sink.read(spark).collect()) == [1, 2]


def test_only_a_single_object_is_a_reading(spark):
    good = '{"timestamp": 1.5, "device": "d", "temp": "x", "humd": 2.0}'
    texts = [good, good + " ", good + " junk", good + good, good + " ]", good + ",{}", "[" + good + "]", "", None, "7"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_json("t").alias("p"))
    got = {r.i: r.p and (r.p.timestamp, r.p.temp, r.p.humd) for r in rows.collect()}
    assert {i for i, p in got.items() if p and p[0]} == {0, 1} and got[0] == (1.5, None, 2.0)


def test_means_that_are_not_finite_agree_only_with_themselves(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(nan, 5.0), (inf, 5.0), (inf, -inf), (nan, nan), (inf, inf), (None, None), (1.0, 1.0 + 1e-12), (None, 1.0)]
    out = spark.createDataFrame(rows, "a double, b double").select(_agree(F.col("a"), F.col("b"), 1e-9).alias("x")).collect()
    assert [r.x for r in out] == [False, False, False, True, True, True, True, False]


def test_empty_results_keep_their_columns(spark, data_root, scratch):
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "weather_records.parquet"))
    records.limit(0).write.parquet(f"{scratch}/weather_records.parquet")
    assert payload_quarantine(spark, scratch).count() == 0
    assert LateDataTables(f"{scratch}/late", f"{scratch}/marks").read_late(spark).count() == 0


def test_fields_are_read_as_the_producer_wrote_them(spark):
    texts = [
        '{"timestamp":1,"device":7.10,"temp":"NaN","humd":"-Infinity","pres":NaN}',
        '{"timestamp":1,"device": 1e3 ,"temp":1}',
        '{"timestamp":1,"device":"NaN","temp":2}',
        '{"timestamp":1,"device":07.5,"temp":2}',
    ]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "offset long, value binary")
    parsed = parse_records(rows.withColumn("timestamp", F.current_timestamp()), keep=("offset",)).orderBy("offset").collect()
    assert [r.device for r in parsed] == ["7.10", "1e3", "NaN", None]
    assert [r.temp for r in parsed] == [None, 1.0, 2.0, None]
    assert parsed[0].humd is None and math.isnan(parsed[0].pres)


def test_status_stream_resumes_and_keeps_newer_values(spark, scratch):
    def land(offset, seconds, temp, humd):
        value = f'{{"timestamp":{seconds},"device":"d","temp":{temp},"humd":{humd}}}'.encode()
        row = [(None, value, "weather", 0, offset, dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc), 0, None)]
        spark.createDataFrame(row, RECORD_SCHEMA).write.mode("append").parquet(f"{scratch}/feed")

    status = SummaryTable.parquet(f"{scratch}/status")
    for reading in [(0, 100, 1.0, 5.0), (1, 200, 2.0, "NaN"), (2, 150, 9.0, 6.0)]:
        land(*reading)
        records = stream_table_file(spark, f"{scratch}/feed")
        start_status_stream(records, status, f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    (row,) = read_status(spark, status).collect()
    assert (row.last_event_time.timestamp() % 1000, row.temp, row.humd, row.pres) == (200, 2.0, 6.0, None)

"""Edge cases of decoding, parsing, event time, quarantine and clamping.

The payloads below are made up for the test: they imitate a sensor feed with
broken, mistyped and out-of-range readings.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from skyvane.functions.payload import clamp_measure, decode_value, encode_reading_json, parse_json
from skyvane.operators.dedupe import drop_resent
from skyvane.operators.readings import parse_records, quarantine
from skyvane.operators.windows import assign_windows
from skyvane.schemas import RECORD_SCHEMA

UTC = dt.timezone.utc

# (payload, epoch second of the event time or None, device, temp, windows)
CASES = [
    (b'{"timestamp":9.9,"device":"a","temp":2}', 9, "a", 2.0, 2),
    (b'{"timestamp":10,"device":"a","temp":2}', 10, "a", 2.0, 2),
    (b'{"timestamp":-1.5,"device":"a","temp":2}', -1, "a", 2.0, 2),
    (b'{"timestamp":1,"device":"a"}', 1, "a", None, 2),
    (b'{"timestamp":1,"temp":2}', 1, None, 2.0, 2),
    (b'{"timestamp":1,"Device":"a","temp":2}', 1, None, 2.0, 2),
    (b'{"timestamp":1,"device":7,"temp":2}', 1, "7", 2.0, 2),
    (b'{"timestamp":1,"device":"a","temp":"2.5"}', 1, "a", None, 2),
    (b'{"timestamp":1,"device":"a","temp":NaN}', 1, "a", math.nan, 2),
    (b'{"timestamp":1,"device":"a","temp":2,"x":1}', 1, "a", 2.0, 2),
    (b'{"device":"a","temp":2}', None, "a", 2.0, 0),
    (b'{"timestamp":1728366343699,"device":"a","temp":2}', None, "a", 2.0, 0),
    (b'{"timestamp":NaN,"device":"a","temp":2}', None, "a", 2.0, 0),
    (b'{"timestamp":Infinity,"device":"a","temp":2}', None, "a", 2.0, 0),
    (b'{"timestamp":"1","device":"a","temp":2}', None, "a", 2.0, 0),
    (b'{"timestamp":1,"device":"a","temp":', None, None, None, 0),
    (b'[{"timestamp":1,"device":"a","temp":2}]', None, None, None, 0),
    (b"junk", None, None, None, 0),
    (b"{'timestamp':1,'device':'a'}", None, None, None, 0),
    (b"", None, None, None, 0),
    (None, None, None, None, 0),
    (b"\xff\xfe", None, None, None, 0),
    (b'{"timestamp":1,"device":"\xff\xfe","temp":1}', None, None, None, 0),
]

REASONS = {
    b'{"device":"a","temp":2}': "no_time",
    b'{"timestamp":1728366343699,"device":"a","temp":2}': "bad_time",
    b'{"timestamp":NaN,"device":"a","temp":2}': "bad_time",
    b'{"timestamp":Infinity,"device":"a","temp":2}': "bad_time",
    b'{"timestamp":"1","device":"a","temp":2}': "no_time",
    b'{"timestamp":1,"device":"a","temp":': "malformed",
    b'[{"timestamp":1,"device":"a","temp":2}]': "malformed",
    b"junk": "malformed",
    b"{'timestamp':1,'device':'a'}": "malformed",
    b"": "empty_value",
    None: "null_value",
    b"\xff\xfe": "bad_utf8",
    b'{"timestamp":1,"device":"\xff\xfe","temp":1}': "bad_utf8",
}


def records_of(spark, values):
    base = dt.datetime(2026, 5, 4, tzinfo=UTC)
    rows = [(None, v, "weather", 0, i, base, 0, []) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def same(a, b):
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    return a == b


def test_parse_and_event_time(spark):
    recs = records_of(spark, [c[0] for c in CASES])
    got = {r["offset"]: r for r in parse_records(recs).collect()}
    for i, (_, second, device, temp, _) in enumerate(CASES):
        r = got[i]
        expected_time = None if second is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second)
        assert r["event_time"] == expected_time, (i, CASES[i][0], r)
        assert r["device"] == device, (i, r)
        assert same(r["temp"], temp), (i, r)


def test_window_counts_per_reading(spark):
    recs = records_of(spark, [c[0] for c in CASES])
    counts = {r["offset"]: r["n"] for r in assign_windows(parse_records(recs)).groupBy("offset").count().withColumnRenamed("count", "n").collect()}
    for i, case in enumerate(CASES):
        assert counts.get(i, 0) == case[4], (i, case)


def test_windows_are_epoch_aligned(spark):
    recs = records_of(spark, [b'{"timestamp":-1,"device":"a"}', b'{"timestamp":9,"device":"a"}'])
    rows = assign_windows(parse_records(recs)).select("offset", F.unix_seconds("period_start").alias("s"), F.unix_seconds("period_end").alias("e")).collect()
    got = sorted((r.offset, r.s, r.e) for r in rows)
    assert got == [(0, -10, 0), (0, -5, 5), (1, 0, 10), (1, 5, 15)]


def test_quarantine_reasons(spark):
    values = [c[0] for c in CASES]
    got = {r["offset"]: r["reason"] for r in quarantine(records_of(spark, values)).collect()}
    expected = {i: REASONS[v] for i, v in enumerate(values) if v in REASONS}
    assert got == expected


def test_decode_keeps_control_characters(spark):
    values = [b"a\x00b\tc", "é".encode(), b"\xc0\xaf", b"\xed\xa0\x80", b""]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r[0] for r in df.select(decode_value("value")).collect()]
    assert got == ["a\x00b\tc", "é", None, None, ""]


def test_clamp_measure(spark):
    df = spark.createDataFrame([(v,) for v in [None, math.nan, -3.0, 0.0, 55.5, 100.0, 130.0]], "h double")
    got = [r[0] for r in df.select(clamp_measure("h")).collect()]
    assert got == [None, 0.0, 0.0, 0.0, 55.5, 100.0, 100.0]


def test_encoded_json_parses_back(spark):
    ts = dt.datetime(2026, 5, 4, 1, 2, 3)
    rows = [(ts, "a\"b", 1.5, None, math.nan), (ts, None, -2.0, 100.0, 1e-4)]
    df = spark.createDataFrame(rows, "event_time timestamp, device string, temp double, humd double, pres double")
    enc = df.select(encode_reading_json("event_time").alias("value"))
    texts = [bytes(r[0]).decode() for r in enc.collect()]
    for text in texts:
        obj = json.loads(text)
        assert set(obj) == {"timestamp", "device", "temp", "humd", "pres"}
        assert obj["timestamp"] == ts.replace(tzinfo=UTC).timestamp()
    back = enc.select(parse_json(F.col("value").cast("string")).alias("p")).select("p.*").collect()
    assert back[0]["device"] == 'a"b' and back[0]["humd"] is None and math.isnan(back[0]["pres"])
    assert back[1]["device"] is None and back[1]["pres"] == 1e-4


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_record_is_timed_or_quarantined(spark, data_root, scale):
    from skyvane.plans.common import records

    recs = records(spark, f"{data_root}/{scale}")
    timed = parse_records(recs).where(F.col("event_time").isNotNull()).count()
    assert timed + quarantine(recs).count() == recs.count()


def test_example_reading_and_its_windows(spark):
    value = b'{"timestamp": 1728366343.6998773, "device": "boston", "temp": 49.17, "humd": 50.74, "pres": 1021.39}'
    row = assign_windows(parse_records(records_of(spark, [value]))).orderBy("period_start").collect()
    assert [r.event_time for r in row] == [dt.datetime(2024, 10, 8, 5, 45, 43)] * 2
    assert [(r.period_start, r.period_end) for r in row] == [
        (dt.datetime(2024, 10, 8, 5, 45, 35), dt.datetime(2024, 10, 8, 5, 45, 45)),
        (dt.datetime(2024, 10, 8, 5, 45, 40), dt.datetime(2024, 10, 8, 5, 45, 50)),
    ]
    assert (row[0].device, row[0].temp, row[0].humd, row[0].pres) == ("boston", 49.17, 50.74, 1021.39)


def test_numbers_as_json_has_them(spark):
    """A device of -0 keeps its sign; text that only Java reads as a number is none."""
    from pyspark.sql import functions as F

    from skyvane.functions.payload import parse_json, payload_text
    from skyvane.plans.windowed import events_readings

    texts = spark.createDataFrame([('{"device": -0, "temp": 1}',), ('{"device": -0.0}',)], "v string")
    assert [r[0] for r in texts.select(parse_json(payload_text("v"))["device"]).collect()] == ["-0", "-0.0"]
    props = [('{"k": %s}' % k,) for k in ('"1d"', '"2f"', '"-1.5e2"', "3", '"NaN"', '"x"')]
    events = spark.createDataFrame(props, "props string").select(
        "props", F.timestamp_seconds(F.lit(0)).alias("ts"), F.lit("a").alias("event_type"), F.lit(1.0).alias("value"), F.lit(1).alias("user_id")
    )
    assert [r.humd for r in events_readings(events).collect()] == [None, None, -150.0, 3.0, None, None]


def test_drop_resent_keeps_the_first_position_of_odd_readings(spark):
    # Made up for the test: resent readings without device or measures, with NaN and -0.0.
    bare, odd = b'{"timestamp": 5}', b'{"timestamp": 5, "device": "a", "temp": -0.0, "humd": NaN}'
    spaced = b'{"timestamp": 5 }'
    values = [(2, 1, bare), (1, 9, bare), (1, 3, bare), (1, 4, spaced), (0, 2, odd), (0, 1, odd), (0, 3, b"{}"), (0, 4, None)]
    records = spark.createDataFrame(values, "partition int, offset long, value binary").selectExpr(
        "*", "timestamp_seconds(100 + offset) AS timestamp"
    )
    rows = drop_resent(records).selectExpr(
        "partition", "offset", "unix_seconds(append_time)", "unix_seconds(event_time)", "device", "string(temp)", "string(humd)", "pres"
    )
    assert sorted(map(tuple, rows.collect())) == [
        (0, 1, 101, 5, "a", "-0.0", "NaN", None),
        (1, 3, 103, 5, None, None, None, None),
        (1, 4, 104, 5, None, None, None, None),
    ]
    assert drop_resent(records.where("value IS NULL")).count() == 0

"""Jobs without exact SQL, checked against brute-force Python or round trips."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyvane.functions.payload import parse_json
from skyvane.plans import coverage, payload, sink, streams, topic, windowed
from skyvane.plans.common import records


def python_readings(folder):
    """Brute-force parse of the archive: (partition, offset, event second, device)."""
    t = pq.read_table(f"{folder}/weather_records.parquet").to_pydict()
    out = []
    for part, off, value, append in zip(t["partition"], t["offset"], t["value"], t["timestamp"]):
        device, second = None, None
        try:
            obj = json.loads(value.decode("utf-8")) if value else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        if isinstance(obj, dict):
            d = obj.get("device")
            device = d if isinstance(d, str) or d is None else json.dumps(d)
            ts = obj.get("timestamp")
            if isinstance(ts, (int, float)) and not isinstance(ts, bool) and -62135596800 <= ts <= 253402300799:
                second = int(ts)
        out.append((part, off, second, device, append))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_device_name_variants_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    counts = Counter(d for _, _, _, d, _ in python_readings(folder) if d is not None)
    by_norm = defaultdict(list)
    for name in counts:
        by_norm[unicodedata.normalize("NFKC", name).strip().casefold()].append(name)
    expected = sorted((n, d, counts[d], len(ds)) for n, ds in by_norm.items() if len(ds) > 1 for d in ds)
    got = sorted(tuple(r) for r in payload.device_name_variants(spark, folder).collect())
    assert got == expected and expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_devices_per_window_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact_n, exact_dev = Counter(), defaultdict(set)
    for _, _, second, device, _ in python_readings(folder):
        if second is None:
            continue
        start = second - second % 3600
        exact_n[start] += 1
        if device is not None:
            exact_dev[start].add(device)
    got = coverage.approx_devices_per_window(spark, folder).select(
        F.unix_seconds("period_start").alias("s"), "readings", "devices").collect()
    assert {r.s for r in got} == set(exact_n)
    for r in got:
        assert r.readings == exact_n[r.s]
        assert abs(r.devices - len(exact_dev[r.s])) <= 0.05 * len(exact_dev[r.s])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_lag_quantiles_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lags = defaultdict(list)
    for part, _, second, _, append in python_readings(folder):
        if second is not None:
            lags[part].append(append.timestamp() - second)
    got = coverage.arrival_lag_quantiles(spark, folder).collect()
    assert {r.partition for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r.partition])
        n = len(values)
        assert r.readings == n and r.lag_max == pytest.approx(values[-1], abs=1e-6)
        for q, v in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_publish_clean_readings_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    out = topic.publish_clean_readings(spark, folder)
    assert out.where(F.col("key").isNotNull() | (F.col("topic") != "weather-clean")).count() == 0
    assert out.select(F.size("headers")).distinct().collect()[0][0] == 1
    back = out.select(parse_json(F.col("value").cast("string")).alias("p")).select(
        F.timestamp_seconds("p.timestamp").alias("event_time"), "p.device", "p.temp", "p.humd", "p.pres")
    original = payload.drop_untimed_readings(spark, folder).drop("partition", "offset")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_topic_archive_ingest_lands_each_position_once(spark, data_root):
    folder = f"{data_root}/odd"
    landed = streams.topic_archive_ingest(spark, folder)
    positions = records(spark, folder).select("partition", "offset").distinct().count()
    timed_positions = (
        payload.drop_untimed_readings(spark, folder).select("partition", "offset").distinct().count()
    )
    assert landed.count() == timed_positions == landed.select("partition", "offset").distinct().count()
    assert timed_positions < positions


def test_append_window_summaries_adds_one_batch(spark, data_root):
    folder = f"{data_root}/sf0.01"
    before = spark.read.parquet(f"{folder}/window_writes.parquet")
    after = sink.append_window_summaries(spark, folder)
    top = before.agg(F.max("batch_id")).collect()[0][0]
    assert after.where(F.col("batch_id") <= top).exceptAll(before.select(*after.columns)).count() == 0
    new = after.where(F.col("batch_id") == top + 1)
    assert new.count() == windowed.telemetry_batch_means(spark, folder).count()
    assert after.select("uuid").distinct().count() == after.count()


def test_publish_to_archive_round_trip(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored = topic.publish_to_archive(spark, folder)
    direct = topic.publish_clean_readings(spark, folder)
    assert stored.columns == ["key", "value", "topic", "headers"]
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def python_measures(folder):
    """Brute-force timed readings with measures: device -> list of (temp, humd)."""
    t = pq.read_table(f"{folder}/weather_records.parquet").to_pydict()
    out = defaultdict(list)
    for value in t["value"]:
        try:
            obj = json.loads(value.decode("utf-8")) if value else None
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        ts = obj.get("timestamp")
        if not (isinstance(ts, (int, float)) and not isinstance(ts, bool) and -62135596800 <= ts <= 253402300799):
            continue
        d = obj.get("device")
        if d is None or not isinstance(d, str):
            continue

        def num(x):
            return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

        out[d].append((num(obj.get("temp")), num(obj.get("humd"))))
    return out


def test_ingest_over_a_grown_archive_adds_only_new_positions(spark, data_root, scratch):
    import os

    from skyvane.plans.streams import ingest_archive
    from skyvane.sources.topic import read_archive

    archive = read_archive(spark, f"{data_root}/odd/weather_records.parquet")
    cut = archive.approxQuantile("offset", [0.5], 0.0)[0]
    readings, quarantined = os.path.join(scratch, "readings"), os.path.join(scratch, "quarantine")
    ingest_archive(spark, archive.where(F.col("offset") < cut), readings, quarantined)
    ingest_archive(spark, archive, readings, quarantined)
    landed = spark.read.parquet(readings).unionByName(
        spark.read.parquet(quarantined).select("partition", "offset"), allowMissingColumns=True
    )
    positions = archive.select("partition", "offset").distinct().count()
    assert landed.count() == positions == landed.select("partition", "offset").distinct().count()

"""Row ids, offset positions, gaps and start offsets."""

from __future__ import annotations

import datetime as dt
import time
import uuid


from skyvane.functions.ids import stable_window_id, time_uuid, uuid_time_micros
from skyvane.operators.offsets import offset_gaps, resume_points, trigger_batch_id
from skyvane.sources.topic import from_offsets


def test_time_uuid_is_version_one_and_within_the_run(spark):
    start = time.time()
    rows = spark.range(2000).select(time_uuid().alias("u"), uuid_time_micros(time_uuid()).alias("t")).collect()
    end = time.time()
    ids = [r.u for r in rows]
    assert len(set(ids)) == len(ids)
    for r in rows[:50]:
        u = uuid.UUID(r.u)
        assert u.version == 1 and u.variant == uuid.RFC_4122 and r.u == str(u)
        seconds = (u.time - 0x01B21DD213814000) / 1e7
        assert start - 1 <= seconds <= end + 1
        assert start - 1 <= r.t / 1e6 <= end + 1


def test_stable_ids_depend_only_on_device_and_window(spark):
    t0, t1 = dt.datetime(2026, 5, 4, 0, 0, 0), dt.datetime(2026, 5, 4, 0, 0, 10)
    rows = [(d, t0, t1) for d in ["a", "A", "a ", "", None, "a|b"]] + [("a", t1, t1 + dt.timedelta(seconds=10))]
    df = spark.createDataFrame(rows, "device string, period_start timestamp, period_end timestamp")
    first = [r.u for r in df.select(stable_window_id().alias("u")).collect()]
    second = [r.u for r in df.repartition(3).orderBy("device", "period_start").select(stable_window_id().alias("u")).collect()]
    assert len(set(first)) == len(rows)
    assert sorted(first) == sorted(second)
    assert all(len(u) == 36 and u == u.lower() and uuid.UUID(u) for u in first)


def test_trigger_batch_is_a_floor(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 55),), (dt.datetime(1970, 1, 1, 0, 0, 9),)], "timestamp timestamp")
    assert [r[0] for r in df.select(trigger_batch_id("timestamp")).collect()] == [-1, 0]


def test_gaps_cross_block_boundaries(spark):
    offsets = [0, 1, 2, 5, 6, 15, 16, 40, 41, 41, 63, 64, 200]
    df = spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "partition int, offset long")
    got = sorted(tuple(r) for r in offset_gaps(df, block_bits=3).collect())
    present = sorted(set(offsets))
    expected = []
    for a, b in zip(present, present[1:]):
        if b > a + 1:
            expected += [(p, a + 1, b, b - a - 1) for p in (0, 1)]
    assert got == sorted(expected)


def test_from_offsets_start_positions(spark):
    df = spark.createDataFrame([(p, o) for p in (0, 1, 2) for o in range(10, 20)], "partition int, offset long")
    assert from_offsets(df, "earliest").count() == 30
    assert from_offsets(df, "latest").count() == 0
    picked = from_offsets(df, {0: 15, 1: 3})
    counts = {r.partition: r["count"] for r in picked.groupBy("partition").count().collect()}
    assert counts == {0: 5, 1: 10, 2: 10}


def test_resume_points(spark):
    ts = dt.datetime(2026, 5, 4)
    rows = [
        (0, "weather", 0, 0, 10, ts, ts), (1, "weather", 0, 10, 20, ts, ts), (2, "weather", 0, 20, 25, ts, None),
        (0, "weather", 1, 0, 5, ts, None),
    ]
    progress = spark.createDataFrame(rows, "batch_id long, topic string, partition int, start_offset long, end_offset long, planned_at timestamp, committed_at timestamp")
    got = {r.partition: (r.resume_offset, r.pending_batch, r.pending_start, r.pending_end) for r in resume_points(progress).collect()}
    assert got == {0: (20, 2, 20, 25), 1: (None, 0, 0, 5)}


def test_reporting_gaps_cross_day_blocks(spark):
    from skyvane.operators.coverage import reporting_gaps

    seconds = [0, 10, 100, 101, 250, 260, 900, 901, 5000]
    rows = [(d, dt.datetime(2026, 5, 4) + dt.timedelta(seconds=s)) for d in ("a", "b") for s in seconds]
    rows += [(None, dt.datetime(2026, 5, 4)), ("a", None)]
    df = spark.createDataFrame(rows, "device string, event_time timestamp")
    got = sorted((r.device, r.gap_seconds) for r in reporting_gaps(df, min_gap_seconds=60, block_seconds=64).collect())
    present = sorted(set(seconds))
    expected = sorted((d, b - a) for d in ("a", "b") for a, b in zip(present, present[1:]) if b - a > 60)
    assert got == expected


def test_time_uuids_differ_across_runs(spark, data_root):
    from skyvane.plans.windowed import time_uuid_ids

    folder = f"{data_root}/sf0.001"
    first = {r.uuid for r in time_uuid_ids(spark, folder).select("uuid").collect()}
    second = {r.uuid for r in time_uuid_ids(spark, folder).select("uuid").collect()}
    assert len(first) == len(second) > 0 and not first & second


def test_stable_ids_are_one_to_one_on_random_keys(spark):
    import random

    rnd = random.Random(9)
    alphabet = ["a", "A", " ", "|", "é", "é", "0", "-"]
    base = dt.datetime(2026, 5, 4)
    keys = []
    for _ in range(3000):
        device = None if rnd.random() < 0.05 else "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 4)))
        start = base + dt.timedelta(seconds=5 * rnd.randint(0, 40))
        keys.append((device, start, start + dt.timedelta(seconds=10)))
    df = spark.createDataFrame(keys, "device string, period_start timestamp, period_end timestamp")
    rows = df.select("device", "period_start", stable_window_id().alias("u")).collect()
    by_key, by_id = {}, {}
    for r in rows:
        by_key.setdefault((r.device, r.period_start), set()).add(r.u)
        by_id.setdefault(r.u, set()).add((r.device, r.period_start))
    assert all(len(v) == 1 for v in by_key.values()) and all(len(v) == 1 for v in by_id.values())

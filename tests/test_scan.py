"""Blocked ordered scans agree with a plain running computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from skyvane.operators.scan import first_marker_at_or_after, running


@pytest.mark.parametrize("how,inclusive", [("max", False), ("max", True), ("sum", True), ("sum", False), ("min", True)])
def test_running_matches_brute_force(spark, how, inclusive):
    rnd = random.Random(11)
    keys = sorted(rnd.sample(range(-500, 2000), 300))
    rows = [(k, None if rnd.random() < 0.2 else rnd.randint(-50, 50)) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.out for r in running(df, "k", "v", "out", how, inclusive, block_size=7).collect()}
    seen = []
    for k, v in rows:
        window = seen + ([v] if inclusive else [])
        vals = [x for x in window if x is not None]
        if how == "sum":
            expected = sum(vals) if vals else (0 if inclusive else None)
        elif vals:
            expected = max(vals) if how == "max" else min(vals)
        else:
            expected = None
        if how == "sum" and inclusive and not vals:
            expected = 0
        assert got[k] == expected, (k, got[k], expected)
        seen.append(v)


def test_first_marker_at_or_after(spark):
    base = dt.datetime(2026, 5, 4)
    rnd = random.Random(5)
    marks = []
    t = 0
    for b in range(40):
        t += rnd.choice([0, 3, 17, 400])
        marks.append((base + dt.timedelta(seconds=t), b))
    points = [base + dt.timedelta(seconds=s) for s in sorted({rnd.randint(-100, t + 200) for _ in range(120)})]
    pdf = spark.createDataFrame([(p,) for p in points], "t timestamp")
    mdf = spark.createDataFrame(marks, "t timestamp, b long")
    got = {r.t: r.out for r in first_marker_at_or_after(pdf, mdf, "t", "b", "out", block_seconds=60).collect()}
    for p in points:
        later = [b for mt, b in marks if mt >= p]
        assert got[p] == (min(later) if later else None)


def test_previous_value_matches_brute_force(spark):
    from skyvane.operators.scan import previous_value

    rnd = random.Random(3)
    keys = sorted(rnd.sample(range(-100, 3000), 250))
    rows = [(k, None if rnd.random() < 0.1 else rnd.randint(0, 99)) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.out for r in previous_value(df, "k", "v", "out", block_size=9).collect()}
    for i, (k, _) in enumerate(rows):
        assert got[k] == (rows[i - 1][1] if i else None), k

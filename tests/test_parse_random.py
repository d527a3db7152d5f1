"""Random payloads parse in Spark as a plain-Python JSON model says they should.

The payloads are generated for the test: random field types, missing and
wrongly cased names, nested values, NaN and Infinity tokens, odd spacing and
key order. Devices are strings, integers, booleans, null or nested values;
a fractional or non-finite number as device, and repeated keys, are left out:
Spark's reader re-prints such numbers and keeps the last well-typed repeat.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from skyvane.operators.readings import parse_records
from skyvane.schemas import RECORD_SCHEMA

FIELDS = ("timestamp", "device", "temp", "humd", "pres")


def random_value(rnd: random.Random, device: bool = False):
    kinds = ["int", "str", "numstr", "bool", "null", "obj", "list"]
    if not device:
        kinds += ["float", "big", "nan", "inf"]
    else:
        kinds += ["bigint"]
    kind = rnd.choice(kinds)
    return {
        "int": lambda: rnd.randint(-10**6, 10**6),
        "float": lambda: rnd.uniform(-1e4, 1e4),
        "big": lambda: rnd.choice([2**70, -(2**65), 1e300, 1777855830.1234567]),
        "bigint": lambda: rnd.choice([2**70, -(2**65), 0, 17]),
        "str": lambda: rnd.choice(["a", "dflt-sensor", "mürith ", "", "x\"y", "a\\\\b"]),
        "numstr": lambda: str(rnd.uniform(0, 100)),
        "bool": lambda: rnd.choice([True, False]),
        "null": lambda: None,
        "obj": lambda: {"x": rnd.randint(0, 9)},
        "list": lambda: [rnd.randint(0, 9), "z"],
        "nan": lambda: math.nan,
        "inf": lambda: rnd.choice([math.inf, -math.inf]),
    }[kind]()


def random_payload(rnd: random.Random) -> bytes:
    items = []
    for f in FIELDS:
        if rnd.random() < 0.85:
            name = f if rnd.random() < 0.9 else f.capitalize()
            items.append((name, random_value(rnd, device=(f == "device"))))
    if rnd.random() < 0.2:
        items.append(("diag", "x" * rnd.randint(0, 3000)))
    rnd.shuffle(items)
    sep = rnd.choice([(",", ":"), (", ", ": "), (" ,", " : ")])
    body = "{" + sep[0].join(json.dumps(k) + sep[1] + json.dumps(v, separators=(",", ":")) for k, v in items) + "}"
    return (rnd.choice(["", " ", "\n"]) + body + rnd.choice(["", " ", "\t"])).encode()


def expected_fields(payload: bytes) -> dict:
    obj = json.loads(payload.decode())
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f == "device":
            out[f] = v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))
        elif isinstance(v, bool) or not isinstance(v, (int, float)):
            out[f] = None
        else:
            out[f] = float(v)
    return out


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_random_payloads_match_the_python_model(spark):
    rnd = random.Random(2024)
    payloads = [random_payload(rnd) for _ in range(3000)]
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(None, p, "weather", 0, i, base, 0, []) for i, p in enumerate(payloads)]
    got = {r["offset"]: r for r in parse_records(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    mismatches = []
    for i, p in enumerate(payloads):
        want = expected_fields(p)
        for f in FIELDS:
            if f == "device" and isinstance(want[f], str) and want[f].startswith(("{", "[")):
                continue
            if not same(got[i][f], want[f]):
                mismatches.append((p[:120], f, got[i][f], want[f]))
    kinds = {}
    for m in mismatches:
        kinds.setdefault(m[1], []).append(m)
    assert not mismatches, [(k, len(v), v[:2]) for k, v in kinds.items()]

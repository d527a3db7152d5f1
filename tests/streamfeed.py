"""Feeding a file stream one micro-batch per file, for streaming tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

BASE_EPOCH = 1704067200  # 2024-01-01T00:00:00Z

_ARROW_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
        ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())]))),
    ]
)


def reading_value(second: float, temp: float, device: str = "a") -> bytes:
    return json.dumps({"timestamp": BASE_EPOCH + second, "device": device, "temp": temp}).encode()


def write_batches(folder: str, batches: list[list[tuple[float, float]]], start_batch: int = 0) -> None:
    """Write one Parquet file of topic records per batch, oldest file first.

    Batch b's records get append times inside the 10 s trigger interval b, so a
    10 s trigger replay groups them exactly as the files do.
    """
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for b, readings in enumerate(batches, start=start_batch):
        append = dt.datetime.fromtimestamp(BASE_EPOCH + 1000 + 10 * b, dt.timezone.utc)
        rows = {
            "key": [None] * len(readings),
            "value": [reading_value(s, t) for s, t in readings],
            "topic": ["weather"] * len(readings),
            "partition": [0] * len(readings),
            "offset": list(range(offset, offset + len(readings))),
            "timestamp": [append] * len(readings),
            "timestampType": [0] * len(readings),
            "headers": [[{"key": "Content-Type", "value": b"application/json"}]] * len(readings),
        }
        offset += len(readings)
        path = os.path.join(folder, f"batch-{b:04d}.parquet")
        pq.write_table(pa.table(rows, schema=_ARROW_SCHEMA), path)
        stamp = 1_700_000_000 + 100 * b
        os.utime(path, (stamp, stamp))

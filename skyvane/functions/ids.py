"""Row ids for summary rows, as built-in column expressions (no Python UDF).

``time_uuid`` gives a new RFC 4122 version-1 id per row, stamped with the
processing time, for the snapshot preset whose sink keeps every write.
``stable_window_id`` derives the same id from a device and window on every run,
so that a keyed store replaces a window's row instead of adding one.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

#: 100-nanosecond intervals between the Gregorian reform (1582-10-15), the
#: epoch of version-1 UUIDs, and the Unix epoch.
GREGORIAN_OFFSET_TICKS = 122192928000000000


def time_uuid(at: Column | None = None) -> Column:
    """A version-1 UUID string whose time field is ``at`` (default: now).

    The time fields come from ``at`` in 100 ns ticks. The 62 bits of clock
    sequence and node number the rows of a write from a random start, so rows
    stamped in the same instant never collide, however many there are.
    """
    ts = F.current_timestamp() if at is None else at
    ticks = F.unix_micros(ts) * F.lit(10) + F.lit(GREGORIAN_OFFSET_TICKS)
    low = F.pmod(ticks, F.lit(1 << 32))
    mid = F.pmod(F.shiftright(ticks, 32), F.lit(1 << 16))
    high = F.pmod(F.shiftright(ticks, 48), F.lit(1 << 12))
    head = F.format_string("%08x-%04x-1%03x-", low, mid, high)
    row = F.pmod(F.monotonically_increasing_id() + F.lit(secrets.randbits(62)), F.lit(1 << 62))
    sequence = F.shiftright(row, 48) + F.lit(0x8000)
    return F.concat(head, F.format_string("%04x-%012x", sequence, F.pmod(row, F.lit(1 << 48))))


def uuid_time_micros(uuid_col: Column) -> Column:
    """Unix microseconds encoded in a version-1 UUID string (for audits)."""
    hexs = F.concat(
        F.substring(uuid_col, 16, 3), F.substring(uuid_col, 10, 4), F.substring(uuid_col, 1, 8)
    )
    ticks = F.conv(hexs, 16, 10).cast("long")
    return F.floor((ticks - F.lit(GREGORIAN_OFFSET_TICKS)) / F.lit(10)).cast("long")


def stable_window_id(
    device: Column | str = "device",
    start: Column | str = "period_start",
    end: Column | str = "period_end",
) -> Column:
    """Repeatable UUID-shaped id of (device, window).

    The md5 of ``start|end|device`` (bounds in epoch microseconds) laid out as a
    version-3 style UUID. A null device leaves the last part out, so it differs
    from the empty name and from every other name.
    """
    d = F.col(device) if isinstance(device, str) else device
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    bounds = F.concat_ws("|", F.unix_micros(s).cast("string"), F.unix_micros(e).cast("string"))
    name = F.when(d.isNull(), bounds).otherwise(F.concat(bounds, F.lit("|"), d))
    h = F.md5(name.cast("binary"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )

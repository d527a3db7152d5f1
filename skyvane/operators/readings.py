"""From topic records to typed readings, and the records that yield none.

``parse_records`` keeps the record's position (partition, offset) and append
time next to the parsed payload; ``timed_readings`` keeps those with an event
time; ``quarantine`` sets the others aside with the first failing check.
Everything is a narrow projection: no shuffle, and the JSON is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.functions.payload import decode_value, epoch_to_time, is_json_object, parse_json, payload_text
from skyvane.schemas import MEASURES

#: Quarantine reasons in the order they are checked.
QUARANTINE_REASONS = ("null_value", "empty_value", "bad_utf8", "malformed", "no_time", "bad_time")


def flatten_payload(df: DataFrame, struct_col: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lift a parsed payload struct to top-level columns, keeping ``keep`` columns.

    The struct goes through ``inline_outer`` so that the optimizer cannot copy
    the JSON parse into later filters: each record is parsed exactly once.
    """
    return df.select(*keep, F.inline_outer(F.array(F.col(struct_col))))


def parse_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode and parse each record's value; one row per record, repeats kept.

    The record's own ``timestamp`` (append time) is available to ``keep`` as
    ``append_time``, since the payload has a field of the same name.
    Output: ``keep`` columns, then ``timestamp`` (payload epoch seconds),
    ``device``, ``temp``, ``humd``, ``pres`` and ``event_time``.
    """
    text = decode_value("value")
    renamed = records.withColumnRenamed("timestamp", "append_time")
    parsed = renamed.select(*keep, parse_json(payload_text(text)).alias("data"))
    flat = flatten_payload(parsed, "data", keep)
    return flat.withColumn("event_time", epoch_to_time("timestamp"))


def readings(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """All records as readings, including those without an event time."""
    return parse_records(records, keep).select(
        *keep, "event_time", "device", *MEASURES
    )


def drop_untimed(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Keep rows that have an event time."""
    return df.where(F.col(time_col).isNotNull())


def timed_readings(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Readings with an event time; null devices and measures stay."""
    return drop_untimed(readings(records, keep))


def quarantine_reason(value: str = "value", seconds: str = "timestamp") -> F.Column:
    """The first failing check of a record without event time.

    ``seconds`` is the parsed payload time. Checks: null value, empty value,
    invalid UTF-8, not one JSON object, no numeric time, time out of range.
    """
    v = F.col(value)
    text = decode_value(v)
    return (
        F.when(v.isNull(), "null_value")
        .when(F.length(v) == 0, "empty_value")
        .when(text.isNull(), "bad_utf8")
        .when(~is_json_object(text), "malformed")
        .when(F.col(seconds).isNull(), "no_time")
        .otherwise("bad_time")
    )


def classify_records(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Parse records and add ``reason``: 'ok' with an event time, else why not.

    The second, shape-only parse behind the reason runs only for records that
    have no event time.
    """
    keep_all = tuple(dict.fromkeys((*keep, "value")))
    parsed = parse_records(records, keep_all)
    reason = F.when(F.col("event_time").isNotNull(), F.lit("ok")).otherwise(quarantine_reason())
    return parsed.withColumn("reason", reason)


def quarantine(records: DataFrame) -> DataFrame:
    """Records with no event time: position, append time, raw value and reason."""
    classified = classify_records(records, ("partition", "offset", "append_time", "value"))
    return classified.where(F.col("reason") != "ok").select(
        "partition", "offset", "append_time", "value", "reason"
    )

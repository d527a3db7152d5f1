"""Column functions that turn record bytes into typed readings and back.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and work the same on tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyvane.schemas import PAYLOAD_SCHEMA

#: Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range a
#: Spark timestamp can hold; payload times outside it get no event time.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

#: JSON reader options: strict quoting, but NaN and Infinity tokens are read
#: as numbers, as the producer may write them.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

#: Spark's reader takes these quoted words for numbers; in a payload they are text.
_QUOTED_NUMBER = r'"(timestamp|temp|humd|pres)"\s*:\s*"[+-]?(?:NaN|INF|Infinity)"'

#: A device given as a JSON number with a fraction or exponent, or as -0, which the reader would print anew.
_NUMBER_AS_DEVICE = (
    r'"device"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0)(?=\s*[,}])'
)

_SHAPE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in PAYLOAD_SCHEMA.fields]
    + [T.StructField("_end", T.StringType())]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str) -> Column:
    """UTF-8 text of record bytes; null for null or invalid UTF-8, '' for empty."""
    return F.try_validate_utf8(_col(value).cast("string"))


def parse_json(text: Column | str, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse JSON text against a fixed schema; bad input gives nulls, never errors.

    A mistyped field (a quoted number, say) nulls only that field. Input that is
    not exactly one JSON object gives null, text after the object included: the
    text must be the first of two elements of an array with an end mark.
    """
    marked = T.StructType([*schema.fields, T.StructField("_end", T.IntegerType())])
    parsed = F.from_json(_closed(text), T.ArrayType(marked), JSON_OPTIONS)

    def alone(both: Column) -> Column:
        whole = (F.size(both) == 2) & (F.get(both, F.lit(1))["_end"] == 1)
        return F.when(whole, F.get(both, F.lit(0)).dropFields("_end"))

    return F.get(F.transform(F.array(parsed), alone), F.lit(0))  # parses once


def payload_text(text: Column | str) -> Column:
    """Payload JSON in which the reader finds each field as the producer wrote it.

    Quoted NaN and Infinity are no numbers, and a number as device name keeps
    its digits (7.10 stays '7.10').
    """
    measures = F.regexp_replace(_col(text), _QUOTED_NUMBER, '"$1":null')
    return F.regexp_replace(measures, _NUMBER_AS_DEVICE, '"device":"$1"')


def _closed(text: Column | str) -> Column:
    return F.concat(F.lit("["), _col(text), F.lit(',{"_end":1}]'))


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object, whatever its field types."""
    both = F.from_json(_closed(text), T.ArrayType(_SHAPE_SCHEMA), JSON_OPTIONS)
    alone = (F.size(both) == 2) & (F.get(both, F.lit(1))["_end"] == "1") & F.get(both, F.lit(0)).isNotNull()
    return F.coalesce(alone, F.lit(False))


def epoch_to_time(seconds: Column | str) -> Column:
    """Whole-second UTC timestamp from fractional epoch seconds.

    The fraction is cut toward zero (-1.5 becomes -1). Null, NaN, infinite and
    out-of-range values (epoch milliseconds among them) give null instead of
    an ANSI cast error.
    """
    s = _col(seconds)
    return F.when(
        s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.timestamp_seconds(s.cast("long")),
    )


def clamp_measure(value: Column | str, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Limit a measure to [lo, hi]: NaN and values below become lo, above become hi.

    Null stays null, which ``greatest``/``least`` would not guarantee.
    """
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(v) | (v < lo), F.lit(float(lo)))
        .when(v > hi, F.lit(float(hi)))
        .otherwise(v)
    )


def encode_reading_json(
    time_col: Column | str,
    device: Column | str = "device",
    measures: tuple[str, ...] = ("temp", "humd", "pres"),
) -> Column:
    """UTF-8 JSON bytes of a reading, time as epoch seconds (fraction kept).

    Null fields are written as JSON null; non-finite measures as bare NaN and
    Infinity tokens, which the reader accepts as numbers.
    """
    # Decimal seconds print as plain digits (no exponent) and keep microseconds.
    seconds = (F.unix_micros(_col(time_col)).cast("decimal(20,0)") / F.lit(1_000_000)).cast(
        "decimal(20,6)"
    )
    body = F.struct(
        seconds.alias("timestamp"),
        _col(device).alias("device"),
        *[F.col(m).alias(m) for m in measures],
    )
    text = F.to_json(body, {"ignoreNullFields": "false"})
    names = "|".join(measures)
    text = F.regexp_replace(text, f'"({names})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return text.cast("binary")

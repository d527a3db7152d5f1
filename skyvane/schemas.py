"""Fixed schemas of the telemetry data model.

A topic record is what a Kafka source hands to Spark; its ``value`` carries one
JSON payload of a sensor reading. Summary rows are what the windowed job writes.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Schema of a topic record, as Spark's Kafka source produces it and as the
#: archive stores it in Parquet.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)

#: The five payload fields of a reading: epoch seconds, device name and three
#: measures. Names are matched case-sensitively; extra fields are ignored.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("device", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("humd", T.DoubleType()),
        T.StructField("pres", T.DoubleType()),
    ]
)

#: The measures averaged per device and window.
MEASURES = ("temp", "humd", "pres")

#: Column order of a window summary row (without an id).
SUMMARY_COLUMNS = ("device", "temp", "humd", "pres", "period_start", "period_end")

#: Schema of the summary table's write history.
SUMMARY_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("humd", T.DoubleType()),
        T.StructField("pres", T.DoubleType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

#: Schema of a device profile: mean and standard deviation per measure.
PROFILE_SCHEMA = T.StructType(
    [T.StructField("device", T.StringType())]
    + [
        T.StructField(f"{m}_{stat}", T.DoubleType())
        for m in MEASURES
        for stat in ("mean", "sd")
    ]
)

"""Command-line entry point of the telemetry stream.

    python -m skyvane.cli --kafka broker:9092 --topic weather \\
        --cassandra-host cassandra --keyspace stuff --table weather \\
        --cassandra-user writer --cassandra-password-env CASSANDRA_PASSWORD \\
        --preset bounded --trigger "60 seconds" --checkpoint s3://bucket/cp/weather

Sources: a Kafka topic (``--kafka``) or a folder of archived topic records
(``--archive``). Sinks: a Cassandra table or a Parquet folder
(``--sink-path``). The password is read from the named environment variable,
never from the command line.
"""

from __future__ import annotations

import argparse
import json
import os

from skyvane.session import build_session
from skyvane.sources.sinks import CassandraAuth, SummaryTable
from skyvane.sources.topic import KafkaSource
from skyvane.streaming.late import LateDataTables, start_late_data_stream
from skyvane.streaming.pipeline import PRESETS, ArchiveSource, StreamSettings, start_telemetry_stream


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    """Parse the command-line settings of the telemetry stream."""
    p = argparse.ArgumentParser(prog="skyvane", description="Windowed means of device telemetry.")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers of the Kafka cluster")
    src.add_argument("--archive", help="folder (or Parquet file) of archived topic records")
    p.add_argument("--topic", default="weather")
    p.add_argument("--starting-offsets", default="earliest", help="earliest, latest, or JSON {partition: offset}")
    p.add_argument("--sink-path", help="Parquet folder of the summary table")
    p.add_argument("--cassandra-host")
    p.add_argument("--cassandra-port", type=int, default=9042)
    p.add_argument("--cassandra-user")
    p.add_argument("--cassandra-password-env", help="environment variable holding the password")
    p.add_argument("--keyspace", default="stuff")
    p.add_argument("--table", default="weather")
    p.add_argument("--preset", choices=sorted(PRESETS), default="bounded")
    p.add_argument("--trigger", default="10 seconds", help="processing-time interval, or 'available-now'")
    p.add_argument("--watermark", default="10 seconds")
    p.add_argument("--window", default="10 seconds")
    p.add_argument("--slide", default="5 seconds")
    p.add_argument("--checkpoint")
    p.add_argument("--shuffle-partitions", type=int)
    p.add_argument("--state-store", choices=["default", "rocksdb"], default="default")
    p.add_argument("--late-path", help="also write readings dropped behind the watermark to this table")
    p.add_argument("--master")
    return p.parse_args(argv)


def settings_from(args: argparse.Namespace) -> StreamSettings:
    """Stream settings from parsed command-line arguments."""
    if args.kafka:
        start = args.starting_offsets
        offsets = {int(k): int(v) for k, v in json.loads(start).items()} if start.startswith("{") else start
        source = KafkaSource(args.kafka, topic=args.topic, starting_offsets=offsets)
    else:
        source = ArchiveSource(args.archive)
    if args.sink_path:
        sink = SummaryTable.parquet(args.sink_path, partition_by=("batch_id",))
    elif args.cassandra_host:
        password = os.environ.get(args.cassandra_password_env) if args.cassandra_password_env else None
        auth = CassandraAuth(args.cassandra_host, args.cassandra_port, args.cassandra_user, password)
        sink = SummaryTable.cassandra(args.keyspace, args.table, auth)
    else:
        raise SystemExit("give --sink-path or --cassandra-host")
    trigger = {"availableNow": True} if args.trigger == "available-now" else {"processingTime": args.trigger}
    return StreamSettings(
        source=source,
        sink=sink,
        preset=PRESETS[args.preset],
        checkpoint=args.checkpoint,
        trigger=trigger,
        watermark=args.watermark,
        size=args.window,
        slide=args.slide,
        shuffle_partitions=args.shuffle_partitions,
        state_store=None if args.state_store == "default" else args.state_store,
        idle_batches=not args.late_path,
    )


def main(argv: list[str] | None = None) -> int:
    """Start the telemetry stream (and the late-data side output) and wait for it."""
    args = parse_args(argv)
    settings = settings_from(args)
    spark = build_session(args.master)
    queries = [start_telemetry_stream(spark, settings)]
    if args.late_path:
        if not args.checkpoint:
            raise SystemExit("--late-path needs --checkpoint")
        tables = LateDataTables(
            args.late_path, f"{args.late_path.rstrip('/')}_marks", _seconds(args.watermark), args.window, args.slide
        )
        queries.append(
            start_late_data_stream(
                settings.source.read_stream(spark), tables, f"{args.checkpoint.rstrip('/')}_late", settings.trigger
            )
        )
    for query in queries:
        query.awaitTermination()
    failed = [str(q.exception()) for q in queries if q.exception() is not None]
    if failed:
        raise SystemExit("; ".join(failed))
    return 0


def _seconds(duration: str) -> int:
    """Whole seconds of a duration such as '10 seconds' or '1 minute'."""
    number, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return int(float(number) * scale)


if __name__ == "__main__":
    raise SystemExit(main())

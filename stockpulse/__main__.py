"""Command line: list the jobs, or run one over a data folder.

    python -m stockpulse list
    python -m stockpulse run most_purchased_stocks --data /data/stock-service --show 5
    python -m stockpulse run daily_trade_activity --data /data/stock-service --output /out/daily
    python -m stockpulse ingest trade --source broker:9092 --topic stock_operation \\
        --table /data/trades --quarantine /data/rejected --checkpoint /data/progress
    python -m stockpulse ingest-all --kafka broker:9092 --folder /data/landed
    python -m stockpulse compact trade --table /data/landed/stock_operation --folder /data/days/stock_operation

With ``spark-submit``, pass this file and the same arguments.  ``--param
name=value`` sets a job parameter (numbers are converted).  Without
``--output`` the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def _ingest(args: argparse.Namespace) -> int:
    from stockpulse.sources.topics import KafkaTopic
    from stockpulse.streaming import LIVE_TRIGGER, ONCE_TRIGGER
    from stockpulse.streaming.ingest import start_ingest

    spark = SparkSession.builder.appName(f"stockpulse-ingest-{args.kind}").getOrCreate()
    source = KafkaTopic(args.source, args.topic) if args.topic else args.source
    limit = {"max_offsets_per_trigger" if args.topic else "max_files_per_trigger": args.batch_size}
    trigger = ONCE_TRIGGER if args.once else LIVE_TRIGGER
    start_ingest(spark, source, args.kind, args.table, args.quarantine, args.checkpoint, trigger, **limit).await_termination()
    return 0


def _compact(args: argparse.Namespace) -> int:
    from stockpulse.sources.compaction import compact_event_table

    spark = SparkSession.builder.appName(f"stockpulse-compact-{args.kind}").getOrCreate()
    compact_event_table(spark, args.table, args.kind, args.folder).orderBy("event_day").show(1000, truncate=False)
    return 0


def _ingest_all(args: argparse.Namespace) -> int:
    from stockpulse.sources.topics import KafkaTopic
    from stockpulse.streaming import LIVE_TRIGGER, ONCE_TRIGGER
    from stockpulse.streaming.ingest import await_all
    from stockpulse.streaming.live import KINDS, register_tables, start_live_ingest

    spark = SparkSession.builder.appName("stockpulse-ingest").getOrCreate()
    sources = {topic: KafkaTopic(args.kafka, topic) if args.kafka else f"{args.records}/{topic}" for topic in KINDS}
    limit = {"max_offsets_per_trigger" if args.kafka else "max_files_per_trigger": args.batch_size}
    register_tables(spark, args.folder)
    await_all(start_live_ingest(spark, sources, args.folder, ONCE_TRIGGER if args.once else LIVE_TRIGGER, **limit))
    return 0


def main(argv: list[str] | None = None) -> int:
    from stockpulse.plans.registry import jobs

    parser = argparse.ArgumentParser(prog="stockpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of <table>.parquet datasets")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    run.add_argument("--param", action="append", default=[], help="job parameter name=value")
    live = sub.add_parser("ingest", help="land a topic's events until stopped")
    live.add_argument("kind", choices=["call", "trade"])
    live.add_argument("--source", required=True, help="folder of topic records, or Kafka servers with --topic")
    live.add_argument("--topic", help="Kafka topic to read")
    live.add_argument("--table", required=True, help="folder of the event table")
    live.add_argument("--quarantine", required=True, help="folder for rejected records")
    live.add_argument("--checkpoint", required=True, help="folder that keeps the progress")
    live.add_argument("--batch-size", type=int, help="most Kafka records, or files, in one batch")
    live.add_argument("--once", action="store_true", help="stop when everything present is landed")
    both = sub.add_parser("ingest-all", help="land the events of both topics until stopped")
    where = both.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", help="Kafka servers")
    where.add_argument("--records", help="folder with one folder of records per topic")
    both.add_argument("--folder", required=True, help="folder for event tables, rejected records, counts and progress")
    both.add_argument("--batch-size", type=int, help="most Kafka records, or files, in one batch")
    both.add_argument("--once", action="store_true", help="stop when everything present is landed")
    compact = sub.add_parser("compact", help="gather a landed event table's small files into few per day")
    compact.add_argument("kind", choices=["call", "trade"])
    compact.add_argument("--table", required=True, help="folder of the landed event table")
    compact.add_argument("--folder", required=True, help="folder of the compacted table")
    args = parser.parse_args(argv)
    if args.command == "compact":
        return _compact(args)
    if args.command == "ingest-all":
        return _ingest_all(args)
    if args.command == "ingest":
        return _ingest(args)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"stockpulse-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

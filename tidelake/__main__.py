"""Command line for the two jobs, for spark-submit or a scheduler.

    python -m tidelake clients --log LOG --lake LAKE --checkpoints CKPT --run-ts "2024-03-16 02:00:00"
    python -m tidelake sales --log LOG --checkpoints CKPT --warehouse WH [--continuous]

``--log`` is a log directory, or ``kafka:<bootstrap servers>`` for a Kafka cluster;
``--log-option key=value`` (repeatable) passes reader settings such as ``maxFilesPerTrigger`` or
``maxOffsetsPerTrigger`` to bound each micro-batch.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tidelake.plans.clients import ClientsConfig, run_clients
from tidelake.plans.sales import SalesConfig, run_continuous, run_sales
from tidelake.sources.log import LogSource


def _log(value: str, options: list[str] | None = None) -> LogSource:
    extra = dict(option.split("=", 1) for option in (options or []))
    if value.startswith("kafka:"):
        return LogSource(kind="kafka", options={"kafka.bootstrap.servers": value[len("kafka:"):], **extra})
    return LogSource(path=value, options=extra)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidelake")
    jobs = parser.add_subparsers(dest="job", required=True)
    clients = jobs.add_parser("clients", help="one run of the clients job")
    clients.add_argument("--log", required=True)
    clients.add_argument("--log-option", action="append", default=[], metavar="KEY=VALUE")
    clients.add_argument("--lake", required=True)
    clients.add_argument("--checkpoints", required=True)
    clients.add_argument("--run-ts", help="run time, UTC; defaults to now")
    clients.add_argument("--stop-after", choices=["processed"])
    sales = jobs.add_parser("sales", help="the sales job")
    sales.add_argument("--log", required=True)
    sales.add_argument("--log-option", action="append", default=[], metavar="KEY=VALUE")
    sales.add_argument("--checkpoints", required=True)
    sales.add_argument("--warehouse")
    sales.add_argument("--namespace", default="sales")
    sales.add_argument("--provider", default="parquet")
    sales.add_argument("--catalog")
    sales.add_argument("--continuous", action="store_true", help="30-second trigger until stopped")
    return parser


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidelake-{args.job}").getOrCreate()
    if args.job == "clients":
        run_ts = args.run_ts or datetime.now(timezone.utc).replace(microsecond=0)
        config = ClientsConfig(_log(args.log, args.log_option), args.lake, args.checkpoints)
        run = run_clients(spark, config, run_ts, stop_after=args.stop_after)
        return {"run_ts": run.run_ts.isoformat(), "snapshot_version": run.snapshot_version}
    config = SalesConfig(
        log=_log(args.log, args.log_option),
        checkpoint_root=args.checkpoints,
        namespace=args.namespace,
        warehouse=args.warehouse,
        provider=args.provider,
        catalog=args.catalog,
    )
    if args.continuous:
        queries = run_continuous(spark, config)
        spark.streams.awaitAnyTermination()
        return {"tables": sorted(queries)}
    return {"tables": run_sales(spark, config)}


if __name__ == "__main__":
    print(main())

"""The command line: run the replication service, or one of the ready-made jobs."""

import argparse
import inspect
import json
import logging
import os
import signal
from collections.abc import Sequence
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession

from rowtide.operators.merge import DeleteMode
from rowtide.plans.catalog import AREAS, discover_all_jobs, discover_jobs
from rowtide.session import start_session
from rowtide.sinks.database import Database
from rowtide.sinks.jdbc import JdbcTarget
from rowtide.sinks.target import ParquetTarget, Target
from rowtide.sources.debezium import DebeziumFeed
from rowtide.sources.feeds import Feed, KafkaFeed, ParquetFeed, TextFeed
from rowtide.sources.registry import Source
from rowtide.streaming.replicate import replicate_tables
from rowtide.streaming.service import Service
from rowtide.tables import SERVER_ZONE, TABLES, TableSpec

_JDBC_CREDENTIAL_ENV_VARS = {
    "user": "ROWTIDE_JDBC_USER",
    "password": "ROWTIDE_JDBC_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    replicate_parser = subparsers.add_parser(
        "replicate", help="keep warehouse tables current from a feed"
    )
    replicate_parser.set_defaults(command=_replicate)
    add = replicate_parser.add_argument
    add("--feed", required=True, help="a folder, or SERVERS/TOPICS for kafka")
    add("--format", choices=["text", "parquet", "kafka"], default="text")
    add(
        "--debezium", action="store_true", help="the feed holds Debezium's MySQL events"
    )
    add("--target", required=True, help="a folder, or a JDBC URL")
    add("--schema", default="public", help="the schema of a JDBC target")
    add(
        "--progress",
        required=True,
        help="folder for checkpoints, journals and quarantine",
    )
    add(
        "--source",
        type=_parse_source,
        action="append",
        required=True,
        metavar="DB=ID",
        help="a source database and the dbId to tag its rows with; repeatable",
    )
    add("--table", action="append", help="replicate only this table; repeatable")
    add(
        "--declarations",
        type=Path,
        help="a JSON list of {name, key, types} for other tables",
    )
    add("--deletes", type=DeleteMode, choices=list(DeleteMode), default=DeleteMode.KEEP)
    add(
        "--from-beginning",
        action="store_true",
        help="apply the backlog found at the first start",
    )
    add(
        "--follow-schema",
        action="store_true",
        help="add and widen columns as the feed demands",
    )
    add(
        "--zone",
        default=SERVER_ZONE,
        help="the wall clock in which instants are stored",
    )
    add("--interval", default="1 second", help="how often to look for new changes")
    add(
        "--batch-size",
        type=int,
        metavar="LINES",
        help="the most that a table commits at once",
    )
    add(
        "--pause",
        type=float,
        default=5,
        metavar="SECONDS",
        help="before a failed table restarts",
    )
    add(
        "--max-restarts",
        type=int,
        help="give a table up after so many in a row; default never",
    )
    add("--once", action="store_true", help="catch up and stop")

    run_parser = subparsers.add_parser("run", help="run a job on a dataset folder")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=discover_all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the dataset folder")
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _replicate(options: argparse.Namespace) -> None:
    specs = _specs(options)
    spark = start_session("rowtide replicate")
    jobs = replicate_tables(
        spark,
        _build_feed(options, specs),
        [_target(spark, options, spec) for spec in specs],
        options.progress,
        options.source,
        from_latest=not options.from_beginning and options.format != "kafka",
        follow=options.follow_schema,
        zone=options.zone,
        batch_size=options.batch_size,
    )
    service = Service(jobs, options.max_restarts, options.pause)
    if options.once:
        service.drain()
    else:
        _run_until_stopped(service, options.interval)


def _run_until_stopped(service: Service, interval: str) -> None:
    stop_requested = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    with service.running(interval):
        while not stop_requested.is_set() and not service.wait(seconds=1):
            continue


def _run_job(options: argparse.Namespace) -> None:
    result = discover_all_jobs()[options.job](
        start_session(f"rowtide {options.job}"), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_jobs(options: argparse.Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, job in discover_jobs(area).items():
            print(f"  {name:28}{inspect.getdoc(job).splitlines()[0]}")


def _parse_source(text: str) -> Source:
    db, db_id = text.rsplit("=", 1)
    return Source(int(db_id), db)


def _specs(options: argparse.Namespace) -> list[TableSpec]:
    specs = TABLES
    if options.declarations:
        specs = [
            TableSpec(**entry) for entry in json.loads(options.declarations.read_text())
        ]
    if unknown_tables := set(options.table or ()) - {spec.name for spec in specs}:
        raise SystemExit(f"undeclared tables: {', '.join(sorted(unknown_tables))}")
    return [spec for spec in specs if not options.table or spec.name in options.table]


def _build_feed(options: argparse.Namespace, specs: Sequence[TableSpec]) -> Feed:
    if options.format == "kafka":
        servers, topics = options.feed.rsplit("/", 1)
        feed = KafkaFeed(
            servers, topics, "earliest" if options.from_beginning else "latest"
        )
    else:
        feed = {"text": TextFeed, "parquet": ParquetFeed}[options.format](options.feed)
    return DebeziumFeed(feed, specs) if options.debezium else feed


def _target(
    spark: SparkSession, options: argparse.Namespace, spec: TableSpec
) -> Target:
    if not options.target.startswith("jdbc:"):
        return ParquetTarget(
            spark, f"{options.target}/{spec.name}", spec, options.deletes
        )
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _JDBC_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return JdbcTarget(
        spark,
        Database(options.target, credentials),
        options.schema,
        spec,
        options.deletes,
    )

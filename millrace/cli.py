"""Command-line interface: ``python -m millrace ingest | tail | run | list``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from millrace.catalog import NamedJob, discover_jobs
from millrace.functions.times import TIME_UNITS
from millrace.scratch import create_scratch_folder
from millrace.session import build_session
from millrace.settings import KEEP_RULES, SCOPES
from millrace.sources.logs import Subscription
from millrace.streaming.ingestion import FEEDS, ingest
from millrace.streaming.relay import CONSOLE, tail

_LOG_HELP = "kafka://host:port, or the path of a Parquet archive of the log"
_EVERY_HELP = "keep running, with a batch this often (such as '5 seconds'); by default stop once caught up"
_LIMIT_HELP = "the most messages (Kafka) or files (archive) in a batch"
_OPTION_HELP = {
    "folder": "where the job keeps its tables and position, and goes on from them; by default it starts afresh",
    "table": "the target's path, where the job also keeps its position; by default it starts afresh",
    "settings_file": "a TOML file, which the other arguments override",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    arguments = vars(_build_parser().parse_args(argv))
    arguments.pop("command")(**arguments)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _ingest(**arguments: object) -> None:
    print(ingest(_get_session(), **arguments).report)


def _tail(
    log: str,
    topics: list[str],
    start: str,
    max_per_batch: int | None,
    output: str,
    checkpoint: str | None,
    every: str | None,
) -> None:
    spark = _get_session()
    subscription = Subscription(log, topics, start, max_per_batch)
    if checkpoint is None:
        checkpoint = (
            create_scratch_folder(spark, "tail")
            if output == CONSOLE
            else f"{output}/_checkpoint"
        )
    tail(spark, subscription, checkpoint, output, every).awaitTermination()


def _run(job: NamedJob, data_dir: str, output: str | None, **options: object) -> None:
    result = job.run(_get_session(), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _list() -> None:
    for name, job in discover_jobs().items():
        print(f"{job.family:<11}{name:<32}{job.purpose}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Jobs for event streams, on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    _add_ingest_arguments(
        subparsers.add_parser(
            "ingest",
            help="stream a topic's JSON messages into a table, one row per key",
        )
    )
    _add_tail_arguments(
        subparsers.add_parser("tail", help="show or store a log's messages as text")
    )
    run_parser = subparsers.add_parser(
        "run", help="run a named job over a folder of datasets"
    )
    job_subparsers = run_parser.add_subparsers(
        required=True, metavar="job", help="see the list command"
    )
    for name, job in discover_jobs().items():
        _add_job_arguments(
            job_subparsers.add_parser(name, description=inspect.getdoc(job.run)), job
        )
    subparsers.add_parser("list", help="list the named jobs").set_defaults(
        command=_list
    )
    return parser


def _add_ingest_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_ingest)
    parser.add_argument(
        "--settings",
        dest="settings_file",
        help="a TOML file, which the other arguments override",
    )
    parser.add_argument("--log", help=_LOG_HELP)
    parser.add_argument("--topic")
    parser.add_argument(
        "--table", help="the target's path, or its name in the database"
    )
    parser.add_argument(
        "--database-url", help="the JDBC address of a relational target"
    )
    parser.add_argument("--job-folder", help="where the job saves its position")
    parser.add_argument("--feed", choices=FEEDS, help="how messages are read")
    parser.add_argument(
        "--key", nargs="+", help="the columns by which messages are duplicates"
    )
    parser.add_argument("--columns", nargs="+", help="the columns to store")
    parser.add_argument(
        "--keep", choices=KEEP_RULES, help="which message of a key is stored"
    )
    parser.add_argument("--scope", choices=SCOPES, help="where duplicates are removed")
    parser.add_argument(
        "--remember",
        help="how long payloads are recognised, such as '2 days' (default: for ever)",
    )
    parser.add_argument(
        "--start",
        help="where a new job begins: earliest, latest (the default) or an ISO time",
    )
    parser.add_argument(
        "--rewind",
        action="store_true",
        default=None,
        help="read again from the earliest offsets",
    )
    parser.add_argument("--time-unit", choices=TIME_UNITS, help="what /Date(n)/ counts")
    parser.add_argument("--max-per-batch", type=int, help=_LIMIT_HELP)
    parser.add_argument("--every", help=_EVERY_HELP)


def _add_tail_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_tail)
    parser.add_argument("log", help=_LOG_HELP)
    parser.add_argument("--topics", nargs="+", default=[], help="by default all")
    parser.add_argument(
        "--start",
        default="earliest",
        help="earliest (the default), latest or an ISO time",
    )
    parser.add_argument(
        "--output", default=CONSOLE, help="a Parquet folder; by default the console"
    )
    parser.add_argument(
        "--checkpoint",
        help="where the position is saved; by default inside the output folder",
    )
    parser.add_argument("--max-per-batch", type=int, help=_LIMIT_HELP)
    parser.add_argument("--every", help=_EVERY_HELP)


def _add_job_arguments(parser: argparse.ArgumentParser, job: NamedJob) -> None:
    parser.set_defaults(command=_run, job=job)
    parser.add_argument("data_dir", help="the folder that holds the datasets")
    parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; by default its head is shown",
    )
    for option in job.options:
        help_text = (
            _OPTION_HELP.get(option.name)
            if option.default is None
            else "default: %(default)s"
        )
        flag = f"--{option.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            default=option.default,
            help=help_text,
            **_argparse_kwargs(option.annotation),
        )


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return ``add_argument`` kwargs for a bool, sequence or (possibly optional) scalar type annotation."""
    value_type, *_ = get_args(annotation) or [annotation]
    if value_type is bool:
        return {"action": "store_true"}
    return {
        "type": value_type,
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }

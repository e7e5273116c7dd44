"""Run ratebook's jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ratebook.jobs import find_jobs
from ratebook.plans.handover import deliver_warehouse
from ratebook.plans.refresh import refresh, refresh_pending, table_counts
from ratebook.session import build_session
from ratebook.sinks.database import Database
from ratebook.sinks.warehouse import RejectedRowsError, Warehouse
from ratebook.streaming.runner import Pace

_JOB_OPTIONS = ("output_dir", "subscription", "run_time", "strict", "url", "moments")
_INPUT_HELP = "folder of the input tables"
_WAREHOUSE_HELP = "folder of the published tables"
_TIME_HELP = "ISO time, in UTC unless it has an offset"
# Spark's default format has millisecond precision, but distinguishing runs requires microseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratebook").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (FileNotFoundError, RejectedRowsError) as error:
        raise SystemExit(f"ratebook: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    refresh_cmd = add_command(
        "refresh", _refresh, "load a run's landed feeds and price them"
    )
    refresh_cmd.add_argument("--input", required=True, help=_INPUT_HELP)
    refresh_cmd.add_argument(
        "--subscription", required=True, help="whose catalog to load"
    )
    refresh_cmd.add_argument(
        "--run-time", type=_parse_utc_time, help=f"{_TIME_HELP}; else all waiting runs"
    )
    refresh_cmd.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )

    deliver_cmd = add_command(
        "deliver", _deliver, "copy the published tables to a database"
    )
    deliver_cmd.add_argument("--url", required=True, help="JDBC address")

    add_command("jobs", _list_jobs, "list the jobs")

    run_cmd = add_command("run", _run, "run a job by name")
    run_cmd.add_argument("job", choices=find_jobs(), metavar="JOB")
    run_cmd.add_argument("--input", required=True, help=_INPUT_HELP)
    run_cmd.add_argument(
        "--warehouse", dest="output_dir", help="where to publish; else it is a trial"
    )
    run_cmd.add_argument("--subscription", help="whose catalog to use")
    run_cmd.add_argument("--run-time", type=_parse_utc_time, help=_TIME_HELP)
    run_cmd.add_argument(
        "--strict", action="store_true", default=None, help="fail on a bad row"
    )
    run_cmd.add_argument("--url", help="JDBC address")
    run_cmd.add_argument(
        "--as-of", dest="moments", nargs="+", type=_parse_utc_time, help=_TIME_HELP
    )
    run_cmd.add_argument(
        "--every", help="keep a stream running, with a batch each '1 minute' or so"
    )
    run_cmd.add_argument(
        "--files-per-batch", type=int, help="the most files in a stream's batch"
    )

    query_cmd = add_command("query", _query, "run Spark SQL over the published tables")
    query_cmd.add_argument("statement")

    compact_cmd = add_command(
        "compact", _compact, "merge the small files that streams leave in a table"
    )
    compact_cmd.add_argument("table")

    unused_cmd = add_command(
        "unused", _list_unused, "list the folders that no published table needs"
    )

    for cmd in (refresh_cmd, deliver_cmd, query_cmd, compact_cmd, unused_cmd):
        cmd.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    for cmd in (run_cmd, query_cmd):
        cmd.add_argument("--save", help="write the whole result to this new folder")
        cmd.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session("ratebook"), args.warehouse)


def _refresh(args: argparse.Namespace) -> None:
    spark = build_session("ratebook refresh")
    if args.run_time is None:
        counts_df = refresh_pending(
            spark, args.input, args.warehouse, args.subscription, args.strict
        )
        counts_df.orderBy("run_timestamp", "table_name").show(1_000, truncate=False)
        return
    warehouse = refresh(
        spark, args.input, args.warehouse, args.subscription, args.run_time, args.strict
    )
    table_counts(warehouse.current()).orderBy("table_name").show(truncate=False)


def _deliver(args: argparse.Namespace) -> None:
    snapshot = _warehouse(args).current()
    deliver_warehouse(Database.at(snapshot.spark, args.url), snapshot)


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    job = find_jobs()[args.job]
    options = {
        name: vars(args)[name] for name in _JOB_OPTIONS if vars(args)[name] is not None
    }
    if args.every or args.files_per_batch:
        options["pace"] = Pace(args.every, args.files_per_batch)
    unsupported_options = options.keys() - inspect.signature(job).parameters.keys()
    if unsupported_options:
        raise SystemExit(
            f"{args.job} takes no {', '.join(sorted(unsupported_options))}"
        )
    _output_result(
        job(build_session(f"ratebook {args.job}"), args.input, **options), args
    )


def _query(args: argparse.Namespace) -> None:
    snapshot = _warehouse(args).current()
    snapshot.create_views()
    _output_result(snapshot.spark.sql(args.statement), args)


def _compact(args: argparse.Namespace) -> None:
    with _warehouse(args).update() as snapshot:
        snapshot.compact(snapshot.definition(args.table))


def _list_unused(args: argparse.Namespace) -> None:
    for folder in _warehouse(args).unused_folders():
        print(folder)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result_df.write.save(
            args.save, args.format, header=True, timestampNTZFormat=_TIME_FORMAT
        )
    else:
        result_df.show(truncate=40)

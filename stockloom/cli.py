"""Command-line interface: one subcommand per job, with its keyword arguments as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from stockloom.jobs import Job, discover_jobs
from stockloom.layout import LayoutError
from stockloom.plans.export import export_csv_dumps
from stockloom.session import build_session
from stockloom.streaming.runner import StreamConfig

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser(
    prog: str, summary: str, jobs: Mapping[str, Job]
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog=prog, description=summary)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-result", metavar="DIR", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument("--log-level", default="WARN", help="Spark's log level")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``stockloom`` command."""
    summary = "Reconcile stock sheets with shop catalogs on Spark."
    jobs = discover_jobs() | {"export_csv_dumps": export_csv_dumps}
    run_cli(build_parser("stockloom", summary, jobs), argv)


def run_cli(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    args = parser.parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    spark.sparkContext.setLogLevel(args.log_level)
    job_kwargs = {
        param.name: _get_argument_value(args, param)
        for param in _get_job_parameters(args.job)
    }
    try:
        result_df: DataFrame = args.job(spark, **job_kwargs)
    except LayoutError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args.save_result:
        result_df.write.parquet(args.save_result)
    else:
        result_df.show(truncate=40)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif param_type is StreamConfig:
        subparser.add_argument(
            "--files-per-batch", type=int, help="bound each micro-batch"
        )
        subparser.add_argument(
            "--poll-seconds", type=int, help="keep looking for new files"
        )
    elif param_type is bool:
        action = argparse.BooleanOptionalAction
        subparser.add_argument(option, action=action, default=parameter.default)
    else:
        subparser.add_argument(
            option,
            type=_PARSERS.get(param_type, param_type),
            nargs="*" if typing.get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def _get_argument_value(
    args: argparse.Namespace, parameter: inspect.Parameter
) -> object:
    if parameter.annotation is StreamConfig:
        return StreamConfig(args.files_per_batch, args.poll_seconds)
    return getattr(args, parameter.name)

"""Command-line interface for listing, describing and running jobs and streams."""

import argparse
import inspect
import json
import time
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from runledger.jobs import JOBS, STREAMS
from runledger.ledger import Ledger
from runledger.session import build_session
from runledger.sinks.outputs import Outputs

Parameters = dict[str, float | str]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, which defaults to the process arguments, and run the requested command."""
    options = _parser().parse_args(argv)
    options.command(options)


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder that holds the recorded tables"
    )
    common_parser.add_argument(
        "--out", required=True, help="folder below which all output is written"
    )

    parser = argparse.ArgumentParser(
        prog="runledger", description="Plan, catalogue and audit seeded runs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="name the jobs and streams").set_defaults(
        command=_list_jobs
    )

    describe_parser = subparsers.add_parser(
        "describe", help="tell what one job or stream does, and why"
    )
    describe_parser.add_argument(
        "name", choices=JOBS | STREAMS, metavar="NAME", help="a name that 'list' gives"
    )
    describe_parser.set_defaults(command=_describe_job)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run jobs, one after the other"
    )
    run_parser.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help="a job that 'list' names"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="also print the first rows of each result",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a parameter that 'describe' shows",
    )
    run_parser.set_defaults(command=_run_jobs)

    watch_parser = subparsers.add_parser(
        "watch", parents=[common_parser], help="apply the new files of an inbox"
    )
    watch_parser.add_argument(
        "stream", choices=STREAMS, metavar="STREAM", help="a stream that 'list' names"
    )
    watch_parser.add_argument(
        "--inbox", required=True, help="folder in which new files arrive"
    )
    watch_parser.add_argument(
        "--max-files", type=int, metavar="N", help="take at most N files at a time"
    )
    mode_group = watch_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--follow", action="store_true", help="keep watching after catching up"
    )
    mode_group.add_argument(
        "--export", action="store_true", help="then copy the result to plain Parquet"
    )
    watch_parser.set_defaults(command=_run_stream)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    for heading, registry in (("Jobs", JOBS), ("Streams", STREAMS)):
        print(f"{heading}:")
        for name, job in registry.items():
            print(f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(options: argparse.Namespace) -> None:
    print(inspect.getdoc((JOBS | STREAMS)[options.name]))
    if options.name in JOBS and (defaults := _get_default_parameters(options.name)):
        print(
            "\nParameters:",
            ", ".join(f"{name}={value}" for name, value in defaults.items()),
        )


def _run_jobs(options: argparse.Namespace) -> None:
    if unknown := set(dict(options.set)).difference(
        *map(_get_default_parameters, options.jobs)
    ):
        raise SystemExit(
            f"None of these jobs has the parameter {', '.join(sorted(unknown))}"
        )
    parameters = {
        name: _parse_overrides(_get_default_parameters(name), dict(options.set))
        for name in options.jobs
    }
    spark = build_session()
    with (
        Ledger(spark, options.data).shared_views()
        if len(options.jobs) > 1
        else nullcontext()
    ):
        for name in options.jobs:
            spark.sparkContext.setJobDescription(name)
            start_time = time.monotonic()
            result_df = _run_job(spark, name, options, parameters[name])
            print(
                f"{name}: done in {time.monotonic() - start_time:.0f} s, output is in {options.out}"
            )
            if options.show:
                result_df.show(options.show, truncate=60)


def _run_job(
    spark: SparkSession,
    job_name: str,
    options: argparse.Namespace,
    parameters: Parameters,
) -> DataFrame:
    """Run a job. Report jobs write no output themselves, so their result is stored under the job name."""
    job = JOBS[job_name]
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, options.data, options.out, **parameters)
    return Outputs(spark, options.out).store(
        job_name, job(spark, options.data, **parameters)
    )


def _run_stream(options: argparse.Namespace) -> None:
    stream = STREAMS[options.stream](build_session(), options.data, options.out)
    stream.start(options.inbox, options.follow, options.max_files).awaitTermination()
    print(f"{stream.name}: caught up with {options.inbox}")
    if options.export:
        table_name = f"{stream.name}_export"
        stream.out.store(table_name, stream.result())
        print(f"{stream.name}: exported to {stream.out.path(table_name)}")


def _get_default_parameters(job_name: str) -> Parameters:
    """Return a job's tunable numeric and string parameters with their default values."""
    parameters = inspect.signature(JOBS[job_name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if isinstance(param.default, int | float | str)
    }


def _parse_overrides(defaults: Parameters, overrides: dict[str, str]) -> Parameters:
    """Return the `overrides` that a job accepts, parsing those with a numeric default as numbers."""
    accepted = {name: text for name, text in overrides.items() if name in defaults}
    try:
        return {
            key: text if isinstance(defaults[key], str) else json.loads(text)
            for key, text in accepted.items()
        }
    except json.JSONDecodeError as error:
        raise SystemExit(f"'{error.doc}' is not a number") from None


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value

"""Command-line interface: ``careloom list`` and ``careloom run JOB --data-dir DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from careloom.plans.directory import AREAS, get_all_jobs, get_area_jobs
from careloom.session import get_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="careloom", description="Customer-support data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their parameters")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output-dir", help="where a job that stores tables keeps them from run to run"
    )
    run_parser.add_argument(
        "--result",
        help="a new folder to write the job's result to as Parquet, instead of showing it",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter: text, a date, JSON, or @module:attribute for a Python object such as a backend",
    )
    return parser


def _get_job_parameters(job: Callable[..., Any]) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_parameter_value(raw_value: str, parameter: inspect.Parameter) -> Any:
    if raw_value.startswith("@"):
        return pkgutil.resolve_name(raw_value[1:])
    if raw_value == "null":
        return None
    parsers = {"str": str, "date": date.fromisoformat}
    return parsers.get(parameter.annotation.removesuffix(" | None"), json.loads)(
        raw_value
    )


def _list_jobs() -> None:
    for area in AREAS:
        print(f"\n{area}")
        for name, job in get_area_jobs(area).items():
            print(
                f"  {name}({', '.join(_get_job_parameters(job))})\n      {inspect.getdoc(job).splitlines()[0]}"
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return

    job = get_all_jobs()[args.job]
    raw_options = dict(setting.partition("=")[::2] for setting in args.set)
    if args.output_dir:
        raw_options["output_dir"] = args.output_dir
    job_params = _get_job_parameters(job)
    if unknown := sorted(raw_options.keys() - job_params.keys()):
        parser.error(
            f"{args.job} does not take {', '.join(unknown)}; it takes: {', '.join(job_params) or 'nothing'}"
        )
    if any(value.startswith("@") for value in raw_options.values()):
        # Modules that define scorers build columns at import time, which requires an active session.
        get_session(args.master)
    try:
        options = {
            name: _parse_parameter_value(value, job_params[name])
            for name, value in raw_options.items()
        }
    except (ValueError, ImportError, AttributeError) as error:
        parser.error(f"a parameter cannot be read: {error}")

    result_df = job(get_session(args.master), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)

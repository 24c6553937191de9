"""Run a job from the command line."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from beatledger.jobs import JOBS
from beatledger.runtime import build_session, get_job_folder
from beatledger.sinks.tables import publish_table


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="beatledger",
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("source", help="a data folder, a Parquet table or CSV exports")
    parser.add_argument(
        "--output", help="the folder under which to publish the results"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        dest="settings",
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text; may be repeated",
    )
    parser.add_argument(
        "--save",
        action="store_true",
        help="also save the returned table, which a job that publishes nothing always does",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    return parser


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` strings into the job's keyword arguments.

    For a dataclass parameter, such as ``model`` or ``pace``, a JSON object overrides
    only the fields it specifies.
    """
    defaults = job.__kwdefaults__ or {}
    job_kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} takes {', '.join(defaults) or 'none'}, not {name!r}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        is_dataclass = dataclasses.is_dataclass(defaults[name])
        job_kwargs[name] = (
            dataclasses.replace(defaults[name], **value) if is_dataclass else value
        )
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job. Saved results are written to ``<output>/results/<job>`` as Parquet."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    if args.save and not args.output:
        parser.error("--save needs --output")
    try:
        job_kwargs = parse_job_arguments(job, args.settings)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    spark = build_session(f"beatledger {args.job}")
    accepts_output = "output" in inspect.signature(job).parameters
    if accepts_output:
        job_kwargs["output"] = args.output
    result_df = job(spark, args.source, **job_kwargs)
    if args.output and (args.save or not accepts_output):
        result_df = publish_table(
            result_df, get_job_folder(spark, args.output, f"results/{args.job}")
        )
    if args.show:
        result_df.show(args.show, truncate=False)

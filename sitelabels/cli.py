"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from sitelabels.jobs import Job, discover_jobs, get_job_summary
from sitelabels.session import build_session
from sitelabels.sources.delimited import write_csv

_SPEC_OPTIONS = {
    "facility_id": {"type": int, "help": "report one site only"},
    "tasks": {"help": "sampling events to keep, joined by |"},
    "method_group": {"help": "the group of analytes to report"},
    "chemicals": {"help": "display names that narrow the group, joined by |"},
    "coord_type": {"help": "the coordinate system of the map"},
    "units": {"help": "the unit to convert results and levels to"},
    "level_set": {"help": "the set of screening levels"},
    "reportable": {
        "choices": ["exact", "prefix"],
        "help": "whether a bare Y counts as reportable",
    },
    "fraction": {"help": "T for total or D for dissolved, in the subfacility report"},
    "detects_only": {
        "action": argparse.BooleanOptionalAction,
        "help": "omit non-detects from the fraction report",
    },
    "show_unvalidated": {
        "action": argparse.BooleanOptionalAction,
        "help": "treat unvalidated data as available",
    },
}

# Parsers for a job's other parameters, keyed by the first word of their type annotation.
_OPTION_TYPES = {"int": int, "float": float, "str": str, "date": date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="sitelabels", description="Run a job over a folder of laboratory tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        _add_job_options(
            subparsers.add_parser(
                name, help=get_job_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("source", help="the folder to read")
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the rows to a new folder instead of showing some",
    )
    subparser.add_argument(
        "--format", default="parquet", help="the format for --save (default: parquet)"
    )
    subparser.add_argument("--master", help="where to run, unless spark-submit says")
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option_type = _OPTION_TYPES.get(parameter.annotation.split()[0])
        if name == "spec":
            for field, option in _SPEC_OPTIONS.items():
                arg_kwargs = {
                    **option,
                    "help": f"{option['help']} (default: {getattr(parameter.default, field)})",
                }
                subparser.add_argument(
                    _to_cli_flag(field), default=argparse.SUPPRESS, **arg_kwargs
                )
        elif option_type is not None:
            arg_kwargs = f"default: {parameter.default}"
            subparser.add_argument(
                _to_cli_flag(name),
                type=option_type,
                default=argparse.SUPPRESS,
                help=arg_kwargs,
            )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the command-line arguments, then show or save its output."""
    options = vars(build_parser().parse_args(argv))
    job, output_path, file_format, master = (
        options.pop(name) for name in ("job", "save", "format", "master")
    )
    spec_param = inspect.signature(job).parameters.get("spec")
    if spec_param is not None:
        overrides = {
            name: options.pop(name) for name in _SPEC_OPTIONS if name in options
        }
        options["spec"] = replace(spec_param.default, **overrides)

    result_df = job(build_session(f"sitelabels {job.__name__}", master), **options)
    if output_path is None:
        result_df.show(truncate=40)
    elif file_format == "csv":
        write_csv(result_df, output_path)
    else:
        result_df.write.format(file_format).save(output_path)

"""Command-line interface. Each job's options and help come from its signature and docstring."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from holdfast.functions.dates import utc_today
from holdfast.jobs import JOBS
from holdfast.ml.features import MissingClassError
from holdfast.ml.model import MissingModelError
from holdfast.session import build_session
from holdfast.sources.inputs import SourceError
from holdfast.sources.scratch import tidy_scratch
from holdfast.sources.tables import MissingTableError

log = logging.getLogger(__name__)

_OPTION_HELP = {
    "source": "the folder of the input tables, or catalog:<database>",
    "target": "the folder to publish in; without it the job is a trial run",
    "warehouse": "the folder that earlier jobs published in",
    "as_of": "the date that tenure and recency are measured from, as YYYY-MM-DD or today",
    "every": "keep running and look for new files this often, such as '5 minutes'",
    "candidates": "one JSON object each, with a name and any of features, settings and tune",
}

# Errors with self-explanatory messages, reported without a traceback that would obscure them.
_MISSING_INPUT_ERRORS = (
    SourceError,
    MissingTableError,
    MissingModelError,
    MissingClassError,
)


def _date(text: str) -> date:
    return utc_today() if text == "today" else date.fromisoformat(text)


def _get_job_parameters(func: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(func).parameters.values() if p.name != "spark"]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_job_parameters(func):
        annotation = parameter.annotation
        if is_dataclass(annotation):
            _add_options(parser, annotation)
            continue
        value_type, *_ = get_args(annotation) or [annotation]
        help_text = _OPTION_HELP.get(parameter.name, "")
        if parameter.default not in (parameter.empty, None, "", ()):
            help_text += " (default: %(default)s)"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                _date
                if value_type is date
                else getattr(value_type, "parse", value_type)
            ),
            nargs=None if get_origin(annotation) in (None, UnionType) else "+",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=help_text,
        )


def _build_job_kwargs(func: Callable, options: dict) -> dict:
    def resolve_argument(parameter: inspect.Parameter):
        annotation = parameter.annotation
        return (
            annotation(**_build_job_kwargs(annotation, options))
            if is_dataclass(annotation)
            else options[parameter.name]
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(func)
    }


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Account health and churn analytics"
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        _add_options(command, job)
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=50, help="rows to print without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    if "as_of" in options:
        log.info("Running as of %s", options.as_of or "today")
    spark = build_session(f"holdfast {options.job.__name__}")
    with tidy_scratch(spark):
        try:
            result = options.job(spark, **_build_job_kwargs(options.job, vars(options)))
        except _MISSING_INPUT_ERRORS as error:
            raise SystemExit(f"{options.job.__name__}: {error}") from error
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.show, truncate=40)

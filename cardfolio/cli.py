"""Run any job from the command line: ``python -m cardfolio <job> --source <folder>``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from cardfolio.jobs import JOBS
from cardfolio.session import start_session


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text}") from None


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    if isinstance(type_hint, types.UnionType):
        type_hint = typing.get_args(type_hint)[0]
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(type_hint):
        kwargs = {"type": typing.get_args(type_hint)[0], "nargs": "+"}
    else:
        kwargs = {
            "type": {date: date.fromisoformat, Decimal: _parse_decimal}.get(
                type_hint, type_hint
            )
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=f"default: {default}",
        **kwargs,
    )


def _get_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each optional job parameter, expanding dataclasses into one option per field."""
    type_hints = typing.get_type_hints(job)
    for name, default in _get_defaults(job).items():
        if dataclasses.is_dataclass(default):
            _add_job_options(parser, type(default))
            parser.description += f"\n\n{inspect.getdoc(type(default))}"
        else:
            _add_option(parser, name, type_hints[name], default)


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        name: (
            type(default)(**_build_job_kwargs(type(default), args))
            if dataclasses.is_dataclass(default)
            else getattr(args, name)
        )
        for name, default in _get_defaults(job).items()
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardfolio", description="Card-portfolio jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument(
            "--source",
            default=".",
            help="folder that holds <table>.parquet for each input table",
        )
        subparser.add_argument(
            "--save",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to show"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("cardfolio").setLevel(logging.INFO)
    job = JOBS[args.job]
    result_df = job(start_session(), args.source, **_build_job_kwargs(job, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.orderBy(result_df.columns).show(args.show, truncate=False)

"""Command-line interface: ``job`` runs a job on archive files, ``query`` queries a data folder.

Options are generated from each command's function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs import clustering, ingest, similar
from reelkin.plans import (
    archive,
    audits,
    clusters,
    factors,
    genres,
    graphs,
    neighbours,
    pairs,
    recommendations,
    streams,
    updates,
    vectors,
)
from reelkin.session import get_session
from reelkin.sources.tables import write_table

Command = Callable[..., DataFrame]

JOB_MODULES = (similar, clustering, ingest)
QUERY_MODULES = (
    archive,
    pairs,
    neighbours,
    vectors,
    genres,
    clusters,
    factors,
    recommendations,
    audits,
    graphs,
    updates,
    streams,
)

# A command group: its name, help text and the modules that define its commands.
Kind = tuple[str, str, Sequence[ModuleType]]
KINDS = (
    ("job", "run a job on archive files", JOB_MODULES),
    ("query", "run a query on a folder of Parquet tables", QUERY_MODULES),
)


def discover_commands(modules: Sequence[ModuleType]) -> dict[str, Command]:
    """Find the modules' public functions that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("spark") is SparkSession
        and function.__annotations__["return"] is DataFrame
    }


def build_parser(kinds: Sequence[Kind] = KINDS) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job and query."""
    parser = argparse.ArgumentParser(
        "reelkin", description="Run a job or query on Spark."
    )
    groups = parser.add_subparsers(required=True)
    for kind, help_text, modules in kinds:
        commands = groups.add_parser(kind, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, command in discover_commands(modules).items():
            doc = inspect.getdoc(command)
            subparser = commands.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.set_defaults(command=command)
            _add_options(subparser, command)
            subparser.add_argument(
                "--output", help="folder for the tables; without it none is kept"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="result rows to print"
            )
    return parser


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "output")
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_cli_parameters(target):
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        required = parameter.default is parameter.empty
        match = re.search(
            rf"^ +{parameter.name}: (.+)", inspect.getdoc(target), re.MULTILINE
        )
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=None if required else parameter.default,
            help=(
                "path"
                if required
                else f"{match[1] if match else ''} (default: %(default)s)"
            ),
            **_option_type(parameter.annotation),
        )


def _option_type(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", **_option_type(type_args[0])}
    if origin is UnionType:
        return _option_type(next(arg for arg in type_args if arg is not NoneType))
    return {"type": date.fromisoformat if annotation is date else annotation}


def _build_arguments(target: Callable, options: argparse.Namespace) -> dict[str, Any]:
    def resolve_argument(name: str, cls: Any) -> Any:
        return (
            cls(**_build_arguments(cls, options))
            if is_dataclass(cls)
            else getattr(options, name)
        )

    return {
        p.name: resolve_argument(p.name, p.annotation)
        for p in _get_cli_parameters(target)
    }


def run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a parsed command.

    If the command has no ``output`` parameter, write its result to ``--output`` when that is set.
    """
    command = options.command
    kwargs = _build_arguments(options.command, options)
    if "output" in inspect.signature(command).parameters:
        return command(spark, output=options.output, **kwargs)
    result = command(spark, **kwargs)
    return write_table(result, options.output) if options.output else result


def main(argv: Sequence[str] | None = None, kinds: Sequence[Kind] = KINDS) -> None:
    """Parse the arguments, run the command and print the first rows of its result."""
    options = build_parser(kinds).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    result = run_command(get_session(f"reelkin {options.command.__name__}"), options)
    if options.show:
        result.show(options.show, truncate=60)

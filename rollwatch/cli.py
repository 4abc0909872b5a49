"""Command-line interface. Subcommands and options are generated from function signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from rollwatch import commands
from rollwatch.functions.dates import Day, as_date
from rollwatch.plans.catalog import get_named_queries, get_public_functions
from rollwatch.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in ``commands``, plus ``query`` for named queries."""
    parser = argparse.ArgumentParser(
        "rollwatch", description="End-of-day stock-futures analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in get_public_functions(commands).items():
        _add_command(subparsers, name.replace("_", "-"), function)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in get_named_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result, if any."""
    arguments = vars(build_parser().parse_args(argv))
    function, save_path, num_rows = (
        arguments.pop(key, None) for key in ("function", "save", "show")
    )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rollwatch").setLevel(logging.INFO)
    try:
        result = function(build_session(), **arguments)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"rollwatch: {error}") from error
    if save_path:
        result.write.parquet(save_path)
    elif num_rows:
        result.show(num_rows, truncate=False)


def _add_command(subparsers: argparse.Action, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    signature = inspect.signature(function)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(function=function)

    _session, *parameters = signature.parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **_argument_options(parameter))
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)r",
                **_argument_options(parameter),
            )
    if signature.return_annotation is not None:
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print; default: 50",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder instead",
        )


def _argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation in (bool, bool | None):
        return {"action": argparse.BooleanOptionalAction}
    if parameter.annotation == Sequence[str]:
        return {"nargs": "*"}
    if parameter.annotation in (Day, Day | None):
        return {"type": as_date}
    return {
        "type": parameter.annotation if parameter.annotation in (int, float) else str
    }

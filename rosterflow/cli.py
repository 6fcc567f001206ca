"""CLI that exposes each public function in ``commands`` as a subcommand, with its parameters as arguments."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from rosterflow import commands
from rosterflow.operators.resolution import LinkThresholds
from rosterflow.queries.catalog import get_public_functions
from rosterflow.session import build_session
from rosterflow.sources.endpoint import Endpoint
from rosterflow.streaming.runner import FileStreamConfig

# Parameters that expand into one argument per field, and parameters that cannot be passed on the command line.
_COMPOSITE_PARAM_TYPES = {
    "endpoint": Endpoint,
    "evidence": LinkThresholds,
    "feed": FileStreamConfig,
}
_NON_CLI_PARAMS = ("spark", "open_session")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")
    for name, param_type in _COMPOSITE_PARAM_TYPES.items():
        if name in _get_cli_parameters(command):
            arguments[name] = param_type(
                **{
                    field: arguments.pop(field)
                    for field in _get_cli_parameters(param_type)
                }
            )
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = build_session(master)
    command(**arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterflow", description="Customer-record data work on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def _get_cli_parameters(target: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: param
        for name, param in inspect.signature(target).parameters.items()
        if name not in _NON_CLI_PARAMS
    }


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add required parameters as positional arguments and parameters with defaults as options."""
    for name, parameter in _get_cli_parameters(target).items():
        annotation = parameter.annotation
        default = parameter.default
        flag = f"--{name.replace('_', '-')}"
        type_args = typing.get_args(annotation)
        help_text = None if default is None else f"default: {default}"
        if name in _COMPOSITE_PARAM_TYPES:
            _add_arguments(parser, _COMPOSITE_PARAM_TYPES[name])
        elif default is parameter.empty:
            parser.add_argument(name)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(annotation) is typing.Literal:
            parser.add_argument(
                flag, choices=type_args, default=default, help=help_text
            )
        else:
            value_type = type_args[0] if type_args else annotation
            parser.add_argument(flag, type=value_type, default=default, help=help_text)

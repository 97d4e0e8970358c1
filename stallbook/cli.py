"""CLI entry point: ``python -m stallbook list`` and ``python -m stallbook run NAME SOURCE``."""

import argparse
import inspect
import json
import re
import sys
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from stallbook.registry import (
    COMMAND_GROUPS,
    Command,
    get_all_commands,
    get_group_commands,
)
from stallbook.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stallbook", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="list the queries and jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one query or job and its options"
    )
    describe_parser.add_argument("name")
    run_parser = subparsers.add_parser("run", help="run one query or job")
    run_parser.add_argument("name")
    run_parser.add_argument(
        "source", help="the folder of tables, or of the CSV delivery"
    )
    run_parser.add_argument(
        "options", nargs="*", metavar="OPTION=VALUE", help="such as top=5, output=DIR"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="a new folder for the whole result, as Parquet"
    )
    run_parser.add_argument(
        "--show", type=int, default=60, metavar="N", help="rows to print (60)"
    )
    return parser


def _parse_option_value(text: str, annotation: object) -> object:
    """Parse a value as a date or string if so annotated, else as JSON, falling back to raw text."""
    if annotation is date:
        return date.fromisoformat(text)
    if annotation in (str, str | None):
        return text
    try:
        return json.loads(text.lower() if text.lower() in ("true", "false") else text)
    except json.JSONDecodeError:
        return text


def parse_options(command: Command, options: Sequence[str]) -> dict[str, object]:
    """Parse options into kwargs for ``command``. Raises ValueError or TypeError if invalid."""
    signature = inspect.signature(command)
    annotations = {
        name: parameter.annotation for name, parameter in signature.parameters.items()
    }
    kwargs = {}
    for option in options:
        name, separator, text = option.partition("=")
        if not separator:
            raise ValueError(f"expected OPTION=VALUE, not {option!r}")
        kwargs[name] = _parse_option_value(text, annotations.get(name))
    if "output" in annotations and "output" not in kwargs:
        raise ValueError("this job writes files, so it needs output=FOLDER")
    signature.bind("spark", "source", **kwargs)
    return kwargs


def _get_help_text(command: Command) -> str:
    return re.sub(r":\w+:`|`", "", inspect.getdoc(command))


def _list_commands() -> Iterator[str]:
    for group in COMMAND_GROUPS:
        yield group
        for name, command in get_group_commands(group).items():
            yield f"  {name:32}{_get_help_text(command).splitlines()[0]}"


def _describe_command(command: Command) -> Iterator[str]:
    yield _get_help_text(command) + "\n"
    for name, parameter in list(inspect.signature(command).parameters.items())[2:]:
        is_required = parameter.default is parameter.empty or name == "output"
        yield f"  {name}: " + (
            "required" if is_required else f"default {parameter.default}"
        )


def _run_command(
    command: Command, args: argparse.Namespace, options: dict[str, object]
) -> str | None:
    """Run a command and print its result. Return an error message, or None on success."""
    try:
        result_df = command(build_session(), args.source, **options)
        if args.save:
            result_df.write.parquet(args.save)
            result_df = result_df.sparkSession.read.parquet(args.save)
        result_df.show(args.show, truncate=False)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        return str(error)
    if (
        "report_name" in result_df.columns
        and not result_df.where("status = 'failed'").isEmpty()
    ):
        return "Some reports failed."
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 1 if the input is missing or invalid or a report failed, else 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action == "list":
        print("\n".join(_list_commands()))
        return 0
    command = get_all_commands().get(args.name)
    if command is None:
        parser.error(f"there is no query or job {args.name!r}; see 'stallbook list'")
    if args.action == "describe":
        print("\n".join(_describe_command(command)))
        return 0

    try:
        options = parse_options(command, args.options)
    except (TypeError, ValueError) as error:
        parser.error(f"{args.name}: {error}")
    if error_message := _run_command(command, args, options):
        print(error_message, file=sys.stderr)
        return 1
    return 0

"""Run a Millrace job, report or table reader. Use `COMMAND --help` for its options."""

import argparse
import importlib
import inspect
import itertools
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace import plans
from millrace.commands import COMMANDS
from millrace.session import build_session
from millrace.streaming.console import ALL_ROWS, show
from millrace.streaming.supervision import stop_signals, supervise

OPTION_HELP = {
    "source": "kafka://HOST:PORT[,...][?OPTION=VALUE], published:FOLDER, socket://HOST:PORT or a path",
    "destination": "kafka://HOST:PORT[,...][?OPTION=VALUE], or a folder",
    "topic": "topic to read or, for a job that only publishes, to write",
    "topics": "topics to read; all that a path holds if none are named",
    "to": "topic to write",
    "client_id": "name under which the producer is known to the brokers",
    "records": "Parquet table of the records",
    "ranges": "Parquet table of the address plan",
    "uploads": "Parquet table with one row per line of the stores' files",
    "data_dir": "folder that holds the tables, each as NAME.parquet",
    "output": "folder of the job's result",
    "checkpoint": "folder of the job's progress and state; give it again to resume",
    "trigger": "'asap', 'drain', an interval such as '20 seconds', or 'continuous 1 second'",
    "batch_size": "most messages (brokers) or files (folders) in one batch",
    "spool": "Parquet folder in which collectors spool their flow records",
    "horizon": "forget windows this much older than the newest, such as '3 days', and drop their late rows",
    "schema_file": "Avro schema (.avsc) to use instead of the built-in one",
    "tolerant": "carry on past bad records instead of stopping",
    "quarantine": "folder for the records that are set aside",
    "rows": "print only this many rows, as a table; by default all are printed, as lines of JSON",
}


def load_commands() -> dict[str, Callable]:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return COMMANDS


def _format_command_overview(commands: dict[str, Callable]) -> str:
    lines = []
    by_module = sorted(commands.items(), key=lambda entry: entry[1].__module__)
    for module, entries in itertools.groupby(
        by_module, key=lambda entry: entry[1].__module__
    ):
        lines.append(f"\n{module.removeprefix(plans.__name__ + '.')}:")
        lines += [
            f"  {name:32} {inspect.getdoc(function).splitlines()[0]}"
            for name, function in entries
        ]
    return "\n".join(lines)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = OPTION_HELP.get(parameter.name, "")
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=(typing.get_args(parameter.annotation) or [parameter.annotation])[0],
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=(
            help_text
            if required or not parameter.default
            else f"{help_text} (default: %(default)s)"
        ),
    )


def build_parser() -> argparse.ArgumentParser:
    commands = load_commands()
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "millrace",
        description=__doc__,
        epilog=_format_command_overview(commands),
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in commands.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(function), formatter_class=formatter
        )
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to",
                help="write the rows to this new Parquet folder instead of printing",
            )
            subparser.add_argument(
                "--rows", type=int, default=ALL_ROWS, help=OPTION_HELP["rows"]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    name = options.pop("command")
    function = COMMANDS[name]
    spark = build_session(f"millrace {name}")
    if "save_to" in options:
        save_to = options.pop("save_to")
        max_rows = options.pop("rows")
        df = function(spark, **options)
        if save_to:
            df.write.parquet(save_to)
        else:
            show(df, max_rows)
    elif isinstance(result := function(spark, **options), StreamingQuery):
        with stop_signals() as stop_requested:
            supervise(result, stop_requested)

"""Command-line interface: ``wattshed <job or command> [options]``.

A job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType

from pyspark.sql import DataFrame

from wattshed.commands import COMMANDS
from wattshed.jobs import JOBS
from wattshed.maintenance.migration import Change, parse_change
from wattshed.session import build_session
from wattshed.storage import Warehouse
from wattshed.storage.scratch import scratch_scope
from wattshed.streaming.runner import StreamOptions

_HELP = {
    "data_dir": "folder of the source tables, or a warehouse whose landed tables serve as the sources",
    "warehouse": "root folder of the stored tables",
    "store": "root folder of the backups",
    "table_name": "a stored table as layer.name, or a source to take over first (default: %(default)s)",
    "as_of": "the moment to take as now (default: the current time)",
    "options": "JSON object with any of every_seconds, brokers and backlog_batches",
    "changes": "such as 'add_column note string' 'drop_column raw_data' 'rename_table readings'",
}


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp into a naive UTC datetime."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def stream_options(text: str) -> StreamOptions:
    return StreamOptions(**json.loads(text))


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_TYPE_PARSERS = {
    datetime: utc_time,
    date: date.fromisoformat,
    Mapping: json.loads,
    StreamOptions: stream_options,
    Change: parse_change,
    Warehouse: str,
}


def _argument_kwargs(type_hint: typing.Any) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type hint."""
    if NoneType in typing.get_args(type_hint):
        return _argument_kwargs(typing.get_args(type_hint)[0])
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(type_hint) is Sequence:
        return {**_argument_kwargs(typing.get_args(type_hint)[0]), "nargs": "*"}
    return {
        "type": _TYPE_PARSERS.get(type_hint)
        or _TYPE_PARSERS.get(typing.get_origin(type_hint))
        or type_hint
    }


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    type_hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "spark":
            continue
        default = (
            datetime.now(UTC).replace(tzinfo=None, microsecond=0)
            if name == "as_of"
            else parameter.default
        )
        required = default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=default,
            help=_HELP.get(name, None if required else "default: %(default)s"),
            **_argument_kwargs(type_hints[name]),
        )


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("session and result")
    group.add_argument(
        "--master", help="Spark master (default: that of spark-submit, else local)"
    )
    group.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print (default: 20)",
    )
    group.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new Parquet folder instead",
    )

    parser = argparse.ArgumentParser(
        "wattshed", description="A layered energy-telemetry warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands and jobs", metavar="NAME", required=True
    )
    for name, function in {**COMMANDS, **JOBS}.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or command. On failure, the error propagates and the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    arg_values = {**vars(args), "spark": spark}
    if arg_values.get("warehouse"):
        arg_values["warehouse"] = Warehouse(spark, arg_values["warehouse"])
    parameters = inspect.signature(args.function).parameters

    with scratch_scope():
        result_df = args.function(**{name: arg_values[name] for name in parameters})
        if args.output:
            result_df.write.parquet(args.output)
        elif args.show:
            result_df.show(args.show, truncate=False)

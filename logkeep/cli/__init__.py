"""Command-line interface: ``python -m logkeep <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from logkeep.cli import batch, streams
from logkeep.cli.context import OPTIONS, Command, Context


def all_commands() -> list[Command]:
    return [
        value
        for module in (batch, streams)
        for value in vars(module).values()
        if isinstance(value, Command)
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logkeep", description="Look after the audit logs of many sources."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in all_commands():
        handler = command.function
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(function=handler)
        for option in command.options:
            subparser.add_argument(
                f"--{option}", **{"required": True, **OPTIONS[option]}
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logkeep").setLevel(logging.INFO)
    result = args.function(Context(args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show()

"""Shared CLI options and access to the tables and directories they refer to."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logkeep import schemas
from logkeep.operators.rules import RuleSet
from logkeep.operators.settings import SourceSettings
from logkeep.plans import archive, maintenance
from logkeep.queries.catalog import get_all_queries
from logkeep.session import get_spark
from logkeep.sources.backup import Backup
from logkeep.sources.folders import LogFolders
from logkeep.sources.parquet import read_event_log_stream, read_stream, read_table
from logkeep.sources.store import Store
from logkeep.streaming.runner import StreamRun

OPTIONS = {
    "store": {"help": "root folder of the stored tables"},
    "input": {"help": "Parquet file or folder to read"},
    "settings": {"help": "Parquet table of source settings"},
    "rules": {"help": "Parquet table of purge rules"},
    "log-folders": {"help": "folder that holds one log folder per source"},
    "backup": {"help": "folder of the archives"},
    "as-of": {
        "help": "run time in ISO format; UTC unless it names a zone",
        "type": datetime.fromisoformat,
    },
    "days": {
        "help": "only these days",
        "type": date.fromisoformat,
        "nargs": "+",
        "required": False,
    },
    "months": {
        "help": "only these months, as yyyyMM",
        "type": int,
        "nargs": "+",
        "required": False,
    },
    "model": {"help": "folder of the stall model"},
    "source": {"help": "name of the source"},
    "name": {
        "help": "name of the query",
        "choices": get_all_queries(),
        "metavar": "NAME",
    },
    "tables": {
        "help": "folder of <table>.parquet inputs, which may also be the root of a store"
    },
    "checkpoint": {"help": "folder for the stream's progress and state"},
    "every": {
        "help": "keep running and look for input this often, such as '1 minute'",
        "required": False,
    },
    "bytes-per-batch": {
        "help": "upper limit for a micro-batch's input",
        "type": int,
        "required": False,
    },
    "out": {
        "help": "new folder for the result as Parquet; without it the first rows are shown",
        "required": False,
    },
}
STORAGE_OPTIONS = ("store", "log-folders", "backup")
POLICY_OPTIONS = ("settings", "rules")
STREAM_OPTIONS = ("input", "checkpoint", "every", "bytes-per-batch")


class Context:
    """Resources used by a command, lazily initialised from the CLI arguments."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or get_spark()

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.args.store)

    @cached_property
    def backup(self) -> Backup:
        return Backup(self.spark, self.args.backup)

    @cached_property
    def site(self) -> archive.StorageLocations:
        return archive.StorageLocations(
            self.store, LogFolders(self.spark, self.args.log_folders), self.backup
        )

    @cached_property
    def settings(self) -> SourceSettings:
        return SourceSettings(
            read_table(self.spark, self.args.settings, schemas.SOURCE_SETTINGS)
        )

    @property
    def policy(self) -> maintenance.MaintenancePolicy:
        return maintenance.MaintenancePolicy(self.settings, self.rules_for(self.log))

    @property
    def log(self) -> DataFrame:
        return self.store.event_log.read()

    def rules_for(self, log_df: DataFrame) -> RuleSet:
        return RuleSet(
            read_table(self.spark, self.args.rules, schemas.PURGE_RULES), log_df.schema
        )

    def table(self, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.args.input, schema)

    def stream(self, schema: StructType) -> DataFrame:
        return read_stream(
            self.spark, self.args.input, schema, self.args.bytes_per_batch
        )

    @property
    def event_stream(self) -> DataFrame:
        return read_event_log_stream(
            self.spark, self.args.input, self.args.bytes_per_batch
        )

    @property
    def run(self) -> StreamRun:
        return StreamRun(self.args.checkpoint, self.args.every)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand: the ``OPTIONS`` it accepts and the handler function it is named after."""

    options: Sequence[str]
    function: Callable[[Context], DataFrame | StreamingQuery | None]


def command(*options: str) -> Callable[[Callable], Command]:
    """Turn the decorated function into a CLI subcommand."""
    return partial(Command, options)

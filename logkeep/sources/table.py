"""Partitioned Parquet tables with atomic writes.

A plain Parquet directory cannot be modified safely: an interrupted append leaves partial data behind, and an
interrupted overwrite loses rows. Each write therefore goes to a new partition, and a small commit file then lists
the folders that make up the table. Spark handles partition discovery and pruning::

    <table>/data/by_write=<time>-<id>/<partition>=<value>/part-*.parquet
    <table>/commits/<version>.json
"""

import dataclasses
import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkeep.schemas import extend_schema
from logkeep.session import read_with_small_splits, timestamps_with_statistics
from logkeep.sources.hadoop import HadoopFolder
from logkeep.sources.parquet import estimate_scan_bytes

# Spark config keys and their defaults.
SOURCE_BUCKETS = ("spark.logkeep.sourceBuckets", None)
KEEP_REPLACED_SECONDS = ("spark.logkeep.keepReplacedSeconds", "21600")

WRITE, BUCKET = "by_write", "by_bucket"
COMMITS_GLOB = "commits/*.json"
# Sentinel write ID and folder name for the plain Parquet files that a table was initialized from.
ORIGIN = "origin"

# Each partition is salted across this many write tasks; adaptive query execution splits large ones further.
_NUM_WRITE_SALTS = 8
_MAX_ATTEMPTS = 5
# Unless configured, a new table gets one bucket per this many expected bytes, clamped to these bounds.
_BUCKET_BYTES = 256 << 20
_FEWEST_BUCKETS = 4
_MOST_BUCKETS = 1024

T = TypeVar("T")


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with a commit from another job."""


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, derived partition columns and sort order within files.

    A ``bucketed`` table is also partitioned by a hash of the source. Its first commit fixes the number of buckets.
    ``read_origin`` reads the plain files that the table is initialized from. Their partition columns are derived
    on read, except for the ``catch_all`` columns, which are set to null, a partition that every reader scans.
    """

    schema: StructType
    partition_by: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    bucketed: bool = False
    read_origin: Callable[[SparkSession, str], DataFrame] | None = None
    catch_all: Sequence[str] = ()


@dataclass(frozen=True)
class Snapshot:
    """A table, or a subset of its folders, as of one commit.

    ``folders`` maps each folder to the latest version that added any of its rows. ``batches`` maps each stream to
    its latest micro-batch number and that batch's write directory. ``origin`` is the path of the ``ORIGIN`` folder.
    """

    table: "Table"
    version: int
    schema: StructType
    buckets: int
    folders: Mapping[str, int] = field(default_factory=dict)
    batches: Mapping[str, tuple[int, str]] = field(default_factory=dict)
    origin: str | None = None

    @cached_property
    def scan(self) -> DataFrame:
        """The snapshot's rows, including the partition columns listed in ``location``."""
        written_df = self._scan_written(self.folders.keys() - {ORIGIN})
        if ORIGIN not in self.folders:
            return written_df
        layout = self.table.layout
        partition_exprs = (
            {WRITE: F.lit(ORIGIN)}
            | self.partitions
            | dict.fromkeys(layout.catch_all, F.lit(None))
        )
        origin_df = _with_reserved_columns(
            layout.read_origin(self.table.spark, self.origin), partition_exprs
        )
        return written_df.unionByName(origin_df, allowMissingColumns=True)

    @cached_property
    def partitions(self) -> dict[str, Column]:
        """The expression that derives each partition column, keyed by column name."""
        layout = self.table.layout
        bucket = (
            {BUCKET: F.expr(f"int(pmod(xxhash64(source), {self.buckets}))")}
            if layout.bucketed
            else {}
        )
        return {
            name: build_expr() for name, build_expr in layout.partition_by.items()
        } | bucket

    @property
    def location(self) -> list[str]:
        return [WRITE, *self.partitions]

    def read(self, where: Column | str | None = None) -> DataFrame:
        """Read the rows matching ``where``, which may reference partition columns."""
        return (self.scan if where is None else self.scan.filter(where)).drop(
            *self.location
        )

    def folder_name(self) -> Column:
        """Return an expression that builds a row's folder path from its ``location`` columns."""
        parts = (
            f"'{name}=' || coalesce(string({name}), '__HIVE_DEFAULT_PARTITION__')"
            for name in self.location
        )
        return F.expr(
            f"IF({WRITE} = '{ORIGIN}', '{ORIGIN}', concat_ws('/', {', '.join(parts)}))"
        )

    def only(self, folders: Iterable[str]) -> "Snapshot":
        return dataclasses.replace(
            self,
            folders={name: self.folders.get(name, self.version) for name in folders},
        )

    def holding(self, df: DataFrame) -> "Snapshot":
        """Restrict the snapshot to the folders containing the rows of ``df``, a subset of ``scan``."""
        return self.only(
            name
            for (name,) in df.select(self.location)
            .distinct()
            .select(self.folder_name())
            .collect()
        )

    def since(self, version: int) -> "Snapshot":
        """Restrict the snapshot to folders with rows added after ``version``. Purges and compactions add no rows."""
        return self.only(
            name
            for name, added_version in self.folders.items()
            if added_version > version
        )

    def _scan_written(self, folders: Collection[str]) -> DataFrame:
        empty_df = (
            self.table.spark.range(0)
            .select()
            .to(self.schema)
            .withColumns({WRITE: F.lit("")} | self.partitions)
        )
        if not folders:
            return empty_df.limit(0)
        base_path = f"{self.table.path}/data"
        paths = [f"{base_path}/{folder}" for folder in sorted(folders)]
        return read_with_small_splits(
            self.table.spark,
            lambda reader: reader.schema(empty_df.schema)
            .option("basePath", base_path)
            .parquet(*paths),
        )


class Table:
    """A table that supports concurrent readers and writers. Every call sees the latest commit.

    Writes conflict only if both replace the same folder. Writes that pass a ``batch`` are skipped if that
    micro-batch is already committed, which makes a streaming sink exactly-once. Columns outside the declared
    schema are preserved. Files that this instance both wrote and replaced are deleted once readers have had
    ``KEEP_REPLACED_SECONDS`` to finish; nothing else is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.root = HadoopFolder(spark, path)
        self.path = self.root.uri
        self._latest: Snapshot | None = None
        self._own: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        commit_path = self.root.last(COMMITS_GLOB)
        cached = self._latest
        if commit_path is None:
            return Snapshot(self, 0, self.layout.schema, self._buckets_for(0))
        if cached is None or commit_path != _get_commit_path(cached.version):
            commit = json.loads(self.root.read_text(commit_path))
            cached = self._latest = Snapshot(
                self, **commit | {"schema": StructType.fromJson(commit["schema"])}
            )
        return cached

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def create(self, expected_bytes: int = 0) -> None:
        """Create an empty table if none exists, choosing the bucket count from its expected size."""
        if not (snapshot := self.snapshot()).version:
            with suppress(ConcurrentWriteError):
                self._commit(
                    dataclasses.replace(
                        snapshot, buckets=self._buckets_for(expected_bytes)
                    ),
                    [],
                )

    def start_from(self, path: str) -> None:
        """Initialize the table from plain Parquet files without copying them.

        The files are treated as read-only. They must not change until a write has replaced the ``ORIGIN`` folder.
        """
        if (snapshot := self.snapshot()).version:
            raise FileExistsError(self.path)
        origin = HadoopFolder(self.spark, path).uri
        df = self.layout.read_origin(self.spark, origin)
        num_buckets = self._buckets_for(estimate_scan_bytes(df))
        self._commit(
            Snapshot(self, 0, df.schema, num_buckets, {ORIGIN: 0}, origin=origin),
            [],
            missing_in=snapshot,
        )

    def read(self, where: Column | str | None = None) -> DataFrame:
        """Read the rows matching ``where``, which may reference partition columns."""
        return self.snapshot().read(where)

    def progress(self, stream: str) -> int:
        """Return the number of a stream's latest committed micro-batch, or -1 if there is none."""
        return self.snapshot().batches.get(stream, [-1])[0]

    def has(self, batch: MicroBatch) -> bool:
        """Return whether a micro-batch has been committed to this table."""
        return self.progress(batch.stream) >= batch.number

    def written_in(self, batch: MicroBatch) -> DataFrame:
        """Read the rows written by the latest micro-batch of ``batch.stream``."""
        snapshot = self.snapshot()
        return snapshot.only(self._leaves(snapshot.batches[batch.stream][1])).read()

    def append(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        shuffle: bool = True,
        missing_in: Snapshot | None = None,
    ) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the written rows.

        If ``df`` was deduplicated against the ``missing_in`` snapshot, the write fails if rows have been added since.
        """
        return self.replace(df, [], batch, shuffle, missing_in=missing_in)

    def replace(
        self,
        df: DataFrame,
        folders: Collection[str] | None = None,
        batch: MicroBatch | None = None,
        shuffle: bool = True,
        adds_rows: bool = True,
        check: Callable[[DataFrame], None] | None = None,
        missing_in: Snapshot | None = None,
    ) -> DataFrame:
        """Overwrite ``folders``, or the whole table by default, with ``df`` and return the written rows.

        Pass ``shuffle=False`` if ``df`` is already distributed as by ``grouped``, e.g. a filtered read of this table,
        and ``adds_rows=False`` if all its rows come from ``folders``. ``check`` validates the written rows before
        the commit and can abort the write by raising.
        """
        if batch and self.has(batch):
            return self.written_in(batch)
        snapshot = self.snapshot()
        write_dir = f"{WRITE}={int(time.time())}-{uuid.uuid4().hex[:12]}"
        output_df = _with_reserved_columns(df, snapshot.partitions)
        partition_cols = list(snapshot.partitions)
        self._write(
            _rebalance_with_salt(output_df, partition_cols) if shuffle else output_df,
            write_dir,
            partition_cols,
        )
        staged = dataclasses.replace(
            snapshot.only(self._leaves(write_dir)),
            schema=extend_schema(snapshot.schema, df.schema),
            batches={batch.stream: (batch.number, write_dir)} if batch else {},
        )
        if check:
            check(staged.read())
        self._commit(
            staged,
            snapshot.folders if folders is None else folders,
            adds_rows,
            missing_in,
        )
        return staged.read()

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        where: Column | str | None = None,
        **options,
    ) -> DataFrame:
        """Rewrite the folders with rows matching ``where`` (default: all), applying ``transform`` to all their rows."""

        def attempt_rewrite() -> DataFrame:
            snapshot = self.snapshot()
            affected = (
                snapshot
                if where is None or not snapshot.folders
                else snapshot.holding(snapshot.scan.filter(where))
            )
            return self.replace(transform(affected.read()), affected.folders, **options)

        return retry_on_conflict(attempt_rewrite)

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that small partitions produce few files and large ones are split across many tasks."""
        partitions = self.snapshot().partitions
        return _rebalance_with_salt(
            _with_reserved_columns(df, partitions), list(partitions)
        ).drop(*partitions)

    def _buckets_for(self, expected_bytes: int) -> int:
        default_buckets = min(
            max(expected_bytes // _BUCKET_BYTES, _FEWEST_BUCKETS), _MOST_BUCKETS
        )
        return int(self.spark.conf.get(*SOURCE_BUCKETS) or default_buckets)

    def _write(self, df: DataFrame, write_dir: str, partition_cols: list[str]) -> None:
        if sort_cols := [*partition_cols, *self.layout.sort_by]:
            df = df.sortWithinPartitions(*sort_cols)
        with timestamps_with_statistics(df.sparkSession):
            df.write.parquet(
                f"{self.path}/data/{write_dir}",
                partitionBy=partition_cols,
                compression="zstd",
            )
        if partition_cols and not self.root.last(f"data/{write_dir}/*=*"):
            self.root.delete(f"data/{write_dir}")

    def _leaves(self, write_dir: str) -> list[str]:
        depth = len(self.layout.partition_by) + self.layout.bucketed
        return [
            path.removeprefix("data/")
            for path in self.root.glob(f"data/{write_dir}" + "/*=*" * depth)
        ]

    def _commit(
        self,
        staged: Snapshot,
        replaced: Collection[str],
        adds_rows: bool = True,
        missing_in: Snapshot | None = None,
    ) -> None:
        """Commit the next version optimistically. If another job commits first, retry on top of its version."""
        replaced = set(replaced)
        while True:
            latest = self.snapshot()
            num_buckets = latest.buckets if latest.version else staged.buckets
            if not replaced <= latest.folders.keys() or (
                self.layout.bucketed and staged.buckets != num_buckets
            ):
                raise ConcurrentWriteError(f"{self.path} was rewritten by another job.")
            if missing_in and latest.since(missing_in.version).folders:
                raise ConcurrentWriteError(f"Another job has added to {self.path}.")
            version = latest.version + 1
            added_version = (
                version
                if adds_rows
                else max(map(latest.folders.get, replaced), default=0)
            )
            retained = {
                name: folder_version
                for name, folder_version in latest.folders.items()
                if name not in replaced
            }
            commit = {
                "version": version,
                "schema": extend_schema(latest.schema, staged.schema).jsonValue(),
                "buckets": num_buckets,
                "folders": retained | dict.fromkeys(staged.folders, added_version),
                "batches": latest.batches | staged.batches,
                "origin": staged.origin or latest.origin,
            }
            if self.root.create_text(_get_commit_path(version), json.dumps(commit)):
                break
        self._own.update([_get_commit_path(version), *_get_write_dirs(staged.folders)])
        self._retire(
            {
                _get_commit_path(latest.version),
                *_get_write_dirs(replaced) - _get_write_dirs(commit["folders"]),
            }
        )

    def _retire(self, unreferenced_paths: set[str]) -> None:
        now = time.monotonic()
        self._retired.extend((now, path) for path in unreferenced_paths & self._own)
        self._own -= unreferenced_paths
        while self._retired and now - self._retired[0][0] >= int(
            self.spark.conf.get(*KEEP_REPLACED_SECONDS)
        ):
            self.root.delete(self._retired.popleft()[1])


def retry_on_conflict(operation: Callable[[], T]) -> T:
    """Run a read-modify-write operation, retrying on ``ConcurrentWriteError``."""
    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(ConcurrentWriteError):
            return operation()
    return operation()


def _with_reserved_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    if conflicting_cols := {WRITE, *columns} & set(df.columns):
        raise ValueError(
            f"These column names are reserved for partitions: {sorted(conflicting_cols)}"
        )
    return df.withColumns(columns)


def _rebalance_with_salt(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    if not partition_cols:
        return df.hint("rebalance")
    salted_df = _with_reserved_columns(
        df, {"_salt": F.expr(f"spark_partition_id() % {_NUM_WRITE_SALTS}")}
    )
    return salted_df.hint("rebalance", *partition_cols, "_salt").drop("_salt")


def _get_write_dirs(folders: Iterable[str]) -> set[str]:
    return {f"data/{folder.partition('/')[0]}" for folder in folders}


def _get_commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"

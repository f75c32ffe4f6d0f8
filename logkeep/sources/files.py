"""File access from within Spark tasks. Files are streamed, so their size is not limited by memory."""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logkeep.schemas import LONG, STRING, TIMESTAMP, schema, extend_schema
from logkeep.sources.hadoop import HadoopFolder

CHUNK_BYTES = 1 << 20
STAGING_PREFIX = "_drafts-"

_LISTING_SCHEMA = schema(
    folder=STRING, name=STRING, size_bytes=LONG, modified_at=TIMESTAMP
)
_LISTING_BATCH_SIZE = 10_000
# Files up to this size are written in a single request.
_SMALL_FILE_BYTES = 64 << 10


class SharedFolder:
    """A folder on storage shared by all executors. Path components are validated to prevent path traversal."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = HadoopFolder(spark, path).uri
        if self.uri.startswith("file:"):
            self.fs, self._root = fs.LocalFileSystem(), self.uri.removeprefix("file:")
        else:
            self.fs, self._root = fs.FileSystem.from_uri(
                self.uri.replace("s3a://", "s3://", 1)
            )

    def path(self, *parts: str) -> str:
        for part in parts:
            if part in ("", ".", "..") or "/" in part:
                raise ValueError(f"Not a file name: {part!r}")
        return "/".join([self._root, *parts])

    def size(self, *parts: str) -> int | None:
        """Return a file's size, or None if it does not exist."""
        return self.fs.get_file_info(self.path(*parts)).size

    def stamp(self, *parts: str) -> str:
        """Return a fingerprint of a file's size and modification time, to detect changes without opening it."""
        info = self.fs.get_file_info(self.path(*parts))
        return f"{info.size}@{info.mtime_ns}"

    def open(self, *parts: str) -> BinaryIO:
        return self.fs.open_input_file(self.path(*parts))

    def sha256(self, *parts: str) -> str:
        with self.open(*parts) as file:
            return compute_size_and_sha256(file)[1]

    def children(self, *parts: str) -> list[fs.FileInfo]:
        return self.fs.get_file_info(
            fs.FileSelector(self.path(*parts), allow_not_found=True)
        )

    def move(self, src_parts: Sequence[str], dst_parts: Sequence[str]) -> None:
        self.fs.create_dir(self.path(*dst_parts[:-1]))
        self.fs.move(self.path(*src_parts), self.path(*dst_parts))

    @contextmanager
    def drafts(self) -> Iterator["Drafts"]:
        """Create a staging subfolder and delete it on exit, along with any files left by failed tasks."""
        name = f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        self.fs.create_dir(self.path(name))
        try:
            yield Drafts(self, name)
        finally:
            self.fs.delete_dir(self.path(name))


class Drafts:
    """Stages files under unique names, so that an interrupted or retried task never exposes a partial file."""

    def __init__(self, folder: SharedFolder, name: str):
        self.folder = folder
        self._name = name
        self._parents: set[tuple[str, ...]] = set()

    @contextmanager
    def publish(
        self, *parts: str, check: Callable[[BinaryIO], None] | None = None
    ) -> Iterator[BinaryIO]:
        """Yield a stream to a staged file, which is moved to ``parts`` once it is complete and passes ``check``."""
        folder = self.folder
        staged_parts = (*self._own_folder, uuid.uuid4().hex)
        with folder.fs.open_output_stream(
            folder.path(*staged_parts), compression=None, buffer_size=_SMALL_FILE_BYTES
        ) as stream:
            yield stream
        if check:
            with folder.open(*staged_parts) as staged_file:
                check(staged_file)
        if (parent := parts[:-1]) not in self._parents:
            folder.fs.create_dir(folder.path(*parent))
            self._parents.add(parent)
        folder.fs.move(folder.path(*staged_parts), folder.path(*parts))

    @cached_property
    def _own_folder(self) -> tuple[str, str]:
        """Create a per-task staging folder, because concurrent writers would contend for a shared one."""
        task_folder = self._name, uuid.uuid4().hex
        self.folder.fs.create_dir(self.folder.path(*task_folder), recursive=False)
        return task_folder


def compute_size_and_sha256(stream: BinaryIO) -> tuple[int, str]:
    """Read a stream to the end and return its size and SHA-256 hex digest."""
    size, digest = 0, hashlib.sha256()
    while chunk := stream.read(CHUNK_BYTES):
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores. Rows that reference files are tiny, so Spark would put them all in one task."""
    return df.repartition(_get_task_slots(df.sparkSession), *keys)


def repartition_if_underpartitioned(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are not worth the shuffle."""
    is_underpartitioned = df.rdd.getNumPartitions() < _get_task_slots(df.sparkSession)
    return repartition_across_cores(df, *keys) if is_underpartitioned else df


def map_files(
    df: DataFrame,
    func: Callable[..., dict],
    input_columns: Sequence[str],
    result_schema: StructType,
) -> DataFrame:
    """Call ``func`` with each row's ``input_columns`` as kwargs, append the returned columns and drop ``content``."""
    base_schema = df.drop("content").schema
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [func(**row) for row in batch.select(input_columns).to_pylist()]
            columns = (
                batch.select(base_schema.names).columns
                + pa.RecordBatch.from_pylist(results, arrow_schema).columns
            )
            yield pa.RecordBatch.from_arrays(
                columns, base_schema.names + result_schema.names
            )

    return df.mapInArrow(process_batches, extend_schema(base_schema, result_schema))


def for_each_file(
    df: DataFrame, func: Callable[..., None], num_threads: int = 1
) -> None:
    """Eagerly call ``func`` with each row's columns as kwargs. Tasks can run twice, so it must be idempotent.

    For I/O-bound work, increase ``num_threads`` so that each task processes several rows concurrently.
    """

    def process_rows(rows: list[dict]) -> None:
        for row in rows:
            func(**row)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in map(pa.RecordBatch.to_pylist, batches):
                list(
                    pool.map(
                        process_rows,
                        (batch[offset::num_threads] for offset in range(num_threads)),
                    )
                )
        return iter(())

    df.mapInArrow(process_batches, df.schema).write.format("noop").mode("append").save()


def write_files(
    files: DataFrame, root: SharedFolder, path_columns: Sequence[str]
) -> None:
    """Write each row's ``content`` under ``root``, at the path built from its ``path_columns``."""

    def write_file(parts: list[str], content: bytes) -> None:
        with staging.publish(*parts) as file:
            file.write(content)

    with root.drafts() as staging:
        for_each_file(
            repartition_if_underpartitioned(
                files.select(F.array(*path_columns).alias("parts"), "content"), "parts"
            ),
            write_file,
        )


def list_files(spark: SparkSession, root: SharedFolder) -> DataFrame:
    """List the files directly in ``root``: ``name``, ``size_bytes`` and ``modified_at``."""
    return _list_entries(_create_root_folder_df(spark), root, fs.FileType.File).drop(
        "folder"
    )


def list_subfolders(
    spark: SparkSession, root: SharedFolder, folder_names: DataFrame | None = None
) -> DataFrame:
    """List the files in all subfolders, or only in ``folder_names``, in parallel. Adds a ``folder`` column.

    Spark's built-in file source would skip empty files and hold the entire listing on the driver.
    """
    if folder_names is None:
        subfolders = _list_entries(
            _create_root_folder_df(spark), root, fs.FileType.Directory
        ).select("name")
        folder_names = subfolders.where(~subfolders.name.startswith(STAGING_PREFIX))
    return _list_entries(
        repartition_across_cores(folder_names.toDF("folder"), "folder").distinct(),
        root,
        fs.FileType.File,
    )


def _get_task_slots(spark: SparkSession) -> int:
    """Return the target parallelism.

    With dynamic allocation the cluster may not have scaled up yet, so the shuffle partition count is a lower bound.
    """
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        uses_dynamic_allocation * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _create_root_folder_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).selectExpr("CAST(NULL AS STRING) AS folder")


def _list_entries(
    folders: DataFrame, root: SharedFolder, file_type: fs.FileType
) -> DataFrame:
    arrow_schema = to_arrow_schema(_LISTING_SCHEMA)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            {
                "folder": folder,
                "name": child.base_name,
                "size_bytes": child.size,
                "modified_at": child.mtime,
            }
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for child in (root.children(folder) if folder else root.children())
            if child.type == file_type
        )
        while chunk := list(islice(entries, _LISTING_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return folders.mapInArrow(process_batches, _LISTING_SCHEMA)

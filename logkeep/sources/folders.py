"""Log folders written by the monitored applications, laid out as ``<root>/<source>/<file>``."""

import logging
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logkeep.schemas import STRING, schema
from logkeep.session import materialize, new_scratch_path
from logkeep.sources.files import (
    SharedFolder,
    for_each_file,
    list_subfolders,
    map_files,
    repartition_across_cores,
    write_files,
)

logger = logging.getLogger(__name__)

FILE_KEY = ["source", "file_name"]

_MAX_CONCURRENT_DELETES = 8


class LogFolders:
    """Externally owned log folders, whose files are read but never deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedFolder(spark, root)

    def files(self, sources: DataFrame | None = None) -> DataFrame:
        """Snapshot the file listing (``source``, ``file_name``, ``size_bytes``) of ``sources``, or of all sources."""
        listing = list_subfolders(
            self.spark, self.root, None if sources is None else sources.select("source")
        )
        return materialize(
            listing.selectExpr("folder AS source", "name AS file_name", "size_bytes")
        )

    def checksums(self) -> DataFrame:
        """List every file with its ``sha256`` checksum."""
        return map_files(
            repartition_across_cores(self.files(), *FILE_KEY),
            partial(_compute_checksum, self.root),
            FILE_KEY,
            schema(sha256=STRING),
        )

    def release(self, archived_files: DataFrame) -> None:
        """Handle files (``source``, array of ``file_names``) that are safely archived. By default they stay in place."""
        logger.info(
            "Archived files stay in %s; `logkeep removable` lists them.", self.root.uri
        )


class WorkingCopy(LogFolders):
    """Scratch log folders populated from a DataFrame of files. Files are deleted once archived."""

    def __init__(self, files: DataFrame):
        super().__init__(
            files.sparkSession, new_scratch_path(files.sparkSession, "log-folders")
        )
        write_files(files, self.root, FILE_KEY)

    def release(self, archived_files: DataFrame) -> None:
        for_each_file(
            archived_files, partial(_delete_files, self.root), _MAX_CONCURRENT_DELETES
        )


def _compute_checksum(root: SharedFolder, source: str, file_name: str) -> dict:
    return {"sha256": root.sha256(source, file_name)}


def _delete_files(root: SharedFolder, source: str, file_names: list[str]) -> None:
    for name in file_names:
        with suppress(FileNotFoundError):
            root.fs.delete_file(root.path(source, name))

"""Read input tables from a folder and create isolated scratch copies for jobs to modify."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logkeep import schemas
from logkeep.operators.rules import RuleSet
from logkeep.operators.segments import build_segment_catalog
from logkeep.operators.settings import SourceSettings
from logkeep.plans.archive import StorageLocations
from logkeep.plans.maintenance import MaintenancePolicy
from logkeep.session import new_scratch_path, run_concurrently
from logkeep.sources.backup import Backup
from logkeep.sources.folders import WorkingCopy
from logkeep.sources.parquet import estimate_scan_bytes, event_log_scan, read_table
from logkeep.sources.store import Store

# Default run time for queries. No job reads the wall clock.
AS_OF = datetime(2024, 1, 16, 3, tzinfo=UTC)
# Number of batches a recorded table is split into when replayed as a stream.
DELIVERIES = 2


class Dataset:
    """Lazily loaded input tables stored at ``<folder>/<name>.parquet``.

    If the folder is the root of a ``Store``, the event log, change history and probes are read from that store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._store = Store(spark, folder)

    @cached_property
    def event_log(self) -> DataFrame:
        if self._store.event_log.exists():
            return self._store.event_log.read()
        return event_log_scan(self.spark, f"{self.folder}/event_log.parquet")

    @cached_property
    def change_history(self) -> DataFrame:
        if self._store.change_history.exists():
            return self._store.change_history.read()
        return self._read("change_history", schemas.CHANGE_HISTORY)

    @cached_property
    def export_lines(self) -> DataFrame:
        return self._read("export_lines", schemas.EXPORT_LINES)

    @cached_property
    def segment_files(self) -> DataFrame:
        return self._read("segment_files", schemas.SEGMENT_FILES)

    @cached_property
    def backup_archives(self) -> DataFrame:
        return self._read("backup_archives", schemas.BACKUP_ARCHIVES)

    @cached_property
    def probes(self) -> DataFrame:
        if self._store.probes.exists():
            return self._store.probes.read()
        return self._read("probes", schemas.PROBES)

    @cached_property
    def source_settings(self) -> DataFrame:
        return self._read("source_settings", schemas.SOURCE_SETTINGS)

    @cached_property
    def settings(self) -> SourceSettings:
        return SourceSettings(self.source_settings)

    @cached_property
    def rules(self) -> RuleSet:
        return RuleSet(
            self._read("purge_rules", schemas.PURGE_RULES), self.event_log.schema
        )

    @property
    def policy(self) -> MaintenancePolicy:
        return MaintenancePolicy(self.settings, self.rules)

    @property
    def catalog(self) -> DataFrame:
        """The segment catalog, built from ``segment_files`` without writing the files to disk."""
        size_expr = "CAST(length(content) AS BIGINT) AS size_bytes"
        return build_segment_catalog(
            self.segment_files.selectExpr("source", "file_name", size_expr)
        )

    def new_store(self, *tables_to_copy: str) -> Store:
        """Create a scratch store containing copies of the named tables."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        if "event_log" in tables_to_copy:
            store.event_log.create(estimate_scan_bytes(self.event_log))
        run_concurrently(
            self.spark,
            *[
                partial(getattr(store, name).append, getattr(self, name))
                for name in tables_to_copy
            ],
        )
        return store

    def new_site(self, *tables_to_copy: str) -> StorageLocations:
        """Create a scratch store, log folders populated from ``segment_files``, and an empty backup folder."""
        return self._site(partial(self.new_store, *tables_to_copy))

    def site_to_maintain(self) -> StorageLocations:
        """Create storage locations initialized with the event log and change history.

        Plain Parquet files are read in place until a purge rewrites them.
        """
        return self._site(self._store_to_maintain)

    def _store_to_maintain(self) -> Store:
        table_names = "event_log", "change_history"
        tables_to_copy = [
            name for name in table_names if getattr(self._store, name).exists()
        ]
        store = self.new_store(*tables_to_copy)
        for name in table_names:
            if name not in tables_to_copy:
                getattr(store, name).start_from(f"{self.folder}/{name}.parquet")
        return store

    def _site(self, store_factory: Callable[[], Store]) -> StorageLocations:
        store_and_folders = run_concurrently(
            self.spark, store_factory, partial(WorkingCopy, self.segment_files)
        )
        return StorageLocations(
            *store_and_folders,
            Backup(self.spark, new_scratch_path(self.spark, "backup")),
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)

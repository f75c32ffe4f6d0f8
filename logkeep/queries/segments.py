"""Queries over segment files and their archives."""

from pyspark.sql import DataFrame, SparkSession

from logkeep.operators import backups, segments
from logkeep.operators.retention import get_ingest_watermarks
from logkeep.plans import archive
from logkeep.queries.dataset import Dataset
from logkeep.session import new_scratch_path
from logkeep.sources.backup import with_archive_contents
from logkeep.sources.files import repartition_if_underpartitioned, write_files
from logkeep.sources.folders import LogFolders, WorkingCopy


def segment_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each closed segment as a ZIP, delete the originals and return the members read back from the ZIPs."""
    data = Dataset(spark, folder)
    site = data.new_site()
    bundles = archive.archive_closed_segments(
        site, get_ingest_watermarks(data.event_log)
    )
    archived = bundles.filter("status = 'archived'").select("source", "archive_name")
    return with_archive_contents(archived, site.backup).selectExpr(
        "source", "archive_name", "inline(contents)"
    )


def archive_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted archival run and report whether each closed segment's archive was kept or written."""
    data = Dataset(spark, folder)
    site = data.new_site()
    write_files(data.backup_archives, site.backup.root, ["archive_name"])
    outcome_expr = "IF(status = 'failed', status, outcome) AS outcome"
    bundles = archive.archive_closed_segments(
        site, get_ingest_watermarks(data.event_log)
    )
    return bundles.selectExpr("source", "file_name", "archive_name", outcome_expr)


def removable_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the log files still on disk that have a verified archive, so the folder's owner can delete them."""
    data = Dataset(spark, folder)
    site = data.new_site()
    write_files(data.backup_archives, site.backup.root, ["archive_name"])
    return archive.find_removable_files(
        site.folders, site.backup, get_ingest_watermarks(data.event_log)
    )


def backup_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the valid archives into new log folders and return the restored files as read back from disk."""
    data = Dataset(spark, folder)
    target = LogFolders(spark, new_scratch_path(spark, "restored"))
    return archive.restore_archives(_read_archives(data), target, data.new_store())


def backup_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Verify every archive and report why the invalid ones failed."""
    return backups.verify_backups(
        with_archive_contents(_read_archives(Dataset(spark, folder)))
    )


def segment_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in the log folders with its type and segment time."""
    return segments.build_segment_catalog(
        WorkingCopy(Dataset(spark, folder).segment_files).files()
    )


def segment_time(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each log row's segment time from its file name."""
    return segments.with_segment_time(
        Dataset(spark, folder).event_log.select(
            "source", "id", "event_time", "file_name"
        )
    )


def segment_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the log rows ingested from each file."""
    return segments.summarize_segment_ingest(Dataset(spark, folder).event_log)


def segment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the event log, log folders and backup to find segments that were lost or never ingested."""
    data = Dataset(spark, folder)
    return segments.reconcile_segments(
        data.event_log, data.segment_files, data.backup_archives
    )


def newest_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time of each source's latest segment on disk."""
    return segments.get_latest_segment_times(Dataset(spark, folder).catalog)


def closed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fully ingested segments, which are those behind their source's ingest watermark."""
    data = Dataset(spark, folder)
    closed = segments.closed_segments(
        data.catalog, get_ingest_watermarks(data.event_log)
    )
    return closed.select("source", "file_name", "segment_time", "border")


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Preview an archival run: list the pending bundles, their members and the space they would free."""
    data = Dataset(spark, folder)
    closed = segments.closed_segments(
        data.catalog, get_ingest_watermarks(data.event_log)
    )
    manifest = segments.build_archive_manifest(closed, data.catalog)
    return manifest.select(
        "source", "file_name", "archive_name", "members", "blocked", "freed_bytes"
    )


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the sources whose ingestion lags behind their log folder, and measure the backlog."""
    data = Dataset(spark, folder)
    return segments.compute_ingest_lag(
        data.catalog, get_ingest_watermarks(data.event_log)
    )


def rollover_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segments that a rollover of all lagging sources would archive."""
    selected = segments.select_rollover_segments(
        Dataset(spark, folder).catalog, ingest_lag(spark, folder)
    )
    return selected.select("source", "file_name", "segment_time", "unconfirmed")


def _read_archives(data: Dataset) -> DataFrame:
    return repartition_if_underpartitioned(data.backup_archives, "archive_name")

"""Jobs that move segments between the log folders and the backup folder."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.names import SHARED_FILE
from logkeep.operators.backups import restorable_members, with_validation_status
from logkeep.operators.lookup import Lookup
from logkeep.operators.segments import (
    build_archive_manifest,
    closed_segments,
    get_latest_segment_times,
    build_segment_catalog,
)
from logkeep.schemas import BUNDLES, INVALID_ARCHIVES
from logkeep.session import materialize
from logkeep.sources.backup import Backup, extract_archives, with_archive_contents
from logkeep.sources.folders import FILE_KEY, LogFolders
from logkeep.sources.store import Store


@dataclass(frozen=True)
class StorageLocations:
    """The storage locations used by maintenance jobs."""

    store: Store
    folders: LogFolders
    backup: Backup

    def catalog(self, sources: DataFrame | None = None) -> DataFrame:
        """List and classify the files currently in the log folders of ``sources`` (all sources by default)."""
        return build_segment_catalog(self.folders.files(sources))


def archive_segments(
    storage: StorageLocations,
    segments: DataFrame,
    catalog: DataFrame,
    run_id: str | None = None,
) -> DataFrame:
    """Archive ``segments`` to backup, record each in the ``bundles`` table, and only then delete the originals.

    Returns the segments with their bundle's ``outcome`` (see ``Backup.secure``) and ``status``:
    ``archived``, ``blocked`` or ``failed``. Valid archives are kept, so a rerun resumes an interrupted run.
    A bundle whose files are unchanged since it was recorded is neither opened nor recorded again.
    """
    archived_bundles = storage.store.bundles.read("status = 'archived'").groupBy(
        *FILE_KEY
    )
    known_fingerprints = archived_bundles.agg(
        F.collect_set("stamp").alias("known_stamps")
    )
    manifest = build_archive_manifest(segments, catalog).join(
        known_fingerprints, FILE_KEY, "left"
    )
    status = (
        F.when(F.col("blocked"), "blocked")
        .when(F.col("error").isNull(), "archived")
        .otherwise("failed")
    )
    bundles = storage.backup.secure(manifest, storage.folders).withColumns(
        {"status": status, "run": F.lit(run_id or uuid.uuid4().hex)}
    )
    storage.store.bundles.append(
        bundles.filter("array_contains(known_stamps, stamp) IS NOT TRUE").select(
            *BUNDLES.names
        )
    )
    storage.folders.release(
        _select_original_files(bundles.filter("status = 'archived'"))
    )
    return bundles


def archive_closed_segments(
    storage: StorageLocations, watermarks: DataFrame
) -> DataFrame:
    """Archive every segment that starts before its source's watermark (``border``) and return the bundles."""
    catalog = storage.catalog()
    return archive_segments(
        storage,
        closed_segments(catalog, watermarks.select("source", "border")),
        catalog,
    )


def find_removable_files(
    folders: LogFolders, backup: Backup, watermarks: DataFrame
) -> DataFrame:
    """List the segments and sidecars whose current contents are in a valid archive, without trusting recorded state.

    A segment is eligible once a later one exists in the log or on disk. If only on disk, the segment is
    ``unconfirmed``, as it may not be fully ingested. Sources without a watermark have no removable files.
    """
    catalog = build_segment_catalog(folders.files())
    upper_bounds = get_latest_segment_times(catalog).join(
        watermarks.dropna(subset="border"), "source"
    )
    eligible_segments = closed_segments(
        catalog, upper_bounds, before="greatest(border, newest_segment)"
    )
    verified_files = backup.verified(
        build_archive_manifest(eligible_segments, catalog), folders
    ).selectExpr(
        "source",
        f"explode(array_remove(members, '{SHARED_FILE}')) AS file_name",
        "archive_name",
        "segment_time >= border AS unconfirmed",
    )
    return verified_files.join(catalog, FILE_KEY).select(
        *FILE_KEY, "archive_name", "size_bytes", "unconfirmed"
    )


def restore_archives(
    archives: DataFrame, target: LogFolders, store: Store, backup: Backup | None = None
) -> DataFrame:
    """Extract the valid archives into one new folder per source, and return the files with their on-disk checksums.

    Invalid archives are written to the ``unsound_archives`` table with their validation status (``verdict``).
    """
    inspected = materialize(with_archive_contents(archives, backup))
    invalid_archives = with_validation_status(inspected).filter("verdict <> 'sound'")
    store.unsound_archives.replace(invalid_archives.select(*INVALID_ARCHIVES.names))
    members_to_restore = Lookup(
        restorable_members(inspected), ["source", "archive_name"]
    )
    extract_archives(members_to_restore.join(archives, "inner"), target, backup)
    restored_files = members_to_restore.table.select(
        "source", F.explode("members").alias("file_name"), "archive_name"
    )
    return restored_files.join(target.checksums(), FILE_KEY)


def _select_original_files(bundles: DataFrame) -> DataFrame:
    # Delete the segment file last: as long as it exists, a rerun can rediscover the bundle.
    return bundles.select(
        "source", F.reverse(F.array_remove("members", SHARED_FILE)).alias("file_names")
    )

"""Tests for archiving files on disk. All file contents, valid or corrupt, are synthetic."""

import os
import random
import zipfile
from pathlib import Path

import pytest

from logkeep.plans.archive import (
    StorageLocations,
    archive_closed_segments,
    archive_segments,
    find_removable_files,
    restore_archives,
)
from logkeep.schemas import SEGMENT_FILES, STRING, TIMESTAMP, schema
from logkeep.sources.backup import Backup
from logkeep.sources.files import CHUNK_BYTES, SharedFolder
from logkeep.sources.folders import LogFolders, WorkingCopy
from logkeep.sources.store import Store
from tests.support import at, sorted_column_values, make_df, values

OLD, LIVE = "20240114000000", "20240115000000"
ARCHIVED_FILES = {
    f"shop_1/{OLD}.lgp": random.Random(0).randbytes(2 * CHUNK_BYTES + 1),
    f"shop_1/{OLD}.lgx": b"",
}
SHARED_FILES = {"shop_1/1Cv8.lgf": b"shared"}
RETAINED_FILES = SHARED_FILES | {
    f"shop_1/{LIVE}.lgp": b"",
    "shop_1/a.b.lgp": b"stray",
    f"lone/{OLD}.lgp": b"blocked",
}


def read_folder_contents(root):
    root = Path(root.uri.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def new_site(spark, tmp_path, files):
    rows = [
        dict(zip(["source", "file_name"], path.split("/")), content=data)
        for path, data in files.items()
    ]
    folders = WorkingCopy(make_df(spark, rows, SEGMENT_FILES))
    return StorageLocations(
        Store(spark, str(tmp_path / "store")),
        folders,
        Backup(spark, str(tmp_path / "backup")),
    )


def borders(spark, *sources):
    rows = [
        {"source": source, "border": at("15 00:00")}
        for source in sources or ("shop_1", "lone")
    ]
    return make_df(spark, rows, schema(source=STRING, border=TIMESTAMP))


def get_removable_file_names(spark, site):
    return sorted_column_values(
        find_removable_files(site.folders, site.backup, borders(spark)), "file_name"
    )


@pytest.fixture
def site(spark, tmp_path):
    return new_site(spark, tmp_path, ARCHIVED_FILES | RETAINED_FILES)


def test_archives_round_trip_and_only_archived_files_are_deleted(spark, site, tmp_path):
    archive_closed_segments(site, borders(spark))
    assert values(site.store.bundles.read(), "source", "status") == {
        ("shop_1", "archived"): 1,
        ("lone", "blocked"): 1,
    }
    assert read_folder_contents(site.folders.root) == RETAINED_FILES
    assert list(read_folder_contents(site.backup.root)) == [f"shop_1_{OLD}.zip"]
    with zipfile.ZipFile(tmp_path / "backup" / f"shop_1_{OLD}.zip") as archive:
        assert {member.compress_type for member in archive.infolist()} == {
            zipfile.ZIP_DEFLATED
        }

    (tmp_path / "backup" / f"shop_1_{LIVE}.zip").write_bytes(b"cut off")
    target = LogFolders(spark, str(tmp_path / "restored"))
    restore_archives(site.backup.archives(), target, site.store, site.backup)
    assert read_folder_contents(target.root) == ARCHIVED_FILES | SHARED_FILES
    assert sorted_column_values(site.store.unsound_archives.read(), "verdict") == [
        "unreadable"
    ]


def test_failed_bundle_retains_source_files_and_leaves_no_archive(site):
    catalog_df = site.catalog()
    Path(site.folders.root.path("shop_1", "1Cv8.lgf")).unlink()
    segment_df = catalog_df.filter(f"source = 'shop_1' AND file_name = '{OLD}.lgp'")
    assert sorted_column_values(
        archive_segments(site, segment_df, catalog_df), "status"
    ) == ["failed"]
    assert read_folder_contents(site.backup.root) == {}
    assert ARCHIVED_FILES.items() <= read_folder_contents(site.folders.root).items()


def test_corrupt_archive_is_quarantined_and_rewritten(spark, site, tmp_path):
    (tmp_path / "backup").mkdir()
    (tmp_path / "backup" / f"shop_1_{OLD}.zip").write_bytes(b"cut off")
    assert sorted_column_values(
        archive_closed_segments(site, borders(spark, "shop_1")), "outcome"
    ) == ["rewritten"]
    assert zipfile.is_zipfile(tmp_path / "backup" / f"shop_1_{OLD}.zip")
    assert b"cut off" in read_folder_contents(site.backup.root).values()


def test_archive_name_collision_retains_both_segments(spark, tmp_path):
    files = {
        f"a/{OLD}_{OLD}.lgp": b"1",
        "a/1Cv8.lgf": b"",
        f"a_{OLD}/{OLD}.lgp": b"2",
        f"a_{OLD}/1Cv8.lgf": b"",
    }
    site = new_site(spark, tmp_path, files)
    assert sorted_column_values(
        archive_closed_segments(site, borders(spark, "a", f"a_{OLD}")), "status"
    ) == ["failed", "failed"]
    assert read_folder_contents(site.folders.root) == files


def test_files_in_external_folders_are_listed_as_removable_but_not_deleted(spark, site):
    site = StorageLocations(
        site.store, LogFolders(spark, site.folders.root.uri), site.backup
    )
    for outcome in ("written", "kept"):
        assert sorted_column_values(
            archive_closed_segments(site, borders(spark, "shop_1")), "outcome"
        ) == [outcome]
    assert read_folder_contents(site.folders.root) == ARCHIVED_FILES | RETAINED_FILES
    assert get_removable_file_names(spark, site) == [f"{OLD}.lgp", f"{OLD}.lgx"]

    Path(site.folders.root.path("shop_1", f"{OLD}.lgx")).write_bytes(b"grown since")
    assert get_removable_file_names(spark, site) == []


@pytest.mark.parametrize("harm", ["junk archive", "no archive", "other bytes"])
def test_file_without_valid_backup_is_not_removable(spark, site, tmp_path, harm):
    site = StorageLocations(
        site.store, LogFolders(spark, site.folders.root.uri), site.backup
    )
    archive_closed_segments(site, borders(spark))
    archive_path = tmp_path / "backup" / f"shop_1_{OLD}.zip"
    segment_path = Path(site.folders.root.path("shop_1", f"{OLD}.lgp"))
    if harm == "junk archive":
        archive_path.write_bytes(bytes(archive_path.stat().st_size))
    elif harm == "no archive":
        archive_path.unlink()
    else:
        segment_path.write_bytes(segment_path.read_bytes()[::-1])
    assert get_removable_file_names(spark, site) == []


def test_rerun_verifies_only_archives_with_changed_metadata(spark, site, tmp_path):
    site = StorageLocations(
        site.store, LogFolders(spark, site.folders.root.uri), site.backup
    )
    archive_closed_segments(site, borders(spark, "shop_1"))
    archive_path = tmp_path / "backup" / f"shop_1_{OLD}.zip"
    original_stat = archive_path.stat()
    archive_path.write_bytes(bytes(original_stat.st_size))
    os.utime(archive_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert sorted_column_values(
        archive_closed_segments(site, borders(spark, "shop_1")), "outcome"
    ) == ["kept"]
    assert site.store.bundles.read().count() == 1

    archive_path.touch()
    assert sorted_column_values(
        archive_closed_segments(site, borders(spark, "shop_1")), "outcome"
    ) == ["rewritten"]


def test_restore_does_not_overwrite_existing_files(spark, site):
    archive_closed_segments(site, borders(spark))
    Path(site.folders.root.path("shop_1", "1Cv8.lgf")).write_bytes(b"shared and grown")
    restore_archives(
        site.backup.archives(),
        LogFolders(spark, site.folders.root.uri),
        site.store,
        site.backup,
    )
    assert read_folder_contents(
        site.folders.root
    ) == ARCHIVED_FILES | RETAINED_FILES | {"shop_1/1Cv8.lgf": b"shared and grown"}


@pytest.mark.parametrize("name", ["..", "", "../outside", "/etc"])
def test_shared_folder_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="Not a file name"):
        SharedFolder(spark, str(tmp_path)).path("shop", name)

"""The backup folder and its ZIP archives, one per segment.

An archives DataFrame has ``archive_name``, ``source`` and ``stored_at`` columns. Archive bytes are read from its
``content`` column or, if a ``Backup`` is given, from the files in that folder.
"""

import io
import lzma
import shutil
import struct
import uuid
import zlib
from functools import partial
from typing import BinaryIO
from zipfile import ZIP64_LIMIT, ZIP_DEFLATED, BadZipFile, ZipFile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logkeep.functions.names import ARCHIVE_SUFFIX, SHARED_FILE
from logkeep.schemas import LONG, STRING, schema
from logkeep.session import materialize
from logkeep.sources.files import (
    CHUNK_BYTES,
    Drafts,
    SharedFolder,
    for_each_file,
    list_files,
    compute_size_and_sha256,
    map_files,
    repartition_across_cores,
)
from logkeep.sources.folders import LogFolders

COMPRESSION_LEVEL = 7
SUPERSEDED_FOLDER = "_superseded"

_SOURCE_NAME_PATTERN = r"(?s)\A(.+)_[0-9]{12}"
_BUNDLE_COLUMNS = ["source", "archive_name", "members"]
_DECISION = schema(outcome=STRING, originals=STRING)
_RESULT = schema(error=STRING, stamp=STRING)
_CONTENTS_SCHEMA = schema(
    contents=ArrayType(schema(member_name=STRING, size_bytes=LONG, sha256=STRING)),
    error=STRING,
)

# Exceptions that reading a corrupt ZIP can raise.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class Backup:
    """A folder of archives named ``<source>_<stem>.zip``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedFolder(spark, root)

    def archives(self) -> DataFrame:
        """Return a snapshot of the archive listing, repartitioned across all cores for parallel reads."""
        archives = list_files(self.spark, self.root).selectExpr(
            "name AS archive_name",
            f"nullif(regexp_extract(name, r'{_SOURCE_NAME_PATTERN}'), '') AS source",
            "modified_at AS stored_at",
        )
        return materialize(
            repartition_across_cores(
                archives.filter(archives.archive_name.endswith(ARCHIVE_SUFFIX)),
                "archive_name",
            )
        )

    def secure(self, bundles: DataFrame, folders: LogFolders) -> DataFrame:
        """Ensure that each bundle (``source``, ``archive_name``, ``members``) has a valid archive.

        Adds ``outcome``: ``blocked`` if the shared file is missing, ``kept`` if a valid archive holds the same
        bytes, otherwise ``written`` or ``rewritten``. ``error`` is set if the write failed. When an archive
        is rewritten, the previous version is moved to a subfolder rather than deleted.

        Also adds ``stamp``, a metadata fingerprint of the archive and its original files. If it is in the
        bundle's ``known_stamps``, nothing has changed since the last verification and no file is opened.
        """
        # Source names and stems may both contain `_`, so the archive names of two bundles can collide.
        claims = F.count("*").over(Window.partitionBy("archive_name"))
        bundles = repartition_across_cores(bundles, "archive_name").withColumn(
            "claims", claims
        )
        plan_action = partial(_plan_archive_action, self.root, folders.root)
        # Checkpoint the planned actions first so the outcome stays correct if a task is retried after writing.
        planned = materialize(
            map_files(
                bundles, plan_action, [*_BUNDLE_COLUMNS, "known_stamps"], _DECISION
            )
        )
        with self.root.drafts() as drafts:
            write = partial(_write, drafts, folders.root)
            results = map_files(
                planned, write, [*_BUNDLE_COLUMNS, *_DECISION.names, "claims"], _RESULT
            )
            return materialize(results.drop("claims", "originals"))

    def verified(self, bundles: DataFrame, folders: LogFolders) -> DataFrame:
        """Return the bundles whose archive is valid and matches the files currently on disk byte for byte."""
        with_shared_file = bundles.withColumn(
            "members", F.array_union("members", F.array(F.lit(SHARED_FILE)))
        )
        plan_action = partial(_plan_archive_action, self.root, folders.root)
        return map_files(
            repartition_across_cores(with_shared_file, "archive_name"),
            plan_action,
            _BUNDLE_COLUMNS,
            _DECISION,
        ).filter("outcome = 'kept'")


def with_archive_contents(
    archives: DataFrame, backup: Backup | None = None
) -> DataFrame:
    """Decompress every archive in memory, one chunk at a time, and verify all checksums.

    Adds ``contents``, an array of (``member_name``, ``size_bytes``, ``sha256``). For an unreadable
    archive, ``contents`` is null and ``error`` holds the reason.
    """
    return map_files(
        archives,
        partial(_inspect_archive, backup and backup.root),
        _get_locator_columns(backup),
        _CONTENTS_SCHEMA,
    )


def extract_archives(
    archives: DataFrame, target: LogFolders, backup: Backup | None = None
) -> None:
    """Extract the ``members`` of each archive into its source's folder, skipping files that already exist."""
    with target.root.drafts() as drafts:
        extract = partial(_extract_members, drafts, backup and backup.root)
        for_each_file(
            archives.select("source", "members", *_get_locator_columns(backup)), extract
        )


def _get_locator_columns(backup: Backup | None) -> list[str]:
    return ["archive_name"] if backup else ["archive_name", "content"]


def _open_archive(
    root: SharedFolder | None, archive_name: str, content: bytes | None = None
) -> BinaryIO:
    return root.open(archive_name) if root else io.BytesIO(content)


def _read_member_metadata(file: BinaryIO) -> list[tuple[str, int, str]]:
    contents = []
    with ZipFile(file) as archive:
        for entry in archive.infolist():
            with archive.open(entry) as member:
                contents.append((entry.filename, *compute_size_and_sha256(member)))
    return contents


def _inspect_archive(root: SharedFolder | None, **locator) -> dict:
    with _open_archive(root, **locator) as file:
        try:
            return {"contents": _read_member_metadata(file)}
        except _CORRUPT_ARCHIVE_ERRORS as error:
            return {"error": repr(error)}


def _extract_members(
    drafts: Drafts,
    root: SharedFolder | None,
    source: str,
    members: list[str],
    **locator,
) -> None:
    with _open_archive(root, **locator) as file, ZipFile(file) as archive:
        for name in members:
            if drafts.folder.size(source, name) is not None:
                continue
            with archive.open(name) as member, drafts.publish(
                source, name
            ) as restored_file:
                shutil.copyfileobj(member, restored_file, CHUNK_BYTES)


def _archive_matches_files(
    file: BinaryIO, logs: SharedFolder, source: str, members: list[str]
) -> bool:
    """Check that archive members match the files on disk. The shared file keeps growing, so it need only be present."""
    try:
        checksums = {name: digest for name, _, digest in _read_member_metadata(file)}
        return all(
            name in checksums
            and (name == SHARED_FILE or checksums[name] == logs.sha256(source, name))
            for name in members
        )
    except _CORRUPT_ARCHIVE_ERRORS:
        return False


def _plan_archive_action(
    backup: SharedFolder,
    logs: SharedFolder,
    source: str,
    archive_name: str,
    members: list[str],
    known_stamps: list[str] | None = None,
) -> dict:
    # Fingerprint the originals before reading them, so a file modified in the meantime is rechecked on the next run.
    originals = " ".join(
        logs.stamp(source, name) for name in members if name != SHARED_FILE
    )
    if SHARED_FILE not in members:
        outcome = "blocked"
    elif backup.size(archive_name) is None:
        outcome = "written"
    elif f"{originals} {backup.stamp(archive_name)}" in (known_stamps or []):
        outcome = "kept"
    else:
        with backup.open(archive_name) as file:
            outcome = (
                "kept"
                if _archive_matches_files(file, logs, source, members)
                else "rewritten"
            )
    return {"outcome": outcome, "originals": originals}


def _write(
    drafts: Drafts,
    logs: SharedFolder,
    source: str,
    archive_name: str,
    members: list[str],
    outcome: str,
    originals: str,
    claims: int,
) -> dict:
    def verify_and_move_superseded(staged_file: BinaryIO) -> None:
        if not _archive_matches_files(staged_file, logs, source, members):
            raise OSError(f"{archive_name} differs from the files that it was made of")
        if outcome == "rewritten" and drafts.folder.size(archive_name) is not None:
            drafts.folder.move(
                [archive_name], [SUPERSEDED_FOLDER, uuid.uuid4().hex, archive_name]
            )

    if outcome in ("written", "rewritten"):
        if claims > 1:
            return {"error": "Another segment has the same archive name."}
        try:
            with drafts.publish(archive_name, check=verify_and_move_superseded) as file:
                _write_archive(file, logs, source, members)
        except OSError as error:
            return {"error": repr(error)}
    return {"stamp": f"{originals} {drafts.folder.stamp(archive_name)}"}


def _write_archive(
    file: BinaryIO, logs: SharedFolder, source: str, members: list[str]
) -> None:
    with ZipFile(file, "w", ZIP_DEFLATED, compresslevel=COMPRESSION_LEVEL) as archive:
        for name in members:
            with logs.open(source, name) as original:
                with archive.open(
                    name, "w", force_zip64=original.size() > ZIP64_LIMIT // 2
                ) as member:
                    shutil.copyfileobj(original, member, CHUNK_BYTES)

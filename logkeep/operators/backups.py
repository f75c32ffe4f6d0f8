"""Validate archives by their unpacked contents, as listed by ``sources.backup.with_archive_contents``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.functions.names import (
    SEGMENT_SUFFIX,
    SHARED_FILE,
    SIDECAR_SUFFIX,
    archived_stem,
)
from logkeep.operators.lookup import Lookup


def with_validation_status(archives: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: ``unreadable``, ``no_segment``, ``no_shared`` or ``sound`` (valid)."""
    status = (
        F.when(F.col("contents").isNull(), "unreadable")
        .when(_member(SEGMENT_SUFFIX).isNull(), "no_segment")
        .when(~F.array_contains("contents.member_name", SHARED_FILE), "no_shared")
        .otherwise("sound")
    )
    return archives.withColumn("verdict", status)


def verify_backups(archives: DataFrame) -> DataFrame:
    """Return each archive's validation status and, if it is readable, its member count and unpacked size."""
    return with_validation_status(archives).select(
        "archive_name",
        "source",
        "verdict",
        F.array_size("contents").alias("members"),
        F.aggregate(
            "contents.size_bytes", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("unpacked_bytes"),
    )


def restorable_members(archives: DataFrame) -> DataFrame:
    """List the ``members`` to restore from each valid archive: segment, sidecar and, if applicable, shared file.

    The shared file is append-only, so it is restored from each source's most recently stored valid archive.
    """
    valid_archives = with_validation_status(archives).filter("verdict = 'sound'")
    latest = valid_archives.groupBy("source").agg(
        F.max(F.struct("stored_at", "archive_name")).alias("latest")
    )
    shared_file = F.when(
        F.col("archive_name") == F.col("latest.archive_name"), SHARED_FILE
    )
    members = F.array_compact(
        F.array(_member(SEGMENT_SUFFIX), _member(SIDECAR_SUFFIX), shared_file)
    )
    return (
        Lookup(latest)
        .join(valid_archives)
        .select("source", "archive_name", members.alias("members"))
    )


def _member(suffix: str) -> Column:
    """Return the name ``<stem><suffix>`` if the archive contains that member, otherwise null."""
    name = F.concat(archived_stem(), F.lit(suffix))
    return F.when(F.array_contains("contents.member_name", name), name)

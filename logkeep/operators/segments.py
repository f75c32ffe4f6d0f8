"""Catalog segment files on disk, track their ingestion and select them for archival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.names import (
    SEGMENT_SUFFIX,
    SHARED_FILE,
    UNDATED_SENTINEL,
    archive_name,
    archived_stem,
    file_kind,
    parse_file_timestamp,
    stem,
)
from logkeep.functions.times import timestamp_literal
from logkeep.operators.lookup import Lookup


def with_segment_time(df: DataFrame) -> DataFrame:
    """Parse ``file_name`` to add ``segment_time`` and ``is_valid``. Invalid names get a far-future sentinel time."""
    segment_time = F.col("segment_time")
    parsed_df = df.withColumn("segment_time", parse_file_timestamp())
    return parsed_df.withColumns(
        {
            "segment_time": F.coalesce(
                segment_time, timestamp_literal(UNDATED_SENTINEL)
            ),
            "is_valid": segment_time.isNotNull(),
        }
    )


def build_segment_catalog(files: DataFrame) -> DataFrame:
    """Add the file kind and segment time to a log folder listing (``source``, ``file_name``, ``size_bytes``)."""
    return with_segment_time(
        files.select("source", "file_name", file_kind().alias("kind"), "size_bytes")
    )


def valid_segments(catalog: DataFrame) -> DataFrame:
    """Return the catalog's segments with a valid timestamp, so that files with malformed names are never touched."""
    return catalog.filter("kind = 'segment' AND is_valid").drop("kind", "is_valid")


def get_latest_segment_times(catalog: DataFrame) -> DataFrame:
    """Return the timestamp of each source's latest segment on disk."""
    return (
        valid_segments(catalog)
        .groupBy("source")
        .agg(F.max("segment_time").alias("newest_segment"))
    )


def closed_segments(
    catalog: DataFrame, watermarks: DataFrame, before: str = "border"
) -> DataFrame:
    """Return the segments that start strictly before their source's watermark, with the ``watermarks`` columns."""
    return (
        Lookup(watermarks)
        .join(valid_segments(catalog), "inner")
        .filter(f"segment_time < {before}")
    )


def compute_ingest_lag(catalog: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Report whether each source has segments on disk past its watermark, and the size of that backlog."""
    is_pending = F.col("segment_time") > F.col("border")
    has_watermark = F.col("border").isNotNull()
    return (
        Lookup(watermarks.select("source", "border"))
        .join(valid_segments(catalog))
        .groupBy("source", "border")
        .agg(
            F.max("segment_time").alias("newest_segment"),
            (F.count_if(is_pending) > 0).alias("is_behind"),
            F.when(has_watermark, F.count_if(is_pending)).alias("pending_segments"),
            F.sum(is_pending.cast("int") * F.col("size_bytes")).alias("pending_bytes"),
        )
        .select(
            "source",
            "newest_segment",
            "border",
            "is_behind",
            "pending_segments",
            "pending_bytes",
        )
    )


def select_rollover_segments(catalog: DataFrame, lag: DataFrame) -> DataFrame:
    """Select all but the latest segment of each lagging source, so that a stalled exporter skips ahead to it.

    Segments at or after the watermark are ``unconfirmed``: they may not be fully ingested.
    """
    lagging_sources = lag.filter("is_behind").select(
        "source", "border", "newest_segment"
    )
    segments = closed_segments(catalog, lagging_sources, before="newest_segment")
    is_unconfirmed = F.col("segment_time") >= F.col("border")
    return segments.withColumn("unconfirmed", is_unconfirmed).drop(
        "border", "newest_segment"
    )


def build_archive_manifest(segments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each segment's bundle metadata: ``archive_name``, ``members``, ``blocked`` and ``freed_bytes``.

    A segment cannot be read without its source's shared file, so a bundle that lacks it is blocked.
    """
    sidecars = catalog.filter("kind = 'sidecar'").select(
        "source",
        F.concat(stem(), F.lit(SEGMENT_SUFFIX)).alias("file_name"),
        F.struct("file_name", "size_bytes").alias("sidecar"),
    )
    shared_files = catalog.filter("kind = 'shared'").select(
        "source", F.lit(SHARED_FILE).alias("shared")
    )
    bundle_cols = {
        "archive_name": archive_name(),
        "members": F.array_compact(F.array("file_name", "sidecar.file_name", "shared")),
        "blocked": F.isnull("shared"),
        "freed_bytes": F.expr(
            "IF(shared IS NULL, 0, size_bytes + coalesce(sidecar.size_bytes, 0))"
        ),
    }
    joined_df = (
        Lookup(shared_files)
        .join(segments)
        .join(sidecars, ["source", "file_name"], "left")
    )
    return joined_df.withColumns(bundle_cols).drop("sidecar", "shared")


def summarize_segment_ingest(log: DataFrame) -> DataFrame:
    """Return the row count, event time range and latest ingestion time for each file in the log."""
    aggs = {
        "row_count": F.count("*"),
        "first_event": F.min("event_time"),
        "last_event": F.max("event_time"),
        "last_ingested": F.max("ingested_at"),
    }
    file_stats = log.groupBy("source", "file_name").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return with_segment_time(file_stats).select(
        "source", "file_name", "segment_time", "is_valid", *aggs
    )


def reconcile_segments(
    log: DataFrame, files: DataFrame, archives: DataFrame
) -> DataFrame:
    """Reconcile segments across the log, disk and backup by name only, reporting each one's status as ``verdict``."""
    archived = archives.select(
        "source", F.concat(archived_stem(), F.lit(SEGMENT_SUFFIX)).alias("file_name")
    )
    file_locations = (
        log.select("source", "file_name", F.lit("log").alias("place"))
        .union(files.select("source", "file_name", F.lit("disk")))
        .union(archived.select("source", "file_name", F.lit("backup")))
    )
    location = F.col("place")
    on_disk = F.col("on_disk")
    in_backup = F.col("in_backup")
    status = (
        F.when(~on_disk & ~in_backup, "lost")
        .when(F.col("log_rows") == 0, "not_in_log")
        .when(on_disk & in_backup, "in_both")
        .when(in_backup, "archived")
        .otherwise("live")
    )
    return (
        file_locations.groupBy("source", "file_name")
        .agg(
            F.count_if(location == "log").alias("log_rows"),
            F.bool_or(location == "disk").alias("on_disk"),
            F.bool_or(location == "backup").alias("in_backup"),
        )
        # Validate the name inside the status expression so it is parsed once per segment, not once per log row.
        .withColumn(
            "verdict",
            F.when(
                (file_kind() == "segment") & parse_file_timestamp().isNotNull(), status
            ),
        )
        .dropna(subset="verdict")
    )

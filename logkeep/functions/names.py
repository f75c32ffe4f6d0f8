"""Column expressions that parse and build log file and archive names."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from logkeep.functions.times import utc_day, utc_from_digits

# A log directory contains timestamp-named segments, their optional sidecars and one shared file they all depend on.
SEGMENT_SUFFIX = ".lgp"
SIDECAR_SUFFIX = ".lgx"
SHARED_FILE = "1Cv8.lgf"
ARCHIVE_SUFFIX = ".zip"

# Segments are retained from 23:00:00 on the cutoff day onwards.
CUTOFF_TIME = "230000"

# Reports use this far-future date for files with no timestamp in their name, so they sort after every real segment.
UNDATED_SENTINEL = datetime(3999, 12, 31, tzinfo=UTC)

_DATED_NAME_PATTERN = r"\A[0-9]{12}[^.]*\.lg[px][^.]*\z"


def parse_file_timestamp(name_col: str = "file_name") -> Column:
    """Parse a minute-precision UTC timestamp from a file name, or return null if the name is invalid.

    A valid name starts with a valid yyyyMMddHHmm timestamp and has exactly one dot, followed by ``lgp`` or ``lgx``.
    """
    return F.when(
        F.rlike(name_col, F.lit(_DATED_NAME_PATTERN)),
        utc_from_digits(name_col, 1, 5, 7, 9, 11),
    )


def file_kind() -> Column:
    """Classify ``file_name`` as ``shared``, ``segment``, ``sidecar`` or ``other``."""
    return F.expr(f"""CASE
            WHEN file_name = '{SHARED_FILE}' THEN 'shared'
            WHEN endswith(file_name, '{SEGMENT_SUFFIX}') THEN 'segment'
            WHEN endswith(file_name, '{SIDECAR_SUFFIX}') THEN 'sidecar'
            ELSE 'other'
        END""")


def stem(name_col: str = "file_name") -> Column:
    """Strip the four-character suffix from a segment, sidecar or archive name."""
    return F.expr(f"left({name_col}, length({name_col}) - 4)")


def archive_name() -> Column:
    """Build a segment's archive name, ``<source>_<stem>.zip``."""
    return F.concat("source", F.lit("_"), stem(), F.lit(ARCHIVE_SUFFIX))


def archived_stem() -> Column:
    """Extract the stem from ``archive_name``, or return null if it does not match ``<source>_<stem>.zip``."""
    valid_name_sql = f"startswith(archive_name, source || '_') AND endswith(archive_name, '{ARCHIVE_SUFFIX}')"
    return F.when(
        F.expr(valid_name_sql),
        F.substr(stem("archive_name"), F.expr("length(source) + 2")),
    )


def retention_cutoff() -> Column:
    """Build the cutoff file name from ``border`` and a positive ``depth_days``. Names sorting before it are expired."""
    # Clamp the cutoff to 0001-01-01 for very long retention periods.
    watermark_day = utc_day("border")
    cutoff_day = F.date_sub(
        watermark_day,
        F.least("depth_days", F.datediff(watermark_day, F.expr("DATE '0001-01-01'"))),
    )
    cutoff_name = F.concat(
        F.replace(cutoff_day.cast("string"), F.lit("-")),
        F.lit(CUTOFF_TIME + SEGMENT_SUFFIX),
    )
    return F.when(F.expr("border IS NOT NULL AND depth_days > 0"), cutoff_name)

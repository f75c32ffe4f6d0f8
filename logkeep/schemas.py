"""Declared schemas of the input tables and of the tables that the jobs maintain."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, other: StructType) -> StructType:
    """Return the fields of ``base``, followed by the fields found only in ``other``, made nullable."""
    extra_fields = [
        field for field in other.toNullable() if field.name not in base.names
    ]
    return StructType(base.fields + extra_fields)


EVENT_LOG = schema(
    id=LONG,
    source=STRING,
    event_time=TIMESTAMP,
    user_name=STRING,
    computer=STRING,
    application=STRING,
    connection_id=LONG,
    event=STRING,
    metadata=STRING,
    data=STRING,
    data_presentation=STRING,
    session_id=LONG,
    file_name=STRING,
    severity=STRING,
    transaction_id=LONG,
    remark=STRING,
    ingested_at=TIMESTAMP,
)
CHANGE_HISTORY = schema(
    id=LONG,
    event_time=TIMESTAMP,
    user_name=STRING,
    user_ad=STRING,
    computer=STRING,
    application=STRING,
    connection_id=LONG,
    event=STRING,
    metadata=STRING,
    data_presentation=STRING,
    session_id=LONG,
    source=STRING,
)
EXPORT_LINES = schema(
    line_id=LONG, source=STRING, received_at=TIMESTAMP, line_text=STRING
)
SEGMENT_FILES = schema(
    source=STRING, file_name=STRING, modified_at=TIMESTAMP, content=BINARY
)
BACKUP_ARCHIVES = schema(
    archive_name=STRING, source=STRING, stored_at=TIMESTAMP, content=BINARY
)
PROBES = schema(
    source=STRING,
    probe_time=TIMESTAMP,
    status=INT,
    latest_event_time=TIMESTAMP,
    max_file_name=STRING,
)
SOURCE_SETTINGS = schema(
    source=STRING,
    db_host=STRING,
    database_name=STRING,
    depth_days=INT,
    offset_s=INT,
    wait_s=INT,
    max_restarts=INT,
)
PURGE_RULES = schema(rule_id=LONG, source=STRING, predicate=STRING)

QUARANTINE = extend_schema(EXPORT_LINES, schema(reason=STRING))
INVALID_RULES = extend_schema(PURGE_RULES, schema(defect=STRING))
FAILING_RULES = extend_schema(PURGE_RULES, schema(event_day=DATE, failed_rows=LONG))
BORDERS = schema(source=STRING, finished=TIMESTAMP, pending=TIMESTAMP)
BUNDLES = schema(
    source=STRING,
    file_name=STRING,
    segment_time=TIMESTAMP,
    archive_name=STRING,
    members=ArrayType(STRING),
    freed_bytes=LONG,
    status=STRING,
    outcome=STRING,
    error=STRING,
    run=STRING,
    stamp=STRING,
)
INVALID_ARCHIVES = schema(
    archive_name=STRING, source=STRING, verdict=STRING, error=STRING
)
CYCLES = schema(
    source=STRING,
    run_time=TIMESTAMP,
    reason=STRING,
    border=TIMESTAMP,
    archive_before=TIMESTAMP,
    archived=LONG,
    load_day=DATE,
    cutoff=STRING,
)
ALERTS = schema(
    source=STRING,
    alert_time=TIMESTAMP,
    kind=STRING,
    level=STRING,
    status=INT,
    nominal_minutes=LONG,
    observed_seconds=LONG,
    message=STRING,
)
PROBLEMS = schema(
    source=STRING, kind=STRING, opened_at=TIMESTAMP, resolved_at=TIMESTAMP
)
STALL_DECISIONS = schema(
    source=STRING, probe_time=TIMESTAMP, label=STRING, restarts=INT
)
AVAILABILITY_CHANGES = schema(
    source=STRING, probe_time=TIMESTAMP, level=STRING, status=INT, down_seconds=LONG
)
BORDER_CHANGES = schema(
    source=STRING, probe_time=TIMESTAMP, border=TIMESTAMP, previous_border=TIMESTAMP
)
SOURCE_STATUS = schema(
    source=STRING,
    row_count=LONG,
    latest_event_time=TIMESTAMP,
    max_file_name=STRING,
    border=TIMESTAMP,
)
HOURLY_VOLUME = schema(
    source=STRING, hour_start=TIMESTAMP, row_count=LONG, changes=LONG, errors=LONG
)
FILTER_COUNTS = schema(
    source=STRING, event_day=DATE, rows_kept=LONG, rows_filtered=LONG
)
LOGINS = schema(
    source=STRING, id=LONG, event_time=TIMESTAMP, user_name=STRING, user_ad=STRING
)
IDENTITY_PERIODS = schema(
    source=STRING,
    user_name=STRING,
    period_no=LONG,
    user_ad=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    logins=LONG,
)
LAST_CHANGES = schema(
    source=STRING,
    metadata=STRING,
    data_presentation=STRING,
    changes=LONG,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    last_id=LONG,
    last_user=STRING,
    monthly_changes=MapType(INT, LONG),
)
ACTIVITY_SKETCHES = schema(
    source=STRING, event_day=DATE, row_count=LONG, users=BINARY, objects=BINARY
)

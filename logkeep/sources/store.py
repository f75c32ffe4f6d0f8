"""The tables that the jobs maintain under one root folder, with their layouts and partition filters."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkeep import schemas
from logkeep.functions.times import month_no, utc_day, utc_month, expand_days
from logkeep.sources.parquet import event_log_scan, read_table
from logkeep.sources.table import BUCKET, TableLayout, Table

SEGMENT_DAY = "by_segment_day"


def log_days_filter(days: Collection[date]) -> Column:
    """Return a filter for the log partitions that may contain events on ``days``."""
    return F.isnull(SEGMENT_DAY) | F.col(SEGMENT_DAY).isin(
        expand_days(days, before=1, after=1)
    )


def log_other_days_filter(days: Collection[date]) -> Column:
    """Return a filter for the log partitions that may contain events outside ``days``."""
    day_set = set(days)
    interior_days = [
        day for day in days if day_set.issuperset(expand_days([day], before=1, after=1))
    ]
    return F.isnull(SEGMENT_DAY) | ~F.col(SEGMENT_DAY).isin(interior_days)


def segments_before_filter(cutoff: str) -> Column:
    """Return a filter for the log partitions that may contain file names sorting before a retention cutoff."""
    return F.isnull(SEGMENT_DAY) | (
        F.expr(f"replace(string({SEGMENT_DAY}), '-')") <= cutoff[:8]
    )


def log_buckets_filter(buckets: Collection[int]) -> Column:
    """Return a filter for the log partitions of the given source buckets."""
    return F.col(BUCKET).isin(list(buckets))


def months_filter(months: Collection[int] | None) -> Column | None:
    """Return a monthly table's partition filter for ``months`` (yyyyMM), or None to read all partitions."""
    return None if months is None else F.col("by_month").isin(list(months))


def _daily_layout(schema: StructType, time_column: str) -> TableLayout:
    return TableLayout(
        schema, {"by_day": partial(utc_day, time_column)}, ["source", time_column]
    )


def _monthly_layout(schema: StructType, time_column: str) -> TableLayout:
    partition_spec = {"by_month": partial(utc_month, time_column)}
    return TableLayout(
        schema,
        partition_spec,
        [time_column],
        read_origin=partial(read_table, schema=schema),
    )


def _segment_day() -> Column:
    """Derive the partition date from the file name's date prefix, since retention is based on file names.

    The few rows with no date prefix, or with an event more than a day away from it, go to the null partition. This
    lets jobs that filter by event time prune the same partitions.
    """
    date_parts = [
        f"try_cast(substr(file_name, {start}, {length}) AS INT)"
        for start, length in [(1, 4), (5, 2), (7, 2)]
    ]
    file_day = F.expr(f"date(try_make_timestamp_ntz({', '.join(date_parts)}, 0, 0, 0))")
    event_day = utc_day()
    is_within_one_day = F.col("file_name").rlike("^[0-9]{8}") & (
        F.abs(F.datediff(file_day, event_day)) <= 1
    )
    # Fast path: most file names start with the event date, and formatting it is much cheaper than parsing the name.
    date_prefix = (
        F.year(event_day).cast("bigint") * 10_000
        + F.month(event_day) * 100
        + F.day(event_day)
    ).cast("string")
    matches_event_day = F.year(event_day).between(1000, 9999) & F.startswith(
        "file_name", date_prefix
    )
    return F.when(matches_event_day, event_day).when(is_within_one_day, file_day)


class _LazyTable:
    """Descriptor for a store table that is named after its attribute and opened on first access."""

    def __init__(self, layout: TableLayout):
        self._layout = layout

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, store: "Store", owner: type) -> Table:
        table = Table(store.spark, f"{store.root}/{self._name}", self._layout)
        setattr(store, self._name, table)
        return table


class Store:
    """The tables under ``root``. A table that has never been written reads as empty."""

    event_log = _LazyTable(
        TableLayout(
            schemas.EVENT_LOG,
            {SEGMENT_DAY: _segment_day},
            ["source", "event_time"],
            bucketed=True,
            read_origin=event_log_scan,
            catch_all=[SEGMENT_DAY],
        )
    )
    quarantine = _LazyTable(_daily_layout(schemas.QUARANTINE, "received_at"))
    log_sample = _LazyTable(TableLayout(schemas.EVENT_LOG))
    source_status = _LazyTable(TableLayout(schemas.SOURCE_STATUS))
    hourly_volume = _LazyTable(_daily_layout(schemas.HOURLY_VOLUME, "hour_start"))
    filter_counts = _LazyTable(TableLayout(schemas.FILTER_COUNTS))

    change_history = _LazyTable(_monthly_layout(schemas.CHANGE_HISTORY, "event_time"))
    # Changes not yet matched to a login are partitioned separately, because they are the only rows ever rewritten.
    live_history = _LazyTable(
        TableLayout(
            schemas.CHANGE_HISTORY,
            {
                "by_month": utc_month,
                "by_day": utc_day,
                "is_waiting": lambda: F.col("user_ad") == "",
            },
            ["event_time"],
        )
    )
    last_changes = _LazyTable(TableLayout(schemas.LAST_CHANGES))
    logins = _LazyTable(TableLayout(schemas.LOGINS))
    identity_periods = _LazyTable(
        TableLayout(
            schemas.IDENTITY_PERIODS, sort_by=["source", "user_name", "period_no"]
        )
    )
    activity_sketches = _LazyTable(
        TableLayout(
            schemas.ACTIVITY_SKETCHES, {"by_month": partial(month_no, "event_day")}
        )
    )

    bundles = _LazyTable(TableLayout(schemas.BUNDLES))
    unsound_archives = _LazyTable(TableLayout(schemas.INVALID_ARCHIVES))
    borders = _LazyTable(TableLayout(schemas.BORDERS))
    cycles = _LazyTable(_monthly_layout(schemas.CYCLES, "run_time"))
    unusable_rules = _LazyTable(TableLayout(schemas.INVALID_RULES))
    failing_rules = _LazyTable(TableLayout(schemas.FAILING_RULES))

    probes = _LazyTable(_daily_layout(schemas.PROBES, "probe_time"))
    alerts = _LazyTable(_monthly_layout(schemas.ALERTS, "alert_time"))
    problems = _LazyTable(
        TableLayout(
            schemas.PROBLEMS, {"is_open": lambda: F.col("resolved_at").isNull()}
        )
    )
    stall_decisions = _LazyTable(_daily_layout(schemas.STALL_DECISIONS, "probe_time"))
    availability_changes = _LazyTable(
        _monthly_layout(schemas.AVAILABILITY_CHANGES, "probe_time")
    )
    border_changes = _LazyTable(_monthly_layout(schemas.BORDER_CHANGES, "probe_time"))

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def tables(self) -> list[Table]:
        return [
            getattr(self, name)
            for name, value in vars(Store).items()
            if isinstance(value, _LazyTable)
        ]

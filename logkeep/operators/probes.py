"""Probes: the results of polling each source's log table, and changes to its ``border`` (latest file timestamp)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.functions.names import parse_file_timestamp
from logkeep.functions.times import HOUR, timestamp_literal, period_no
from logkeep.operators.ordered import SLICE_COLUMN, aggregate_runs, same_value_condition
from logkeep.schemas import PROBES

STATUS_OK, STATUS_UNREADABLE = 200, 500


def is_up(status_column: str = "status") -> Column:
    """Return whether a probe succeeded; a null status (no response) counts as down."""
    return F.expr(f"{status_column} <=> {STATUS_OK}")


def latest_event(log: DataFrame, probe_time: datetime) -> DataFrame:
    """Probe all sources of a log in one pass, returning the latest event time and file name for each."""
    latest_per_source = log.groupBy("source").agg(
        F.max("event_time").alias("latest_event_time"),
        F.max("file_name").alias("max_file_name"),
    )
    return latest_per_source.withColumns(
        {"probe_time": timestamp_literal(probe_time), "status": F.lit(STATUS_OK)}
    ).select(*PROBES.names)


def filter_successful_probes(probes: DataFrame) -> DataFrame:
    """Keep only successful probes. Failed probes contain error text instead of a result."""
    return probes.filter(is_up())


def slice_by_hour(probes: DataFrame, *columns: str) -> DataFrame:
    """Assign probes to hourly slices, keeping ``source``, ``probe_time`` and ``columns``.

    Distinct probes are at least a second apart, so a slice has at most 3,600 regardless of source volume.
    """
    return probes.select(
        "source",
        "probe_time",
        *columns,
        period_no("probe_time", HOUR).alias(SLICE_COLUMN),
    )


def border_changes(probes: DataFrame) -> DataFrame:
    """Return the successful probes whose ``border`` differs from ``previous_border``, plus each source's first."""
    borders = slice_by_hour(
        filter_successful_probes(probes).withColumn(
            "border", parse_file_timestamp("max_file_name")
        ),
        "border",
    )
    return aggregate_runs(
        borders, ["source"], ["probe_time"], same_value_condition("border")
    ).selectExpr(
        "source", "first.probe_time", "first.border", "before.border AS previous_border"
    )

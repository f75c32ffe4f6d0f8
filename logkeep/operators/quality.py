"""Data quality checks for the log: duplicates, missing rows, invalid timestamps and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.events import CHANGE, is_change
from logkeep.functions.names import parse_file_timestamp
from logkeep.functions.times import seconds_between, utc_day
from logkeep.operators.days import SOURCE_DAY_KEY, with_day
from logkeep.operators.ordered import SLICE_COLUMN, SLICE_ROWS, aggregate_runs
from logkeep.operators.sizing import estimate_num_tasks

# Ingestion metadata rather than event data. Duplicates of an event may differ in these columns.
ARRIVAL_COLUMNS = ("ingested_at", "line_id")


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ingestion metadata and a ``copies`` count that includes prior counts."""
    columns = [column for column in log.columns if column != "copies"]
    copy_count = F.coalesce("copies", F.lit(1)) if "copies" in log.columns else F.lit(1)
    arrival_aggs = [
        F.min(column).alias(column) for column in ARRIVAL_COLUMNS if column in columns
    ]
    events = log.groupBy(
        *[column for column in columns if column not in ARRIVAL_COLUMNS]
    )
    return events.agg(*arrival_aggs, F.sum(copy_count).alias("copies")).select(
        *columns, "copies"
    )


def event_log_quality(log: DataFrame) -> DataFrame:
    """Count each source's data quality issues that would affect the history load or retention."""
    checks = {
        "bad_file_names": F.col("named_at").isNull(),
        "before_segment": F.col("event_time") < F.col("named_at"),
        "future_rows": F.col("event_time") > F.col("ingested_at"),
        "blank_events": F.col("event") == "",
        "untitled_changes": (F.col("event") == CHANGE)
        & (F.col("data_presentation") == ""),
    }
    row_metrics = (
        log.withColumn("named_at", parse_file_timestamp())
        .groupBy("source")
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(check).alias(name) for name, check in checks.items()],
        )
    )
    # The hash only needs to distinguish the few events sharing an ID, and keeps their text out of the shuffle.
    content_hash = F.xxhash64(*log.drop(*ARRIVAL_COLUMNS, "copies").columns)
    # Deduplicate before repartitioning by ID, so a heavily duplicated row does not cause skew.
    events = (
        log.select("source", "id", content_hash)
        .distinct()
        .repartition(estimate_num_tasks(log), "source", "id")
    )
    id_metrics = (
        events.groupBy("source", "id")
        .count()
        .groupBy("source")
        .agg(
            F.sum("count").alias("events"),
            F.count_if(F.col("count") > 1).alias("reused_ids"),
        )
    )
    metrics = row_metrics.unionByName(id_metrics, allowMissingColumns=True)
    totals = metrics.groupBy("source").agg(
        *[F.sum(name).alias(name) for name in metrics.columns[1:]]
    )
    return totals.selectExpr(
        "source",
        "row_count",
        "row_count - events AS repeated_rows",
        "reused_ids",
        *checks,
    )


def event_id_gaps(log: DataFrame) -> DataFrame:
    """Return the gaps in each source's ID sequence, with the event times on either side."""
    ids = (
        log.groupBy("source", "id")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .withColumn(SLICE_COLUMN, F.expr(f"id DIV {SLICE_ROWS}"))
    )
    contiguous_runs = aggregate_runs(
        ids, ["source"], ["id"], "before.id + 1 = first.id"
    )
    return contiguous_runs.filter("after IS NOT NULL").selectExpr(
        "source",
        "last.id + 1 AS first_missing",
        "after.id - 1 AS last_missing",
        "try_subtract(after.id - 1, last.id) AS missing",
        "last.last_time AS time_before",
        "after.first_time AS time_after",
    )


def late_arrival_report(log: DataFrame) -> DataFrame:
    """Count rows ingested after their event day ended, per source and day. A nightly load can miss these rows."""
    is_late = utc_day("ingested_at") > F.col("event_day")
    return (
        with_day(log)
        .groupBy(*SOURCE_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_rows"),
            F.count_if(is_late & is_change()).alias("late_changes"),
            F.max(seconds_between("event_time", "ingested_at")).alias(
                "max_delay_seconds"
            ),
            F.max("ingested_at").alias("settled_at"),
        )
    )

"""Event log ingestion jobs, data quality checks and volume reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logkeep.functions.times import yesterday
from logkeep.models import volume as forecast
from logkeep.operators import quality, sketches, volume
from logkeep.operators.lookup import Lookup
from logkeep.plans.ingest import EVENT_ID, load_exports, merge_exports
from logkeep.plans.purge import deduplicate
from logkeep.queries.dataset import AS_OF, DELIVERIES, Dataset
from logkeep.schemas import EVENT_LOG, LONG, schema, extend_schema
from logkeep.streaming.events import track_hourly_volume
from logkeep.streaming.ingest import ingest_lines
from logkeep.streaming.runner import replay


def event_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event log as read by all jobs, with missing strings normalized to ``''``."""
    return Dataset(spark, folder).event_log


def export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load exporter lines into a new log and quarantine invalid ones; return the written rows."""
    data = Dataset(spark, folder)
    return load_exports(data.export_lines, data.new_store()).select(
        "line_id", *EVENT_LOG.names
    )


def export_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert exporter lines into the log; return the full log with each row's ``origin``."""
    data = Dataset(spark, folder)
    store = data.new_store("event_log")
    origins = Lookup(merge_exports(data.export_lines, store), EVENT_ID)
    return (
        origins.join(store.event_log.read())
        .fillna({"origin": "kept"})
        .select(*EVENT_LOG.names, "origin")
    )


def export_ingest_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream exporter lines into the log, deduplicating events; return the appended rows."""
    data = Dataset(spark, folder)
    store = data.new_store("event_log")
    replay(
        data.export_lines,
        "received_at",
        lambda lines, run: ingest_lines(lines, run, store),
        deliveries,
    )
    return (
        store.event_log.read()
        .to(extend_schema(schema(line_id=LONG), EVENT_LOG))
        .filter("line_id IS NOT NULL")
    )


def event_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicates caused by exporter restarts; return the log with each event's ``copies`` count."""
    log = Dataset(spark, folder).new_store("event_log").event_log
    deduplicate(log)
    return log.read()


def event_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data quality issues per source that would affect the history load or retention."""
    return quality.event_log_quality(Dataset(spark, folder).event_log)


def event_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the event ID sequence, which indicate rows skipped by an exporter."""
    return quality.event_id_gaps(Dataset(spark, folder).event_log)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count events ingested after their event day ended, per source and day."""
    return quality.late_arrival_report(Dataset(spark, folder).event_log)


def ingest_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion delay quantiles, per source and overall."""
    return sketches.estimate_ingest_delay_quantiles(Dataset(spark, folder).event_log)


def heavy_writers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter accounts, including all with at least 0.2% of log rows and none with less than 0.1%."""
    return sketches.find_heavy_writers(Dataset(spark, folder).event_log)


def hourly_volume_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Maintain streaming counts of events, changes and errors per source and hour; return the table."""
    data = Dataset(spark, folder)
    store = data.new_store()
    log = data.event_log.select(
        "source", "event_time", "event", "data_presentation", "severity", "ingested_at"
    )
    replay(
        log,
        "ingested_at",
        lambda events, run: track_hourly_volume(events, run, store),
        deliveries,
    )
    return store.hourly_volume.read()


def volume_anomalies(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 16
) -> DataFrame:
    """Flag unusually high or low daily log volume per source over the last ``days`` complete days."""
    end_day = yesterday(as_of)
    return volume.detect_volume_anomalies(
        Dataset(spark, folder).event_log, end_day - timedelta(days - 1), end_day
    )


def log_volume_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 23
) -> DataFrame:
    """Forecast the last complete week's log volume from the preceding ``days`` days; return forecasts and actuals."""
    train_end = yesterday(as_of) - timedelta(forecast.DAYS_PER_WEEK)
    return forecast.forecast_log_volume(
        Dataset(spark, folder).event_log, train_end - timedelta(days - 1), train_end
    )

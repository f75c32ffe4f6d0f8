"""Batch and streaming monitoring queries over probes: freshness, stalls, outages and alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logkeep.functions.times import as_utc
from logkeep.models import stall_risk
from logkeep.operators import availability, freshness, probes, stalls
from logkeep.operators.retention import get_ingest_watermarks
from logkeep.operators.segments import compute_ingest_lag
from logkeep.plans.alerts import raise_alerts
from logkeep.queries.dataset import AS_OF, DELIVERIES, Dataset
from logkeep.session import materialize, new_scratch_path
from logkeep.streaming.events import track_freshness
from logkeep.streaming.monitors import (
    watch_alerts,
    watch_availability,
    watch_borders,
    watch_stalls,
)
from logkeep.streaming.runner import replay


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write a PROBLEM alert for each stall and outage and an OK alert on recovery; return the alerts."""
    data = Dataset(spark, folder)
    return raise_alerts(data.probes, data.settings, data.new_store().alerts)


def latest_event(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Probe each source in the log for its latest event."""
    return probes.latest_event(Dataset(spark, folder).event_log, as_of)


def source_freshness(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each source's latest event, its age, and whether the log contains the load day."""
    data = Dataset(spark, folder)
    return freshness.source_freshness(data.event_log, data.settings, as_of)


def freshness_timeline(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Return each source's log freshness at the end of every hour, for today and the preceding ``days`` days."""
    start_time = as_utc(as_of).replace(
        hour=1, minute=0, second=0, microsecond=0
    ) - timedelta(days)
    return freshness.freshness_timeline(
        Dataset(spark, folder).event_log, start_time, as_of
    )


def source_status_board(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one health status row per source, based on its probes, segment folder, log and history."""
    data = Dataset(spark, folder)
    latest_events = materialize(probes.latest_event(data.event_log, as_of))
    lag = compute_ingest_lag(
        data.catalog,
        get_ingest_watermarks(
            latest_events.withColumnRenamed("max_file_name", "file_name")
        ),
    )
    stalled = stalls.stalled_sources(_get_pauses(data))
    return freshness.source_status_board(
        data.settings,
        data.probes,
        latest_events,
        data.change_history,
        stalled,
        lag,
        as_of,
    )


def border_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probes at which a source's ingest watermark changed, indicating that maintenance is due."""
    return probes.border_changes(Dataset(spark, folder).probes)


def stall_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Label each successful probe as fresh, waiting, restart, stalled, escalate or recovered."""
    data = Dataset(spark, folder)
    return stalls.stall_labels(data.probes, materialize(_get_pauses(data)))


def stall_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion pauses that required action, with their restarts, alert and recovery."""
    return stalls.stall_incidents(_get_pauses(Dataset(spark, folder)))


def restart_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often ingestion resumed after the first, second and later exporter restarts."""
    return stalls.restart_effectiveness(_get_pauses(Dataset(spark, folder)))


def stall_policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate restarts and alerts under alternative wait times and restart limits."""
    return stalls.stall_policy_comparison(Dataset(spark, folder).probes)


def stall_escalation_model(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Fit the stall model on each source's earlier pauses, save it, and score the later ones."""
    train_df, test_df = stall_risk.split_by_time(
        stall_risk.build_pause_examples(Dataset(spark, folder).probes)
    )
    model = stall_risk.fit(train_df)
    model.save(model_path or new_scratch_path(spark, "stall-model"))
    return stall_risk.score(model, test_df)


def availability_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the times at which each source's log table became unavailable and recovered."""
    return availability.availability_changes(outage_intervals(spark, folder)).drop(
        "down_seconds"
    )


def outage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's outages, with their start, end and duration."""
    return availability.outage_intervals(Dataset(spark, folder).probes)


def host_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Merge source outages by host so that a host failure is reported as one incident."""
    return availability.host_outages(
        outage_intervals(spark, folder), Dataset(spark, folder).source_settings
    )


def availability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return time-weighted availability and unmonitored time per source and day."""
    return availability.availability_report(Dataset(spark, folder).probes)


def stall_monitor_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Label streaming probes with their stall status; return the decisions table."""
    data = Dataset(spark, folder)
    store = data.new_store()
    replay(
        data.probes,
        "probe_time",
        lambda stream, run: watch_stalls(stream, run, store, data.settings),
        deliveries,
    )
    return store.stall_decisions.read()


def availability_changes_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Record the start and end of each outage from the probe stream; return the table."""
    data = Dataset(spark, folder)
    store = data.new_store()
    replay(
        data.probes,
        "probe_time",
        lambda stream, run: watch_availability(stream, run, store),
        deliveries,
    )
    return store.availability_changes.read()


def border_changes_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Record ingest watermark changes from the probe stream; return the table."""
    data = Dataset(spark, folder)
    store = data.new_store()
    replay(
        data.probes,
        "probe_time",
        lambda stream, run: watch_borders(stream, run, store),
        deliveries,
    )
    return store.border_changes.read()


def alert_feed_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Raise alerts from the probe stream; return the table of open and resolved problems."""
    data = Dataset(spark, folder)
    store = data.new_store()
    replay(
        data.probes,
        "probe_time",
        lambda stream, run: watch_alerts(stream, run, store, data.settings),
        deliveries,
    )
    return store.problems.read()


def source_freshness_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Track each source's latest event and ingest watermark from the event stream; return the table."""
    data = Dataset(spark, folder)
    store = data.new_store()
    log = data.event_log.select("source", "event_time", "file_name", "ingested_at")
    replay(
        log,
        "ingested_at",
        lambda events, run: track_freshness(events, run, store),
        deliveries,
    )
    return store.source_status.read()


def _get_pauses(data: Dataset) -> DataFrame:
    return stalls.pauses(data.probes, data.settings)

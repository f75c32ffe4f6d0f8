"""Streaming commands that read from a directory of Parquet files."""

from pyspark.sql.streaming import StreamingQuery

from logkeep import schemas
from logkeep.cli.context import (
    POLICY_OPTIONS,
    STORAGE_OPTIONS,
    STREAM_OPTIONS,
    Context,
    command,
)
from logkeep.streaming import events, monitors, supervisor
from logkeep.streaming.history import stream_change_history
from logkeep.streaming.ingest import ingest_lines
from logkeep.streaming.maintenance import maintain_on_border


@command("store", *STREAM_OPTIONS)
def stream_exports(job: Context) -> StreamingQuery:
    """Stream exporter lines into the event log, deduplicating events."""
    return ingest_lines(job.stream(schemas.EXPORT_LINES), job.run, job.store)


@command("store", "rules", *STREAM_OPTIONS)
def stream_filtered(job: Context) -> StreamingQuery:
    """Stream events into the event log, filtering out noise with the purge rules."""
    events_df = job.event_stream
    return events.filter_noise(events_df, job.run, job.store, job.rules_for(events_df))


@command("store", *STREAM_OPTIONS)
def stream_history(job: Context) -> StreamingQuery:
    """Update the change history from the event stream."""
    return stream_change_history(job.event_stream, job.run, job.store)


@command("store", *STREAM_OPTIONS)
def stream_freshness(job: Context) -> StreamingQuery:
    """Track each source's latest event and ingest watermark from the event stream."""
    return events.track_freshness(job.event_stream, job.run, job.store)


@command("store", *STREAM_OPTIONS)
def stream_volume(job: Context) -> StreamingQuery:
    """Update hourly counts from the event stream."""
    return events.track_hourly_volume(job.event_stream, job.run, job.store)


@command("store", "settings", *STREAM_OPTIONS)
def watch_stalls(job: Context) -> StreamingQuery:
    """Decide for each incoming probe whether to wait, restart the exporter or alert."""
    return monitors.watch_stalls(
        job.stream(schemas.PROBES), job.run, job.store, job.settings
    )


@command("store", *STREAM_OPTIONS)
def watch_availability(job: Context) -> StreamingQuery:
    """Record the start and end of each outage from the probe stream."""
    return monitors.watch_availability(job.stream(schemas.PROBES), job.run, job.store)


@command("store", *STREAM_OPTIONS)
def watch_borders(job: Context) -> StreamingQuery:
    """Record ingest watermark changes from the probe stream."""
    return monitors.watch_borders(job.stream(schemas.PROBES), job.run, job.store)


@command("store", "settings", *STREAM_OPTIONS)
def watch_alerts(job: Context) -> StreamingQuery:
    """Raise alerts and track open incidents from the probe stream."""
    return monitors.watch_alerts(
        job.stream(schemas.PROBES), job.run, job.store, job.settings
    )


@command(*STORAGE_OPTIONS, *POLICY_OPTIONS, *STREAM_OPTIONS)
def watch_and_maintain(job: Context) -> StreamingQuery:
    """Run maintenance for a source whenever incoming probes show that its ingest watermark has changed."""
    return maintain_on_border(job.stream(schemas.PROBES), job.run, job.site, job.policy)


@command(*STORAGE_OPTIONS, *POLICY_OPTIONS, *STREAM_OPTIONS)
def supervise(job: Context) -> StreamingQuery:
    """Automatically ingest exporter lines, probe, raise alerts, run maintenance and roll over stalled sources."""
    lines_df = job.stream(schemas.EXPORT_LINES)
    input_df = supervisor.with_heartbeat(lines_df) if job.args.every else lines_df
    return supervisor.supervise(input_df, job.run, job.site, job.policy)

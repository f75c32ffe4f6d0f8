"""Batch commands."""

import inspect

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from logkeep import schemas
from logkeep.cli.context import POLICY_OPTIONS, STORAGE_OPTIONS, Context, command
from logkeep.functions.times import yesterday
from logkeep.models import stall_risk
from logkeep.operators.backups import verify_backups
from logkeep.operators.retention import (
    Purge,
    get_ingest_watermarks,
    with_retention_cutoffs,
    build_rules_only_purge,
)
from logkeep.operators.rule_analysis import estimate_purge_impact
from logkeep.operators.sketches import estimate_active_users
from logkeep.plans import (
    alerts,
    archive,
    history,
    ingest,
    maintenance,
    purge,
    summaries,
    upkeep,
)
from logkeep.queries.catalog import get_all_queries
from logkeep.sources.backup import with_archive_contents
from logkeep.sources.exports import from_exporter_table
from logkeep.sources.parquet import estimate_scan_bytes, event_log_scan
from logkeep.sources.store import months_filter


@command()
def list_queries(_: Context) -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:32}{inspect.getdoc(query_fn)}")


@command("name", "tables", "as-of", "out")
def query(job: Context) -> DataFrame:
    """Run a report, or dry-run a job on an isolated copy of the tables."""
    query_fn = get_all_queries()[job.args.name]
    kwargs = (
        {"as_of": job.args.as_of}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    return query_fn(job.spark, job.args.tables, **kwargs)


@command("store", "input")
def import_log(job: Context) -> None:
    """Append a Parquet event log to the event log table."""
    log_df = event_log_scan(job.spark, job.args.input)
    job.store.event_log.create(estimate_scan_bytes(log_df))
    job.store.event_log.append(log_df)


@command("store", "input", "source")
def import_exporter_table(job: Context) -> None:
    """Append one source's events from a Parquet table in the exporter's schema."""
    job.store.event_log.append(
        from_exporter_table(job.spark.read.parquet(job.args.input), job.args.source)
    )


@command("store", "input")
def import_history(job: Context) -> None:
    """Append a Parquet change history to the change history table."""
    job.store.change_history.append(job.table(schemas.CHANGE_HISTORY))


@command("store", "input", "out")
def load_exports(job: Context) -> DataFrame:
    """Append exporter lines to the event log and quarantine invalid lines."""
    return ingest.load_exports(job.table(schemas.EXPORT_LINES), job.store)


@command("store", "input", "out")
def merge_exports(job: Context) -> DataFrame:
    """Upsert exporter lines into the event log, keeping the latest version of each event."""
    return ingest.merge_exports(job.table(schemas.EXPORT_LINES), job.store)


@command("store", "days")
def deduplicate(job: Context) -> None:
    """Remove duplicate events from the event log."""
    purge.deduplicate(job.store.event_log, job.args.days)


@command("store", "settings", "as-of", "out")
def load_history(job: Context) -> DataFrame:
    """Load yesterday's changes into the change history, once per source."""
    store = job.store
    return history.load_yesterday_from_table(
        store.event_log, store.change_history, job.settings, job.args.as_of
    )


@command("store", "as-of", "out")
def backfill_history(job: Context) -> DataFrame:
    """Backfill all past days missing from the change history."""
    return history.backfill(job.log, job.store.change_history, job.args.as_of)


@command("store", "out")
def merge_late_changes(job: Context) -> DataFrame:
    """Merge late-arriving changes into the change history for days that are already loaded."""
    return history.merge_late_changes(job.log, job.store.change_history)


@command("store", "months", "out")
def compact_history(job: Context) -> DataFrame:
    """Deduplicate the change history and rewrite it in time order."""
    return history.compact(job.store.change_history, job.args.months)


@command("store", "months")
def update_last_changes(job: Context) -> None:
    """Update the table that records who last changed each object."""
    summaries.update_last_changes(
        job.store.change_history, job.store.last_changes, job.args.months
    )


@command("store", "months", "out")
def summarise_activity(job: Context) -> DataFrame:
    """Update the daily activity sketches and use them to estimate distinct user and object counts."""
    months = job.args.months
    history_df = job.store.change_history.read(months_filter(months))
    return estimate_active_users(
        summaries.update_activity_sketches(
            history_df, job.store.activity_sketches, months
        )
    )


@command("store", "out")
def record_identities(job: Context) -> DataFrame:
    """Update the persisted history of account-to-identity mappings."""
    return summaries.update_identity_periods(job.log, job.store)


@command("store")
def sample_log(job: Context) -> None:
    """Store a 10 percent sample of the event log for testing purge rules."""
    summaries.refresh_sample(job.log, job.store)


@command("store", "rules", "out")
def try_rules(job: Context) -> DataFrame:
    """Estimate how many rows each purge rule matches, using the stored sample."""
    sample_table = job.store.log_sample
    sample_df = (
        sample_table.read()
        if sample_table.exists()
        else summaries.refresh_sample(job.log, job.store)
    )
    return estimate_purge_impact(
        sample_df, job.rules_for(sample_df.drop("sampled_copies"))
    )


@command("store", "settings", "out")
def apply_retention(job: Context) -> DataFrame:
    """Delete log rows from segments older than their source's retention period."""
    return purge.apply_purge(
        job.store,
        Purge(with_retention_cutoffs(get_ingest_watermarks(job.log), job.settings)),
    )


@command("store", "rules", "as-of", "out")
def apply_rules(job: Context) -> DataFrame:
    """Delete yesterday's log rows that match a purge rule for their source."""
    return purge.apply_purge(
        job.store,
        build_rules_only_purge(job.rules_for(job.log), [yesterday(job.args.as_of)]),
    )


@command(*STORAGE_OPTIONS, "out")
def archive_segments(job: Context) -> DataFrame:
    """Archive fully ingested segments to the backup directory, keeping only valid archives."""
    return archive.archive_closed_segments(job.site, get_ingest_watermarks(job.log))


@command("backup", "out")
def verify_backup(job: Context) -> DataFrame:
    """Verify every archive in the backup directory."""
    return verify_backups(with_archive_contents(job.backup.archives(), job.backup))


@command(*STORAGE_OPTIONS, "out")
def restore(job: Context) -> DataFrame:
    """Extract valid archives into new log directories."""
    return archive.restore_archives(
        job.backup.archives(), job.site.folders, job.store, job.backup
    )


@command(*STORAGE_OPTIONS, *POLICY_OPTIONS, "as-of", "out")
def maintain(job: Context) -> DataFrame:
    """Run the archive, history load and purge steps for each source whose ingest watermark has changed."""
    return maintenance.run_maintenance_cycle(job.site, job.policy, job.args.as_of)


@command("store", *POLICY_OPTIONS, "as-of", "out")
def catch_up(job: Context) -> DataFrame:
    """Backfill missed days and run the purge for all past days after downtime."""
    return maintenance.backfill_missed_days(job.store, job.policy, job.args.as_of)


@command(*STORAGE_OPTIONS, *POLICY_OPTIONS, "input", "as-of", "out")
def roll_over(job: Context) -> DataFrame:
    """Roll over sources that the input probes show as stalled and whose log directory is ahead of the event log."""
    return maintenance.roll_over_stalled_sources(
        job.site, job.policy, job.table(schemas.PROBES), job.args.as_of
    )


@command("store", "as-of", "out")
def probe(job: Context) -> DataFrame:
    """Probe each source in the event log once and record the results."""
    return alerts.take_probes(job.store, job.args.as_of)


@command("store", "input", "settings", "out")
def raise_alerts(job: Context) -> DataFrame:
    """Append the alerts triggered by the input probes, skipping duplicates."""
    return alerts.raise_alerts(
        job.table(schemas.PROBES), job.settings, job.store.alerts
    )


@command("input", "model")
def fit_stall_model(job: Context) -> None:
    """Train and save a stall risk model using the completed pauses in the input probes."""
    stall_risk.fit(
        stall_risk.build_pause_examples(job.table(schemas.PROBES)).dropna(
            subset="stalled"
        )
    ).save(job.args.model)


@command("input", "model", "out")
def score_pauses(job: Context) -> DataFrame:
    """Predict the stall risk of each ongoing pause in the input probes."""
    ongoing_df = stall_risk.build_pause_examples(job.table(schemas.PROBES)).filter(
        "stalled IS NULL"
    )
    return stall_risk.score(PipelineModel.load(job.args.model), ongoing_df).drop(
        "stalled"
    )


@command(*STORAGE_OPTIONS, "out")
def removable(job: Context) -> DataFrame:
    """List the log files that are safely archived and can be removed."""
    return archive.find_removable_files(
        job.site.folders, job.backup, get_ingest_watermarks(job.log)
    )


@command("store")
def merge_small_files(job: Context) -> None:
    """Compact the small files created by repeated appends to the stored tables."""
    for table in job.store.tables():
        upkeep.merge_small_folders(table, at_least=2)


@command("store")
def leftovers(job: Context) -> None:
    """Print the table directories that are no longer in use and can be removed."""
    for path in upkeep.unused_folders(job.spark, job.args.store):
        print(path)

"""Retention and rule-based purge jobs, and dry-run reports to preview their impact."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logkeep.functions.times import yesterday
from logkeep.operators import retention, rule_analysis, settings
from logkeep.operators.retention import Purge, build_rules_only_purge
from logkeep.plans.purge import apply_purge
from logkeep.plans.summaries import refresh_sample
from logkeep.queries.dataset import AS_OF, DELIVERIES, Dataset
from logkeep.session import run_concurrently
from logkeep.streaming.events import filter_noise
from logkeep.streaming.runner import replay


def retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Delete rows from segments older than their source's retention depth; return the remaining log."""
    data = Dataset(spark, folder)
    return _run_purge(data, lambda: Purge(_get_retention_cutoffs(data)))


def rule_purge(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Delete yesterday's rows that match any of their source's purge rules; return the remaining log."""
    data = Dataset(spark, folder)
    return _run_purge(
        data, lambda: build_rules_only_purge(data.rules, [yesterday(as_of)])
    )


def rule_filter_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Apply purge rules to the event stream; return retained and filtered row counts per source and day."""
    data = Dataset(spark, folder)
    store = data.new_store()
    replay(
        data.event_log,
        "ingested_at",
        lambda events, run: filter_noise(events, run, store, data.rules),
        deliveries,
    )
    return store.filter_counts.read()


def ingest_border(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's ingest watermark: the maximum file name in the log and its timestamp."""
    return retention.get_ingest_watermarks(Dataset(spark, folder).event_log)


def retention_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's ingest watermark and the cutoff file name below which retention would delete rows."""
    return _get_retention_cutoffs(Dataset(spark, folder))


def retention_depth_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the data deleted, retained and freed per source at different retention depths."""
    return retention.compare_retention_depths(Dataset(spark, folder).event_log)


def purge_loss_check(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report changes that are missing from the history and would be permanently lost by purging now."""
    data = Dataset(spark, folder)
    purge = Purge(_get_retention_cutoffs(data), data.rules, [yesterday(as_of)])
    return retention.check_purge_data_loss(data.event_log, data.change_history, purge)


def settings_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each source's settings and purge rules; return the issues found."""
    data = Dataset(spark, folder)
    return settings.validate_settings(data.source_settings, data.rules, data.event_log)


def purge_rule_impact(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows each rule would delete, those no other rule matches, and those that are changes or logins."""
    data = Dataset(spark, folder)
    return rule_analysis.purge_rule_impact(data.event_log, data.rules, as_of)


def purge_rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's five most frequent event types not yet covered by a purge rule."""
    data = Dataset(spark, folder)
    return rule_analysis.purge_rule_candidates(data.event_log, data.rules)


def purge_rule_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Return a set cover of each source's rules: a small subset that deletes the same rows as the full set."""
    data = Dataset(spark, folder)
    return rule_analysis.purge_rule_cover(data.event_log, data.rules)


def purge_impact_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 10% sample of the log and use it to estimate how many rows each rule matches."""
    data = Dataset(spark, folder)
    return rule_analysis.estimate_purge_impact(
        refresh_sample(data.event_log, data.new_store()), data.rules
    )


def _get_retention_cutoffs(data: Dataset) -> DataFrame:
    return retention.with_retention_cutoffs(
        retention.get_ingest_watermarks(data.event_log), data.settings
    )


def _run_purge(data: Dataset, build_purge: Callable[[], Purge]) -> DataFrame:
    store, purge = run_concurrently(
        data.spark, lambda: data.new_store("event_log"), build_purge
    )
    apply_purge(store, purge)
    return store.event_log.read()

"""Change history load and repair jobs, and the individual steps of the nightly load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logkeep.functions.times import utc_month
from logkeep.operators import history
from logkeep.plans import history as jobs
from logkeep.queries.dataset import AS_OF, DELIVERIES, Dataset
from logkeep.streaming.history import stream_change_history
from logkeep.streaming.runner import replay


def daily_change_history(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load yesterday's changes, enriched with user identities, once per source; return the added rows."""
    data = Dataset(spark, folder)
    table = data.new_store("change_history").change_history
    return _with_event_month(
        jobs.load_yesterday(data.event_log, table, data.settings, as_of)
    )


def history_backfill(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill all past days missed by the nightly job; return the added rows."""
    data = Dataset(spark, folder)
    return _with_event_month(
        jobs.backfill(
            data.event_log, data.new_store("change_history").change_history, as_of
        )
    )


def history_append(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Create a history table and load all complete days of the log into it; return the table."""
    data = Dataset(spark, folder)
    table = data.new_store().change_history
    table.create()
    jobs.backfill(data.event_log, table, as_of)
    return _with_event_month(table.read())


def history_late_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving or missing changes into already loaded days; return the added rows."""
    data = Dataset(spark, folder)
    return _with_event_month(
        jobs.merge_late_changes(
            data.event_log, data.new_store("change_history").change_history
        )
    )


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the history and rewrite it in time order; report per source and month."""
    return jobs.compact(
        Dataset(spark, folder).new_store("change_history").change_history
    )


def history_reconciliation(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile the history with the log, classifying each source's past days as complete, partial or missed."""
    data = Dataset(spark, folder)
    return history.reconcile_history(data.event_log, data.change_history, as_of)


def change_history_stream(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Build the history from the streamed log, correcting it for late-arriving logins; return the table."""
    data = Dataset(spark, folder)
    store = data.new_store()
    replay(
        data.event_log,
        "ingested_at",
        lambda events, run: stream_change_history(events, run, store),
        deliveries,
    )
    return _with_event_month(store.live_history.read())


def day_window(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the log rows for each source's load day."""
    data = Dataset(spark, folder)
    return history.filter_recent_days(data.event_log, data.settings, as_of)


def day_presence(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the distinct (source, load day) pairs that have rows in the log."""
    return history.distinct_source_days(day_window(spark, folder, as_of))


def change_events(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the change events for each source's load day."""
    return history.change_events(day_window(spark, folder, as_of))


def load_once_guard(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the load day's change events, excluding sources whose history already contains that day."""
    return history.exclude_loaded_days(
        change_events(spark, folder, as_of), Dataset(spark, folder).change_history
    )


def auth_events(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the login events for each source's load day and the previous day."""
    data = Dataset(spark, folder)
    return history.auth_events(
        history.filter_recent_days(data.event_log, data.settings, as_of, days=2)
    )


def distinct_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct identities attributed to each user on each day."""
    return history.distinct_identities(
        history.auth_events(Dataset(spark, folder).event_log)
    )


def identity_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich all change events with identities by user and day, producing one row per change and identity."""
    changes = history.change_events(Dataset(spark, folder).event_log)
    return history.enrich_with_identities(changes, distinct_identities(spark, folder))


def _with_event_month(df: DataFrame) -> DataFrame:
    return df.withColumn("event_month", utc_month())

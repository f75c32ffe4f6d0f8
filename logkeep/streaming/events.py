"""Streaming jobs over log events. None uses a watermark, so late-arriving data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkeep.functions.events import is_audit_event
from logkeep.functions.names import parse_file_timestamp
from logkeep.functions.times import utc_day
from logkeep.operators.days import SOURCE_DAY_KEY, materialize_with_days, with_day
from logkeep.operators.rules import OUTCOMES_COLUMN, RuleSet, matches_any_rule
from logkeep.operators.volume import hourly_volume
from logkeep.session import materialize
from logkeep.sources.parquet import fill_null_strings
from logkeep.sources.store import Store
from logkeep.sources.table import MicroBatch
from logkeep.streaming.runner import StreamRun


def track_freshness(
    events_df: DataFrame, run: StreamRun, store: Store
) -> StreamingQuery:
    """Upsert each source's row count, latest event time and file timestamp (``border``) into ``source_status``."""
    status_df = (
        fill_null_strings(events_df)
        .groupBy("source")
        .agg(
            F.count("*").alias("row_count"),
            F.max("event_time").alias("latest_event_time"),
            F.max("file_name").alias("max_file_name"),
        )
        .withColumn("border", parse_file_timestamp("max_file_name"))
    )

    def upsert_status(updates_df: DataFrame, batch: MicroBatch) -> None:
        # Spark saves aggregation state only when the batch is computed, so compute it even if already committed.
        updates_df = materialize(updates_df)
        unchanged_df = store.source_status.read().join(updates_df, "source", "anti")
        store.source_status.replace(unchanged_df.unionByName(updates_df), batch=batch)

    return run.start(status_df, upsert_status, store, mode="update")


def track_hourly_volume(
    events_df: DataFrame, run: StreamRun, store: Store
) -> StreamingQuery:
    """Update ``hourly_volume`` incrementally. State lives in the table itself, so past hours use no memory."""
    table = store.hourly_volume

    def upsert_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        counts_df, days = materialize_with_days(
            hourly_volume(batch_df), utc_day("hour_start")
        )
        merge_batch_counts = partial(
            _merge_counts, counts_df, keys=["source", "hour_start"]
        )
        table.rewrite(merge_batch_counts, F.col("by_day").isin(days), batch=batch)

    return run.start(fill_null_strings(events_df), upsert_counts, store)


def filter_noise(
    events_df: DataFrame, run: StreamRun, store: Store, rules: RuleSet
) -> StreamingQuery:
    """Append rows that match no rule to the event log, and track kept and filtered totals in ``filter_counts``.

    Change and login events are never filtered out, because they are still needed to load the change history.
    """
    store.unusable_rules.replace(rules.unusable(), shuffle=False)

    def filter_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        evaluated_df = rules.judge(batch_df, where=~is_audit_event())
        written_df = store.event_log.append(
            evaluated_df.filter(~matches_any_rule()).drop(OUTCOMES_COLUMN), batch
        )
        # Derive the counts from the input and written rows to avoid evaluating the rules twice.
        input_counts_df = with_day(batch_df).selectExpr(
            *SOURCE_DAY_KEY, "0 AS rows_kept", "1 AS rows_filtered"
        )
        output_counts_df = with_day(written_df).selectExpr(
            *SOURCE_DAY_KEY, "1 AS rows_kept", "-1 AS rows_filtered"
        )
        store.filter_counts.rewrite(
            partial(
                _merge_counts,
                input_counts_df.union(output_counts_df),
                keys=SOURCE_DAY_KEY,
            ),
            batch=batch,
            shuffle=False,
        )

    return run.start(fill_null_strings(events_df), filter_batch, store)


def _merge_counts(counts: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    return stored.unionByName(counts).groupBy(*keys).agg(*sum_exprs)

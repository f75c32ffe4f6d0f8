"""Maintenance pipeline. The stage order is fixed: archive, load the history, apply retention, apply purge rules.

Stages read concurrently, but each writes only after the previous one has committed, and a failed stage
aborts the run. This ensures no log row is deleted before the history has been loaded from it. All stages use
the same log snapshot, so rows appended concurrently by another job are left for the next cycle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkeep.functions.events import is_change
from logkeep.functions.times import (
    timestamp_literal,
    load_day,
    on_days,
    utc_day,
    yesterday,
)
from logkeep.operators.days import SOURCE_DAY_KEY, collect_distinct_days, with_day
from logkeep.operators.lookup import Lookup
from logkeep.operators.retention import (
    Purge,
    get_ingest_watermarks,
    with_retention_cutoffs,
)
from logkeep.operators.rules import RuleSet
from logkeep.operators.segments import (
    closed_segments,
    compute_ingest_lag,
    select_rollover_segments,
)
from logkeep.operators.settings import SourceSettings
from logkeep.operators.stalls import pauses, stalled_sources
from logkeep.plans.archive import StorageLocations, archive_segments
from logkeep.plans.history import backfill, load_days
from logkeep.plans.purge import DELETED, purge_snapshot
from logkeep.session import (
    alongside,
    materialize,
    materialize_and_measure,
    run_concurrently,
)
from logkeep.sources.store import Store, log_days_filter
from logkeep.sources.table import Snapshot, retry_on_conflict

_ROWS_LEFT = f"log_rows - {' - '.join(DELETED)} AS rows_left"

# Blocks until a running archive job completes, and re-raises its exception if it fails.
ArchiveStep = Callable[[], DataFrame]


@dataclass(frozen=True)
class MaintenancePolicy:
    """Settings and purge rules configured by the source owners."""

    settings: SourceSettings
    rules: RuleSet


def plan_cycles(triggers: DataFrame, settings: SourceSettings) -> DataFrame:
    """Add ``load_day`` and ``cutoff`` to rows with ``source``, ``border`` (the ingest watermark) and ``run_time``.

    Both are null if the source's retention depth is not positive, in which case only archiving runs.
    """
    cycles = settings.attach(with_retention_cutoffs(triggers, settings), "offset_s")
    load_day_col = F.when(F.isnotnull("cutoff"), load_day("run_time", "offset_s"))
    return materialize(cycles.withColumn("load_day", load_day_col).drop("offset_s"))


def run_cycles(
    store: Store, cycles: DataFrame, rules: RuleSet, await_archive: ArchiveStep
) -> None:
    """Run the history loads and purges of the planned cycles, with the same result as running them sequentially.

    A source's cycles with the same run day and load day are grouped into one load and one purge. The first
    group of every source runs in one batch, then the second, and so on. Each batch loads the history from
    the rows that earlier batches' purges would retain, and the log is rewritten only once, at the end.

    If ``cycles`` has an ``ingested_until`` column, each cycle sees only the log rows ingested by that time.
    """
    load_day_window = Window.partitionBy("source", "rule_day").orderBy("load_day")
    active_cycles = cycles.dropna(subset="cutoff").withColumn(
        "rule_day", F.date_sub(utc_day("run_time"), 1)
    )
    ranked_cycles = active_cycles.withColumn(
        "turn", F.dense_rank().over(load_day_window)
    )
    ranked_cycles, batch_rows = materialize_and_measure(
        ranked_cycles, F.collect_set(F.struct("rule_day", "turn"))
    )
    batch_keys = sorted(
        (date.fromisoformat(row["rule_day"]), row["turn"]) for row in batch_rows
    )
    rule_days = sorted({day for day, _ in batch_keys})

    def run_batches() -> None:
        snapshot = store.event_log.snapshot()
        purge_specs = []

        def build_cumulative_purge() -> Purge | None:
            return (
                Purge(reduce(DataFrame.union, purge_specs), rules, rule_days)
                if purge_specs
                else None
            )

        for day, rank in batch_keys:
            batch = ranked_cycles.filter(
                (F.col("rule_day") == day) & (F.col("turn") == rank)
            )
            purge = build_cumulative_purge()
            if "ingested_until" in batch.columns:
                batch, has_early_cycles = _flag_early_cycles(snapshot, batch, purge)
                if has_early_cycles:
                    purge_specs.append(_get_purge_specs(batch.filter("is_early")))
                    batch = batch.filter("NOT is_early")
                    purge = build_cumulative_purge()
            load_days(
                snapshot,
                store.change_history,
                _get_load_days(batch),
                await_archive,
                after=purge,
            )
            purge_specs.append(_get_purge_specs(batch))
        purge_snapshot(store, snapshot, build_cumulative_purge())

    if batch_keys:
        retry_on_conflict(run_batches)


def run_maintenance_cycle(
    locations: StorageLocations, policy: MaintenancePolicy, as_of: datetime
) -> DataFrame:
    """Maintain each source whose watermark changed since its last finished cycle; report on all sources in the log.

    The ``borders`` table marks a cycle as pending before it starts. A restart resumes from that watermark,
    even if purge rules have since deleted the rows it was derived from. A source with a failed archive bundle
    is not marked as finished, so the next run retries it.
    """
    store = locations.store
    snapshot = locations.store.event_log.snapshot()
    watermarks, catalog = run_concurrently(
        store.spark, lambda: _record_pending_cycles(store, snapshot), locations.catalog
    )
    pending = watermarks.dropna(subset="pending").select("source", "border")
    with alongside(
        store.spark,
        lambda: archive_segments(locations, closed_segments(catalog, pending), catalog),
    ) as await_archive:
        cycles = plan_cycles(
            pending.withColumn("run_time", timestamp_literal(as_of)), policy.settings
        )
        added_rows, purge_counts = _run_cycle_batch(
            store, snapshot, cycles, policy.rules, yesterday(as_of), await_archive
        )

    archive_counts = await_archive().selectExpr(
        "source",
        "int(status = 'archived' AND outcome <> 'kept') AS archived",
        "int(status = 'blocked') AS blocked",
        "int(status = 'failed') AS failed",
    )
    counts = _sum_counts(
        ["source"], archive_counts, _to_history_counts(added_rows), purge_counts
    )
    report = materialize(watermarks.join(counts, "source", "left").fillna(0))
    finished_watermark = F.coalesce(
        F.when(F.col("failed") == 0, F.col("pending")), "finished"
    )
    store.borders.replace(
        report.select("source", finished_watermark.alias("finished")), shuffle=False
    )
    return report.dropna(subset="max_file_name").selectExpr(
        "source", "border", "archived", "blocked", "history_added", *DELETED, _ROWS_LEFT
    )


def roll_over_stalled_sources(
    locations: StorageLocations,
    policy: MaintenancePolicy,
    probes: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Roll over stalled sources whose segment folder is ahead of the log; return their archive bundles.

    An exporter stuck on an old segment resumes once only the newest segment remains. The retention cutoff is
    still computed from the log's watermark, so the stall does not count against the retention depth.
    """
    store = locations.store
    snapshot = locations.store.event_log.snapshot()
    stalled, watermarks, catalog = run_concurrently(
        store.spark,
        lambda: materialize(
            stalled_sources(pauses(probes, policy.settings)).select("source")
        ),
        lambda: materialize(get_ingest_watermarks(snapshot.read())),
        locations.catalog,
    )
    lagging = materialize(
        compute_ingest_lag(catalog, watermarks.join(stalled, "source")).filter(
            "is_behind"
        )
    )
    triggers = lagging.select(
        "source", "border", timestamp_literal(as_of).alias("run_time")
    )
    with alongside(
        store.spark,
        lambda: archive_segments(
            locations, select_rollover_segments(catalog, lagging), catalog
        ),
    ) as await_archive:
        _run_cycle_batch(
            store,
            snapshot,
            plan_cycles(triggers, policy.settings),
            policy.rules,
            yesterday(as_of),
            await_archive,
        )
    return await_archive()


def backfill_missed_days(
    store: Store, policy: MaintenancePolicy, as_of: datetime
) -> DataFrame:
    """Backfill days missed during downtime and apply purge rules to all past days; report per source and day."""
    snapshot = store.event_log.snapshot()
    agg_exprs = F.count("*").alias("log_rows"), F.max("file_name").alias("file_name")
    daily_stats = materialize(
        with_day(snapshot.read()).groupBy(*SOURCE_DAY_KEY).agg(*agg_exprs)
    )
    cutoffs = Lookup(
        with_retention_cutoffs(
            get_ingest_watermarks(daily_stats), policy.settings
        ).dropna(subset="cutoff")
    )
    days = collect_distinct_days(cutoffs.join(daily_stats, "semi"))
    purge = Purge(
        cutoffs.table, policy.rules, [day for day in days if day <= yesterday(as_of)]
    )

    def load_history(current_snapshot: Snapshot) -> DataFrame:
        # A concurrent write may have added days, so reuse the list only if the log version is unchanged.
        known_days = days if current_snapshot.version == snapshot.version else None
        return backfill(
            cutoffs.join(current_snapshot.read(), "semi"),
            store.change_history,
            as_of,
            known_days,
        )

    added_rows, purge_counts = _load_then_purge(store, snapshot, load_history, purge)
    report = _sum_counts(
        SOURCE_DAY_KEY,
        _to_history_counts(added_rows),
        purge_counts,
        daily_stats.drop("file_name"),
    )
    return report.selectExpr(*SOURCE_DAY_KEY, "history_added", *DELETED, _ROWS_LEFT)


def _record_pending_cycles(store: Store, snapshot: Snapshot) -> DataFrame:
    """Record changed watermarks as ``pending``; return the watermarks and ``log_rows`` of every source."""
    watermark = F.coalesce("pending", "border")
    source_state = materialize(
        get_ingest_watermarks(snapshot.read(), F.count("*").alias("log_rows"))
        .join(store.borders.read(), "source", "full")
        .withColumns(
            {
                "border": watermark,
                "pending": F.when(~watermark.eqNullSafe(F.col("finished")), watermark),
            }
        )
    )
    store.borders.replace(
        source_state.select("source", "finished", "pending"), shuffle=False
    )
    return source_state


def _run_cycle_batch(
    store: Store,
    snapshot: Snapshot,
    cycles: DataFrame,
    rules: RuleSet,
    rule_day: date,
    await_archive: ArchiveStep,
) -> tuple[DataFrame, DataFrame]:
    """Run cycles with one load day per source; return the added history rows and the deleted row counts."""
    active_cycles = cycles.dropna(subset="cutoff")
    days = _get_load_days(active_cycles)
    purge = Purge(_get_purge_specs(active_cycles), rules, [rule_day])
    return _load_then_purge(
        store,
        snapshot,
        lambda snapshot: load_days(snapshot, store.change_history, days, await_archive),
        purge,
    )


def _load_then_purge(
    store: Store,
    snapshot: Snapshot,
    load_history: Callable[[Snapshot], DataFrame],
    purge: Purge,
) -> tuple[DataFrame, DataFrame]:
    """Load the history, then purge the log. Retry both on a fresh snapshot if the log is rewritten concurrently."""
    added_dfs = []

    def run_attempt() -> DataFrame:
        current_snapshot = store.event_log.snapshot() if added_dfs else snapshot
        return purge_snapshot(
            store,
            current_snapshot,
            purge,
            lambda: added_dfs.append(load_history(current_snapshot)),
        )

    purge_counts = retry_on_conflict(run_attempt)
    return reduce(DataFrame.union, added_dfs), purge_counts


def _get_load_days(cycles: DataFrame) -> DataFrame:
    min_exprs = [
        F.min(name).alias(name)
        for name in ("load_day", "ingested_until")
        if name in cycles.columns
    ]
    return (
        cycles.groupBy("source")
        .agg(*min_exprs)
        .withColumnRenamed("load_day", "event_day")
    )


def _get_purge_specs(cycles: DataFrame) -> DataFrame:
    max_exprs = [
        F.max(name).alias(name)
        for name in ("cutoff", "ingested_until", "rule_day")
        if name in cycles.columns
    ]
    return cycles.groupBy("source").agg(*max_exprs)


def _flag_early_cycles(
    snapshot: Snapshot, batch: DataFrame, prior_purge: Purge | None
) -> tuple[DataFrame, bool]:
    """Add ``is_early`` to flag cycles that ran before their load day's first change was ingested.

    Early cycles only purge. Return the flagged cycles and whether any are early.
    """
    days = collect_distinct_days(batch, "load_day")
    changes = snapshot.read(log_days_filter(days) & on_days(days) & is_change())
    if prior_purge:
        changes = prior_purge.survivors(changes)
    first_ingest_times = changes.groupBy("source", utc_day().alias("load_day")).agg(
        F.min("ingested_at").alias("first_change")
    )
    is_early = F.expr("(ingested_until < first_change) IS TRUE")
    flagged_cycles = batch.join(
        first_ingest_times, ["source", "load_day"], "left"
    ).withColumn("is_early", is_early)
    return materialize_and_measure(flagged_cycles, F.bool_or("is_early"))


def _to_history_counts(added_rows: DataFrame) -> DataFrame:
    return with_day(added_rows).select(*SOURCE_DAY_KEY, F.lit(1).alias("history_added"))


def _sum_counts(keys: list[str], *count_dfs: DataFrame) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in SOURCE_DAY_KEY
    ]
    return combined.groupBy(*keys).agg(*sum_exprs)

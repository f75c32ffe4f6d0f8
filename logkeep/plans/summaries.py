"""Jobs that maintain small summary tables derived from the event log and the change history."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from logkeep.operators.audit import merge_last_changes
from logkeep.operators.history import auth_events
from logkeep.operators.identities import identity_periods
from logkeep.operators.rule_analysis import sample_log
from logkeep.operators.sketches import activity_sketches
from logkeep.sources.store import Store, months_filter
from logkeep.sources.table import Table


def update_last_changes(
    history: Table, last_changes: Table, months: Collection[int] | None = None
) -> None:
    """Upsert ``months`` of the history (all by default) into ``last_changes``, one month at a time."""
    snapshot = history.snapshot()
    if months is None:
        months = sorted(
            month for (month,) in snapshot.scan.select("by_month").distinct().collect()
        )
    for month in months:
        last_changes.rewrite(
            partial(_merge_month, snapshot.read(months_filter([month])), month),
            shuffle=False,
        )


def update_activity_sketches(
    history: DataFrame, sketches: Table, months: Collection[int] | None = None
) -> DataFrame:
    """Rebuild the activity sketches per source and day; return the full sketch table.

    ``history`` must be the full history or, if ``months`` is given, just those months.
    """
    sketches.rewrite(lambda _: activity_sketches(history), months_filter(months))
    return sketches.read()


def update_identity_periods(log: DataFrame, store: Store) -> DataFrame:
    """Refresh and return ``identity_periods``. Logins are also persisted so the periods survive retention purges."""
    store.logins.append(auth_events(log).distinct().subtract(store.logins.read()))
    return store.identity_periods.replace(
        identity_periods(store.logins.read()), shuffle=False
    )


def refresh_sample(log: DataFrame, store: Store) -> DataFrame:
    """Overwrite and return ``log_sample``, which is used to evaluate purge rules cheaply."""
    return store.log_sample.replace(sample_log(log), shuffle=False)


def _merge_month(history: DataFrame, month: int, last_changes: DataFrame) -> DataFrame:
    return merge_last_changes(last_changes, history, month)

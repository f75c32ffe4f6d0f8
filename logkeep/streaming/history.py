"""Incremental updates to the change history from events that may arrive out of order."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logkeep.functions.events import is_change, is_login
from logkeep.functions.times import month_no, months_of, utc_day, expand_days
from logkeep.operators.days import materialize_with_days, with_day
from logkeep.operators.history import (
    CHANGE_COLUMNS,
    USER_DAY_KEY,
    auth_events,
    change_events,
    distinct_identities,
    enrich_with_identities,
)
from logkeep.operators.lookup import Lookup
from logkeep.schemas import CHANGE_HISTORY, DATE, STRING, schema
from logkeep.sources.parquet import fill_null_strings
from logkeep.sources.store import Store, months_filter
from logkeep.sources.table import MicroBatch, TableLayout, Table
from logkeep.streaming.runner import StreamRun

_IDENTITIES_LAYOUT = TableLayout(
    schema(source=STRING, user_name=STRING, event_day=DATE, user_ad=STRING),
    {"by_month": partial(month_no, "event_day")},
    ["event_day"],
)


def stream_change_history(
    events_df: DataFrame, run: StreamRun, store: Store
) -> StreamingQuery:
    """Maintain ``live_history`` as the deduplicated change history of all events seen so far.

    A change with no matching login is stored as pending (``user_ad = ''``) and replaced when one arrives. Rows
    with an identity are final. Existing rows are shuffled only if the micro-batch affects them.
    """
    history = store.live_history
    identities = run.state(store.spark, "identities", _IDENTITIES_LAYOUT)

    def upsert_history(batch_df: DataFrame, batch: MicroBatch) -> None:
        if history.has(batch):
            return
        batch_df, event_days = materialize_with_days(batch_df, utc_day())
        days = expand_days(event_days, after=1)
        new_identities_df = distinct_identities(auth_events(batch_df)).subtract(
            _read_identities_for_days(identities, days)
        )
        login_lookup = Lookup(identities.append(new_identities_df, batch), USER_DAY_KEY)

        snapshot = history.snapshot()
        day_filter = F.col("by_day").isin(days)
        existing_df = with_day(snapshot.read(day_filter))
        reprocess_df = login_lookup.join(existing_df, "semi").select(*CHANGE_COLUMNS)
        change_lookup = Lookup(
            change_events(batch_df).union(reprocess_df).distinct(), CHANGE_COLUMNS
        )
        enriched_df = enrich_with_identities(
            change_lookup.table, _read_identities_for_days(identities, days)
        )
        inserts_df = enriched_df.join(
            change_lookup.join(existing_df, "semi"), CHANGE_HISTORY.names, "anti"
        )

        pending_df = snapshot.scan.filter(day_filter & F.col("is_waiting"))
        stale_partitions = snapshot.holding(
            login_lookup.join(with_day(pending_df), "semi")
        )
        still_pending_df = login_lookup.join(
            with_day(stale_partitions.read()), "anti"
        ).drop("event_day")
        history.replace(
            inserts_df.unionByName(still_pending_df), stale_partitions.folders, batch
        )

    audit_events_df = (
        fill_null_strings(events_df)
        .filter(is_change() | is_login())
        .select(*CHANGE_COLUMNS, "data")
    )
    return run.start(audit_events_df, upsert_history, store)


def _read_identities_for_days(identities: Table, days: list[date]) -> DataFrame:
    return identities.read(
        months_filter(months_of(days)) & F.col("event_day").isin(days)
    )

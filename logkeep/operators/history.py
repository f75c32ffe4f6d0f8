"""Build the change history: data changes enriched with their user's login identities."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.events import is_change, is_login
from logkeep.functions.times import (
    timestamp_literal,
    load_day,
    on_days,
    until_day,
    utc_day,
    expand_days,
    yesterday,
)
from logkeep.operators.days import (
    SOURCE_DAY_KEY,
    distinct_source_days,
    collect_distinct_days,
    with_day,
)
from logkeep.operators.lookup import Lookup
from logkeep.operators.settings import SourceSettings
from logkeep.schemas import CHANGE_HISTORY

USER_DAY_KEY = ["source", "user_name", "event_day"]
EVENT_KEY = ["source", "id", "event_time"]
CHANGE_COLUMNS = [column for column in CHANGE_HISTORY.names if column != "user_ad"]


def filter_recent_days(
    df: DataFrame, settings: SourceSettings, as_of: datetime, days: int = 1
) -> DataFrame:
    """Filter to the last ``days`` complete UTC days. A source's offset selects the days but never shifts timestamps."""
    candidates = df.filter(
        on_days(expand_days(settings.load_days(as_of), before=days - 1))
    )
    with_offsets = settings.attach(candidates, "offset_s").withColumn(
        "run_time", timestamp_literal(as_of)
    )
    age_days = F.datediff(load_day("run_time", "offset_s"), utc_day())
    return with_offsets.filter(age_days.between(0, days - 1)).select(*df.columns)


def change_events(log: DataFrame) -> DataFrame:
    """Return the log's change events, projected to the history columns."""
    return log.filter(is_change()).select(*CHANGE_COLUMNS)


def auth_events(log: DataFrame) -> DataFrame:
    """Return the log's login events, with the identity as ``user_ad``."""
    return log.filter(is_login()).selectExpr(
        "source", "id", "event_time", "user_name", "data AS user_ad"
    )


def distinct_identities(logins: DataFrame) -> DataFrame:
    """Return, per user and ``event_day``, the distinct identities used on that day or the day before."""
    day = utc_day()
    effective_day = F.explode(F.array(day, F.date_add(day, 1)))
    return logins.select(
        "source", "user_name", effective_day.alias("event_day"), "user_ad"
    ).distinct()


def enrich_with_identities(changes: DataFrame, identities: DataFrame) -> DataFrame:
    """Build one history row per change and identity. Unmatched changes get one row with an empty ``user_ad``.

    An account may be shared by several people, so every identity for the day is recorded, including any
    that logged in only after the change.
    """
    enriched = Lookup(identities, USER_DAY_KEY).join(with_day(changes))
    return enriched.fillna({"user_ad": ""}).select(*CHANGE_HISTORY.names)


def exclude_loaded_days(df: DataFrame, history: DataFrame) -> DataFrame:
    """Drop rows whose source and day already appear in the history."""
    return _loaded_days(history).join(with_day(df), "anti").select(*df.columns)


def build_daily_load(
    log: DataFrame, history: DataFrame, settings: SourceSettings, as_of: datetime
) -> DataFrame:
    """Build the nightly load: each source's changes from yesterday, unless that day is already loaded."""
    changes = filter_recent_days(change_events(log), settings, as_of)
    logins = filter_recent_days(auth_events(log), settings, as_of, days=2)
    return _build_history_rows(
        changes,
        logins,
        _loaded_days(history.filter(on_days(settings.load_days(as_of)))),
        "anti",
    )


def build_load_for_days(
    log: DataFrame, history: DataFrame, source_days: DataFrame
) -> DataFrame:
    """Build history rows for the given (``source``, ``event_day``) pairs, skipping those already loaded."""
    pending_days = Lookup(
        source_days.join(distinct_source_days(history), SOURCE_DAY_KEY, "anti"),
        SOURCE_DAY_KEY,
    )
    return _build_history_rows(
        change_events(log), auth_events(log), pending_days, "semi"
    )


def build_backfill_load(
    log: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Build history rows to backfill every past day for which a source has no history."""
    past_log = log.filter(until_day(yesterday(as_of)))
    return _build_history_rows(
        change_events(past_log), auth_events(past_log), _loaded_days(history), "anti"
    )


def build_late_arrival_load(log: DataFrame, history: DataFrame) -> DataFrame:
    """Build history rows for the distinct late-arriving changes missing from days that are already loaded."""
    candidates = (
        _loaded_days(history)
        .join(with_day(change_events(log)), "semi")
        .select(*CHANGE_COLUMNS)
    )
    return enrich_with_identities(
        not_in_history(candidates.distinct(), history),
        distinct_identities(auth_events(log)),
    )


def not_in_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Filter distinct events to those whose (``source``, ``id``, ``event_time``) is not in the history."""
    return (
        with_history_flag(events, history)
        .filter("NOT in_history")
        .select(*events.columns)
    )


def with_history_flag(events: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``in_history`` to distinct events. The history is deduplicated first to avoid skewed join keys."""
    history_keys = (
        history.select(*EVENT_KEY).distinct().withColumn("in_history", F.lit(True))
    )
    return events.join(history_keys, EVENT_KEY, "left").fillna({"in_history": False})


def reconcile_history(log: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Compare distinct changes between the log and the history for each source and past day still in the log."""
    past_log = log.filter(until_day(yesterday(as_of)))
    logged_days = Lookup(distinct_source_days(past_log), SOURCE_DAY_KEY)
    log_keys = change_events(past_log).select(*EVENT_KEY, F.lit(True).alias("from_log"))
    recent_history = with_day(
        history.filter(on_days(collect_distinct_days(logged_days.table)))
    )
    history_keys = logged_days.join(recent_history, "semi").select(
        *EVENT_KEY, F.lit(False).alias("from_log")
    )
    events = log_keys.unionByName(history_keys).groupBy(*EVENT_KEY)
    counts = (
        with_day(
            events.agg(
                F.bool_or("from_log").alias("logged"),
                F.bool_or(~F.col("from_log")).alias("loaded"),
            )
        )
        .groupBy(*SOURCE_DAY_KEY)
        .agg(
            F.count_if("logged").alias("log_changes"),
            F.count_if("loaded").alias("history_changes"),
            F.count_if(~F.col("loaded")).alias("missing"),
            F.count_if(~F.col("logged")).alias("extra"),
        )
    )
    status = (
        F.when(F.col("missing") == 0, "complete")
        .when(F.col("history_changes") == 0, "missed")
        .otherwise("partial")
    )
    return (
        logged_days.table.join(counts, SOURCE_DAY_KEY, "left")
        .fillna(0)
        .withColumn("verdict", status)
    )


def _loaded_days(history: DataFrame) -> Lookup:
    return Lookup(distinct_source_days(history), SOURCE_DAY_KEY)


def _build_history_rows(
    changes: DataFrame, logins: DataFrame, days: Lookup, how: str
) -> DataFrame:
    """Filter changes and identities with a ``semi`` or ``anti`` join to ``days``, then join them into history rows."""
    return enrich_with_identities(
        days.join(with_day(changes), how), days.join(distinct_identities(logins), how)
    )

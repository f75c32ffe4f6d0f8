"""Session and transaction summaries, which are retained longer than the underlying log rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.events import (
    COMMIT,
    ROLLBACK,
    SESSION_END,
    id_bit,
    id_block,
    is_change,
    is_login,
)
from logkeep.functions.times import on_days, seconds_between, utc_day
from logkeep.operators.days import materialize_with_days
from logkeep.operators.history import EVENT_KEY, with_history_flag


def user_sessions(log: DataFrame) -> DataFrame:
    """Summarize each session: first user and identity, time range, event and change counts, and whether it ended."""
    session_key = ["source", "session_id"]
    # Counting distinct ids with bitmasks shuffles one row per block of ids instead of one per event.
    blocks = (
        log.filter("session_id <> 0")
        .groupBy(*session_key, id_block())
        .agg(
            F.min(F.struct("event_time", "id", "user_name")).alias("first_row"),
            F.min(F.when(is_login(), F.struct("event_time", "id", "data"))).alias(
                "first_login"
            ),
            F.max("event_time").alias("last_time"),
            F.bit_or(id_bit()).alias("ids"),
            F.bit_or(F.when(is_change(), id_bit()).otherwise(0)).alias("change_ids"),
            F.bool_or(F.col("event") == SESSION_END).alias("is_end"),
        )
    )
    return blocks.groupBy(*session_key).agg(
        F.min("first_row")["user_name"].alias("user_name"),
        F.coalesce(F.min("first_login")["data"], F.lit("")).alias("user_ad"),
        F.min("first_row")["event_time"].alias("started_at"),
        F.max("last_time").alias("ended_at"),
        F.sum(F.bit_count("ids")).alias("event_count"),
        F.sum(F.bit_count("change_ids")).alias("changes"),
        F.bool_or("is_end").alias("closed"),
    )


def transaction_outcomes(log: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize each transaction: its outcome and, regardless of that, how many of its changes are in the history."""
    transaction_key = ["source", "transaction_id"]
    events = log.dropna(subset="transaction_id")
    outcome = (
        F.when(F.bool_or(F.col("event") == ROLLBACK), "rolled_back")
        .when(F.bool_or(F.col("event") == COMMIT), "committed")
        .otherwise("unfinished")
    )
    outcomes = events.groupBy(*transaction_key).agg(
        outcome.alias("outcome"),
        F.min("event_time").alias("started_at"),
        seconds_between("min(event_time)", "max(event_time)").alias("duration_seconds"),
    )
    changes = events.filter(is_change()).select(*EVENT_KEY, "transaction_id").distinct()
    changes, days = materialize_with_days(changes, utc_day())
    counts = (
        with_history_flag(changes, history.filter(on_days(days)))
        .groupBy(*transaction_key)
        .agg(
            F.count("*").alias("changes"),
            F.count_if("in_history").alias("changes_in_history"),
        )
    )
    return outcomes.join(counts, transaction_key, "left").fillna(
        0, ["changes", "changes_in_history"]
    )

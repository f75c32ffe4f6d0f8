"""Audit queries: change tracking and attribution of accounts to login identities."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logkeep.functions.times import yesterday
from logkeep.models import anomalies
from logkeep.operators import activity, audit, identities, sketches
from logkeep.plans.summaries import (
    update_identity_periods,
    update_activity_sketches,
    update_last_changes,
)
from logkeep.queries.dataset import AS_OF, Dataset

# Russian for "agreement", "invoice" and "urgent".
SEARCH_TERMS = ("договор", "счет", "срочно")


def object_change_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each object's audit trail, with the user, login identities and previous user for each change."""
    return audit.object_change_trail(Dataset(spark, folder).change_history)


def object_last_change_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the history month by month into a table of each object's latest change; return the table."""
    store = Dataset(spark, folder).new_store("change_history")
    update_last_changes(store.change_history, store.last_changes)
    return store.last_changes.read().drop("monthly_changes")


def change_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count changes, users and objects by source, month and object type, with subtotals."""
    return audit.change_activity_rollup(Dataset(spark, folder).change_history)


def active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write sketches per source and day, and estimate distinct users and objects from the sketches alone."""
    data = Dataset(spark, folder)
    return sketches.estimate_active_users(
        update_activity_sketches(
            data.change_history, data.new_store().activity_sketches
        )
    )


def top_changed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequently changed objects per source and month."""
    return audit.top_changed_objects(Dataset(spark, folder).change_history)


def history_search(
    spark: SparkSession, folder: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Find who changed objects whose title contains any of ``terms``."""
    return audit.search_history(Dataset(spark, folder).change_history, terms)


def mass_change_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who made at least 30 changes within a 10-minute window."""
    return audit.mass_change_bursts(Dataset(spark, folder).change_history)


def change_anomaly_scores(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank yesterday's changes within each source by how anomalous they are for their user."""
    data = Dataset(spark, folder)
    return anomalies.change_anomaly_scores(
        data.event_log, data.change_history, yesterday(as_of)
    )


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session, with its login identity and changes."""
    return activity.user_sessions(Dataset(spark, folder).event_log)


def transaction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's outcome and the number of its changes in the history."""
    data = Dataset(spark, folder)
    return activity.transaction_outcomes(data.event_log, data.change_history)


def identity_map(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the identities used by each account, flagging the recent ones."""
    return identities.identity_map(Dataset(spark, folder).event_log, as_of)


def identity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Write the validity intervals of each account's login identities; return the table."""
    data = Dataset(spark, folder)
    return update_identity_periods(data.event_log, data.new_store())


def identity_attribution_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the changes per day that are attributed to zero, one or multiple identities in the history."""
    return identities.identity_attribution_quality(Dataset(spark, folder).event_log)


def change_login_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each change to one identity with an as-of join to its user's latest preceding login."""
    return identities.join_logins_asof(Dataset(spark, folder).event_log)


def shared_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Find identities shared by multiple accounts within a source."""
    return identities.shared_identities(Dataset(spark, folder).event_log)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts linked by shared identities to assess the impact of a compromised login."""
    return identities.identity_clusters(Dataset(spark, folder).event_log)

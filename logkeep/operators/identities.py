"""Resolve user accounts to the login identities recorded in the log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkeep.functions.times import on_days, expand_days, yesterday
from logkeep.operators.components import connected_components
from logkeep.operators.days import SOURCE_DAY_KEY, with_day
from logkeep.operators.history import (
    USER_DAY_KEY,
    auth_events,
    change_events,
    distinct_identities,
)
from logkeep.operators.lookup import Lookup
from logkeep.operators.ordered import (
    SLICE_COLUMN,
    with_preceding_aggregates,
    aggregate_runs,
    same_value_condition,
    with_even_slices,
)
from logkeep.session import materialize

ACCOUNT_KEY = ["source", "user_name"]


def identity_map(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's identities, flagged ``recent`` if the nightly history load at ``as_of`` would use them."""
    return (
        auth_events(log)
        .groupBy(*ACCOUNT_KEY, "user_ad")
        .agg(
            F.count_distinct("id").alias("logins"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.bool_or(on_days(expand_days([yesterday(as_of)], before=1))).alias(
                "recent"
            ),
        )
    )


def identity_attribution_quality(log: DataFrame) -> DataFrame:
    """Count changes with zero, one and multiple identities per source and day, without building history rows."""
    changes = (
        with_day(change_events(log))
        .groupBy(*USER_DAY_KEY)
        .agg(F.count("*").alias("rows"))
    )
    identities = (
        distinct_identities(auth_events(log))
        .groupBy(*USER_DAY_KEY)
        .agg(F.count("*").alias("identities"))
    )
    change_count = F.col("rows")
    identity_count = F.zeroifnull("identities")
    return (
        changes.join(identities, USER_DAY_KEY, "left")
        .groupBy(*SOURCE_DAY_KEY)
        .agg(
            F.sum(change_count).alias("changes"),
            F.sum(F.when(identity_count == 0, change_count).otherwise(0)).alias(
                "unattributed"
            ),
            F.sum(F.when(identity_count == 1, change_count).otherwise(0)).alias(
                "unambiguous"
            ),
            F.sum(F.when(identity_count > 1, change_count).otherwise(0)).alias(
                "ambiguous"
            ),
            F.sum(change_count * F.greatest(identity_count, F.lit(1))).alias(
                "history_rows"
            ),
        )
    )


def join_logins_asof(log: DataFrame) -> DataFrame:
    """As-of join each change to its user's latest login identity, looking back to the start of the previous day."""
    join_keys = [*ACCOUNT_KEY, "event_time"]
    changes = change_events(log).select(
        "source", "id", "event_time", "user_name", "metadata", "data_presentation"
    )
    # Emit each login for its own day, and again for the next day with a null time so that it sorts first.
    entries = F.expr("stack(2, event_day, event_time, date_add(event_day, 1), NULL)")
    logins = with_day(auth_events(log)).select(
        *ACCOUNT_KEY,
        entries.alias("event_day", "event_time"),
        F.struct("event_time", "id", "user_ad").alias("login"),
    )
    # Aggregate to one row per second to bound each daily window partition, even for high-volume accounts.
    per_second = (
        logins.unionByName(
            with_day(changes.select(*join_keys)), allowMissingColumns=True
        )
        .groupBy(*USER_DAY_KEY, "event_time")
        .agg(
            F.max("login").alias("login"),
            F.bool_or(F.col("login").isNull()).alias("has_change"),
        )
    )
    window = Window.partitionBy(*USER_DAY_KEY).orderBy(F.asc_nulls_first("event_time"))
    latest = per_second.withColumn("login", F.max("login").over(window)).filter(
        "has_change AND login IS NOT NULL"
    )
    return (
        Lookup(latest.select(*join_keys, "login"), join_keys)
        .join(changes)
        .select(
            *changes.columns,
            F.coalesce("login.user_ad", F.lit("")).alias("user_ad"),
            F.col("login.event_time").alias("login_time"),
        )
    )


def identity_periods(logins: DataFrame) -> DataFrame:
    """Split each account's distinct ``auth_events`` into numbered single-identity periods; the last is open-ended."""
    order_by = ["event_time", "id", "user_ad"]
    sliced = with_even_slices(logins, ACCOUNT_KEY, order_by).withColumn(
        "slice_no", F.col(SLICE_COLUMN)
    )
    # For numbering, assign each period to the slice in which it starts.
    periods = aggregate_runs(
        sliced, ACCOUNT_KEY, order_by, same_value_condition("user_ad")
    ).selectExpr(
        *ACCOUNT_KEY,
        "first",
        "length",
        "after.event_time AS valid_to",
        f"first.slice_no AS {SLICE_COLUMN}",
    )
    return with_preceding_aggregates(
        materialize(periods), ACCOUNT_KEY, ["first"], earlier=(F.sum, F.lit(1))
    ).selectExpr(
        *ACCOUNT_KEY,
        "earlier + 1 AS period_no",
        "first.user_ad",
        "first.event_time AS valid_from",
        "valid_to",
        "length AS logins",
    )


def shared_identities(log: DataFrame) -> DataFrame:
    """Return the identities that logged in to multiple accounts of one source, with a list of those accounts."""
    return (
        _normalised_logins(log)
        .groupBy("source", "user_ad")
        .agg(
            F.size(F.collect_set("user_name")).cast("bigint").alias("accounts"),
            F.sort_array(F.collect_set("user_name")).alias("user_names"),
            F.count_distinct("id").alias("logins"),
            F.max("event_time").alias("last_seen"),
        )
        .filter("accounts > 1")
    )


def identity_clusters(log: DataFrame) -> DataFrame:
    """Cluster accounts transitively linked by identities across sources; name each cluster by its minimum identity."""
    account_identities = materialize(
        _normalised_logins(log).select(*ACCOUNT_KEY, "user_ad").distinct()
    )
    accounts = Lookup(
        account_identities.groupBy(*ACCOUNT_KEY).agg(F.min("user_ad").alias("node")),
        ACCOUNT_KEY,
    )
    # Only identities are nodes: an account links each of its identities to its minimum identity. This avoids an
    # edge per pair of accounts, and leaves most accounts out of the graph altogether.
    edges = accounts.join(account_identities, "inner").selectExpr(
        "user_ad AS a", "node AS b"
    )
    components = Lookup(connected_components(edges), ["node"])

    def with_component(df: DataFrame) -> DataFrame:
        return components.join(df).withColumn(
            "component", F.coalesce("component", "node")
        )

    clusters = (
        with_component(account_identities.withColumnRenamed("user_ad", "node"))
        .groupBy("component")
        .agg(
            F.min("node").alias("cluster_name"),
            F.count_distinct(*ACCOUNT_KEY).alias("accounts"),
            F.count_distinct("node").alias("identities"),
        )
    )
    members = Lookup(clusters, ["component"]).join(
        with_component(accounts.table), "inner"
    )
    return members.select(*ACCOUNT_KEY, "cluster_name", "accounts", "identities")


def _normalised_logins(log: DataFrame) -> DataFrame:
    """Trim and lowercase identities as a directory service would; drop logins with an empty identity or user name."""
    logins = auth_events(log).withColumn("user_ad", F.lower(F.trim("user_ad")))
    return logins.filter("user_ad <> '' AND user_name <> ''")

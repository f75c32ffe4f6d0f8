"""Audit queries over the change history.

The history has one row per change and identity, and may contain duplicates. Every query counts each *change*
once. An *object* is identified by its source, type (``metadata``) and title (``data_presentation``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkeep.functions.times import DAY, seconds_between, utc_month
from logkeep.operators.ordered import (
    with_preceding_aggregates,
    top_per_group,
    with_even_slices,
)

OBJECT_KEY = ["source", "metadata", "data_presentation"]
CHANGE_KEY = [
    "source",
    "id",
    "event_time",
    "user_name",
    "metadata",
    "data_presentation",
]
CHANGE_ORDER = ["event_time", "id", "user_name"]


def deduplicate_changes(history: DataFrame) -> DataFrame:
    """Return one row per change, with a sorted list of its known ``identities``."""
    identities = F.sort_array(F.collect_set(F.nullif("user_ad", F.lit(""))))
    return history.groupBy(*CHANGE_KEY).agg(identities.alias("identities"))


def object_change_trail(history: DataFrame) -> DataFrame:
    """Number each object's changes and add the previous change's user and the seconds elapsed since it."""
    trail = with_preceding_aggregates(
        with_even_slices(deduplicate_changes(history), OBJECT_KEY, CHANGE_ORDER),
        OBJECT_KEY,
        CHANGE_ORDER,
        earlier=(F.sum, F.lit(1)),
        previous=(F.max, F.struct(*CHANGE_ORDER)),
    )
    return trail.select(
        *OBJECT_KEY,
        (F.col("earlier") + 1).alias("change_no"),
        "id",
        "event_time",
        "user_name",
        "identities",
        F.col("previous.user_name").alias("previous_user"),
        seconds_between("previous.event_time", "event_time").alias(
            "seconds_since_previous"
        ),
    )


def change_activity_rollup(history: DataFrame) -> DataFrame:
    """Count changes, users and objects by source, month and object type, with a subtotal at each ``grain``."""
    levels = ["source", "event_month", "metadata"]
    # A rollup multiplies its input rows, so pre-aggregate the object counts. Each object has one type, so the
    # counts are additive across types. Across months, they are additive if an object counts only in its first month.
    is_first_month = F.col("event_month") == F.min("event_month").over(
        Window.partitionBy(*OBJECT_KEY)
    )
    counts_by_type = (
        deduplicate_changes(history)
        .groupBy(*OBJECT_KEY, utc_month().alias("event_month"))
        .count()
        .withColumn("is_new", is_first_month)
        .groupBy(*levels)
        .agg(
            F.sum("count").alias("changes"),
            F.count("*").alias("objects"),
            F.count_if("is_new").alias("new_objects"),
        )
    )
    users = history.withColumn("event_month", utc_month()).selectExpr(
        *levels, "struct(source, user_name) AS account"
    )
    grain = F.lit(["kind", "month", "source", "all"])[F.bit_count(F.grouping_id())]
    object_count = F.when(
        F.grouping("event_month") == 1, F.sum("new_objects")
    ).otherwise(F.sum("objects"))
    return (
        counts_by_type.unionByName(users.distinct(), allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            F.sum("changes").alias("changes"),
            F.count_distinct("account").alias("users"),
            object_count.alias("objects"),
        )
        .select("grain", *levels, "changes", "users", "objects")
    )


def top_changed_objects(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most frequently changed objects per source and month."""
    totals = (
        deduplicate_changes(history)
        .groupBy(*OBJECT_KEY, utc_month().alias("event_month"))
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("user_name").alias("users"),
            F.max("event_time").alias("last_change"),
        )
    )
    group_keys = ["source", "event_month"]
    object_columns = ["metadata", "data_presentation"]
    top_objects = top_per_group(
        totals, group_keys, [F.desc("changes"), *object_columns], limit
    )
    return top_objects.select(
        *group_keys, "place", *object_columns, "changes", "users", "last_change"
    )


def search_history(history: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` and change whose title contains it, ignoring case and the diaeresis on ё."""
    title = _normalise_text(F.col("data_presentation"))
    term_matches = [
        F.when(title.contains(_normalise_text(F.lit(term))), term)
        for term in dict.fromkeys(terms)
    ]
    matched_changes = deduplicate_changes(
        history.filter(F.coalesce(*term_matches).isNotNull())
    )
    return matched_changes.select(
        F.explode(F.array_compact(F.array(*term_matches))).alias("term"), "*"
    )


def mass_change_bursts(
    history: DataFrame, window_seconds: int = 600, min_changes: int = 30
) -> DataFrame:
    """Return the days on which a user made at least ``min_changes`` within ``window_seconds``, with the peak time."""
    if not 0 < window_seconds <= DAY:
        raise ValueError("A burst must last between one second and one day.")
    counts_per_second = (
        deduplicate_changes(history)
        .groupBy("source", "user_name", F.unix_seconds("event_time").alias("second"))
        .agg(F.count("*").alias("changes"))
    )
    # Replicate each day's trailing seconds into the next day, so each day is an independent, bounded window partition.
    day_index = F.floor(F.col("second") / DAY)
    window_days = F.explode(
        F.sequence(day_index, F.floor((F.col("second") + window_seconds - 1) / DAY))
    )
    user_day_key = ["source", "user_name", "day_no"]
    sliding_window = (
        Window.partitionBy(*user_day_key)
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        counts_per_second.withColumn("day_no", window_days)
        .withColumn("burst", F.sum("changes").over(sliding_window))
        .filter(F.col("day_no") == day_index)
        .groupBy(*user_day_key)
        .agg(
            F.max("burst").alias("peak_changes"),
            F.timestamp_seconds(
                F.max_by("second", F.struct("burst", -F.col("second")))
            ).alias("peak_time"),
            F.sum("changes").alias("day_changes"),
        )
        .filter(F.col("peak_changes") >= min_changes)
        .withColumn("day_no", F.date_from_unix_date(F.col("day_no").cast("int")))
        .withColumnRenamed("day_no", "event_day")
    )


def merge_last_changes(
    existing: DataFrame, history_month: DataFrame, month: int
) -> DataFrame:
    """Upsert one month of history into the table of each object's last change.

    Counts are stored per month, so merging a month again overwrites its count instead of double counting.
    """
    updates = (
        deduplicate_changes(history_month)
        .groupBy(*OBJECT_KEY)
        .agg(
            F.count("*").alias("new_changes"),
            F.min("event_time").alias("new_first"),
            F.max(F.struct(*CHANGE_ORDER)).alias("new_last"),
        )
    )
    this_month = F.create_map(F.lit(month), "new_changes")
    other_months = F.map_filter("monthly_changes", lambda key, _: key != month)
    monthly_counts = F.when(
        F.col("new_changes").isNull(), F.col("monthly_changes")
    ).otherwise(F.coalesce(F.map_concat(other_months, this_month), this_month))
    latest = F.greatest(
        "new_last",
        F.expr(
            "struct(last_time AS event_time, last_id AS id, last_user AS user_name)"
        ),
    )
    return (
        existing.join(updates, OBJECT_KEY, "full")
        .withColumns({"monthly_changes": monthly_counts, "last": latest})
        .selectExpr(
            *OBJECT_KEY,
            "aggregate(map_values(monthly_changes), 0L, (a, b) -> a + b) AS changes",
            "least(first_time, new_first) AS first_time",
            "last.event_time AS last_time",
            "last.id AS last_id",
            "last.user_name AS last_user",
            "monthly_changes",
        )
    )


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("ё"), F.lit("е"))

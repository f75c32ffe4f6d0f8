"""Anomaly scoring of changes against each user's historical baseline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.times import HOUR, on_days, period_no, until_day
from logkeep.operators.audit import CHANGE_KEY
from logkeep.operators.history import (
    auth_events,
    change_events,
    distinct_identities,
    enrich_with_identities,
)
from logkeep.operators.lookup import Lookup
from logkeep.operators.ordered import with_preceding_aggregates, with_even_slices
from logkeep.session import materialize

HOURS_PER_BAND = 3
# Prior strength: after this many changes, a user's baseline has the same weight as the source-wide baseline.
PRIOR_CHANGES = 10

_BASELINE_KEY = ["source", "user_name", "trait", "value"]


def build_user_baselines(history: DataFrame) -> DataFrame:
    """Count each user's ``changes`` per ``trait`` (hours, computer, identity, object kind) and ``value``."""
    return (
        _extract_features(history)
        .groupBy(*_BASELINE_KEY)
        .agg(F.count("*").alias("changes"))
    )


def score_changes(changes: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score history rows against baselines, returning one row per change with its per-source rank as ``place``.

    A feature's surprisal is ``-log2`` of its value's relative frequency in the user's changes, smoothed
    towards the source's baseline so that a new user is compared with peers. ``score`` is the total
    surprisal in bits, and ``reason`` names the largest contributor.
    """
    features = materialize(_extract_features(changes))
    surprisals = Lookup(
        _compute_surprisal(
            features.select(*_BASELINE_KEY).distinct(), materialize(baselines)
        ),
        _BASELINE_KEY,
    )
    # If a change has several identities, use the one with the highest surprisal.
    per_feature = (
        surprisals.join(features, "inner")
        .groupBy(*CHANGE_KEY, "trait")
        .agg(
            F.max(
                F.struct(
                    "bits", F.format_string("%s: %s", "trait", "value").alias("reason")
                )
            ).alias("worst")
        )
    )
    scored = per_feature.groupBy(*CHANGE_KEY).agg(
        (-F.sum("worst.bits")).alias("usualness"),
        F.max("worst")["reason"].alias("reason"),
    )
    order_by = ["usualness", *CHANGE_KEY[1:]]
    ranked = with_preceding_aggregates(
        with_even_slices(scored, ["source"], order_by),
        ["source"],
        order_by,
        ahead=(F.sum, F.lit(1)),
    )
    return ranked.selectExpr(
        "source",
        "ahead + 1 AS place",
        *CHANGE_KEY[1:],
        "CAST(-usualness AS DOUBLE) AS score",
        "reason"
    )


def change_anomaly_scores(log: DataFrame, history: DataFrame, day: date) -> DataFrame:
    """Score and rank the log's changes on ``day`` against baselines built from the history before that day."""
    previous_day = day - timedelta(1)
    identities = distinct_identities(
        auth_events(log.filter(on_days([previous_day, day])))
    )
    changes = enrich_with_identities(
        change_events(log.filter(on_days([day]))), identities
    )
    return score_changes(
        changes, build_user_baselines(history.filter(until_day(previous_day)))
    )


def _extract_features(history: DataFrame) -> DataFrame:
    """Return one row per change, ``trait`` and ``value``, deduplicating changes repeated in the history."""
    start_hour = F.pmod(
        period_no("event_time", HOURS_PER_BAND * HOUR) * HOURS_PER_BAND, F.lit(24)
    )
    features = {
        "hours": F.array(
            F.format_string("%02d-%02d UTC", start_hour, start_hour + HOURS_PER_BAND)
        ),
        "computer": F.collect_set("computer"),
        "identity": F.collect_set(F.lower(F.trim("user_ad"))),
        "object_kind": F.array("metadata"),
    }
    changes = history.groupBy(*CHANGE_KEY).agg(
        *[values.alias(name) for name, values in features.items()]
    )
    return changes.unpivot(CHANGE_KEY, list(features), "trait", "value").withColumn(
        "value", F.explode("value")
    )


def _compute_surprisal(observed: DataFrame, baselines: DataFrame) -> DataFrame:
    grouping_keys = {
        "user_total": ["source", "user_name", "trait"],
        "source_changes": ["source", "trait", "value"],
        "source_total": ["source", "trait"],
    }
    counts = observed.join(baselines, _BASELINE_KEY, "left")
    for name, keys in grouping_keys.items():
        counts = Lookup(
            baselines.groupBy(*keys).agg(F.sum("changes").alias(name)), keys
        ).join(counts)
    source_prior = (F.col("source_changes") + 1) / (F.col("source_total") + 2)
    probability = (F.col("changes") + PRIOR_CHANGES * source_prior) / (
        F.col("user_total") + PRIOR_CHANGES
    )
    # Decimal sums are exact in any order, which keeps the ranking deterministic.
    return counts.fillna(0).select(
        *_BASELINE_KEY, (-F.log2(probability)).cast("decimal(9, 4)").alias("bits")
    )

"""Reports for authoring purge rules: match counts, overlap between rules and coverage gaps."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkeep.functions.events import is_audit_event
from logkeep.functions.times import is_midnight, on_days, yesterday
from logkeep.operators.lookup import Lookup
from logkeep.operators.ordered import top_per_group
from logkeep.operators.rules import RuleSet
from logkeep.session import materialize

CONDITION_KEY = ["source", "condition"]
SAMPLE_ONE_IN = 10


def purge_rule_impact(log: DataFrame, rules: RuleSet, as_of: datetime) -> DataFrame:
    """Count the rows each rule would delete in the ``as_of`` run: total, exclusive and audit (change or login)."""
    eligible_rows = log.filter(on_days([yesterday(as_of)]) & ~is_midnight())
    match_counts = (
        _explode_rule_matches(eligible_rows, rules)
        .groupBy(*CONDITION_KEY)
        .agg(
            F.count("*").alias("matched"),
            F.count_if(F.size("matches") == 1).alias("matched_alone"),
            F.count_if(is_audit_event()).alias("matched_audit"),
        )
    )
    # Duplicate rules within a source share a condition, so none of them has exclusive matches.
    per_condition = (
        rules.usable()
        .groupBy(*CONDITION_KEY)
        .count()
        .join(match_counts, CONDITION_KEY, "left")
        .withColumn(
            "matched_alone", F.when(F.col("count") == 1, F.col("matched_alone"))
        )
        .fillna(0)
    )
    return (
        Lookup(per_condition, CONDITION_KEY)
        .join(rules.rules)
        .selectExpr(
            "rule_id",
            "source",
            "condition IS NOT NULL AS usable",
            "matched",
            "matched_alone",
            "matched_audit",
        )
    )


def purge_rule_candidates(log: DataFrame, rules: RuleSet, count: int = 5) -> DataFrame:
    """Return each source's ``count`` most frequent non-audit event types that no rule matches."""
    is_candidate = ~is_audit_event() & (F.size("matches") == 0)
    # Other rows only contribute to the source total, so they collapse into one group with a null event.
    event_type_cols = [
        F.when(is_candidate, F.col(name)).alias(name) for name in ("event", "metadata")
    ]
    event_counts = materialize(
        rules.match(log)
        .groupBy("source", *event_type_cols)
        .agg(F.count("*").alias("row_count"))
    )
    top_events = top_per_group(
        event_counts.dropna(subset="event"),
        ["source"],
        [F.desc("row_count"), "event", "metadata"],
        count,
    )
    totals = event_counts.groupBy("source").agg(F.sum("row_count").alias("source_rows"))
    return top_events.join(totals, "source").selectExpr(
        "source",
        "place",
        "event",
        "metadata",
        "row_count",
        "row_count / source_rows AS share",
    )


def purge_rule_cover(log: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute a greedy set cover per source: a small subset of rules that matches the same rows as the full set.

    The log is scanned once to count the rows for each combination of matching rules. Each iteration then
    selects one rule per source and drops the combinations that it covers.
    """
    canonical_rules = materialize(
        rules.usable().groupBy(*CONDITION_KEY).agg(F.min("rule_id").alias("rule_id"))
    )
    uncovered = rules.match(log).groupBy("source", "matches").count()
    selections = []
    while True:
        uncovered = materialize(uncovered)
        best_rules = Lookup(_best_rules(uncovered, canonical_rules))
        selections.append(
            best_rules.table.withColumn("pick_no", F.lit(len(selections) + 1))
        )
        if best_rules.is_empty:
            break
        remaining = best_rules.join(uncovered, "inner").filter(
            "NOT array_contains(matches, condition)"
        )
        uncovered = remaining.select(*uncovered.columns)
    cumulative_rows = F.sum("new_rows").over(
        Window.partitionBy("source").orderBy("pick_no")
    )
    selected_rules = reduce(DataFrame.union, selections)
    return selected_rules.select(
        "source",
        "pick_no",
        "rule_id",
        "new_rows",
        cumulative_rows.alias("covered_rows"),
    )


def sample_log(log: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Sample rows with probability 1 / ``one_in`` by content hash, so the result is independent of row order.

    Returns distinct rows with a ``sampled_copies`` count. Duplicate pairs are kept or dropped together. Larger
    duplicate groups are sampled proportionally, since all-or-nothing sampling could skew estimates arbitrarily.
    They are detected from three narrow columns; only their rows and the sampled rows are hashed and shuffled in full.
    """
    keyed = log.withColumn("_key", F.xxhash64("source", "id", "event_time"))
    frequent_keys = Lookup(
        keyed.groupBy("_key")
        .agg(F.expr("count(*) > 2 AS _repeated"))
        .filter("_repeated"),
        ["_key"],
    )
    hash_bucket = F.pmod(
        F.when(F.col("_repeated"), F.xxhash64(*log.columns)).otherwise(F.col("_key")),
        F.lit(one_in),
    )
    sampled_copies_sql = (
        f"IF(_copies > 2, (_copies + _draw) DIV {one_in}, IF(_draw = 0, _copies, 0))"
    )
    return (
        frequent_keys.join(keyed)
        .filter(f"_repeated OR pmod(_key, {one_in}) = 0")
        .groupBy(*log.columns, hash_bucket.alias("_draw"))
        .agg(F.count("*").alias("_copies"))
        .withColumn("sampled_copies", F.expr(sampled_copies_sql))
        .filter("sampled_copies > 0")
        .drop("_draw", "_copies")
    )


def estimate_purge_impact(
    sample: DataFrame, rules: RuleSet, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Estimate how many rows of the full log each valid rule matches, from the output of ``sample_log``."""
    estimates = (
        _explode_rule_matches(sample, rules)
        .groupBy(*CONDITION_KEY)
        .agg((F.sum("sampled_copies") * one_in).alias("estimated_rows"))
    )
    return (
        Lookup(estimates, CONDITION_KEY)
        .join(rules.usable())
        .select("rule_id", "source", "estimated_rows")
        .fillna(0)
    )


def _explode_rule_matches(log: DataFrame, rules: RuleSet) -> DataFrame:
    # With a plain explode, Spark would infer a non-empty array filter that re-evaluates every rule.
    return rules.match(log).withColumn("condition", F.explode_outer("matches"))


def _best_rules(uncovered: DataFrame, canonical_rules: DataFrame) -> DataFrame:
    matches = uncovered.withColumn("condition", F.explode("matches"))
    coverage_gains = matches.groupBy(*CONDITION_KEY).agg(
        F.sum("count").alias("new_rows")
    )
    candidates = coverage_gains.join(canonical_rules, CONDITION_KEY)
    return top_per_group(
        candidates, ["source"], [F.desc("new_rows"), "rule_id"], 1
    ).drop("place")

"""Purge rules: user-defined Spark SQL predicates that flag a source's noise events for deletion."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkeep.operators.lookup import Lookup
from logkeep.operators.rule_trials import validate_predicates
from logkeep.session import transform_in_utc, materialize

# A row's outcomes array holds the ID n of each matching condition, and -n - 2 for each that raised an error.
OUTCOMES_COLUMN = "_outcomes"
# Number of conditions per group. Evaluation skips groups that have no conditions for the row's source.
GROUP_SIZE = 32

_NO_MATCH = -1
# Codegen takes minutes for thousands of conditions, so later groups are wrapped in an interpreted function.
_COMPILED_GROUPS = 4
# The JVM does not JIT-compile methods over 8,000 bytes, and a short condition generates about 500.
_FUSED_CONDITIONS = 6


class RuleSet:
    """The rules of all sources (``rule_id``, ``source``, ``predicate``), validated against the log schema.

    Each distinct valid predicate is compiled once and assigned an integer ID, its ``condition``. A log row is
    evaluated only against its own source's conditions, and always in UTC. ``rules`` is the input table with each
    rule's ``condition`` or, for an invalid rule, the validation error in ``defect``.
    """

    def __init__(self, rules: DataFrame, log_schema: StructType):
        spark = rules.sparkSession
        predicates = sorted(
            predicate
            for (predicate,) in rules.select("predicate").dropna().distinct().collect()
        )
        errors = validate_predicates(spark, predicates, log_schema)
        self._usable = [
            predicate for predicate, error in zip(predicates, errors) if error is None
        ]
        condition_ids = {
            predicate: condition_id
            for condition_id, predicate in enumerate(self._usable)
        }
        validation_results = pa.table(
            {
                "predicate": pa.array(predicates, pa.string()),
                "condition": pa.array(map(condition_ids.get, predicates), pa.int32()),
                "defect": pa.array(errors, pa.string()),
            }
        )
        error_sql = "IF(predicate IS NULL, 'no predicate', defect) AS defect"
        validated_rules = rules.join(
            spark.createDataFrame(validation_results), "predicate", "left"
        )
        self.rules = materialize(
            validated_rules.selectExpr(
                "rule_id", "source", "predicate", "condition", error_sql
            )
        )

    @property
    def fit_one_method(self) -> bool:
        """Whether there are few enough conditions to run efficiently under whole-stage codegen."""
        return len(self._usable) <= _FUSED_CONDITIONS

    def usable(self) -> DataFrame:
        """Return the valid rules: ``rule_id``, ``source`` and ``condition``."""
        return self.rules.filter("condition IS NOT NULL").select(
            "rule_id", "source", "condition"
        )

    def unusable(self) -> DataFrame:
        """Return the invalid (skipped) rules, each with its validation error in ``defect``."""
        return self.rules.filter("condition IS NULL").drop("condition")

    def judge(self, log: DataFrame, where: Column | None = None) -> DataFrame:
        """Add ``OUTCOMES_COLUMN`` for ``matches_any_rule`` and ``failed_conditions``; empty outside ``where``."""
        groups = [
            _group_outcomes_sql(self._usable, start_id)
            for start_id in range(0, len(self._usable), GROUP_SIZE)
        ]
        if not groups:
            return log.withColumn(OUTCOMES_COLUMN, F.array().cast("array<int>"))
        compiled = groups[:_COMPILED_GROUPS]
        remaining = groups[_COMPILED_GROUPS:]
        interpreted = (
            [f"flatten(transform(array({', '.join(remaining)}), own -> own))"]
            if remaining
            else []
        )
        outcomes = F.expr(f"concat({', '.join(compiled + interpreted)})")
        if where is not None:
            outcomes = F.when(where, outcomes).otherwise(F.array())
        joined_df = self._conditions.join(log).alias("event_log")
        return transform_in_utc(
            joined_df, lambda df: df.withColumn(OUTCOMES_COLUMN, outcomes)
        ).drop("_conditions", "_groups")

    def match(self, log: DataFrame) -> DataFrame:
        """Add ``matches``, the IDs of the source's conditions that each row satisfies."""
        sorted_outcomes = (
            f"sort_array(array_append({OUTCOMES_COLUMN}, {_NO_MATCH}), false)"
        )
        without_failures = f"slice({sorted_outcomes}, 1, int(array_position({sorted_outcomes}, {_NO_MATCH})) - 1)"
        matches = F.expr(
            f"IF(array_min({OUTCOMES_COLUMN}) < 0, {without_failures}, {OUTCOMES_COLUMN})"
        )
        # A lambda disables whole-stage codegen for the operator, so Spark splits its code into several methods.
        has_rules = (
            None
            if self.fit_one_method
            else F.exists("_groups", lambda group: group.isNotNull())
        )
        return (
            self.judge(log, where=has_rules)
            .withColumn("matches", matches)
            .drop(OUTCOMES_COLUMN)
        )

    def failing(self, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate ``rows`` counts by ``source`` and ``failed`` conditions into ``failed_rows`` per rule and ``keys``."""
        outcomes = counts.select(
            "source", *keys, "rows", F.explode("failed").alias("outcome")
        ).filter("outcome < 0")
        failures = outcomes.groupBy(
            "source", F.expr("-outcome - 2 AS condition"), *keys
        )
        totals = failures.agg(F.sum("rows").alias("failed_rows"))
        return self.rules.join(totals, ["source", "condition"]).drop(
            "condition", "defect"
        )

    @cached_property
    def _conditions(self) -> Lookup:
        conditions = F.collect_set("condition")
        groups = F.collect_set(F.expr(f"int(condition DIV {GROUP_SIZE})"))
        return Lookup(
            self.usable()
            .groupBy("source")
            .agg(conditions.alias("_conditions"), groups.alias("_groups"))
        )


def matches_any_rule() -> Column:
    """Whether any rule matches a row evaluated by ``RuleSet.judge``."""
    return F.expr(f"(array_max({OUTCOMES_COLUMN}) >= 0) IS TRUE")


def failed_conditions() -> Column:
    """Return an evaluated row's outcomes if any rule raised an error on it, otherwise null."""
    return F.expr(f"IF(array_min({OUTCOMES_COLUMN}) < 0, {OUTCOMES_COLUMN}, NULL)")


def _group_outcomes_sql(predicates: Sequence[str], start_id: int) -> str:
    """Build the SQL for the outcomes of the condition group starting at ``start_id``."""
    outcomes = ", ".join(
        _outcome_sql(predicate, condition_id)
        for condition_id, predicate in enumerate(
            predicates[start_id : start_id + GROUP_SIZE], start_id
        )
    )
    return f"IF(array_contains(_groups, {start_id // GROUP_SIZE}), array_remove(array({outcomes}), {_NO_MATCH}), array())"


def _outcome_sql(predicate: str, condition_id: int) -> str:
    """Build the SQL for one condition, inside an IF branch so that Spark does not hoist its subexpressions.

    try_to_binary turns any error in its argument into null. A rule that fails on a row (e.g. division
    by zero) therefore does not match that row and does not fail the job for all other sources.
    """
    match_flag_sql = f"length(try_to_binary(IF(({predicate}\n), 'x', ''), 'utf-8'))"
    return f"IF(array_contains(_conditions, {condition_id}), coalesce({match_flag_sql}, -1) * {condition_id + 1} - 1, {_NO_MATCH})"

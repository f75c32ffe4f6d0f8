"""Select log rows for deletion by segment age (retention) or by per-source purge rules."""

from collections.abc import Callable, Sequence
from copy import copy
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.functions.events import is_change
from logkeep.functions.names import parse_file_timestamp, retention_cutoff
from logkeep.functions.times import is_midnight, on_days, utc_day
from logkeep.operators.days import materialize_with_days
from logkeep.operators.history import EVENT_KEY, not_in_history
from logkeep.operators.lookup import Lookup
from logkeep.operators.rules import OUTCOMES_COLUMN, RuleSet, matches_any_rule
from logkeep.operators.settings import SourceSettings
from logkeep.schemas import DATE, STRING, TIMESTAMP, schema
from logkeep.session import materialize

CAUSE_COLUMN = "_cause"
COMPARED_DEPTHS = (1, 7, 14, 20, 30)

_PURGE_SPEC_SCHEMA = schema(
    source=STRING, cutoff=STRING, ingested_until=TIMESTAMP, rule_day=DATE
)
_MAX_FUSED_SPECS = 2


def get_ingest_watermarks(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each source's max file name (the segment being ingested) and its timestamp, the watermark (``border``).

    If that name is invalid, the watermark is null and nothing is archived or deleted for the source.
    Any ``extra_aggs`` are computed per source in the same pass.
    """
    latest_files = log.groupBy("source").agg(
        F.max("file_name").alias("max_file_name"), *extra_aggs
    )
    return latest_files.withColumn("border", parse_file_timestamp("max_file_name"))


def with_retention_cutoffs(
    watermarks: DataFrame, settings: SourceSettings
) -> DataFrame:
    """Add the retention ``cutoff`` to a DataFrame with ``source`` and ``border`` columns.

    Retention is relative to the watermark, not the current time, so an inactive source keeps its last days of data.
    """
    return (
        settings.attach(watermarks, "depth_days")
        .withColumn("cutoff", retention_cutoff())
        .drop("depth_days")
    )


class Purge:
    """Row deletion criteria that can be previewed or applied.

    ``specs`` has one or more rows for each ``source`` to purge. A spec deletes rows whose file name sorts
    before its ``cutoff``, and rows that match any of the ``rules`` on one of the ``rule_days`` (rules skip events
    at exactly midnight). Its ``rule_day`` restricts the rules to one of those days, and rows ingested after its
    ``ingested_until`` are excluded. All three columns may be null or absent.
    """

    def __init__(
        self,
        specs: DataFrame,
        rules: RuleSet | None = None,
        rule_days: Sequence[date] = (),
    ):
        self.rules = rules
        self.rule_days = rule_days
        source_specs = F.collect_set(
            F.struct("cutoff", "ingested_until", "rule_day")
        ).alias("_orders")
        self._orders = Lookup(
            specs.to(_PURGE_SPEC_SCHEMA)
            .groupBy("source")
            .agg(source_specs, F.max("cutoff").alias("_cutoff"))
        )
        spec_stats = (
            F.max(F.size("_orders")),
            F.count(F.array_max("_orders.ingested_until")) > 0,
        )
        max_specs_per_source, self._spares_late_rows = self._orders.table.agg(
            *spec_stats
        ).first()
        self._most_orders = max_specs_per_source or 1

    def without_rules(self) -> "Purge":
        """Return a retention-only copy: equivalent outside ``rule_days``, but reads fewer columns and is much faster."""
        retention_only = copy(self)
        retention_only.rules, retention_only.rule_days = None, ()
        return retention_only

    def latest_cutoffs(self, bucket: Column) -> dict[int, str | None]:
        """Return the max cutoff for each ``bucket`` of sources that has a purge spec."""
        return dict(self._orders.table.groupBy(bucket).agg(F.max("_cutoff")).collect())

    def mark(self, log: DataFrame) -> DataFrame:
        """Add ``OUTCOMES_COLUMN`` and ``CAUSE_COLUMN``: ``retention`` (takes precedence), ``rule``, or null if kept."""
        df = self._orders.join(log)
        if self.rules:
            rules_apply = self._any_order(
                lambda spec: spec["rule_day"].isNull()
                | (spec["rule_day"] == utc_day()),
                self.rules.fit_one_method,
            )
            df = self.rules.judge(
                df, where=on_days(self.rule_days) & ~is_midnight() & rules_apply
            )
        else:
            df = df.withColumn(OUTCOMES_COLUMN, F.lit(None).cast("array<int>"))
        cause = F.when(self._is_expired(), "retention").when(matches_any_rule(), "rule")
        return df.withColumn(CAUSE_COLUMN, cause).drop("_orders", "_cutoff")

    def survivors(self, log: DataFrame) -> DataFrame:
        """Return the rows that the purge retains, unchanged."""
        return (
            self.mark(log)
            .filter(f"{CAUSE_COLUMN} IS NULL")
            .drop(CAUSE_COLUMN, OUTCOMES_COLUMN)
        )

    def _is_expired(self) -> Column:
        """Whether a row is past retention. The source's max cutoff suffices unless specs exclude late arrivals."""
        if self._spares_late_rows:
            return self._any_order(lambda spec: F.col("file_name") < spec["cutoff"])
        return F.col("file_name") < F.col("_cutoff")

    def _any_order(
        self, predicate: Callable[[Column], Column], whole_stage_codegen: bool = True
    ) -> Column:
        """Whether any purge spec satisfies ``predicate`` for a row, ignoring specs that exclude it as a late arrival.

        Whole-stage codegen fuses an operator into one method. A lambda disables it, so the code is split into several.
        """

        def spec_applies(spec: Column) -> Column:
            is_late_arrival = (
                F.col("ingested_at") > spec["ingested_until"]
            ).eqNullSafe(True)
            return spec.isNotNull() & predicate(spec) & ~is_late_arrival

        if not whole_stage_codegen or self._most_orders > _MAX_FUSED_SPECS:
            return F.exists("_orders", spec_applies)
        return reduce(
            or_,
            (
                spec_applies(F.get("_orders", index))
                for index in range(self._most_orders)
            ),
        )


def build_rules_only_purge(rules: RuleSet, days: Sequence[date]) -> Purge:
    """Build a purge that applies every source's rules on ``days``, with no retention cutoff."""
    return Purge(rules.usable().select("source").distinct(), rules, days)


def check_purge_data_loss(
    log: DataFrame, history: DataFrame, purge: Purge
) -> DataFrame:
    """Return the change events missing from ``history`` that ``purge`` would delete, with their ``cause``."""
    marked_changes = purge.mark(log.filter(is_change())).select(
        *EVENT_KEY, "file_name", F.col(CAUSE_COLUMN).alias("cause")
    )
    changes_to_delete, days = materialize_with_days(
        marked_changes.dropna(subset="cause").distinct(), utc_day()
    )
    return not_in_history(changes_to_delete, history.filter(on_days(days)))


def compare_retention_depths(
    log: DataFrame, depths: Sequence[int] = COMPARED_DEPTHS
) -> DataFrame:
    """Report the rows deleted, rows kept and bytes freed at each retention depth, per source with a watermark."""
    text_bytes = sum(
        F.octet_length(column).cast("bigint")
        for column in ("data", "data_presentation", "remark")
    )
    segments = materialize(
        log.groupBy("source", "file_name").agg(
            F.count("*").alias("rows"), F.sum(text_bytes).alias("bytes")
        )
    )
    cutoffs = (
        get_ingest_watermarks(segments)
        .dropna(subset="border")
        .select("source", "border", F.explode(F.lit(list(depths))).alias("depth_days"))
        .withColumn("cutoff", retention_cutoff())
    )
    is_expired = F.col("file_name") < F.col("cutoff")
    return (
        Lookup(cutoffs)
        .join(segments, "inner")
        .groupBy("source", "depth_days", "cutoff")
        .agg(
            F.sum(F.when(is_expired, F.col("rows")).otherwise(0)).alias("rows_deleted"),
            F.sum(F.when(is_expired, 0).otherwise(F.col("rows"))).alias("rows_kept"),
            F.sum(F.when(is_expired, F.col("bytes")).otherwise(0)).alias("freed_bytes"),
        )
    )

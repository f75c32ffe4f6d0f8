"""Per-source settings, their defaults, and validation of settings and rules."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.times import DAY, timestamp_literal, load_day
from logkeep.operators.days import collect_distinct_days
from logkeep.operators.lookup import Lookup
from logkeep.operators.rules import RuleSet

# Used when a setting is null or a source has no settings row.
DEFAULTS = {"depth_days": 20, "offset_s": 0, "wait_s": 60, "max_restarts": 5}


class SourceSettings:
    """The numeric settings of all sources, from a table with one row per source."""

    def __init__(self, settings_df: DataFrame):
        self._lookup = Lookup(
            settings_df.select("source", F.struct(*DEFAULTS).alias("_settings"))
        )
        self._load_days: dict[datetime, list[date]] = {}

    def sources(self) -> DataFrame:
        """Return the sources that have a settings row."""
        return self._lookup.table.select("source")

    def attach(self, df: DataFrame, *names: str) -> DataFrame:
        """Add the named settings of each row's source as columns."""
        setting_cols = {
            name: F.expr(f"coalesce(_settings.{name}, {DEFAULTS[name]})")
            for name in names
        }
        return self._lookup.join(df).withColumns(setting_cols).drop("_settings")

    def load_days(self, as_of: datetime) -> list[date]:
        """Return the distinct load days for ``as_of``: "yesterday" under each source's offset and the default."""
        if as_of not in self._load_days:
            offset = F.explode(
                F.array("_settings.offset_s", F.lit(DEFAULTS["offset_s"]))
            )
            runs = self._lookup.table.select(
                timestamp_literal(as_of).alias("run_time"), offset.alias("offset_s")
            )
            self._load_days[as_of] = collect_distinct_days(
                runs, load_day("run_time", "offset_s")
            )
        return self._load_days[as_of]


def validate_settings(
    settings_df: DataFrame, rules: RuleSet, log: DataFrame
) -> DataFrame:
    """Return the validation errors in each source's settings and rules: ``source``, ``problem``, ``occurrences``."""
    database_key = ["db_host", "database_name"]
    has_database = F.coalesce(
        (F.col("db_host") != "") & (F.col("database_name") != ""), F.lit(False)
    )
    shared_databases = (
        settings_df.filter(has_database)
        .groupBy(*database_key)
        .agg(F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    checks = {
        "no_database": ~has_database,
        "shared_database": F.col("sharers").isNotNull(),
        "bad_depth": F.col("depth_days") < 0,
        "bad_offset": F.abs(F.col("offset_s").cast("bigint")) >= DAY,
        "bad_wait": F.col("wait_s") < 1,
        "bad_restarts": F.col("max_restarts") < 0,
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(check, problem) for problem, check in checks.items()])
    )
    invalid_settings = (
        Lookup(shared_databases, database_key)
        .join(settings_df)
        .select("source", F.explode(failed_checks).alias("problem"))
    )

    referenced_sources = (
        log.select("source").union(rules.rules.select("source")).distinct()
    )
    missing_settings = referenced_sources.join(
        settings_df, "source", "anti"
    ).withColumn("problem", F.lit("no_settings"))
    invalid_rules = rules.unusable().select(
        "source", F.lit("bad_rule").alias("problem")
    )
    problems = invalid_settings.unionByName(missing_settings).unionByName(invalid_rules)
    return problems.groupBy("source", "problem").agg(F.count("*").alias("occurrences"))

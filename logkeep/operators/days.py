"""UTC date helpers. Collected date lists are used for partition pruning; their size is bounded by the date range."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.functions.times import utc_day
from logkeep.session import materialize_and_measure

SOURCE_DAY_KEY = ["source", "event_day"]


def with_day(df: DataFrame) -> DataFrame:
    """Add ``event_day``, the UTC date of ``event_time``."""
    return df.withColumn("event_day", utc_day())


def distinct_source_days(df: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``event_day``) pairs in a log or history."""
    return with_day(df).select(*SOURCE_DAY_KEY).distinct()


def collect_distinct_days(
    df: DataFrame, day_column: Column | str = "event_day"
) -> list[date]:
    """Collect the distinct non-null values of a date column as a sorted list."""
    return sorted(
        value for (value,) in df.select(day_column).distinct().collect() if value
    )


def materialize_with_days(
    df: DataFrame, day_column: Column | str
) -> tuple[DataFrame, list[date]]:
    """Materialize ``df`` and collect the distinct values of a date column in the same pass."""
    materialized, days = materialize_and_measure(df, F.collect_set(day_column))
    return materialized, sorted(map(date.fromisoformat, days))

"""Per-source log volume metrics and daily anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.functions.events import is_change
from logkeep.functions.times import HOUR, between_days, period_start
from logkeep.operators.days import SOURCE_DAY_KEY, with_day

BASELINE_DAYS = 14
# A day is high if it exceeds the baseline by more than HIGH_SPREADS median absolute deviations and HIGH_ROWS rows.
HIGH_SPREADS, HIGH_ROWS = 5, 50
# A day is low if the baseline is at least LOW_USUAL and more than LOW_FACTOR times the day's count.
LOW_USUAL, LOW_FACTOR = 10, 10


def hourly_volume(log: DataFrame) -> DataFrame:
    """Count events, changes and errors per source and hour."""
    return log.groupBy(
        "source", period_start("event_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_change()).alias("changes"),
        F.count_if(F.col("severity") == "error").alias("errors"),
    )


def build_daily_series(log: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return one row per source with zero-filled daily ``counts`` from ``start_date`` to ``end_date``."""
    daily_counts = (
        with_day(log.filter(between_days(start_date, end_date)))
        .groupBy(*SOURCE_DAY_KEY)
        .count()
    )
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("event_day", "count")))
    counts = F.transform(
        F.sequence(F.lit(start_date), F.lit(end_date)),
        lambda day: F.zeroifnull(F.col("by_day")[day]),
    )
    return (
        daily_counts.groupBy("source")
        .agg(counts_by_day.alias("by_day"))
        .select("source", counts.alias("counts"))
    )


def detect_volume_anomalies(
    log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Flag the days from ``start_date`` to ``end_date`` with an unusually ``high`` or ``low`` row count.

    Each day is compared with the median and median absolute deviation (MAD) of the preceding two weeks,
    which are robust to earlier anomalies.
    """
    days = build_daily_series(
        log, start_date - timedelta(BASELINE_DAYS), end_date
    ).select(
        "*",
        F.posexplode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
            "day_no", "event_day"
        ),
    )
    count = F.col("row_count")
    baseline = F.col("usual")
    direction = F.when(
        count - baseline > F.greatest(HIGH_SPREADS * F.col("spread"), F.lit(HIGH_ROWS)),
        "high",
    ).when((baseline >= LOW_USUAL) & (baseline > LOW_FACTOR * count), "low")
    return (
        days.withColumn("row_count", F.get("counts", F.col("day_no") + BASELINE_DAYS))
        .withColumn("before", F.slice("counts", F.col("day_no") + 1, BASELINE_DAYS))
        .withColumn("usual", _median(F.col("before")))
        .withColumn(
            "spread",
            _median(
                F.transform("before", lambda prior_count: F.abs(prior_count - baseline))
            ),
        )
        .select(
            "source",
            "event_day",
            "row_count",
            "usual",
            "spread",
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    return (
        sorted_values[(BASELINE_DAYS - 1) // 2] + sorted_values[BASELINE_DAYS // 2]
    ) / 2

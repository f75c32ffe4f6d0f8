"""A week-ahead forecast of each source's daily log volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkeep.operators.volume import build_daily_series
from logkeep.session import materialize

DAYS_PER_WEEK = 7
# Fraction of daily counts trimmed from each tail, so that spikes and outages do not skew a source's level.
TRIM_FRACTION = 0.2
# Prior strength: with this many weeks of data, a source's seasonality has the same weight as the global one.
PRIOR_WEEKS = 20


def forecast_log_volume(log: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Fit on ``first_day`` through ``last_day`` and forecast the next seven days.

    The forecast is a source's level times a weekday factor. A few weeks are too few to estimate one source's
    seasonality, so the factors are pooled across sources and its own profile gains weight with more data.
    Each row also has the ``actual_rows`` so far and, as ``baseline_rows``, the count a week earlier.
    """
    n_days = (last_day - first_day).days + 1
    if n_days < DAYS_PER_WEEK:
        raise ValueError("Learning the weekly rhythm takes at least seven days.")
    series = build_daily_series(
        log, first_day, last_day + timedelta(DAYS_PER_WEEK)
    ).withColumn("past", F.slice("counts", 1, n_days))
    series = materialize(
        series.filter(F.array_max("past") > 0).withColumn(
            "own_week", _weekday_profile()
        )
    )
    factors = F.lit(_weekday_factors(series))

    # A weekday on which no source logs anything has a zero factor, so it becomes null and is excluded from the level.
    deseasonalized = F.transform(
        "past",
        lambda count, day_no: F.try_divide(count, factors[day_no % DAYS_PER_WEEK]),
    )
    day_no = F.col("day_no")
    source_weight = n_days / (n_days + PRIOR_WEEKS * DAYS_PER_WEEK)
    pooled = F.col("level") * factors[day_no % DAYS_PER_WEEK]
    per_source = F.col("own_week")[day_no % DAYS_PER_WEEK]
    return (
        series.withColumn("level", _trimmed_mean(F.array_compact(deseasonalized)))
        .withColumn(
            "day_no",
            F.explode(F.sequence(F.lit(n_days), F.lit(n_days + DAYS_PER_WEEK - 1))),
        )
        .select(
            "source",
            F.date_add(F.lit(first_day), day_no).alias("event_day"),
            F.get("counts", day_no).alias("actual_rows"),
            F.get("counts", day_no - DAYS_PER_WEEK).alias("baseline_rows"),
            F.round((1 - source_weight) * pooled + source_weight * per_source, 3).alias(
                "forecast_rows"
            ),
        )
    )


def _weekday_profile() -> Column:
    """Return a source's trimmed mean count per weekday, starting with the weekday of the first day."""
    return F.transform(
        F.lit(list(range(DAYS_PER_WEEK))),
        lambda weekday: _trimmed_mean(
            F.filter("past", lambda _, day_no: day_no % DAYS_PER_WEEK == weekday)
        ),
    )


def _weekday_factors(series: DataFrame) -> list[float]:
    """Sum the weekday profiles of all sources, using decimals so that the result is order-independent."""
    totals = series.agg(
        *[
            F.sum(F.col("own_week")[day].cast("decimal(20, 3)"))
            for day in range(DAYS_PER_WEEK)
        ]
    ).first()
    return [float(total) for total in totals] if any(totals) else [1.0] * DAYS_PER_WEEK


def _trimmed_mean(values: Column) -> Column:
    n_trim = F.round(F.size(values) * TRIM_FRACTION).cast("int")
    n_kept = F.size(values) - 2 * n_trim
    return (
        F.aggregate(
            F.slice(F.sort_array(values), n_trim + 1, n_kept),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        / n_kept
    )

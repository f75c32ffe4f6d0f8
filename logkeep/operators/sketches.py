"""Approximate aggregations using bounded-size sketches, where exact results would shuffle entire tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.functions.times import month_no, seconds_between
from logkeep.operators.audit import OBJECT_KEY
from logkeep.operators.days import SOURCE_DAY_KEY, with_day

# 2^13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1.1%.
HLL_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Tracking this many accounts keeps the count error below 0.03% of the total row count.
TRACKED_ACCOUNTS = 10_000
_MERGE_GROUPS = 512


def activity_sketches(history: DataFrame) -> DataFrame:
    """Compute a row count and mergeable HyperLogLog sketches of users and objects per source and day."""
    return (
        with_day(history)
        .groupBy(*SOURCE_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("source", "user_name"), HLL_BITS).alias(
                "users"
            ),
            F.hll_sketch_agg(F.xxhash64(*OBJECT_KEY), HLL_BITS).alias("objects"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and objects per source-month, per source and overall. Filter days for other periods."""
    grain = F.lit(["month", "source", "all"])[F.bit_count(F.grouping_id())]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("users", "objects")
    ]
    return (
        sketches.withColumn("event_month", month_no("event_day"))
        .rollup("source", "event_month")
        .agg(grain.alias("grain"), F.sum("row_count").alias("row_count"), *estimates)
        .select("grain", "source", "event_month", "row_count", "users", "objects")
    )


def estimate_ingest_delay_quantiles(log: DataFrame) -> DataFrame:
    """Estimate the p50, p90, p99 and max ingestion delay in seconds, per source and overall (null source)."""
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        log.select(
            "source", seconds_between("event_time", "ingested_at").alias("delay")
        )
        .rollup("source")
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
            F.max("delay").alias("max_delay"),
        )
    )


def find_heavy_writers(log: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find the accounts whose estimated row count is at least ``min_share`` of the log, in one pass.

    Each task builds a frequent-items sketch. These are merged in two stages, so that no single task merges them all.
    """
    # Source names are valid file names and contain no slash, so the first slash is a safe delimiter.
    accounts = log.select(
        F.concat_ws("/", "source", "user_name").alias("account"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    sketches = accounts.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(account, {TRACKED_ACCOUNTS})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that an empty log yields no rows; merging zero sketches would raise an error.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_ACCOUNTS}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {TRACKED_ACCOUNTS}))", "total_rows"
        )
        .filter(F.col("count") >= min_share * F.col("total_rows"))
        .selectExpr(
            "split(item, '/', 2)[0] AS source",
            "split(item, '/', 2)[1] AS user_name",
            "count AS estimated_rows",
            "total_rows",
        )
    )

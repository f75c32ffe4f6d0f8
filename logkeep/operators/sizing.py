"""Estimate task counts for stages that hold nearly all of their rows in memory."""

import math

from pyspark.sql import DataFrame

# Spark session config key and its default value.
ROWS_PER_TASK = ("spark.logkeep.rowsPerTask", "250000")


def estimate_num_tasks(df: DataFrame) -> int:
    """Return a task count that uses all cores and gives each task at most ``ROWS_PER_TASK`` rows of ``df``.

    Shuffle size is a poor proxy for memory use when rows compress well. Counting a plain scan only reads file footers.
    """
    spark = df.sparkSession
    return max(
        math.ceil(df.count() / int(spark.conf.get(*ROWS_PER_TASK))),
        spark.sparkContext.defaultParallelism,
    )

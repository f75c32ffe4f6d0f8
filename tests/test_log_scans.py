"""Tests that rows per scan task stay bounded as a plain Parquet log grows."""

import pytest
from pyspark.sql import functions as F

from logkeep.sources.parquet import event_log_scan
from tests.support import sorted_column_values, session_settings

NUM_ROWS = 600_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("log") / "files")
    log_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "'shop' AS source", "md5(string(id)) AS remark"
    )
    log_df.write.parquet(path)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield path


def count_rows_per_partition(df):
    return sorted_column_values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_scan_is_split_into_multiple_partitions(spark, folder):
    row_counts = count_rows_per_partition(event_log_scan(spark, folder))
    assert sum(row_counts) == NUM_ROWS and max(row_counts) <= NUM_ROWS / 2

"""Tests that estimates stay within their documented error bounds."""

import pytest

from logkeep.operators.rule_analysis import sample_log
from logkeep.operators.sketches import TRACKED_ACCOUNTS, find_heavy_writers
from tests.support import event, make_df, to_records, values


def test_finds_heavy_writers_when_account_count_exceeds_sketch_capacity(spark):
    num_rows = 40 * TRACKED_ACCOUNTS
    user_expr = "IF(id % 3 = 0, 'third', IF(id % 300 = 1, 'busy', IF(id % 1200 = 2, 'quiet', string(id))))"
    log_df = spark.range(num_rows, numPartitions=5).selectExpr(
        "'shop' AS source", f"{user_expr} AS user_name"
    )
    estimates = {
        row["user_name"]: row["estimated_rows"]
        for row in to_records(find_heavy_writers(log_df))
    }
    assert estimates == pytest.approx(
        {"third": num_rows / 3, "busy": num_rows / 300}, abs=0.001 * num_rows
    )


def test_samples_ten_percent_of_large_duplicate_groups(spark):
    sample_df = sample_log(make_df(spark, [event(1), event(2)] * 500))
    assert values(sample_df, "id", "sampled_copies") == {(1, 50): 1, (2, 50): 1}

"""Tests for the event log data quality report."""

import re

from logkeep.operators.quality import event_log_quality
from tests.support import event, make_df, session_settings, values


def test_shuffle_partition_count_scales_with_log_size(spark, capsys):
    log_df = make_df(
        spark,
        [*map(event, range(67)), event(1), event(1), event(2, remark="another event")],
    )
    with session_settings(spark, {"spark.logkeep.rowsPerTask": "10"}):
        report_df = event_log_quality(log_df)
    report_df.explain()
    assert re.search(
        r"hashpartitioning\(source#\d+, id#\d+L, 7\)", capsys.readouterr().out
    )
    assert values(report_df) == {("shop", 70, 2, 1, 0, 0, 0, 70, 0): 1}

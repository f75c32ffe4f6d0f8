"""Tests for query plan properties that only matter at scale."""

import re
from datetime import date

import pytest

from logkeep.operators.history import change_events
from logkeep.operators.retention import build_rules_only_purge
from logkeep.operators.rules import RuleSet
from logkeep.queries.dataset import Dataset
from logkeep.schemas import EVENT_LOG, PURGE_RULES
from logkeep.session import _get_local_folder, new_scratch_path
from tests.support import event, make_df, session_settings, write_tables


def test_scratch_path_uses_checkpoint_dir_and_cluster_requires_it(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        _get_local_folder("yarn")


def test_purge_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    write_tables(tmp_path, event_log=[event(1)])
    rules = [
        {
            "rule_id": n,
            "source": "shop",
            "predicate": f"remark = 'noise {n}' AND id > {n}",
        }
        for n in range(30)
    ]
    purge = build_rules_only_purge(
        RuleSet(make_df(spark, rules, PURGE_RULES), EVENT_LOG), [date(2024, 1, 15)]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        purge.survivors(Dataset(spark, str(tmp_path)).event_log).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000

"""Tests that finding purge rule candidates scales to many rules and event types."""

import re

import pytest

from logkeep.functions.events import CHANGE
from logkeep.operators import rule_analysis
from logkeep.operators.rules import RuleSet
from logkeep.queries.dataset import Dataset
from logkeep.schemas import EVENT_LOG, PURGE_RULES
from tests.support import event, make_df, session_settings, values, write_tables


def make_rule_set(spark, predicates, num_nonmatching_rules=0):
    all_predicates = [
        *predicates,
        *(f"remark = 'idle {n}' AND id > {n}" for n in range(num_nonmatching_rules)),
    ]
    rules = [
        {"rule_id": rule_id, "source": "shop", "predicate": predicate}
        for rule_id, predicate in enumerate(all_predicates)
    ]
    return RuleSet(make_df(spark, rules, PURGE_RULES), EVENT_LOG)


@pytest.mark.parametrize("count", [6, 30, 100])
def test_rule_matching_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys, count
):
    write_tables(tmp_path, event_log=[event(1)])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        make_rule_set(spark, [], count).match(
            Dataset(spark, str(tmp_path)).event_log
        ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_non_candidate_rows_are_aggregated_into_one_group(spark, monkeypatch):
    log_rows = [
        event(n, event=name, metadata=f"table {n}")
        for n in range(12)
        for name in (CHANGE, "noise")
    ]
    log_rows.append(event(0, event="read"))
    original_materialize = rule_analysis.materialize
    group_counts = []

    def count_and_materialize(df):
        group_counts.append(df.count())
        return original_materialize(df)

    monkeypatch.setattr(rule_analysis, "materialize", count_and_materialize)
    candidates_df = rule_analysis.purge_rule_candidates(
        make_df(spark, log_rows), make_rule_set(spark, ["event = 'noise'"])
    )
    assert values(candidates_df) == {
        ("shop", 1, "read", "", 1, 0.04): 1
    } and group_counts == [2]


@pytest.mark.parametrize("idle_rules", [0, 30])
def test_handles_nulls_duplicates_rule_errors_and_empty_log(spark, idle_rules):
    rule_set = make_rule_set(spark, ["remark = 'noise'", "1 / id = 1"], idle_rules)
    log_rows = [
        *[event(0, event="read", metadata=None, remark=None)] * 2,
        event(2),
        event(0, event="read", remark="noise"),
        event(1, event="read"),
        event(3, event=None),
        event(4, event=None, metadata=None),
        event(5, event=CHANGE),
        event(1, source="unruled", event="read", remark="noise"),
        event(1, source="audited", event=CHANGE),
        event(1, source=None, event="read"),
    ]
    assert values(
        rule_analysis.purge_rule_candidates(make_df(spark, log_rows), rule_set)
    ) == {
        ("shop", 1, "read", None, 2, 0.25): 1,
        ("shop", 2, "", "", 1, 0.125): 1,
        ("unruled", 1, "read", "", 1, 1.0): 1,
    }
    assert rule_analysis.purge_rule_candidates(make_df(spark, []), rule_set).isEmpty()

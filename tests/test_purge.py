import re
from datetime import date

import pytest

from logkeep.operators.retention import build_rules_only_purge
from logkeep.operators.rules import GROUP_SIZE, RuleSet
from logkeep.schemas import EVENT_LOG, PURGE_RULES
from logkeep.sources.store import Store, log_days_filter
from tests.support import (
    at,
    sorted_column_values,
    event,
    make_df,
    session_settings,
    values,
)

YESTERDAY = [date(2024, 1, 15)]


def make_rule_set(spark, predicates, log_schema=EVENT_LOG):
    rules = [
        {"rule_id": rule_id, "source": "shop", "predicate": predicate}
        for rule_id, predicate in enumerate(predicates)
    ]
    return RuleSet(make_df(spark, rules, PURGE_RULES), log_schema)


def get_retained_ids(spark, log_rows, predicates):
    return sorted_column_values(
        build_rules_only_purge(make_rule_set(spark, predicates), YESTERDAY).survivors(
            make_df(spark, log_rows)
        ),
        "id",
    )


def get_partitions_for_days(store, days):
    snapshot = store.event_log.snapshot()
    return snapshot.holding(snapshot.scan.filter(log_days_filter(days))).folders


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_rule_applies_only_to_its_source_within_exclusive_day_bounds(spark):
    times = ["12 10:00", "15 00:00", "15 00:00:01", "15 23:59:59", "16 00:00"]
    log_rows = [
        *(event(event_id, time) for event_id, time in enumerate(times)),
        event(5, source="other"),
    ]
    assert get_retained_ids(spark, log_rows, ["id < 0 OR true"]) == [0, 1, 4, 5]


@pytest.mark.parametrize(
    "predicates", [[], ["transaction_id > 0"], ["NOT (transaction_id > 0)"]]
)
def test_retains_rows_when_no_predicate_is_true(spark, predicates):
    assert get_retained_ids(spark, [event(1)], predicates) == [1]


def test_rule_error_on_row_is_a_non_match_and_does_not_affect_other_rules(spark):
    log_rows = [event(0), event(1), event(2, remark="text"), event(3, remark="7")]
    assert get_retained_ids(spark, log_rows, ["1 / id = 1", "remark = 7"]) == [0, 2]


def test_single_rule_tolerates_error_in_common_subexpression(spark):
    log_rows = [event(1, remark="text"), event(2, remark="7")]
    matched_df = make_rule_set(spark, ["CAST(remark AS INT) BETWEEN 1 AND 9"]).match(
        make_df(spark, log_rows)
    )
    assert values(matched_df, "id", "matches") == {(1, ()): 1, (2, (0,)): 1}


def test_only_deterministic_row_level_predicates_are_valid(spark):
    valid_predicates = [
        "id = 1 -- a note",
        "EVENT_LOG.Id IN (1, 2)",
        "exists(array(1), x -> x = id)",
        "remark = 'it''s)'",
    ]
    invalid_predicates = [
        None,
        "",
        "id",
        "'true'",
        "NULL",
        "id = 1 AND",
        "id = 1) OR (true",
        "id = 1; SELECT 1",
        "true, true",
    ]
    invalid_predicates += [
        "user <> ''",
        "missing = 1",
        "missing(id)",
        "rand() < 2",
        "count(*) > 0",
        "id IN (SELECT 1)",
    ]
    invalid_predicates += [
        "row_number() OVER (ORDER BY id) = 1",
        "explode(array(true))",
        "id = :id",
    ]
    invalid_predicates += [
        "event_time > '15.01.2024'",
        "id = 'one'",
        "id > 1 / 0",
        "id = 5 AND remark RLIKE '('",
    ]
    invalid_predicates += [
        "event_time < now()",
        "date(event_time) < current_date",
        "unix_timestamp() > id",
        "uuid() = remark",
    ]
    invalid_predicates += [
        "event_time < TIMESTAMP 'today'",
        "event_time < 'yesterday'",
        "EXISTS (SELECT 1)",
    ]
    rule_set = make_rule_set(spark, valid_predicates + invalid_predicates)
    assert sorted_column_values(rule_set.usable(), "rule_id") == list(
        range(len(valid_predicates))
    )
    assert sorted_column_values(
        rule_set.match(make_df(spark, [event(1)])).selectExpr("size(matches) AS found"),
        "found",
    ) == [3]


def test_validating_invalid_rules_prints_no_stack_traces(spark, capfd):
    make_rule_set(spark, ["missing = 1", "missing(id)", "id ="])
    assert not re.search("stacktrace|Traceback|Call stack", "".join(capfd.readouterr()))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Moscow", "America/St_Johns"])
def test_rules_use_utc_regardless_of_session_time_zone(spark, zone):
    log_rows = [event(hour, f"15 {hour:02}:00") for hour in range(5, 15)]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        retained_ids = get_retained_ids(
            spark,
            log_rows,
            ["hour(event_time) = 10", "event_time > '2024-01-15 12:30:00'"],
        )
        assert spark.conf.get("spark.sql.session.timeZone") == zone
    assert retained_ids == [5, 6, 7, 8, 9, 11, 12]


def test_rules_support_registered_udfs(spark):
    spark.udf.register("is_even", lambda number: number % 2 == 0, "boolean")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_large(number BIGINT) RETURNS BOOLEAN RETURN number > 4"
    )
    assert get_retained_ids(
        spark, map(event, range(7)), ["is_even(id)", "is_large(id)"]
    ) == [1, 3]


def test_predicates_match_independently_across_multiple_groups(spark):
    predicates = [f"id = {event_id}" for event_id in range(0, 400, 2)]
    assert len(predicates) > 6 * GROUP_SIZE
    assert get_retained_ids(spark, map(event, range(400)), predicates) == list(
        range(1, 400, 2)
    )

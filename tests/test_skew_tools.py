"""Test that the skew-handling operators produce the same results as their naive equivalents."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logkeep.operators.components import connected_components
from logkeep.operators.lookup import BROADCAST_BYTES, ROWS_PER_SALT, Lookup
from logkeep.operators.ordered import (
    SLICE_COLUMN,
    with_preceding_aggregates,
    aggregate_runs,
    same_value_condition,
    with_even_slices,
)
from logkeep.schemas import LONG, schema
from logkeep.sources.parquet import estimate_scan_bytes
from tests.support import make_df, group_rows, to_records, session_settings, values

ROW_SCHEMA = schema(key=LONG, step=LONG, value=LONG)
NO_BROADCAST_CONF = {
    BROADCAST_BYTES[0]: "0",
    ROWS_PER_SALT[0]: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

runs_strategy = st.lists(
    st.tuples(st.integers(0, 1), st.sampled_from([None, 1, 2]), st.integers(1, 9)),
    min_size=4,
)


def expand_runs(runs):
    pairs = [(key, value) for key, value, length in runs for _ in range(length)]
    return [
        {"key": key, "step": step, "value": value}
        for step, (key, value) in enumerate(pairs)
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    runs=runs_strategy,
    slice_size=st.integers(1, 25),
    head_size=st.integers(1, 12),
    min_length=st.integers(1, 4),
)
def test_aggregate_runs_is_independent_of_slice_size(
    spark, runs, slice_size, head_size, min_length
):
    rows = expand_runs(runs)
    expected = []
    for key, key_rows in group_rows(rows, "key").items():
        steps = [
            [None],
            *(
                [row["step"] for row in run]
                for _, run in groupby(key_rows, lambda row: row["value"])
            ),
            [None],
        ]
        for prev_run, run, next_run in zip(steps, steps[1:], steps[2:]):
            if len(run) >= min_length or next_run == [None]:
                expected.append(
                    (
                        key,
                        len(run),
                        prev_run[-1],
                        run[0],
                        run[-1],
                        next_run[0],
                        tuple(run[:head_size]),
                    )
                )
    sliced_df = make_df(spark, rows + rows[::3], ROW_SCHEMA).withColumn(
        SLICE_COLUMN, F.expr(f"step DIV {slice_size}")
    )
    result_df = aggregate_runs(
        sliced_df,
        ["key"],
        ["step"],
        same_value_condition("value"),
        str(head_size),
        min_length,
    )
    boundary_exprs = [
        f"{column}.step AS {column}" for column in ("before", "first", "last", "after")
    ]
    assert values(
        result_df.selectExpr("key", "length", *boundary_exprs, "head")
    ) == Counter(expected)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(runs=runs_strategy, slice_size=st.integers(1, 9))
def test_preceding_aggregates_are_independent_of_slice_size(spark, runs, slice_size):
    rows = expand_runs(runs)
    sliced_df = with_even_slices(
        make_df(spark, rows[::-1], ROW_SCHEMA), ["key"], ["step"], slice_size
    )
    actual = to_records(
        with_preceding_aggregates(
            sliced_df,
            ["key"],
            ["step"],
            total=(F.sum, F.col("value")),
            last=(F.max, F.col("step")),
        )
    )
    assert (
        len(actual) == len(rows)
        and max(values(actual, SLICE_COLUMN).values()) <= slice_size
    )
    for row in actual:
        preceding_rows = [
            other for other in rows[: row["step"]] if other["key"] == row["key"]
        ]
        assert row["total"] == sum(other["value"] or 0 for other in preceding_rows)
        assert row["last"] == (preceding_rows[-1]["step"] if preceding_rows else None)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000, numPartitions=8).selectExpr(
        "IF(id % 3 < 2, id % 3, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = (
        spark.range(30).selectExpr("id % 20 AS key", "id AS value").filter("key <> 1")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert values(Lookup(lookup_df, ["key"]).join(skewed_df, how)) == values(
            skewed_df.join(lookup_df, "key", how)
        )


def test_salted_lookup_distributes_identical_rows_across_partitions(spark):
    skewed_df = spark.range(6400, numPartitions=32).selectExpr("0L AS key")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, NO_BROADCAST_CONF | shuffle_conf):
        joined_df = Lookup(spark.range(5).toDF("key"), ["key"]).join(skewed_df, "inner")
        rows_per_partition = values(joined_df.select(F.spark_partition_id()))
    assert (
        rows_per_partition.total() == 6400
        and max(rows_per_partition.values()) < 6400 / 5
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(0).sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges * 2], schema(a=LONG, b=LONG))
    )
    components = {
        frozenset(row["node"] for row in rows)
        for rows in group_rows(to_records(result_df), "component").values()
    }
    assert components == {frozenset(chain), frozenset(star), frozenset(ring)}


def test_connected_components_size_estimate_stays_bounded(spark):
    result_df = connected_components(
        spark.range(100).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(str(estimate_scan_bytes(result_df))) < 100
    assert list(values(result_df, "component").values()) == [101]

"""Skew-resistant ordered computations that never send all rows of a key to one task.

A window partitioned by a key alone sorts that key's rows in a single task. Here ``SLICE_COLUMN`` splits
each key's ordered rows into contiguous slices of bounded size. Each slice is processed independently,
and only one or two rows per slice are shuffled to combine the results. Keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkeep.session import materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS = 16_384

_COMBINE = {
    F.max: F.greatest,
    F.min: F.least,
    F.sum: lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
}
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_even_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int = SLICE_ROWS
) -> DataFrame:
    """Sort and split into slices of at most ``size`` rows. Use when no time or ID range can bound the slice size."""
    sliced = df.orderBy(*keys, *order_by).withColumn(
        SLICE_COLUMN, F.expr(f"monotonically_increasing_id() DIV {size}")
    )
    # Materialize to fix the sort's sampled range boundaries, so that every consumer sees the same slices.
    return materialize(sliced)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: tuple[Callable, Column],
) -> DataFrame:
    """Add aggregates over all preceding rows of the key, given as ``name=(F.sum | F.max | F.min, value)``.

    A key's first row gets 0 for a sum and null otherwise. Summing ones gives a zero-based row number, and
    the max of a struct that starts with the ``order_by`` columns gives the previous row.
    """
    preceding_slices = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_rows = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    prefix_aggs = (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_slices)
                for name, (agg_fn, _) in aggs.items()
            }
        )
        .dropna(how="all", subset=list(aggs))
    )
    return df.join(prefix_aggs, [*keys, SLICE_COLUMN], "left").withColumns(
        {
            name: _COMBINE[agg_fn](name, agg_fn(value).over(preceding_rows))
            for name, (agg_fn, value) in aggs.items()
        }
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their rank in the ``place`` column.

    Spark applies the limit in every task before the shuffle, so no single task receives all of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {limit}")


def same_value_condition(column: str) -> str:
    """Return the null-safe SQL condition for runs of equal values in a column."""
    return f"before.{column} <=> first.{column}"


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continue_condition: str,
    head_size: str | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Aggregate to one row per maximal run (gaps and islands).

    Rows with equal ``keys`` and ``order_by`` values must be exact duplicates, and are counted once.

    Returns the keys, the run's ``length`` and four rows as structs: its ``first`` and ``last``, and the
    rows ``before`` and ``after`` it, which are null at the key's boundaries. ``continue_condition`` is a SQL
    predicate on ``before`` and ``first`` that holds when no new run starts. If the SQL expression ``head_size``
    is given, ``head`` lists the first ``order_by`` column for that many of the run's leading rows. Runs shorter
    than ``min_length`` are dropped, except for each key's last run.
    """
    # Only a slice's first and last partial runs can span slices. They share each key's window partition with a
    # null ``_lane``; interior runs are already complete and stay in one window partition per slice.
    partition_clause = f"PARTITION BY {', '.join(keys)}, _lane"
    over_clause = f"OVER ({partition_clause} ORDER BY {SLICE_COLUMN}, _start)"
    starts_run = f"before IS NULL OR NOT ({continue_condition})"
    neighbours = {
        "before": F.expr(f"coalesce(before, lag(last) {over_clause})"),
        "after": F.expr(f"coalesce(after, lead(first) {over_clause})"),
    }
    partial_runs = (
        _runs_per_slice(df, keys, order_by, starts_run, head_size or "1", min_length)
        .withColumn(
            "_lane",
            F.expr(f"IF(before IS NULL OR after IS NULL, NULL, {SLICE_COLUMN})"),
        )
        .withColumns(neighbours)
        .withColumn("_run", F.expr(f"count_if({starts_run}) {over_clause}"))
    )
    aggs = [
        "sum(length) AS length",
        "min(first) AS first",
        "max(last) AS last",
        f"min_by(before, {SLICE_COLUMN}) AS before",
        f"max_by(after, {SLICE_COLUMN}) AS after",
    ]
    if head_size:
        partial_runs = partial_runs.withColumn(
            "_skipped",
            F.expr(
                f"sum(length) OVER ({partition_clause}, _run ORDER BY {SLICE_COLUMN}) - length"
            ),
        )
        head_length = (
            f"CAST(least(length, greatest(({head_size}) - _skipped, 0)) AS INT)"
        )
        aggs.append(
            f"sort_array(flatten(collect_list(slice(head, 1, {head_length})))) AS head"
        )
    merged_runs = (
        partial_runs.groupBy(*keys, "_lane", "_run")
        .agg(*map(F.expr, aggs))
        .drop("_lane", "_run")
    )
    return merged_runs.filter(f"length >= {min_length} OR after IS NULL")


def _runs_per_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    starts_run: str,
    head_size: str,
    min_length: int,
) -> DataFrame:
    """Collect each slice into a sorted array and split it into runs.

    Duplicates are removed before the shuffle, and short interior runs immediately after it.
    """
    value_columns = [
        column
        for column in df.columns
        if column not in (*keys, *order_by, SLICE_COLUMN)
    ]
    is_boundary = f"zip_with(array_prepend(_rows, NULL), _rows, (before, first) -> first IS NULL OR {starts_run})"
    boundaries = (
        f"array_compact(transform({is_boundary}, (is_cut, i) -> IF(is_cut, i, NULL)))"
    )
    partial_runs = f"""zip_with(_cuts, slice(_cuts, 2, size(_cuts)), (i, j) -> IF(
        i = 0 OR j = size(_rows) OR j - i >= {min_length},
        struct(
            i AS _start, j - i AS length,
            get(_rows, i - 1) AS before, _rows[i] AS first, _rows[j - 1] AS last, get(_rows, j) AS after,
            transform(sequence(i, int(least(j, i + ({head_size}))) - 1), k -> _rows[k].{order_by[0]}) AS head
        ),
        NULL
    ))"""
    return (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            F.sort_array(F.collect_set(F.struct(*order_by, *value_columns))).alias(
                "_rows"
            )
        )
        .withColumn("_cuts", F.expr(boundaries))
        .selectExpr(*keys, SLICE_COLUMN, f"inline(array_compact({partial_runs}))")
    )

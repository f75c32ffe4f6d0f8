"""Helpers for adding result columns to documents, using Spark expressions or numpy code run on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Texts are processed in slices of about this size to bound the memory used by intermediate numpy arrays.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
ROW_BYTES = 256
# Each Arrow batch sent to Python has several off-heap copies, and by default each copy can take 64 MB.
ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(6 << 20))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inside a lambda, Spark re-evaluates it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    return (
        unique_column_name(df, f"_{name}")
        if name in map(str.lower, df.columns)
        else name
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once per row regardless of downstream use."""
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct)))


def make_batch_udf(
    schema_ddl: str,
    batch_fn_factory: Callable[[], Callable[..., Sequence]],
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields in ``schema_ddl``.

    Each task calls ``batch_fn_factory`` once. The function it returns receives a slice of every argument as
    Arrow arrays and returns one sequence of values per field.

    Also applies the ``ARROW_BATCH_BYTES`` setting to the active session, unless it is already set.
    """
    conf = SparkSession.active().conf
    conf.set(ARROW_BATCH_BYTES[0], conf.get(*ARROW_BATCH_BYTES))
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            for arguments in slices(
                batch if isinstance(batch, tuple) else [batch], slice_bytes
            ):
                results = zip(batch_fn(*arguments), arrow_fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return F.arrow_udf(apply, schema)


def slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split equal-length columns at row boundaries into slices of about ``slice_bytes``."""
    row_sizes = ROW_BYTES + sum(map(_sizes, columns))
    boundaries = np.flatnonzero(
        np.diff(
            (np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1, append=-1
        )
    )
    for start, end in zip(boundaries[:-1], boundaries[1:]):
        yield [column.slice(start, end - start) for column in columns]


def list_array(sizes: Iterable[int], values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return lengths.fill_null(0).to_numpy().astype(np.int64)

"""Batch and streaming readers for plain Parquet inputs with declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from logkeep.schemas import EVENT_LOG, extend_schema
from logkeep.session import read_with_small_splits


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with exactly the columns in ``schema``."""
    return spark.read.schema(schema).parquet(path)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``folder``, oldest first."""
    options = {"recursiveFileLookup": True} | (
        {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    )
    return read_with_small_splits(
        spark,
        lambda reader: reader.schema(schema).options(**options).parquet(folder),
        stream=True,
    )


def event_log_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log, including undeclared columns, since rules may reference them and rewrites preserve them."""
    schema = _infer_log_schema(spark.read, path)
    return fill_null_strings(
        read_with_small_splits(
            spark, lambda reader: reader.schema(schema).parquet(path)
        )
    )


def read_event_log_stream(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder of log files, with the declared columns plus any others found in the existing files."""
    try:
        schema = _infer_log_schema(
            spark.read.option("recursiveFileLookup", True), folder
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = EVENT_LOG
    return read_stream(spark, folder, schema, bytes_per_batch)


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of a scan's output size in bytes, based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fill_null_strings(event_log: DataFrame) -> DataFrame:
    """Replace null strings with ``''``. Exporters write either for a missing value, but log operators expect ``''``.

    Filling a column prevents predicate pushdown on it, so ``source``, which is never null, is skipped.
    """
    return event_log.fillna(
        "",
        [
            f"`{name}`"
            for name, dtype in event_log.dtypes
            if dtype == "string" and name != "source"
        ],
    )


def _infer_log_schema(reader: DataFrameReader, path: str) -> StructType:
    return extend_schema(EVENT_LOG, reader.parquet(path, mergeSchema=True).schema)

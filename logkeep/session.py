"""Spark session utilities and the shared folder that holds intermediate results."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One micro-batch of the larger streams overflows Spark's default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred folders on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SPLIT_BYTES, _FILE_OPEN_BYTES = 8 << 20, 64 << 10


def get_spark(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with ``SESSION_DEFAULTS`` and any ``overrides``."""
    return (
        SparkSession.builder.appName("logkeep")
        .config(map=SESSION_DEFAULTS | (overrides or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so that later steps and retries see the same data."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and return the result with an aggregate computed in the same pass, as a JSON value."""
    observation_name = uuid.uuid4().hex
    observed = rows.observe(observation_name, aggregate.alias("value"))
    checkpointed = materialize(observed)
    # An Observation object would wait for a listener event, which a busy cluster may drop.
    metrics = observed._jdf.queryExecution().observedMetrics().apply(observation_name)
    return checkpointed, json.loads(metrics.json())["value"]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps as concurrent Spark jobs, waiting for all of them before returning or raising."""
    with timestamps_with_statistics(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def alongside(
    spark: SparkSession, step: Callable[[], Any]
) -> Iterator[Callable[[], Any]]:
    """Run ``step`` in a background thread and yield a function that waits for its result or raises its error."""
    with timestamps_with_statistics(spark), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield future.result
    future.result()


def transform_in_utc(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` in UTC without changing the current session's time zone.

    An expression keeps the time zone of the session that resolved it, so the step is resolved in a cloned session.
    """
    spark = rows.sparkSession
    time_zone_key = "spark.sql.session.timeZone"
    if spark.conf.get(time_zone_key) == "UTC":
        return step(rows)
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(time_zone_key, "UTC")
    return _rebind_to_session(
        step(_rebind_to_session(rows, cloned_session)), spark._jsparkSession
    )


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[Any], DataFrame], stream: bool = False
) -> DataFrame:
    """Call ``read_fn`` with a reader that limits input splits to a few MB, without affecting other scans.

    Log rows are about twenty times larger in memory than in Parquet. Spark's default split size would give one task
    millions of rows, and all of a table's largest files. A scan keeps the limits of the session that created it.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    reader = spark.readStream if stream else spark.read
    conf = cloned_session.sessionState().conf()
    cloned_session.conf().set(
        "spark.sql.files.maxPartitionBytes",
        str(min(conf.filesMaxPartitionBytes(), _SPLIT_BYTES)),
    )
    cloned_session.conf().set(
        "spark.sql.files.openCostInBytes",
        str(min(conf.filesOpenCostInBytes(), _FILE_OPEN_BYTES)),
    )
    reader._jreader = cloned_session.readStream() if stream else cloned_session.read()
    return _rebind_to_session(read_fn(reader), spark._jsparkSession)


@contextmanager
def timestamps_with_statistics(spark: SparkSession) -> Iterator[None]:
    """Temporarily write Parquet timestamps as INT64; the default INT96 has no statistics for predicate pushdown."""
    config_key = "spark.sql.parquet.outputTimestampType"
    timestamp_type = "TIMESTAMP_MICROS"
    with ExitStack() as stack:
        if (previous_type := spark.conf.get(config_key)) != timestamp_type:
            stack.callback(spark.conf.set, config_key, previous_type)
            spark.conf.set(config_key, timestamp_type)
        yield


def _rebind_to_session(df: DataFrame, jvm_session: Any) -> DataFrame:
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(jvm_session, plan), spark
    )


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="logkeep-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder

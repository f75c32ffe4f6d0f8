from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from logkeep.sources.hadoop import HadoopFolder
from logkeep.sources.store import Store
from logkeep.sources.table import SOURCE_BUCKETS, MicroBatch, ConcurrentWriteError
from tests.support import sorted_column_values, event, make_df, session_settings, values


@pytest.fixture
def open_log(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a store")).event_log


def test_missing_table_reads_as_empty_and_create_preserves_rows(spark, open_log):
    assert not open_log().exists() and open_log().read().count() == 0
    open_log().create()
    assert open_log().exists()
    open_log().append(make_df(spark, [event(1)]))
    open_log().create()
    assert sorted_column_values(open_log().read(), "id") == [1]


def test_failed_write_leaves_table_unchanged(spark, open_log):
    def fail_validation(_):
        raise ValueError("not good enough")

    open_log().append(make_df(spark, [event(1)]))
    with pytest.raises(ValueError, match="not good enough"):
        open_log().replace(make_df(spark, [event(2)]), check=fail_validation)
    assert sorted_column_values(open_log().read(), "id") == [1]


def test_micro_batch_append_is_idempotent(spark, open_log):
    for batch_id, event_id in [(0, 1), (1, 2), (1, 3)]:
        stored_df = open_log().append(
            make_df(spark, [event(event_id)]), MicroBatch("stream", batch_id)
        )
    assert sorted_column_values(stored_df, "id") == [2]
    open_log().append(make_df(spark, [event(4)]), MicroBatch("other stream", 0))
    assert sorted_column_values(open_log().read(), "id") == [1, 2, 4]


def test_concurrent_appends_do_not_conflict(spark, open_log):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda event_id: open_log().append(make_df(spark, [event(event_id)])),
                range(8),
            )
        )
    assert sorted_column_values(open_log().read(), "id") == list(range(8))


def test_only_one_concurrent_writer_creates_each_file(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(
                lambda writer_id: folder.create_text(
                    f"commits/{writer_id // 8}", str(writer_id)
                ),
                range(64),
            )
        )
    successful_writers = [writer_id for writer_id in range(64) if created[writer_id]]
    assert [
        int(folder.read_text(f"commits/{version}")) for version in range(8)
    ] == successful_writers


def test_replace_preserves_concurrent_append_but_conflicts_with_concurrent_replace(
    spark, open_log
):
    open_log().append(make_df(spark, [event(1)]))
    base_snapshot = open_log().snapshot()
    open_log().append(make_df(spark, [event(2)]))
    open_log().replace(make_df(spark, [event(3)]), base_snapshot.folders)
    with pytest.raises(ConcurrentWriteError):
        open_log().replace(make_df(spark, [event(4)]), base_snapshot.folders)
    assert sorted_column_values(open_log().read(), "id") == [2, 3]


def test_rewrite_retries_on_write_conflict(spark, open_log):
    open_log().append(make_df(spark, [event(1)]))
    conflicting_writes = [lambda: open_log().replace(make_df(spark, [event(10)]))]

    def increment_ids(df):
        if conflicting_writes:
            conflicting_writes.pop()()
        return df.withColumn("id", F.col("id") + 1)

    open_log().rewrite(increment_ids)
    assert sorted_column_values(open_log().read(), "id") == [11]


def test_snapshot_remains_readable_after_replace(spark, open_log):
    table = open_log()
    table.append(make_df(spark, [event(1)]))
    snapshot_df = open_log().read()
    for event_id in (2, 3):
        table.replace(make_df(spark, [event(event_id)]))
    assert sorted_column_values(snapshot_df, "id") == [1]


def test_first_commit_determines_bucket_count(spark, open_log):
    events_df = make_df(spark, [event(1, source=f"shop {i}") for i in range(40)])
    with session_settings(spark, {SOURCE_BUCKETS[0]: "2"}):
        open_log().append(events_df)
    open_log().append(events_df)
    assert set(sorted_column_values(open_log().snapshot().scan, "by_bucket")) == {0, 1}


def test_bucket_count_scales_with_expected_size_and_is_fixed_at_creation(open_log):
    open_log().create(expected_bytes=10 << 30)
    open_log().create(expected_bytes=1)
    assert open_log().snapshot().buckets == 40


def test_append_evolves_schema_with_new_columns(spark, open_log):
    open_log().append(make_df(spark, [event(1)]))
    open_log().append(make_df(spark, [event(2)]).withColumn("port", F.lit(80)))
    assert values(open_log().read(), "id", "port") == {(1, None): 1, (2, 80): 1}


def test_read_distributes_largest_files_across_partitions(spark, open_log):
    rows_per_day = [(day, 40_000 if day > 27 else 1) for day in range(1, 31)]
    rows = [
        event(row_count, f"{day:02} 10:00", file_name=f"202401{day:02}000000.lgp")
        for day, row_count in rows_per_day
    ]
    events_df = make_df(spark, rows).withColumn(
        "id", F.explode(F.sequence(F.lit(1), "id"))
    )
    open_log().append(events_df.withColumn("remark", F.md5(F.col("id").cast("string"))))
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows_per_partition = values(open_log().read().select(F.spark_partition_id()))
    assert (
        rows_per_partition.total() == 120_027
        and max(rows_per_partition.values()) < 120_000
    )
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )

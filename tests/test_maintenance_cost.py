"""Tests that maintenance writes only retained data and does minimal work on unaffected rows and files."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logkeep import schemas
from logkeep.operators.retention import Purge
from logkeep.operators.rules import RuleSet
from logkeep.sources.store import SEGMENT_DAY, Store
from logkeep.sources.table import Table
from tests.support import event, make_df, values, write_tables

OLD = "20231201000000.lgp"
CUTOFF = "20240110230000.lgp"
NEW = "20240116000000.lgp"


def make_store(spark, base_dir, log_rows):
    write_tables(base_dir / "plain", event_log=log_rows)
    store = Store(spark, str(base_dir / "store"))
    store.event_log.start_from(str(base_dir / "plain/event_log.parquet"))
    return store


def make_shop_purge(spark):
    rules_df = make_df(
        spark,
        [{"rule_id": 1, "source": "shop", "predicate": "remark = 'noise'"}],
        schemas.PURGE_RULES,
    )
    cutoffs_df = spark.sql(f"SELECT 'shop' AS source, '{CUTOFF}' AS cutoff")
    return Purge(cutoffs_df, RuleSet(rules_df, schemas.EVENT_LOG), [date(2024, 1, 15)])


def test_partitions_by_file_name_date_when_close_to_event_time(spark, tmp_path):
    expected_days = {
        "20240115000000.lgp": date(2024, 1, 15),
        NEW: date(2024, 1, 16),
        OLD: None,
        "2024011": None,
        "": None,
    }
    segment_day = (
        Store(spark, str(tmp_path)).event_log.snapshot().partitions[SEGMENT_DAY]
    )
    log_df = make_df(spark, [event(1, file_name=name) for name in expected_days])
    assert dict(log_df.select("file_name", segment_day).collect()) == expected_days

"""Shared row builders and comparison helpers for tests. All names and identities are synthetic."""

import os
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from logkeep import schemas
from logkeep.functions.events import CHANGE, LOGIN
from logkeep.queries.expected import load_expected_sql

SCHEMAS = {
    "event_log": schemas.EVENT_LOG,
    "change_history": schemas.CHANGE_HISTORY,
    "export_lines": schemas.EXPORT_LINES,
    "segment_files": schemas.SEGMENT_FILES,
    "backup_archives": schemas.BACKUP_ARCHIVES,
    "probes": schemas.PROBES,
    "source_settings": schemas.SOURCE_SETTINGS,
    "purge_rules": schemas.PURGE_RULES,
}


def at(day_and_time):
    """Parse a UTC timestamp in January 2024, e.g. ``at("15 10:00")``."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


NOW = at("16 03:00")


def event(event_id, time="15 10:00", **values):
    empty_strings = {
        field.name: ""
        for field in schemas.EVENT_LOG
        if field.dataType == schemas.STRING
    }
    defaults = {
        "id": event_id,
        "source": "shop",
        "event_time": at(time),
        "user_name": "clerk",
        "connection_id": 0,
        "session_id": 0,
        "file_name": "20240115000000.lgp",
        "ingested_at": at(time),
    }
    return empty_strings | defaults | values


def make_change(event_id, time="15 10:00", **values):
    return event(
        event_id, time, **{"event": CHANGE, "data_presentation": "order 1"} | values
    )


def make_login(identity, time="15 09:00", **values):
    return event(0, time, event=LOGIN, data=identity, **values)


def make_probe(offset_minutes, status=200, latest="15 09:00"):
    """Build a probe row ``offset_minutes`` after 23:55 on January 15, so a series crosses hour and day boundaries."""
    probe_time = at("15 23:55") + timedelta(seconds=int(offset_minutes * 60 + 0.5))
    return {
        "source": "shop",
        "probe_time": probe_time,
        "status": status,
        "latest_event_time": at(latest),
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.EVENT_LOG):
    """Build a DataFrame from dictionaries, treating missing keys as null and timestamps as UTC."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_records(data):
    """Convert a DataFrame or Arrow table to dictionaries with values normalized for comparison."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def values(rows, *columns):
    """Return the given columns of a DataFrame or list of dictionaries as a multiset of tuples."""
    rows = rows if isinstance(rows, list) else to_records(rows)
    return Counter(
        tuple(_plain(row[column]) for column in columns or row) for row in rows
    )


def sorted_column_values(rows, name):
    return sorted(value for (value,) in values(rows, name).elements())


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                tuple(row[name] for name in columns)
                if len(columns) > 1
                else row[columns[0]]
            )
        ].append(row)
    return groups


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, list) else value


class InputTables:
    """A directory of Parquet input tables, exposed as DuckDB views or lists of dictionaries."""

    def __init__(self, folder: Path):
        self.folder = folder

    @cached_property
    def duckdb(self):
        connection = duckdb.connect()
        for name in SCHEMAS:
            connection.read_parquet(str(self.folder / f"{name}.parquet")).create_view(
                name
            )
        return connection

    def expected(self, query):
        """Run the query's reference SQL in DuckDB and return the expected rows."""
        return to_records(self.duckdb.sql(load_expected_sql(query)).to_arrow_table())

    @cache
    def __getitem__(self, name):
        return to_records(pq.read_table(self.folder / f"{name}.parquet"))

    @cached_property
    def log(self):
        """The event log rows, with nulls in string columns replaced by ``''``."""
        string_columns = [
            field.name
            for field in schemas.EVENT_LOG
            if field.dataType == schemas.STRING
        ]
        return [
            row | {name: row[name] or "" for name in string_columns}
            for row in self["event_log"]
        ]


def load_sample_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}.",
            pytrace=False,
        )
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(folder, **rows_by_table):
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return InputTables(folder)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""A small test harness for interrupting, restarting and concurrently running jobs."""

import json
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from logkeep.plans.archive import StorageLocations
from logkeep.plans.maintenance import MaintenancePolicy
from logkeep.sources.table import Table
from tests.support import NOW, make_change

# The noise row is the only row with the maximum file name, so purging it moves the log's watermark back.
LOG = [
    make_change(1, "10 10:00", file_name="20240110000000.lgp"),
    make_change(2, "14 10:00", file_name="20240114000000.lgp"),
    make_change(3, remark="noise"),
]
FILES = ["1Cv8.lgf", *(f"202401{day}000000.lgp" for day in (10, 14, 15, 16))]


class SimulatedCrash(Exception):
    pass


def make_export_line(line_id, offset_minutes, event_id, **fields):
    text = json.dumps({"Id": event_id, "DateTime": "2024-01-16 02:00:00", **fields})
    return {
        "line_id": line_id,
        "source": "shop",
        "received_at": NOW + timedelta(minutes=offset_minutes),
        "line_text": text,
    }

"""Generators for small random tables with many ties, boundary values and malformed records.

All names, identities, and corrupt text and files are synthetic test data.
"""

import io
import json
import random
import zipfile
from datetime import datetime, timedelta

from logkeep.functions.events import CHANGE, COMMIT, LOGIN, ROLLBACK, SESSION_END
from logkeep.schemas import CHANGE_HISTORY
from tests.support import NOW, at

SOURCES = [
    "hub",
    "hub",
    "hub",
    "hub_2",
    "склад 1%",
    "_plain",
    "no_depth",
    "odd_border",
    "unset",
]
SETTINGS = [
    ("hub", "host-a", "db", 3, 0, 60, 2),
    ("hub_2", "host-a", "db", 1, -18_000, 0, 0),
    ("склад 1%", "host-a", "", None, 108_000, 1, -1),
    ("_plain", "host-b", "db", 36_500, None, 2**31 - 1, 2**31 - 1),
    ("no_depth", None, "db", 0, -(2**31), -5, 2**31 - 1),
    ("odd_border", "", None, 2, 86_399, None, None),
    ("only_settings", "host-b", "other", -1, -86_400, 5, 1),
]
PREDICATES = [
    None,
    "",
    "  ",
    "event = 'x' AND",
    "no_such_column = 1",
    "no_such_function(event)",
    "metadata = '' AND event IN ('Транзакция.Начало', 'Транзакция.Фиксация')",
    "severity = 'note' OR computer = ''",
    "NOT (transaction_id > 3)",
    "id % 5 = 0",
    "id % 10 = 0",
    "user_name = '' AND event LIKE 'Сеанс.%'",
    "length(remark) > 2",
    "false",
]
INVALID_FILE_NAMES = [
    None,
    "",
    "1Cv8.lgf",
    "20231301000000.lgp",
    "20240105000000.old.lgp",
    "20240110000000.LGP",
]
UNUSUAL_FILE_NAMES = [
    "202401111000.lgp",
    "20240112230059.lgx",
    "20240113230000.lgp",
    "20240113225959.lgp~",
]
USERS = [None, "", "clerk", "clerk", "Clerk", "clerk ", "Ёж", "a/b", "\U0001f600", "～"]
IDENTITIES = [None, "", " ", "ORG\\one", "org\\ONE ", "ORG\\two", "ORG\\три"]
TITLES = [
    None,
    "",
    " ",
    "order",
    "order",
    "order",
    "СЧЁТ №1",
    'a "b"\nДоговор срочно',
    "\U0001f600",
    "～",
]
EVENTS = [
    CHANGE,
    CHANGE,
    CHANGE,
    LOGIN,
    COMMIT,
    ROLLBACK,
    SESSION_END,
    "Транзакция.Начало",
    CHANGE + " ",
    "",
    None,
]


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _generate_timestamp(rng):
    day = at("16 00:00") - timedelta(
        rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 15, 16, 25, 31])
    )
    return day + timedelta(
        seconds=rng.choice(
            [0, 0, 1, 599, 600, 3600, 86_000, 86_399, rng.randrange(86_400)]
        )
    )


def _generate_event(rng):
    event_time = _generate_timestamp(rng)
    edge_case_name = rng.choice(INVALID_FILE_NAMES + UNUSUAL_FILE_NAMES)
    return {
        "id": rng.choice([-3, 16_380, 2**40]) + rng.randrange(-20, 60),
        "source": rng.choice(SOURCES),
        "event_time": event_time,
        "user_name": rng.choice(USERS),
        "computer": rng.choice([None, "", "pc-1", "pc-2"]),
        "application": rng.choice([None, "client"]),
        "connection_id": rng.randrange(3),
        "event": rng.choice(EVENTS),
        "metadata": rng.choice([None, "", "Документ", "Справочник"]),
        "data": rng.choice(IDENTITIES),
        "data_presentation": rng.choice(TITLES),
        "session_id": rng.randrange(12),
        "file_name": (
            edge_case_name
            if rng.random() < 0.15
            else f"{min(event_time, at('15 23:00')):%Y%m%d%H}0000.lgp"
        ),
        "severity": rng.choice([None, "info", "note", "error"]),
        "transaction_id": rng.choice([None, rng.randrange(40)]),
        "remark": rng.choice([None, "", "ёжик"]),
        "ingested_at": event_time
        + timedelta(seconds=rng.choice([-5, 0, 0, 1, 3600, 90_000])),
    }


def _generate_event_log(rng):
    rows = [_generate_event(rng) for _ in range(1500)]
    rows += [
        row | {"ingested_at": row["ingested_at"] + timedelta(rng.randrange(2))}
        for row in rng.sample(rows, 100)
    ]
    rows += [row | {"remark": "revised"} for row in rng.sample(rows, 50)]
    rows += [
        next(row for row in rows if row["event"] == CHANGE and row["data_presentation"])
    ] * 15
    rows.append(
        _generate_event(rng) | {"source": "odd_border", "file_name": "copy.lgp"}
    )
    return rng.sample(rows, len(rows))


def _generate_change_history(rng, log_rows):
    changes = [
        row
        for row in log_rows
        if row["event"] == CHANGE
        and (len(row["source"]) + row["event_time"].day) % 3
        and rng.random() < 0.8
    ]
    burst_start = datetime(2023, 10, 31, 23, 56)
    changes += [
        changes[0]
        | {
            "id": event_id,
            "event_time": burst_start + timedelta(seconds=event_id // 2 * 20),
        }
        for event_id in range(80)
    ]
    changes.append(changes[0] | {"source": "only_history"})
    rows = [
        row | {"user_ad": identity}
        for row in changes
        for identity in rng.choices(IDENTITIES, k=rng.randint(1, 3))
    ]
    return [
        {name: "" if row[name] is None else row[name] for name in CHANGE_HISTORY.names}
        for row in rows
    ]


def _generate_segment_files(rng):
    files = []
    for source in dict.fromkeys([*SOURCES, "only_files"]):
        stems = [
            "20240113230000",
            "20240114000000",
            "20240115220000",
            "20240115230000",
            "20240116010000",
        ]
        names = [
            f"{stem}.{suffix}"
            for stem in stems
            for suffix in ("lgp", "lgx")
            if rng.random() < 0.8
        ]
        names += [
            *rng.sample(INVALID_FILE_NAMES[3:] + UNUSUAL_FILE_NAMES[:2], 3),
            ".hidden",
            "_notes.gz",
        ]
        names += [] if source == "hub_2" else ["1Cv8.lgf"]
        files += [
            {
                "source": source,
                "file_name": name,
                "modified_at": NOW,
                "content": rng.randbytes(rng.choice([0, 9, 900])),
            }
            for name in names
        ]
    return files


def _generate_backup_archives(rng, files):
    contents = {(file["source"], file["file_name"]): file["content"] for file in files}
    archives = [
        {
            "archive_name": "stray.zip",
            "source": "hub",
            "content": make_zip({"stray.lgp": b"", "1Cv8.lgf": b""}),
        }
    ]
    for source, name in contents:
        if not name.endswith(".lgp") or rng.random() < 0.15:
            continue
        sidecar = name[:-1] + "x"
        members = {
            name: contents[source, name],
            "1Cv8.lgf": rng.randbytes(4),
            "../outside.lgp": b"x",
        }
        members |= (
            {sidecar: contents[source, sidecar]}
            if (source, sidecar) in contents
            else {}
        )
        complete_zip = make_zip(members)
        incomplete_zips = [
            make_zip({key: value for key, value in members.items() if key != omitted})
            for omitted in members
        ]
        corrupt_zips = [
            b"",
            complete_zip[:-30],
            complete_zip[:50] + b"\xff\x00" + complete_zip[52:],
            make_zip(members | {name: b"older"}),
        ]
        content = (
            complete_zip
            if rng.random() < 0.4
            else rng.choice(incomplete_zips + corrupt_zips)
        )
        archives.append(
            {
                "archive_name": f"{source}_{name[:-4]}.zip",
                "source": source,
                "content": content,
            }
        )
    return [
        archive | {"stored_at": NOW - timedelta(rng.randrange(2))}
        for archive in archives
    ]


def _generate_probes(rng):
    rows = []
    for source in dict.fromkeys([*SOURCES, "only_probes"]):
        probe_time = at("15 21:30")
        status = rng.choice([200, None])
        latest_event_time = None
        max_file_name = None
        while probe_time <= NOW - timedelta(minutes=20 * (source == "unset")):
            if rng.random() < (0.03 if status == 200 else 0.3):
                status = rng.choice([200, 200, 500, 503, None])
            if rng.random() < 0.12 and not (
                source.startswith("hub") and probe_time > at("16 00:40")
            ):
                latest_event_time = rng.choice(
                    [
                        None,
                        datetime(1970, 1, 1),
                        probe_time,
                        probe_time - timedelta(hours=5),
                    ]
                )
            if rng.random() < 0.03:
                max_file_name = rng.choice(
                    [
                        None,
                        "\n",
                        "copy.lgp\n",
                        "20240114000000.lgp\n",
                        f"{probe_time:%Y%m%d%H}0000.lgp\n",
                    ]
                )
            row = {
                "source": source,
                "probe_time": probe_time,
                "status": status,
                "latest_event_time": latest_event_time,
            }
            rows += [row | {"max_file_name": max_file_name}] * rng.choice([1, 1, 1, 2])
            probe_time += timedelta(
                seconds=(
                    4000
                    if rng.random() < 0.003
                    else rng.choice([1, 1, 30, 59, 60, 60, 61, 121])
                )
            )
    return rng.sample(rows, len(rows))

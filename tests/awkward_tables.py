"""Small versions of all the dataset's tables, with edge-case values and heavily skewed keys.

Every row here, including the malformed CSV lines and invalid fields, is synthetic test data.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tieout.plans.dataset import KEY, LINE, PAYMENT_KEY, PAYMENT_VALUES, VALUES

START = datetime(2025, 3, 3, tzinfo=UTC)
SKEWED_KEY = (1, "HOT", 0)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_KEY_FIELDS = {"account_id": _LONG, "doc_ref": _TEXT, "line_no": _INT}
_SOURCE_COPY_FIELDS = {
    "status": _TEXT,
    "quantity": _INT,
    "amount": pa.decimal128(18, 2),
}
_VALUE_FIELDS = {"title": _TEXT, **_SOURCE_COPY_FIELDS, "due_date": pa.date32()}
_SNAPSHOT_FIELDS = {
    **_KEY_FIELDS,
    **_VALUE_FIELDS,
    "fx_rate": pa.float64(),
    "note": _TEXT,
    "updated_at": _TIME,
}
SCHEMAS = {
    "snapshot_old": _SNAPSHOT_FIELDS
    | {"revision": _INT, "discount": pa.decimal128(5, 2), "cost_center": _INT}
    | {"owner_team": _TEXT, "print_queue": _TEXT},
    "snapshot_new": _SNAPSHOT_FIELDS
    | {"revision": _LONG, "discount": pa.decimal128(7, 4), "cost_center": _TEXT}
    | {"channel": _TEXT, "team_name": _TEXT},
    "export_old": dict.fromkeys([*LINE, "note"], _TEXT),
    "export_new": dict.fromkeys([*reversed(LINE), "channel", "note"], _TEXT),
    "csv_lines": {
        "file_name": _TEXT,
        "side": _TEXT,
        "line_number": _LONG,
        "line_text": _TEXT,
    },
    "source_copies": {
        **_KEY_FIELDS,
        "source_name": _TEXT,
        **_SOURCE_COPY_FIELDS,
        "seen_at": _TIME,
    },
    "daily_snapshots": {**_KEY_FIELDS, "snapshot_date": pa.date32()}
    | {"status": _TEXT, "amount": _SOURCE_COPY_FIELDS["amount"]},
    "change_feed": {"change_id": _LONG, **_KEY_FIELDS, "op": _TEXT, **_VALUE_FIELDS}
    | {"changed_at": _TIME, "logged_at": _TIME},
    "ref_renames": {"rename_id": _LONG, "account_id": _LONG}
    | {"old_ref": _TEXT, "new_ref": _TEXT, "renamed_at": _TIME},
    "form_snapshots": {"form_id": _LONG, "side": _TEXT}
    | {f"f{i:03d}": _TEXT if i <= 60 else _LONG for i in range(1, 121)},
    "review_queue": {"review_id": _LONG, "account_id": _LONG}
    | dict.fromkeys(["column_name", "old_value", "new_value", "verdict"], _TEXT),
    "compare_specs": {"spec_id": _LONG}
    | dict.fromkeys(["key_columns", "value_columns"], pa.list_(_TEXT)),
    "rebilled_lines": {**_KEY_FIELDS, "side": _TEXT, **_VALUE_FIELDS},
    "payments_old": dict.fromkeys([*PAYMENT_KEY, *PAYMENT_VALUES], _TEXT),
    "payments_new": dict.fromkeys([*reversed(PAYMENT_VALUES), *PAYMENT_KEY], _TEXT),
}

_VALUE_POOLS = {
    "account_id": [1, 1, 1, 2, -3, 0, 2**63 - 1, None],
    "doc_ref": [
        "A",
        "a",
        " A ",
        "AB",
        "BA",
        "ABC",
        "Aé",
        "A📎",
        "",
        "A, 1",
        "1",
        "NA",
        None,
    ],
    "line_no": [1, 2, 10, 0, None],
    "title": [
        "Café",
        "Café",
        "CAFÉ",
        "Caf",
        " Café\t",
        "a,b",
        'say "hi"',
        "a\\",
        "a\r\nb",
    ]
    + ["x\ny", "📎", "￿", "", " ", "NA", "7", "007", None],
    "status": ["draft", "sent", "SENT", "sent ", "", None],
    "quantity": [0, 1, 9, 10, -5, 2**31 - 1, -(2**31), None],
    "amount": [
        *map(Decimal, "0.00 0.01 0.02 -0.01 9.50 10.50 12345678.90".split()),
        None,
    ]
    + [Decimal("9999999999999999.99"), Decimal("-9999999999999999.99")],
    "due_date": [
        date(2025, 3, 1),
        date(2025, 3, 8),
        date(1, 1, 1),
        date(9999, 12, 31),
        None,
    ],
    "fx_rate": [
        1.0,
        1.0 + 1e-12,
        1.1,
        0.0,
        -0.0,
        *map(float, ["nan", "inf", "-inf"]),
        None,
    ],
    "note": ["a b c d", "a  b\tc d", "b a d c e", "A b c", "", " ", None, None],
    "updated_at": [START + timedelta(seconds=offset) for offset in (0, 2, 2.000001, 60)]
    + [None],
    "revision": [1, 2, None],
    "discount": [Decimal("2.50"), Decimal("0.00"), None],
    "cost_center": [120, 7, None],
    "owner_team": ["red", "blue", None],
    "print_queue": ["main", "red", None],
}
_NEW_VALUE_POOLS = {
    "revision": [1, 2, 2**40, None],
    "discount": [Decimal("2.5000"), Decimal("2.5001"), Decimal("0.0000"), None],
    "cost_center": ["120", "0120", "CC-120", "7", None],
    "channel": ["web", "main", None],
    "team_name": ["red", "blue", None],
}
_EDGE_CASE_FIELDS = {
    "account_id": ["", "01", "1.0", "-0", "9999999999999999999"],
    "line_no": ["", "01", "2.000", "1.5"],
    "quantity": ["NA", "#N/A", "007", "7.0", "-0.0", "2147483648", "7.000000001"],
    "amount": ["", "10.5", "10.5000", "10.505", "-0.00", "100", "10000000000000000"],
    "due_date": [
        "NULL",
        "01/03/2025",
        "2025-02-30",
        "0000-01-01",
        "2025-3-1",
        "2025-03-01\n",
    ],
    "title": ["1e3", "7\n", " 7", "+7", ".5", "5.", "12345678901234567890", "٣"],
}


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every dataset table to ``folder``; those missing from ``tables`` are written empty."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    old, new = _generate_snapshots(rng)
    return {
        "snapshot_old": old,
        "snapshot_new": new,
        "export_old": _generate_export(rng, old),
        "export_new": [*_generate_export(rng, new), {}],
        "csv_lines": _generate_csv_lines(rng),
        "source_copies": _generate_source_copies(rng),
        "daily_snapshots": _generate_daily_snapshots(rng),
        "change_feed": _generate_change_feed(rng, old),
        "ref_renames": _generate_renames(rng),
        "form_snapshots": _generate_forms(rng),
        "review_queue": _generate_review_queue(rng),
        "compare_specs": _generate_compare_specs(),
        "rebilled_lines": _generate_rebilled_lines(rng),
        "payments_old": _generate_payments(rng),
        "payments_new": [
            *_generate_payments(rng),
            {"approved": "yes", "batch_code": "1e-19"},
        ],
    }


def _row(rng: random.Random, **overrides) -> dict:
    return {name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()} | overrides


def _generate_keyed_row(rng: random.Random, key: tuple, **overrides) -> dict:
    return _row(rng, **dict(zip(KEY, key)), **overrides)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_snapshots(rng: random.Random) -> tuple[list[dict], list[dict]]:
    null_values = dict.fromkeys(VALUES)
    old = [_row(rng) for _ in range(120)] + [_row(rng, **null_values) for _ in range(8)]
    new = []
    for row in old:
        other, name = _row(rng), rng.choice(list(_VALUE_POOLS))
        edits = [
            {},
            {},
            {name: other[name]},
            {n: other[n] for n in VALUES},
            null_values,
            other,
        ]
        new.append(row | rng.choice(edits))
    for i in range(40):
        shared_values = {"title": rng.choice(["x", "y"]), "due_date": date(2025, 1, 1)}
        for snapshot, prefix in (
            (old, "old"),
            (new, rng.choice(["new", "OLD", "olé", "ol"])),
        ):
            amount = Decimal(rng.randrange(12))
            snapshot.append(
                _generate_keyed_row(
                    rng, (2, f"{prefix}{i}", 1), amount=amount, **shared_values
                )
            )
    for snapshot, unmatched_key in ((old, (1, "GONE", 0)), (new, (1, "UNASSIGNED", 0))):
        for key, num_rows in (
            (SKEWED_KEY, 40),
            (unmatched_key, 12),
            ((None, None, None), 6),
            ((1, None, 0), 5),
        ):
            snapshot += [_generate_keyed_row(rng, key) for _ in range(num_rows)]
        snapshot += [old[0]] * rng.randint(4, 9)
    new = [
        row | {name: rng.choice(pool) for name, pool in _NEW_VALUE_POOLS.items()}
        for row in new
    ]
    return _add_duplicates(rng, old), _add_duplicates(rng, new)


def _generate_export(rng: random.Random, rows: list[dict]) -> list[dict]:
    def format_field(name: str, value) -> str | None:
        if name in _EDGE_CASE_FIELDS and rng.random() < 0.15:
            return rng.choice(_EDGE_CASE_FIELDS[name])
        return None if value is None else str(value)

    return [
        {name: format_field(name, value) for name, value in row.items()} for row in rows
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def generate_line(columns=LINE) -> str:
        row = _row(rng, account_id=rng.choice([1, 1, None]), line_no=1)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            row.get(name) for name in columns
        )
        return buffer.getvalue().replace("\n", " ").replace("\r", " ")

    header = ",".join(LINE)
    body = [generate_line() for _ in range(30)]
    malformed = [
        "",
        header,
        "1,A,1",
        f"{body[0]},more",
        '1,A,1,a"b,s,1,1,d',
        '1,A,1,"open,s,1,1,d',
    ]
    malformed += [
        '1,A,1,"a"b,s,1,1,d',
        ",,,,,,,",
        '"","""",1,"a,""b""",s\\,1,1,""',
        '"',
        " ",
    ]
    reordered_columns = ["channel", *reversed(LINE)]
    common_files = {
        "same.csv": [header, *body[:5]],
        "header_only.csv": [header],
        "lacks_column.csv": [",".join(LINE[1:]), "", generate_line(LINE[1:])],
        "named_twice.csv": [f"{header},title", f"{body[0]},x"],
        "badly_quoted.csv": [f'{header},"x', body[0]],
        "upper_case.csv": [header.upper(), body[0]],
    }
    files_by_side = {
        "old": common_files
        | {
            "reordered.csv": [header, *body[5:9]],
            "changed.csv": [header, *body, *malformed],
        }
        | {name: [header, *body[9:12]] for name in ("gone_b.csv", "gone_a.csv")},
        "new": common_files
        | {
            "reordered.csv": [header, *reversed(body[5:9])],
            "moved.csv": [header, *body[9:12]],
        }
        | {"changed.csv": [f"﻿{header}", *body[3:], body[3], *malformed]}
        | {"shuffled.csv": [header, *reversed(body[9:12])]}
        | {
            "other.csv": [
                ",".join(f'"{name}"' for name in reordered_columns),
                generate_line(reordered_columns),
            ]
        },
    }
    lines = [("headless.csv", "old", 2, body[0])]
    for side, files in files_by_side.items():
        # The new side's line numbers have wide gaps.
        step = 1 if side == "old" else 1500
        for name, texts in files.items():
            lines += [
                (name, side, 1 + index * step, text) for index, text in enumerate(texts)
            ]
    return [dict(zip(SCHEMAS["csv_lines"], line)) for line in lines]


def _generate_source_copies(rng: random.Random) -> list[dict]:
    rows = [
        _generate_keyed_row(rng, (9, "ALONE", 1), source_name="Zulu", seen_at=START)
    ]
    rows.append(
        _generate_keyed_row(rng, (None, "A", 1), source_name="keyless", seen_at=START)
    )
    for base_row in [_row(rng) for _ in range(50)] + [
        _generate_keyed_row(rng, SKEWED_KEY) for _ in range(12)
    ]:
        for source in rng.sample(
            ["ledger", "billing", "crm", "archive", "é"], rng.randint(1, 5)
        ):
            overrides = {
                name: rng.choice(_VALUE_POOLS[name])
                for name in _SOURCE_COPY_FIELDS
                if rng.random() < 0.4
            }
            seen_at = START + timedelta(
                seconds=rng.choice([0, 60, 3600, 3600.000001, 7260])
            )
            rows.append(
                base_row | overrides | {"source_name": source, "seen_at": seen_at}
            )
    return _add_duplicates(rng, rows)


def _generate_daily_snapshots(rng: random.Random) -> list[dict]:
    days = [date(2025, 3, day) for day in (3, 4, 5, 7, 10, 11, 14)]
    rows = []
    for row in [_row(rng) for _ in range(60)]:
        for day in days:
            if rng.random() < (0.95 if day == days[4] else 0.1):
                row = row | {
                    name: rng.choice(_VALUE_POOLS[name])
                    for name in ("status", "amount")
                }
            if rng.random() < 0.95:
                rows.append(row | {"snapshot_date": day})
    rows += [
        _generate_keyed_row(rng, SKEWED_KEY, snapshot_date=rng.choice(days))
        for _ in range(60)
    ]
    return _add_duplicates(rng, rows)


def _generate_change_feed(rng: random.Random, old: list[dict]) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(1000), 150):
        existing = rng.choice(old)
        row = rng.choice(
            [
                existing,
                _row(rng),
                _generate_keyed_row(rng, tuple(existing[name] for name in KEY)),
            ]
        )
        changed_at = START + timedelta(minutes=rng.choice([-1, 0, 30, 59.99, 60, 200]))
        delay = timedelta(seconds=rng.choice([0, 3600, 3600.001, 200_000]))
        op = rng.choice(["upsert", "upsert", "delete", "DELETE"])
        rows.append(row | {"change_id": change_id, "op": op})
        rows[-1] |= {"changed_at": changed_at, "logged_at": changed_at + delay}
    return _add_duplicates(rng, rows)


def _generate_renames(rng: random.Random) -> list[dict]:
    refs = _VALUE_POOLS["doc_ref"]
    renames = [
        (rng.choice([1, 0, None]), rng.choice(refs), rng.choice(refs))
        for _ in range(30)
    ]
    renames += [(2, f"old{step}", f"old{step + 1}") for step in range(17)] + [
        (2, "old17", "A")
    ]
    renames += [(2, "old20", "old21"), (2, "old21", "old22"), (2, "old22", "old21")]
    renames += [(2, f"old{i}", f"new{i}") for i in range(25, 40)]
    return [
        dict(
            zip(
                SCHEMAS["ref_renames"],
                (rename_id, *rename, START + timedelta(rng.randrange(2))),
            )
        )
        for rename_id, rename in enumerate(renames)
    ]


def _generate_forms(rng: random.Random) -> list[dict]:
    pools = {_TEXT: ["", "a", "A", *[None] * 20], _LONG: [0, -1, 10**18, *[None] * 20]}
    return [
        {
            name: rng.choice(pools[dtype])
            for name, dtype in SCHEMAS["form_snapshots"].items()
        }
        | {
            "form_id": rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
            "side": rng.choice(["old", "new"]),
        }
        for _ in range(24)
    ]


def _generate_review_queue(rng: random.Random) -> list[dict]:
    values = [
        value for pool in _EDGE_CASE_FIELDS.values() for value in pool
    ] + _VALUE_POOLS["title"]
    return [
        {
            "review_id": i - 20,
            "column_name": rng.choice(VALUES),
            "old_value": rng.choice(values),
            "new_value": rng.choice(values),
            "verdict": rng.choice(["defect", "harmless", "unsure", None]),
        }
        for i in range(150)
    ]


def _generate_compare_specs() -> list[dict]:
    specs = [
        (list(KEY), list(VALUES)),
        (["status"], ["note", "account_id"]),
        (None, None),
        (["doc_ref"], []),
        (["doc_ref", None], ["title", "title"]),
        (["Doc_Ref"], ["title"]),
        (["doc_ref"], ["channel"]),
        (["doc_ref"], ["title", "doc_ref"]),
    ]
    return [
        dict(zip(SCHEMAS["compare_specs"], (spec_id, *spec)))
        for spec_id, spec in enumerate(specs)
    ]


def _generate_rebilled_lines(rng: random.Random) -> list[dict]:
    amounts = [
        *map(Decimal, "0 1 1 2 3 5 6 10 -1 -4 0.01 9999999999999999.99".split()),
        None,
    ]
    rows = [
        _generate_keyed_row(
            rng, (account, ref, line), side=rng.choice(["old", "new", "new", "other"])
        )
        | {"amount": rng.choice(amounts)}
        for account in (1, 2, None)
        for ref in _VALUE_POOLS["doc_ref"]
        for line in [None, *range(-1, rng.randrange(16))]
    ]
    return _add_duplicates(rng, rows)


def _generate_payments(rng: random.Random) -> list[dict]:
    pools = {
        "payment_id": [
            "9007199254740993",
            "+9007199254740993",
            "9007199254740992",
            "07",
            "7e0",
        ],
        "amount": [
            "1000.00",
            "+1E+03",
            "1000.",
            "-0",
            "0e999999999999",
            "9" * 20,
            "-1.5e19",
        ],
        "fee_rate": [
            ".500000",
            "5e-1",
            "2.5e-5",
            "1e-18",
            "1000e-21",
            f"0.5{'0' * 50}",
        ],
        "settled": ["true", "TRUE", "False"],
        "booked_at": [
            "2025-03-30 02:07:48",
            "2025-03-30T07:37:48.000+05:30",
            "0001-01-01",
        ]
        + [
            "2025-03-30T02:07:48.00001Z",
            "2025-03-30 01:37:48-00:30",
            "2025-03-29 02:08:48-23:59",
        ],
        "value_date": ["2025-03-06", "2025-03-06 00:00:00", "2025-02-30"],
        "batch_code": ["0211", "211", "12E3", "12000"],
        "approved": ["true", "TRUE"],
    }
    return [
        {name: rng.choice([*pools[name], "", None]) for name in pools}
        for _ in range(60)
    ]

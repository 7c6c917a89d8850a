"""Generate a small edge-case history in which nearly every row has a data quality issue.

All names, addresses, card numbers and corrupted lines are synthetic test data.
"""

import csv
import datetime as dt
import io
import random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, day
from tillmart import schema
from tillmart.schema import (
    DATE_TYPE,
    DIMENSIONS,
    DOUBLE,
    FEEDS,
    INT,
    LONG,
    MONEY,
    STRING,
)

DAYS = [
    day("0224-03-01"),
    day("2023-03-03"),
    day("2023-03-04"),
    day("2023-08-15"),
    day("2023-12-31"),
    day("2024-01-01"),
    *[day("2024-02-26") + dt.timedelta(days) for days in range(10)],
]

VALUES_BY_TYPE = {
    STRING: [
        "",
        "NULL",
        "null",
        " a ",
        "a",
        "A",
        'say "hi", ok',
        "two\nlines",
        "é",
        "😀",
        "\\",
    ],
    INT: [0, 8, 12, -1],
    LONG: [0, 1, 1, 2, 3, 3, -1],
    DOUBLE: [0.0, 12.5, -33.33, 100.0],
    MONEY: ["0.00", "0.01", "1.05", "2.50", "3.15", "-2.50", "99999999.99"],
    DATE_TYPE: [day("1901-01-01"), day("2020-02-29")],
}

VALUES_BY_COLUMN = {
    "transactionno": [1] * 30 + list(range(2, 120)) + [2**63 - 1],
    "transactiontime": [
        *[
            "00:10:00",
            "01:00:00",
            "05:59:59",
            "06:00:00",
            "11:59:59",
            "12:00:00",
            "15:59:59",
        ],
        *[
            "16:00:00",
            "20:59:59",
            "21:00:00",
            "23:59:59",
            "24:00:00",
            "25:00:00",
            "7:15:00",
        ],
        *["08:60:00", "08:00:00\n", "08", "08:", " 08:00:00", "NULL", ""],
    ],
    "transactiondate": DAYS,
    "salesoutletno": [2, 2, 10, -3],
    "staffno": [1, 1, 2, 3, 4, 5, 6],
    "customerno": [0] * 12 + list(range(1, 25)),
    "productno": [1, 1, 1, *range(2, 13)],
    "stafffirstname": ["Ada", "Ada", "Bo", "NULL"],
    "stafflastname": ["Lin", "Lin", "lin"],
    "customerfirstname": ["NULL", "NULL", "NULL", "", "Cy"],
    "customersurname": ["NULL", "NULL", "NULL", "null"],
    "customeremail": ["NULL"] * 9
    + [" null ", " ", "a@x.test", " A@X.test", "é@x", "É@x", "7"],
    "loyaltycardnumber": ["NULL"] * 9 + ["", "7 ", *map(str, range(7, 30))],
    "gender": ["F", "M", "N", "NULL"],
    "birthyear": [
        *[
            "2005",
            "2004",
            " 2004 ",
            "1994",
            "1993",
            "1984",
            "1974",
            "1973",
            "1964",
            "1963",
        ],
        *["+1990", "1990.0", "1e3", "NULL", "", "9999", "-2147483648", "99999999999"],
    ],
    "productgroup": ["Beans", "Beverage", "Food", "Merchandise", "food"],
    "productcategory": [
        "Coffee",
        "Coffee beans",
        "coffee",
        "Tea",
        "Tea ",
        "Drinking Chocolate",
    ],
    "dayofweekname": ["Monday", "Friday", "friday"],
    "monthname": ["March", "March", "February", "march", ""],
    "year": [2023, 2024, 2024],
    "monthyear": [
        *[
            "March 2024",
            "March 2024",
            "February 2024",
            "March 2023",
            "June 2024",
            "March",
        ],
        *["march 2024", "March  2024", "March 2024 ", " March", "Mar-24", "", "NULL"],
    ],
    "uploaddate": [
        day("2024-02-26"),
        day("2024-02-29"),
        day("2024-03-01"),
        day("2024-03-11"),
    ],
    "uploadno": list(range(1, 9)),
}

EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        "NULL",
        '"NULL"',
        "null",
        " 1",
        "+1",
        "1.",
        ".5",
        "1.0",
        "1.005",
        "1e3",
        "-0",
    ],
    *[
        "007",
        '"7"',
        '"3,50"',
        "٣",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        "9999999999999999.99",
        "10000000000000000",
        "9" * 400,
        "NaN",
        "2024-02-29",
        "2023-02-29",
    ],
    *[
        "2024-2-9",
        "0000-01-01",
        "1500-03-01",
        "2024-01-01 ",
        'a"b',
        '"open',
        '"a"b',
        '""""',
        "a,b",
    ],
]


def write_edge_case_history(output_dir, seed=1):
    rng = random.Random(seed)
    rows_by_table = {
        schema.RECEIPTS.name: _with_duplicates(rng, _generate_receipts(rng, 450)),
        schema.TARGETS.name: _with_duplicates(rng, _rows(rng, schema.TARGETS, 80)),
        schema.INVENTORY.name: _with_duplicates(
            rng, _generate_inventory_counts(rng, 300)
        ),
        "landing_lines": _generate_landing_lines(rng),
        "upload_log": _generate_upload_events(rng),
    }
    return _write(output_dir, rows_by_table)


def write_empty_history(output_dir):
    return _write(output_dir, {})


def _write(output_dir, rows_by_table):
    table_schemas = {feed.name: feed.columns for feed in FEEDS}
    table_schemas |= {
        "landing_lines": schema.LANDING_LINES,
        "upload_log": schema.UPLOAD_LOG,
    }
    for name, columns in table_schemas.items():
        pq.write_table(
            make_arrow_table(columns, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _values(rng, columns):
    def sample_value(name, data_type):
        is_null = name not in schema.UPLOAD and rng.random() < 0.08
        return (
            None
            if is_null
            else rng.choice(VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[data_type])
        )

    return {name: sample_value(name, data_type) for name, data_type in columns.items()}


def _rows(rng, feed, count):
    outlet_overrides = [{"salesoutletno": 77}, *[{}] * 9]
    return [
        _values(rng, feed.columns) | rng.choice(outlet_overrides) for _ in range(count)
    ]


def _generate_inventory_counts(rng, count):
    rows = _rows(rng, schema.INVENTORY, count)
    rows[0]["transactiondate"] = day("2022-01-01")
    return [row | {"productno": rng.choice([1, 1, 1, 2, 2, 99, None])} for row in rows]


def _generate_versions(rng, attributes):
    """Generate up to three versions of a dimension row, resampling two attributes each time."""
    versions = [_values(rng, attributes)]
    for _ in range(rng.choice([0, 0, 1, 2])):
        changed_attributes = dict(rng.sample(list(attributes.items()), 2))
        versions.append(versions[-1] | _values(rng, changed_attributes))
    return versions


def _generate_receipts(rng, count):
    versions_by_key = {}
    rows = [_values(rng, schema.SALE | schema.UPLOAD) for _ in range(count)]
    for row in rows:
        for dimension in DIMENSIONS:
            key = dimension.name, row[dimension.key]
            if key not in versions_by_key:
                versions_by_key[key] = _generate_versions(rng, dimension.attributes)
            row.update(rng.choice(versions_by_key[key]))
    return rows


def _with_duplicates(rng, rows):
    resent_rows = [
        row | _values(rng, schema.UPLOAD) for row in rng.sample(rows, len(rows) // 6)
    ]
    rows = rows + resent_rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 40
    upload_rows = [row for row in rows if row["uploadno"] == 3]
    full_copy = [row | {"uploadno": 9} for row in upload_rows[::-1]]
    partial_copy = upload_rows[1:]
    return rows + full_copy + [row | {"uploadno": 10} for row in partial_copy]


def _generate_csv_line(rng, feed):
    """Generate a CSV line with a 50% chance of one edge-case field.

    Occasionally the line is also corrupted, left blank or replaced with the header.
    """

    def format_field(value):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow([value, ""])
        return buffer.getvalue()[:-1].replace("\n", " ")

    fields = [format_field(value) for value in _values(rng, feed.file_columns).values()]
    if rng.random() < 0.5:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    line = ",".join(fields)
    return rng.choice(
        [line] * 20 + ["", line + ",", line[: len(line) // 2], feed.header]
    )


def _generate_landing_lines(rng):
    uploads = []
    for feed in FEEDS:
        key, header = feed.object_key, feed.header
        uploads += [
            (key, 1, [header, *[_generate_csv_line(rng, feed) for _ in range(400)]]),
            (key, 1, [header]),
            (key, 2, [header, _generate_csv_line(rng, feed)]),
            (key, 1, [header + ",note", _generate_csv_line(rng, feed) + ",1.5"]),
            (key, 1, [header.upper(), _generate_csv_line(rng, feed)]),
            (key + ".tmp", 1, [header, _generate_csv_line(rng, feed)]),
        ]
    uploads += [
        ("stray", 1, ['a,a,"b""c",', "1,x,2.5,", "2,3,-4,", "1,2"]),
        ("stray", 1, ['"a,b', "1,2"]),
    ]
    lines = [
        {"uploadno": uploadno, "lineno": lineno, "objectkey": key, "linetext": text}
        for uploadno, (key, first_lineno, texts) in enumerate(uploads)
        for lineno, text in enumerate(texts, first_lineno)
    ]
    mismatched_key_row = {
        "uploadno": 0,
        "lineno": 999,
        "objectkey": schema.TARGETS.object_key,
    }
    return [*lines, mismatched_key_row | {"linetext": "1,March 2024,1,1,1,1,4"}]


def _generate_upload_events(rng):
    start = dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)
    unknown_keys = [schema.OBJECT_KEYS[0].lower(), schema.OBJECT_KEYS[1] + ".tmp", ""]
    events = [
        {
            "uploadno": uploadno,
            "deliveryno": rng.randrange(30),
            "salesoutletno": rng.randrange(3),
            "objectkey": rng.choice([*schema.OBJECT_KEYS * 3, *unknown_keys]),
            "uploadedat": start + dt.timedelta(microseconds=rng.randrange(3 * 10**12)),
        }
        for uploadno in range(150)
    ]
    unknown_key_event = events[0] | {
        "uploadno": 150,
        "deliveryno": 99,
        "objectkey": "readme.txt",
    }
    return [*events, *rng.sample(events, 15), unknown_key_event]

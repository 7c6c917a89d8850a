"""Tests for upload validation against a pure-Python, line-by-line reference implementation."""

import datetime as dt
import itertools
import math
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from tests.support import to_multiset, day, query_duckdb, frame, collect_rows, settings
from tillmart import history
from tillmart.functions.csv_text import (
    is_valid_field,
    passes_fast_validation,
    split_record,
    unescape,
)
from tillmart.landing import ingest, queries
from tillmart.landing.deliveries import check_delivery_readiness
from tillmart.landing.discovery import discover_columns
from tillmart.landing.uploads import read_uploads
from tillmart.schema import (
    DATE_TYPE,
    DOUBLE,
    FEEDS,
    INT,
    INVENTORY,
    LANDING_LINES,
    LONG,
    MONEY,
    RECEIPTS,
    TARGETS,
    STRING,
    UPLOAD_LOG,
)


def split(line):
    """Split a CSV record into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1] += char
            state = "quoted"
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def convert(text, data_type):
    if data_type == STRING:
        return text or None
    if text in ("", "NULL"):
        return None
    if data_type == DATE_TYPE and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return day(text)
    if data_type == DATE_TYPE or not re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        raise ValueError(text)
    number = Decimal(text)
    scale = len(text.partition(".")[2])
    if data_type == DOUBLE:
        value = float(number)
        in_range = math.isfinite(float(number))
    elif data_type == MONEY:
        value = number
        in_range = scale <= 2 and abs(number) < 10**16
    else:
        limit = 2**31 if data_type == INT else 2**63
        value = int(number)
        in_range = scale == 0 and -limit <= number < limit
    if not in_range:
        raise ValueError(text)
    return value


def validate_line(line, headers):
    """Return the rejection reason, invalid column and parsed values for a line."""
    feed = next((feed for feed in FEEDS if feed.object_key == line["objectkey"]), None)
    if feed is None:
        return "unknown_file", None, None
    if headers.get((line["uploadno"], line["objectkey"])) != feed.header:
        return "header", None, None
    if line["lineno"] == 1:
        return None, None, None
    fields = split(line["linetext"])
    if fields is None or len(fields) != len(feed.file_columns):
        return "fields", None, None
    values = []
    for text, (name, data_type) in zip(fields, feed.file_columns.items()):
        try:
            values.append(convert(text, data_type))
        except ValueError:
            return "type", name, None
    return None, None, values


def validate_lines(folder):
    lines = query_duckdb(folder, "FROM landing_lines").to_pylist()
    header_lines = [line for line in lines if line["lineno"] == 1]
    headers = {
        (line["uploadno"], line["objectkey"]): line["linetext"] for line in header_lines
    }
    return [(line, *validate_line(line, headers)) for line in lines]


@pytest.fixture(params=["medium_history", "odd_history", "empty_history"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("feed", "query"),
    [
        (RECEIPTS, queries.accepted_receipt_lines),
        (TARGETS, queries.accepted_target_lines),
        (INVENTORY, queries.accepted_inventory_lines),
    ],
)
def test_valid_lines_are_loaded_as_typed_rows(spark, folder, feed, query):
    expected = Counter(
        (
            line["uploadno"],
            line["lineno"],
            *values,
            *(values[-1:] if feed is INVENTORY else []),
        )
        for line, _, _, values in validate_lines(folder)
        if values and line["objectkey"] == feed.object_key
    )
    assert Counter(collect_rows(query(spark, folder))) == expected


def test_invalid_lines_are_quarantined_with_first_failure_reason(
    spark, folder, nothing_is_small
):
    expected = Counter(
        (
            line["uploadno"],
            line["lineno"],
            line["objectkey"],
            reason,
            column,
            line["linetext"],
        )
        for line, reason, column, _ in validate_lines(folder)
        if reason
    )
    assert to_multiset(queries.quarantined_lines(spark, folder)) == expected


def test_split_record_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product('a,"', repeat=size)
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    result = dict(collect_rows(df, "line", transform(split_record("line"), unescape)))
    assert result == {line: split(line) for line in lines}


@pytest.mark.parametrize("kind", [INT, LONG, MONEY, DOUBLE, DATE_TYPE], ids=str)
def test_fast_validation_accepts_only_valid_values(spark, kind):
    years = (0, 1900, 2000, 2023)
    digit_counts = range(1, 22)
    suffixes = ("", ".", ".9", ".99", ".999")
    texts = [
        f"{y:04}-{m:02}-{d:02}" for y in years for m in range(14) for d in range(33)
    ]
    texts += [
        sign + "9" * n + suffix
        for sign in ("", "-")
        for n in digit_counts
        for suffix in suffixes
    ]

    def is_parseable(text):
        try:
            return convert(text, kind) is not None
        except ValueError:
            return False

    df = spark.createDataFrame([(text,) for text in texts], "text string")
    result = collect_rows(
        df,
        "text",
        passes_fast_validation("text", [kind]),
        is_valid_field(col("text"), kind),
    )
    assert any(passes_fast_path for _, passes_fast_path, _ in result)
    for text, passes_fast_path, is_valid in result:
        assert is_valid == is_parseable(text) and (
            is_valid or not passes_fast_path
        ), text


def test_ingest_rerun_appends_only_new_lines(spark, warehouse, odd_history):
    lines_df = history.landing_lines(spark, odd_history)
    ingest.ingest_lines(
        warehouse, lines_df.filter("lineno < 100"), INVENTORY, day("2024-04-01")
    )
    ingest.ingest_lines(warehouse, lines_df, INVENTORY, day("2024-04-08"))

    inventory_rows = [
        row
        for row in validate_lines(odd_history)
        if row[0]["objectkey"] == INVENTORY.object_key
    ]
    expected_dates = Counter(
        (day("2024-04-01" if line["lineno"] < 100 else "2024-04-08"),)
        for line, _, _, values in inventory_rows
        if values
    )
    assert to_multiset(warehouse.feed(INVENTORY).select("uploaddate")) == expected_dates
    assert ingest.get_quarantine_table(warehouse).read().count() == sum(
        bool(row[1]) for row in inventory_rows
    )


def test_very_long_lines_are_parsed_without_truncation(spark, warehouse):
    # Synthetic lines long enough to cause a stack overflow in a backtracking regex.
    text = 'a "b", ' * 100_000
    quoted = '"' + text.replace('"', '""') + '"'
    raw_lines = [
        TARGETS.header,
        f"1,{quoted},,,,,",
        f"1,{quoted[:-1]},,,,,",
        "," * 300_000,
    ]
    file_metadata = {"uploadno": 1, "objectkey": TARGETS.object_key}
    lines = [
        file_metadata | {"lineno": n, "linetext": line}
        for n, line in enumerate(raw_lines, 1)
    ]

    table = ingest.ingest_lines(warehouse, frame(spark, LANDING_LINES, lines), TARGETS)

    assert collect_rows(table.read(), "monthyear") == [(text,)]
    quarantined_df = ingest.get_quarantine_table(warehouse).read()
    assert sorted(collect_rows(quarantined_df, "lineno", "reason")) == [
        (3, "fields"),
        (4, "fields"),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a/big.csv": [str(n) if n % 7 else "" for n in range(3000)],
        "b/small.csv": ["x", "y"],
    }
    for key, lines in lines_by_file.items():
        (tmp_path / key).parent.mkdir()
        (tmp_path / key).write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        result = collect_rows(
            read_uploads(spark, str(tmp_path)), "objectkey", "lineno", "linetext"
        )
    expected = [
        (key, *line)
        for key, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert sorted(result) == expected


def test_delivery_is_ready_on_first_arrival_of_last_required_file(spark):
    def make_timestamp(hour):
        return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)

    uploads = [
        (1, "a", 9),
        (1, "b", 11),
        (1, "a", 15),
        (2, "b", 9),
        (2, "A", 9),
        (3, "a ", 9),
    ]
    events = [
        {"deliveryno": no, "objectkey": key, "uploadedat": make_timestamp(h)}
        for no, key, h in uploads
    ]
    result = check_delivery_readiness(
        frame(spark, UPLOAD_LOG, events), required=["b", "a"]
    )
    assert set(to_multiset(result)) == {
        (1, 2, "", True, make_timestamp(11)),
        (2, 1, "a", False, None),
        (3, 0, "b,a", False, None),
    }


def test_schema_discovery_infers_string_for_column_with_null_placeholder(spark):
    # Synthetic uploads: the second has a record with too few fields, the last a malformed header.
    uploads = [
        ["a,b,c,d", "1,1.5,1,", "-2,3,NULL,"],
        ["a,A", '"7",1e3', "8"],
        ['"a', "x"],
    ]
    lines = [
        {"uploadno": uploadno, "objectkey": "key", "lineno": lineno, "linetext": text}
        for uploadno, raw_lines in enumerate(uploads)
        for lineno, text in enumerate(raw_lines, 1)
    ]
    assert sorted(
        collect_rows(discover_columns(frame(spark, LANDING_LINES, lines)))
    ) == [
        ("key", "A", 1, 1, 0, 0, "string"),
        ("key", "a", 2, 3, 3, 3, "bigint"),
        ("key", "b", 1, 2, 1, 2, "double"),
        ("key", "c", 1, 2, 1, 1, "string"),
        ("key", "d", 1, 0, 0, 0, "string"),
    ]

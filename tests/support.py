"""Test helpers for building small inputs and comparing results."""

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillmart.schema import (
    DATE_TYPE,
    FEEDS,
    INVENTORY,
    MONEY,
    RECEIPTS,
    TARGETS,
    to_struct,
)
from tillmart.sources.csv_files import CsvLayout

# Layout for reading the CSV export of the edge-case history.
EXPORT_LAYOUT = CsvLayout(multiline=True, upload_columns=True)

TABLES = [*(feed.name for feed in FEEDS), "landing_lines", "upload_log"]


def day(text):
    return dt.date.fromisoformat(text)


def row_on_day(day_of_month, **values):
    """Return a row dict whose transaction date is the given day of January 2024."""
    return {"transactiondate": f"2024-01-{day_of_month:02}", **values}


def make_arrow_table(columns, rows):
    """Build an Arrow table from dicts. Omitted columns are null; dates and money may be strings."""

    def cast_value(name, value):
        if isinstance(value, str):
            return {DATE_TYPE: day, MONEY: Decimal}.get(columns[name], str)(value)
        return value

    rows = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(to_struct(columns)))


def frame(spark, columns, rows):
    return spark.createDataFrame(make_arrow_table(columns, rows), to_struct(columns))


def make_feed_df(spark, feed, rows, **defaults):
    defaults = {"uploadno": 1, "uploaddate": "2024-01-08", **defaults}
    return frame(spark, feed.columns, [defaults | row for row in rows])


def receipts(spark, *rows, **defaults):
    """Build a receipts DataFrame.

    By default, each row has a unique transaction number and shares all other keys.
    """
    keys = dict.fromkeys(
        ["salesoutletno", "staffno", "customerno", "productno", "quantity"], 1
    )
    numbered_rows = [
        {"transactionno": n, **defaults, **row} for n, row in enumerate(rows)
    ]
    return make_feed_df(
        spark, RECEIPTS, numbered_rows, transactiondate="2024-01-01", **keys
    )


def counts(spark, *rows, **defaults):
    keys = {"salesoutletno": 1, "productno": 1, "transactiondate": "2024-01-01"}
    return make_feed_df(spark, INVENTORY, rows, **keys | defaults)


def targets(spark, *rows, **defaults):
    return make_feed_df(spark, TARGETS, rows, **{"salesoutletno": 1} | defaults)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(result):
    """Return a Counter of DataFrame or Arrow rows, rounding floats to 12 significant digits."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not extra and not missing, f"extra: {extra[:3]}\nlacking: {missing[:3]}"


def query_duckdb(history_dir, sql):
    """Run a DuckDB query over the tables in a history directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{history_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def run_queries_concurrently(spark, queries, history_dir):
    """Run queries in a thread pool and return their completed futures, keyed by name.

    Running these small jobs sequentially would leave most cores idle.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query=query: query(spark, history_dir).toArrow())
            for name, query in queries.items()
        }


def list_data_files(path):
    """Map the relative path of each reader-visible Parquet file under ``path`` to its mtime."""
    files = {
        str(file.relative_to(path)): file for file in Path(path).rglob("*.parquet")
    }
    return {
        name: file.stat().st_mtime_ns
        for name, file in files.items()
        if "/_" not in f"/{name}"
    }


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_rows_read(rows):
    """Return ``rows`` instrumented with a row-count accumulator, and a getter for that count."""
    accumulator = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), lambda: accumulator.value


def count_rows_in_files(path, file_names):
    """Count the rows in the given files under ``path``, named as in ``list_data_files``."""
    return sum(pq.read_metadata(Path(path, name)).num_rows for name in file_names)

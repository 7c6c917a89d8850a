"""Run a script of ad hoc SQL queries against the star schema and write each result.

Statements end with a semicolon. A comment ``-- name: best_days`` before or within a statement
names its result; unnamed results are stored as ``statement_<n>``. The eight tables are available
by their unqualified names. As in standard SQL, double quotes enclose identifiers and ``VARCHAR``
needs no length.

Spark sorts nulls first in ascending order, whereas many other engines sort them last. A statement
ported from such an engine needs ``NULLS LAST`` in each ``ORDER BY``, including in windows;
otherwise a row with a null date changes its ranks and rolling sums.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import SparkSession

from tillmart.schema import RECEIPTS, STAR_TABLES
from tillmart.session import run_concurrently, clone_session
from tillmart.sources import files
from tillmart.sources.tables import Table
from tillmart.warehouse import Warehouse

# Alias for the receipt fact table, matching the spelling used by its source files.
RECEIPT_ALIAS = "sales_reciept"

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_BARE_VARCHAR = re.compile(
    rf"({_COMMENT}|{_QUOTED})|\bas\s+varchar(?=\s*\))", re.DOTALL | re.I
)
_NAME = re.compile(r"^\s*--\s*name:\s*([A-Za-z0-9]\w*)", re.MULTILINE)


def starter_questions() -> str:
    """Return the example SQL script bundled with the library."""
    return (
        resources.files(__package__)
        .joinpath("starter_questions.sql")
        .read_text("utf-8")
    )


def parse_named_statements(script: str) -> dict[str, str]:
    """Split a script into statements keyed by result name, preserving their order."""
    statements = {}
    for sql in _STATEMENT.findall(script):
        if not re.sub(_COMMENT, "", sql, flags=re.DOTALL).strip():
            continue
        name_match = _NAME.search(sql)
        name = name_match[1] if name_match else f"statement_{len(statements) + 1}"
        if name in statements:
            raise ValueError(f"two statements are named {name}")
        statements[name] = _BARE_VARCHAR.sub(
            lambda match: match[1] or "AS STRING", sql.strip()
        )
    return statements


def create_star_session(warehouse: Warehouse) -> SparkSession:
    """Create a session with the star schema as temp views, isolated from the caller's views."""
    ansi_conf = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    }
    spark = clone_session(warehouse.spark, ansi_conf)
    warehouse = Warehouse(spark, warehouse.root, warehouse.name)
    for name in STAR_TABLES:
        warehouse.conform(name).read().createTempView(name)
    spark.table(RECEIPTS.name).createTempView(RECEIPT_ALIAS)
    return spark


def run_script(
    warehouse: Warehouse, script: str, output_folder: str
) -> dict[str, Table]:
    """Write each statement's result to the new folder ``<output_folder>/<name>``.

    All statements are validated before any is executed. Each is registered as a view, which only
    accepts queries, so a script cannot modify or drop anything.
    """
    spark = create_star_session(warehouse)
    statements = parse_named_statements(script)
    for name, sql in statements.items():
        if files.exists(spark, f"{output_folder}/{name}"):
            raise FileExistsError(f"{output_folder}/{name} exists already")
        spark.sql(f"CREATE TEMPORARY VIEW `result_{name}` AS\n{sql}")

    def write_result(name: str) -> Table:
        table = Table.store(spark.table(f"`result_{name}`"), f"{output_folder}/{name}")
        return Table(warehouse.spark, table.path, table.columns)

    return run_concurrently(spark, write_result, statements)

"""Tests for ad hoc SQL queries over the persisted star schema."""

from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    counts,
    query_duckdb,
    get_executed_plan,
    receipts,
    collect_rows,
    targets,
)
from tillmart.definitions import get_sql_definition
from tillmart.plans import conform, queries
from tillmart.plans.adhoc import (
    parse_named_statements,
    run_script,
    create_star_session,
    starter_questions,
)
from tillmart.plans.clean_zone import store_feed
from tillmart.reports.publish import sort_in_published_order
from tillmart.schema import INVENTORY, RECEIPTS, STAR_TABLES, TARGETS
from tillmart.star import queries as star
from tillmart.warehouse import Warehouse

STAR_QUERIES = {
    "staff": star.staff_dimension,
    "customer": star.customer_dimension,
    "product": star.product_dimension,
    "sales_outlet": star.outlet_dimension,
    "date": star.date_dimension,
    "sales_receipt": star.receipt_fact,
    "sales_target": star.daily_target_fact,
    "pastry_inventory": star.inventory_fact,
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    receipts_df = receipts(
        spark, {"volume": 8}, {"volume": 12}, {"productno": 2, "volume": 16}
    )
    feeds = {
        RECEIPTS: receipts_df,
        TARGETS: targets(spark, {}),
        INVENTORY: counts(spark),
    }
    for feed, df in feeds.items():
        store_feed(warehouse, feed, df)
    conform.load_dimensions(warehouse)
    conform.load_facts(warehouse)
    return warehouse


def test_parser_ignores_semicolons_in_quotes_and_comments():
    script = """
        /* one; it's first */ SELECT ';', 'it''s;' AS "a;b";;
        -- name: second
        SELECT CAST(1 as varchar), 'as varchar)' -- trailing; note
        ;
        -- nothing follows
    """
    statements = parse_named_statements(script)
    assert list(statements) == ["statement_1", "second"]
    assert statements["statement_1"].endswith("""SELECT ';', 'it''s;' AS "a;b\"""")
    assert "CAST(1 AS STRING), 'as varchar)'" in statements["second"]


def test_rejects_duplicate_statement_names():
    with pytest.raises(ValueError, match="named twice_over"):
        parse_named_statements("-- name: twice_over\nSELECT 1;\n" * 2)


def test_all_star_tables_are_queryable_by_name(spark, loaded, tmp_path):
    script = ";".join(
        f"-- name: {name}\nSELECT count(*) AS n FROM {name}" for name in STAR_TABLES
    )
    results = run_script(loaded, script, str(tmp_path))
    row_counts = {name: table.read().first().n for name, table in results.items()}
    expected_overrides = {"product": 3, "sales_receipt": 5, "pastry_inventory": 0}
    assert row_counts == dict.fromkeys(STAR_TABLES, 1) | expected_overrides
    assert not spark.catalog.tableExists("staff")


def test_supports_ansi_sql_syntax_and_preserves_row_order(loaded, tmp_path):
    script = """
        SELECT CAST("product".volume AS VARCHAR) "Cup size", count(*) "Lines sold"
        FROM sales_reciept JOIN product USING (product_id) GROUP BY 1 ORDER BY 2, 1 -- least first
    """
    (result,) = run_script(loaded, script, str(tmp_path)).values()
    assert list(result.columns) == ["Cup size", "Lines sold"]
    assert collect_rows(sort_in_published_order(result)) == [
        ("16", 1),
        ("12", 4),
        ("8", 4),
    ]


@pytest.mark.parametrize(
    "faulty", ["DROP VIEW staff", "SELECT no_such_column FROM staff"]
)
def test_invalid_statement_fails_script_before_execution(loaded, tmp_path, faulty):
    with pytest.raises(AnalysisException):
        run_script(loaded, f"SELECT 1 AS one; {faulty}", str(tmp_path))
    assert not list(Path(tmp_path).iterdir())


def test_results_do_not_overwrite_existing_directory(loaded, tmp_path):
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError):
        run_script(
            loaded, "SELECT 1 AS one;\n-- name: notes\nSELECT 2 AS two", str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes"]


@pytest.mark.parametrize("history_name", ["small_history", "odd_history"])
def test_starter_question_results_match_duckdb(
    spark, warehouse, request, monkeypatch, history_name
):
    history_dir = request.getfixturevalue(history_name)
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    row_counts = dict(
        collect_rows(
            queries.starter_question_counts(spark, history_dir),
            "statement",
            "row_count",
        )
    )

    statements = parse_named_statements(starter_questions())
    assert len(statements) == len(row_counts) == 5
    with duckdb.connect() as connection:
        for name, query in STAR_QUERIES.items():
            connection.register(
                name, query_duckdb(history_dir, get_sql_definition(query))
            )
        for name, sql in statements.items():
            expected = connection.sql(sql).to_arrow_table()
            assert row_counts[name] == len(expected) > 0
            assert_same_rows(
                spark.read.parquet(f"{warehouse.root}/answers/{name}"), expected
            )


def test_waste_is_deduplicated_without_map_side_aggregation(spark, warehouse):
    receipts_df = receipts(
        spark, *[{"volume": n} for n in range(12)], productname="Scone"
    )
    corrections = [{"waste": 3}, {"waste": 3, "wastepercentage": 30.0}, {"waste": 4}]
    unknown_outlets = [{"waste": 10, "salesoutletno": n} for n in (None, 8, 9)]
    inventory_df = counts(spark, *corrections, *unknown_outlets)
    for feed, df in {
        RECEIPTS: receipts_df,
        TARGETS: targets(spark),
        INVENTORY: inventory_df,
    }.items():
        store_feed(warehouse, feed, df)
    conform.load_dimensions(warehouse)
    conform.load_facts(warehouse)

    result_df = create_star_session(warehouse).sql(
        parse_named_statements(starter_questions())["waste_by_product"]
    )

    assert collect_rows(result_df) == [("Scone", 17)]
    plan_lines = get_executed_plan(result_df).splitlines()
    scan_index = next(
        n for n, line in enumerate(plan_lines) if "FileScan" in line and "waste" in line
    )
    shuffle_index = max(
        n for n, line in enumerate(plan_lines[:scan_index]) if "Exchange" in line
    )
    assert not any("Aggregate" in line for line in plan_lines[shuffle_index:scan_index])

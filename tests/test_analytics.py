"""Test analytics and data quality checks on small inputs with hand-computed expected results."""

from fractions import Fraction

from tests.support import (
    to_multiset,
    counts,
    day,
    get_executed_plan,
    row_on_day,
    receipts,
    collect_rows,
    targets,
)
from tillmart.analytics import baskets, customers, outlets, pastry
from tillmart.analytics.prices import compute_price_change_effects
from tillmart.analytics.targets import compute_target_attainment
from tillmart.quality import arrivals, keys
from tillmart.quality.receipts import rule_failures
from tillmart.schema import INVENTORY


def test_daily_kpi_comparisons_use_calendar_offsets(spark):
    prior_year_row = {"transactiondate": "2023-01-09"}
    receipts_df = receipts(
        spark,
        prior_year_row,
        row_on_day(1),
        row_on_day(2),
        row_on_day(8),
        row_on_day(8),
        saleamount="1.50",
    )
    actual = collect_rows(
        outlets.compute_daily_kpis(receipts_df).orderBy("transactiondate")
    )
    assert actual[-1] == (1, day("2024-01-08"), 2, 2, 3.0, 1.5, 4.5, 1.5)
    assert actual[-2][-1] is None


def test_margin_ranking_breaks_ties_by_product_number(spark):
    lines = [
        {"productno": n, "saleamount": amount}
        for n, amount in {9: "3", 4: "3", 7: "5"}.items()
    ]
    result_df = outlets.get_top_products_by_margin(
        receipts(spark, *lines, currentwholesaleprice="1"), 2
    )
    assert sorted(collect_rows(result_df, "place", "productno", "margin")) == [
        (1, 7, 4.0),
        (2, 4, 2.0),
    ]


def test_later_upload_overrides_target_even_with_null(spark):
    revision = {"uploadno": 2, "food": "8.00", "totalgoal": None}
    targets_df = targets(
        spark, {"food": "9.00", "totalgoal": "9.00"}, revision, monthyear="January 2024"
    )
    receipts_df = receipts(
        spark, {"productgroup": "Food"}, {"productgroup": "food"}, saleamount="2.00"
    )
    actual = {
        row[2]: row[3:]
        for row in collect_rows(compute_target_attainment(targets_df, receipts_df))
    }
    assert actual["food"] == (8.0, 2.0, 0.25) and actual["totalgoal"] == (
        None,
        4.0,
        None,
    )


def test_waste_cost_uses_price_as_of_inventory_date(spark):
    prices = [(5, "1.00"), (5, "1.50"), (9, "4.00")]
    receipts_df = receipts(
        spark, *[row_on_day(n, currentwholesaleprice=price) for n, price in prices]
    )
    inventory_df = counts(
        spark, row_on_day(4), row_on_day(8), row_on_day(9), stoctquantity=10, waste=2
    )
    assert collect_rows(pastry.waste_cost(inventory_df, receipts_df))[0][3:] == (
        30,
        6,
        11.0,
        0.2,
        1,
    )


def test_missing_or_corrected_day_ends_sellout_streak(spark):
    correction = row_on_day(8, uploadno=2, soldquantity=4)
    daily_rows = [row_on_day(n) for n in (1, 2, 3, 5, 6, 7, 8, 9)]
    inventory_df = counts(
        spark, *daily_rows, correction, stoctquantity=5, soldquantity=5
    )
    actual = collect_rows(
        pastry.find_sellout_streaks(inventory_df, min_days=3), "first_day", "day_count"
    )
    assert sorted(actual) == [(day("2024-01-01"), 3), (day("2024-01-05"), 3)]


def test_identities_link_transitively_but_not_across_identifier_types(spark):
    # Synthetic email addresses and loyalty card numbers.
    contacts = {
        9: (" Al@x.test", "NULL"),
        5: ("al@x.test", "77"),
        7: ("NULL", "77 "),
        2: ("77", "null"),
        3: ("", "NULL"),
    }
    columns = ["customerno", "customeremail", "loyaltycardnumber"]
    receipts_df = receipts(
        spark,
        *[
            dict(zip(columns, (customer_no, *identifiers)))
            for customer_no, identifiers in contacts.items()
        ],
    )
    actual = collect_rows(customers.resolve_identities(receipts_df))
    assert sorted(actual) == [(2, 2, 1), (3, 3, 1), (5, 5, 3), (7, 5, 3), (9, 5, 3)]


def test_frequent_itemsets_meet_both_count_and_support_thresholds(spark):
    basket_items = [[2, 10], [2, 10], [2, 10, 3], [3], [4], [5]]
    lines = [
        {"transactionno": n, "productno": p}
        for n, items in enumerate(basket_items)
        for p in items
    ]
    receipts_df = receipts(
        spark, *lines, {"transactionno": 4, "productno": 3, "quantity": -1}
    )
    result_df = baskets.find_frequent_itemsets(
        receipts_df, min_baskets=2, min_share=Fraction(1, 2)
    )
    assert sorted(collect_rows(result_df)) == [
        ("10", 1, 3, 0.5),
        ("2", 1, 3, 0.5),
        ("2,10", 2, 3, 0.5),
    ]


def test_null_attribute_conflicts_with_non_null_value(spark):
    receipts_df = receipts(spark, {"storecity": "Here", "neighorhood": "NULL"}, {}, {})
    conflicts = collect_rows(keys.key_conflicts(receipts_df))
    assert conflicts == [("sales_outlet", "1", 2, "neighorhood,storecity", 3)]


def test_late_arrivals_ignore_resent_records(spark):
    uploads = [row_on_day(1), row_on_day(1, uploaddate="2024-03-04"), row_on_day(6)]
    result_df = arrivals.late_arrivals(
        receipts(spark), counts(spark, *uploads), late_after_days=5
    )
    assert collect_rows(result_df) == [("pastry_inventory", 1, 2, 1, 7, 4.5)]


def test_duplicate_upload_requires_same_multiset_of_rows(spark):
    row_a = {"waste": 1}
    row_b = {"waste": 2}
    swapped_row = {"soldquantity": 1}
    uploads = {
        1: [row_a, row_b],
        2: [row_b, row_a],
        3: [row_a, row_b, row_b],
        4: [swapped_row, row_b],
    }
    inventory_df = counts(
        spark,
        *[
            row | {"uploadno": upload_no}
            for upload_no, rows in uploads.items()
            for row in rows
        ],
    )
    assert collect_rows(
        arrivals.resent_uploads(inventory_df, INVENTORY), "uploadno", "copy_of"
    ) == [(2, 1)]


def test_inventory_sales_distinguish_missing_receipts_from_closed_days(spark):
    inventory_df = counts(
        spark,
        row_on_day(3, soldquantity=2),
        row_on_day(4, soldquantity=0),
        row_on_day(9, soldquantity=2),
    )
    gaps_df = arrivals.receipt_gaps(
        receipts(spark, row_on_day(1), row_on_day(2), row_on_day(5), row_on_day(7)),
        inventory_df,
    )
    assert sorted(collect_rows(gaps_df)) == [
        (1, day("2024-01-03"), day("2024-01-04"), 2, 1),
        (1, day("2024-01-06"), day("2024-01-06"), 1, 0),
    ]


def test_rollup_distinguishes_null_product_group_from_subtotal(spark):
    food = {"productgroup": "Food", "productcategory": "Bakery", "transactionno": 1}
    lines = [
        food | {"producttype": "Bun"},
        food,
        food,
        {"transactionno": None, "quantity": None},
    ]
    rollup_df = outlets.monthly_rollup(receipts(spark, *lines, saleamount="2"))
    assert to_multiset(rollup_df.drop("salesoutletno", "month_start")) == {
        (0, None, None, None, 3, 1, 2, 6): 1,
        (1, None, None, None, 1, 0, 0, 2): 1,
        (1, "Food", None, None, 2, 1, 2, 4): 1,
        (2, None, None, None, 1, 0, 0, 2): 1,
        (2, "Food", "Bakery", None, 2, 1, 2, 4): 1,
        (3, None, None, None, 1, 0, 0, 2): 1,
        (3, "Food", "Bakery", None, 1, 1, 1, 2): 1,
        (3, "Food", "Bakery", "Bun", 1, 1, 1, 2): 1,
    }


def test_staff_scorecard_aggregates_across_outlets_by_week_starting_monday(spark):
    receipts_df = receipts(
        spark,
        row_on_day(1, transactionno=1, productcategory="Tea", saleamount="2"),
        row_on_day(1, transactionno=1, productcategory="tea", saleamount="3"),
        row_on_day(7, transactionno=2, salesoutletno=2, saleamount="4"),
        row_on_day(8, transactionno=None, salesoutletno=None),
        row_on_day(8, staffno=None),
    )
    assert sorted(collect_rows(outlets.build_weekly_staff_scorecard(receipts_df))) == [
        (1, day("2024-01-01"), 2, 2, 2, 9.0, 4.5, 0.5),
        (1, day("2024-01-08"), 1, 0, 0, 0.0, None, None),
    ]


def test_tied_members_get_equal_rfm_scores(spark):
    receipts_df = receipts(
        spark,
        row_on_day(1, customerno=1, saleamount="9"),
        row_on_day(5, customerno=1, saleamount="-1"),
        row_on_day(5, customerno=2, saleamount="3"),
        row_on_day(2, customerno=3),
        row_on_day(9, customerno=4, loyaltycardnumber="NULL"),
        loyaltycardnumber="card",
    )
    assert sorted(collect_rows(customers.rfm_scores(receipts_df))) == [
        (1, 0, 2, 8.0, 2, 4, 4),
        (2, 0, 1, 3.0, 2, 1, 2),
        (3, 3, 1, 0.0, 1, 1, 1),
    ]


def test_cohort_retention_uses_calendar_months_and_omits_empty_months(spark):
    visits = [
        (1, "2023-12-31"),
        (1, "2024-01-01"),
        (1, "2024-01-20"),
        (2, "2023-12-01"),
    ]
    visits += [(2, "2024-03-31"), (3, "2024-01-05"), (3, None), (None, "2023-12-05")]
    receipts_df = receipts(
        spark,
        *[
            {"customerno": customer_no, "transactiondate": date}
            for customer_no, date in visits
        ],
    )
    assert sorted(collect_rows(customers.compute_cohort_retention(receipts_df))) == [
        (day("2023-12-01"), 0, 2, 2, 1.0),
        (day("2023-12-01"), 1, 1, 2, 0.5),
        (day("2023-12-01"), 3, 1, 2, 0.5),
        (day("2024-01-01"), 0, 1, 1, 1.0),
    ]


def test_reconciles_latest_inventory_count_with_deduplicated_receipt_lines(spark):
    correction = row_on_day(1, soldquantity=2, uploadno=2)
    inventory_df = counts(
        spark,
        row_on_day(1, soldquantity=9),
        correction,
        row_on_day(2, soldquantity=4),
        row_on_day(3),
    )
    lines = [
        row_on_day(1, quantity=3),
        row_on_day(1, quantity=3),
        row_on_day(1, quantity=-1),
        row_on_day(3),
        row_on_day(4, quantity=5),
    ]
    result_df = pastry.find_count_mismatches(
        inventory_df,
        receipts(spark, *lines, row_on_day(4, productno=2), transactionno=1),
    )
    assert sorted(collect_rows(result_df.drop("salesoutletno", "productno"))) == [
        (day("2024-01-02"), 4, 0, 4, "differs"),
        (day("2024-01-03"), None, 1, -1, "no_count"),
        (day("2024-01-04"), None, 5, -5, "no_count"),
    ]


def test_confidence_and_lift_include_baskets_of_all_sizes(spark):
    basket_items = [[1, 2, 2], [1, 2], [2, 1, 3], [1], [1, 3], [1], [2], [4]]
    lines = [
        {"transactionno": n, "productno": p}
        for n, items in enumerate(basket_items)
        for p in items
    ]
    refunds = [{"transactionno": n, "productno": 2, "quantity": -1} for n in (3, 99)]
    result_df = baskets.compute_pair_affinity(receipts(spark, *lines, *refunds))
    assert collect_rows(result_df) == [(1, 2, 3, 3 / 6, 3 / 4, 3 * 8 / (6 * 4))]


def test_counts_failures_per_quality_rule(spark):
    edge_case_rows = [
        *[{"productno": None}, {"transactionno": None}, {"customerno": None}],
        *[{"unitprice": None}],
        *[{"transactiontime": time} for time in ("24:00:00", "8:00:00", None)],
        *[{"quantity": 0, "saleamount": "0"}, {"quantity": -1}],
        *[{"weekno": 52}, {"year": None}],
        *[{"transactionno": 99, "gender": gender} for gender in "FMN"],
    ]
    valid_defaults = {
        "transactiontime": "00:00:00",
        "unitprice": "2",
        "saleamount": "2",
        "year": 2024,
    }
    assert set(
        collect_rows(rule_failures(receipts(spark, *edge_case_rows, **valid_defaults)))
    ) == {
        ("missing_key", 2, 14),
        ("missing_measure", 1, 14),
        ("bad_time", 3, 14),
        ("non_positive_quantity", 2, 14),
        ("amount_mismatch", 1, 14),
        ("calendar_mismatch", 1, 14),
        ("repeated_line", 2, 14),
    }


def test_null_key_is_orphan_even_when_receipts_contain_null_key(spark):
    receipts_df = receipts(spark, {}, {"productno": None}, monthname="January")
    months = ["January 2023", "january 2024", "january 2025", "Jan-24"]
    targets_df = targets(spark, *[{"monthyear": month} for month in months])
    inventory_df = counts(
        spark, {"productno": None}, {"productno": None}, row_on_day(2, salesoutletno=7)
    )
    assert set(
        collect_rows(keys.orphan_keys(receipts_df, targets_df, inventory_df))
    ) == {
        ("pastry_inventory", "productno", None, 1),
        ("pastry_inventory", "salesoutletno", "7", 1),
        ("pastry_inventory", "transactiondate", "2024-01-02", 1),
        ("sales_target", "monthname", "january", 2),
        ("sales_target", "monthname", "Jan-24", 1),
    }


def test_fact_inflation_multiplies_dimension_version_counts(spark):
    null_key_row = {"customerno": None, "productno": None, "saleamount": "5"}
    receipts_df = receipts(
        spark,
        {"gender": "F", "volume": 8},
        {"volume": 12},
        null_key_row,
        saleamount="1",
    )
    assert collect_rows(keys.fact_inflation(receipts_df)) == [
        (1, day("2024-01-01"), 3, 9, 7.0, 13.0, 3.0)
    ]


def test_price_change_lift_uses_other_products_as_control(spark):
    low_price = {"currentretailprice": "2"}
    high_price = {"currentretailprice": "3"}
    receipts_df = receipts(
        spark,
        row_on_day(2, quantity=100, **low_price),
        row_on_day(
            3, quantity=8, saleamount="16", currentwholesaleprice="1", **low_price
        ),
        row_on_day(5, quantity=4, saleamount="12", **high_price),
        row_on_day(9, quantity=7, ispromoitem="Y", **high_price),
        *[
            row_on_day(4, productno=2, quantity=5),
            row_on_day(6, productno=2, quantity=10),
            row_on_day(6, productno=None),
        ],
    )
    assert sorted(collect_rows(compute_price_change_effects(receipts_df, days=2))) == [
        (1, day("2024-01-05"), 2, 3, None, None, 8, 4, 16.0, 12.0, 0.25),
        (1, day("2024-01-09"), 3, 3, None, "Y", 0, 7, 0.0, 0.0, None),
    ]


def test_rollup_counts_distinct_receipts_without_expanding_receipt_lines(spark):
    tea = {"productgroup": "Beverage", "productcategory": "Tea"}
    lines = [tea, tea, tea | {"quantity": 2}, tea | {"productcategory": None}, {}]
    other_lines = [tea | {"transactionno": 2}, tea | {"transactionno": None}]
    result_df = outlets.monthly_rollup(
        receipts(spark, *lines, *other_lines, transactionno=1)
    )
    columns = [
        "depth",
        "productgroup",
        "productcategory",
        "line_count",
        "receipts",
        "units",
    ]
    leaf_rows = [
        ("Beverage", "Tea", 4, 2, 5),
        ("Beverage", None, 1, 1, 1),
        (None, None, 1, 1, 1),
    ]
    expected = [
        (0, None, None, 6, 2, 7),
        (1, "Beverage", None, 5, 2, 6),
        (1, None, None, 1, 1, 1),
    ]
    expected += [(depth, *row) for depth in (2, 3) for row in leaf_rows]
    assert to_multiset(result_df.select(columns)) == dict.fromkeys(expected, 1)
    (expand_node,) = [
        node for node in get_executed_plan(result_df).splitlines() if "Expand " in node
    ]
    assert "transactionno" not in expand_node

"""Tests for report edge cases, using hand-computed expected values, and for report publishing."""

from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    row_on_day,
    receipts,
    collect_rows,
    track_rows_read,
    settings,
)
from tillmart import history
from tillmart.reports import customers, employees, sales
from tillmart.reports.publish import (
    REPORTS,
    export_sheets,
    sort_in_published_order,
    publish_report,
)
from tillmart.schema import CUSTOMER
from tillmart.session import run_concurrently
from tillmart.star import stored
from tillmart.star.model import StarSchema
from tillmart.warehouse import Warehouse

# A fictional employee.
STAFF_NAME = {"stafffirstname": "Ada", "stafflastname": "Lin"}

# Sort keys for each sorted sheet; a "-" prefix means descending.
SHEET_ORDER = {
    "cat_trans_daytime_dow": ["dayofweek", "day_time"],
    "prod_sold_pcat_7days": ["date"],
    "prod_sold_pgroup_7days": ["date"],
    "prod_sold_ptype_7days": ["date"],
    "prod_sold_total_7days": ["date"],
    "volume_pcat": ["-total_sold"],
    "non_coffee_daytime": ["day_time", "-total_sold"],
    "percentage": ["-revenue"],
    "netto_sales": ["date"],
    "customer_age": ["-no_of_customers"],
    "customer_age_groups": ["-no_of_customers"],
    "transactions_loyalty_card": ["-no_of_transactions"],
    "products_loyalty_card": ["-no_of_products"],
    "employee_trans_ratio": ["datee"],
    "employee_non_tea_coffee_ratio": ["datee"],
}


def star(spark, *rows, **shared_fields):
    return StarSchema.from_receipts(receipts(spark, *rows, **shared_fields))


def compute_shift_totals(spark, *rows):
    return employees.shift_totals(star(spark, *rows, **STAFF_NAME))


def test_dimension_join_fans_out_already_duplicated_fact_lines(spark):
    star_schema = star(
        spark, {"gender": "F"}, {"gender": "N"}, transactionno=1, quantity=5
    )
    assert sorted(collect_rows(customers.purchases_by_gender(star_schema))) == [
        (10, 2, "F"),
        (10, 2, "N"),
    ]


def test_only_null_or_placeholder_marks_customer_as_unregistered(spark):
    surnames = [None, "NULL", "", "null"]
    rows = [
        {"customerno": n, "customersurname": surname}
        for n, surname in enumerate(surnames)
    ]
    star_schema = star(spark, *rows, {"customerno": None, "customersurname": "x"})
    assert collect_rows(customers.registered_customer_lines(star_schema)) == [(2, 5)]


def test_hours_map_to_dayparts_and_unmatched_lines_are_dropped(spark):
    times = [
        "06:00:00",
        "11:59:59",
        "12:00:00",
        "20:00:00",
        "24:10:00",
        "00:30:00",
        "7:00:00",
    ]
    rows = [{"transactiontime": time} for time in times] + [{"productno": None}]
    shared_fields = {
        "productcategory": "Tea",
        "dayofweekname": "Monday",
        "saleamount": "1.50",
    }
    assert collect_rows(
        sales.sales_by_weekday_and_time(star(spark, *rows, **shared_fields))
    ) == [
        ("Tea", "Monday", "afternoon", 1, 1, 1.5),
        ("Tea", "Monday", "late-afternoon", 1, 1, 1.5),
        ("Tea", "Monday", "morning", 2, 2, 3.0),
        ("Tea", "Monday", "night", 1, 1, 1.5),
        ("Tea", "Monday", None, 2, 2, 3.0),
    ]


def test_serving_size_requires_volume_and_unit(spark):
    rows = [
        {"productno": 1, "productcategory": "Tea", "volume": 12, "unitofmeasure": "oz"},
        {"productno": 2, "productcategory": "Tea", "volume": 12, "quantity": 2},
        {
            "productno": 3,
            "productcategory": "Tea",
            "unitofmeasure": "oz",
            "quantity": 3,
        },
        {"productno": None, "quantity": None},
    ]
    result_df = sales.units_by_serving_size(star(spark, *rows))
    assert collect_rows(result_df) == [
        ("Tea", None, 5),
        ("Tea", "12 oz", 1),
        (None, None, None),
    ]


def test_non_coffee_units_exclude_only_exact_coffee_categories_and_null(spark):
    categories = ["Coffee", "Coffee beans", None, "coffee", "Tea"]
    rows = [
        {"productno": n, "quantity": n, "productcategory": c}
        for n, c in enumerate(categories)
    ]
    result_df = sales.non_coffee_units_by_time(
        star(spark, *rows, transactiontime="16:00:00")
    )
    assert collect_rows(result_df) == [
        ("late-afternoon", "Tea", 4),
        ("late-afternoon", "coffee", 3),
    ]


def test_all_lines_count_as_promoted_if_any_product_version_is_promoted(spark):
    rows = [
        {"ispromoitem": "Y", "gender": "F", "quantity": 3},
        {"ispromoitem": "N", "customerno": None},
        {"ispromoitem": "y", "gender": "F", "productno": 2},
    ]
    result_df = customers.promoted_purchases_by_gender(star(spark, *rows))
    assert set(collect_rows(result_df)) == {(6, 2, "F"), (2, 2, None)}


def test_card_holder_counts_include_null_and_exclude_placeholder(spark):
    cards = [(1, "A"), (1, "B"), (2, None), (3, "NULL"), (None, None), (4, "NULL")]
    star_schema = star(
        spark,
        *[
            {"customerno": customer_no, "loyaltycardnumber": card}
            for customer_no, card in cards
        ],
    )
    assert collect_rows(
        customers.card_holder_counts(star_schema.dimensions[CUSTOMER])
    ) == [(4, 5)]


def test_all_customer_lines_are_attributed_to_each_loyalty_card(spark):
    rows = [
        {"loyaltycardnumber": "A", "quantity": 2},
        {"loyaltycardnumber": "B", "transactionno": None},
        {"customerno": None, "quantity": None},
    ]
    star_schema = star(spark, *rows)
    assert collect_rows(customers.lines_by_card(star_schema)) == [
        (2, "A"),
        (2, "B"),
        (1, None),
    ]
    assert collect_rows(customers.units_by_card(star_schema)) == [
        (6, "A"),
        (6, "B"),
        (None, None),
    ]


def test_boundary_ages_map_to_lower_group_and_fifties_to_over_60(spark):
    birth_years = [
        "2005",
        "1994",
        "1994",
        "2004",
        "1973",
        "1900",
        "NULL",
        "NULL",
        None,
        None,
    ]
    rows = [
        {"customerno": n, "birthyear": year, "quantity": 2}
        for n, year in enumerate(birth_years)
    ]
    age_totals_df = customers.age_totals(star(spark, *rows, year=2024))
    counts_by_age = {
        age: line_count
        for line_count, age in collect_rows(customers.lines_by_age(age_totals_df))
    }
    assert counts_by_age == {19: 1, 20: 1, 30: 2, 51: 1, 124: 1, None: 4}
    expected_groups = [(4, "NO INFO"), (3, "20-30"), (2, "OVER 60"), (1, "UNDER 20")]
    assert collect_rows(customers.lines_by_age_group(age_totals_df)) == expected_groups
    expected_purchases = {
        (line_count, group, 2 * line_count, line_count)
        for line_count, group in expected_groups
    }
    assert (
        set(collect_rows(customers.purchases_by_age_group(age_totals_df)))
        == expected_purchases
    )


def test_rolling_sums_cover_seven_sale_dates_not_calendar_days(spark):
    star_schema = star(
        spark, *[row_on_day(n) for n in range(1, 28, 3)], productname="Bun", quantity=9
    )
    result_df = sales.rolling_lines_by_product(star_schema)
    assert [total for (total,) in collect_rows(result_df, "cumulative_sum")] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        7,
    ]


def test_non_coffee_shares_exclude_coffee_from_daily_total(spark):
    quantity_by_category = {
        "Coffee": 100,
        "Coffee beans": 100,
        None: 100,
        "coffee": 1,
        "Tea": 31,
    }
    rows = [
        {"productcategory": category, "quantity": quantity}
        for category, quantity in quantity_by_category.items()
    ]
    star_schema = star(spark, *[row | {"productno": n} for n, row in enumerate(rows)])
    shares = collect_rows(
        sales.non_coffee_daily_shares(star_schema), "category", "percentage"
    )
    assert dict(shares) == {"coffee": 3.13, "Tea": 96.88}


def test_list_margins_count_lines_not_units(spark):
    prices = {"currentretailprice": "3.10", "currentwholesaleprice": "1.00"}
    star_schema = star(
        spark, {"quantity": 3}, {"quantity": -1}, productname="Bun", **prices
    )
    assert collect_rows(sales.daily_list_margins(star_schema)) == [
        (day("2024-01-01"), "Bun", 4.2)
    ]


def test_employee_running_totals_accumulate_in_descending_date_order(spark):
    shifts = [row_on_day(n, saleamount=f"{n}.00", staffno=n % 2) for n in range(1, 10)]
    result_df = employees.running_revenue_per_line(compute_shift_totals(spark, *shifts))
    expected = [
        ("Ada Lin", "1", (n + 9) / 2, day(f"2024-01-0{n}")) for n in range(3, 10)
    ]
    assert collect_rows(result_df) == expected


def test_shifts_on_same_date_are_cross_joined(spark):
    shifts = [
        row_on_day(1, salesoutletno=10, saleamount="1.00"),
        row_on_day(1, salesoutletno=2, saleamount="4.01"),
    ]
    result_df = employees.running_revenue_per_line(compute_shift_totals(spark, *shifts))
    ratios = sorted(row[1:3] for row in collect_rows(result_df))
    assert ratios == [("10", 0.5), ("10", 1.0), ("2", 2.51), ("2", 5.01)]


def test_running_share_of_extras_skips_shifts_without_extras(spark):
    tea = {"productno": 1, "productcategory": "Tea"}
    bun = {"productno": 2, "productcategory": "Bun"}
    shifts_df = compute_shift_totals(
        spark,
        row_on_day(3, **tea),
        row_on_day(2, **bun),
        row_on_day(2, **tea),
        row_on_day(1, **bun),
    )
    assert [
        row[2] for row in collect_rows(employees.running_share_of_extras(shifts_df))
    ] == [0.5, 0.33]


def publish_all(spark, root, history_dir):
    warehouse = Warehouse(spark, str(root))
    receipts_df = history.receipts(spark, history_dir)
    stored.write_dimensions(warehouse, receipts_df)
    stored.store_receipt_fact(warehouse, receipts_df)
    run_date = day("2024-04-02")
    reports = run_concurrently(
        spark, lambda name: publish_report(warehouse, name, run_date), REPORTS
    )
    return warehouse, {
        name: sheet for sheets in reports.values() for name, sheet in sheets.items()
    }


@pytest.fixture(scope="module")
def published(spark, odd_history, tmp_path_factory):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return publish_all(spark, tmp_path_factory.mktemp("published"), odd_history)


@pytest.mark.parametrize("name", SHEET_ORDER)
def test_sheet_preserves_sort_order_across_files(published, name):
    def get_sort_key(row):
        values = [
            (row[key.lstrip("-")], key.startswith("-")) for key in SHEET_ORDER[name]
        ]
        return [
            (1,) if value is None else (0, -value if descending else value)
            for value, descending in values
        ]

    sheet = published[1][name]
    sort_keys = [get_sort_key(row) for row in sort_in_published_order(sheet).collect()]
    assert len(list_data_files(sheet.path)) > 1 and sort_keys == sorted(sort_keys)


def test_exported_sheets_include_header_and_preserve_sort_order(published, tmp_path):
    sheet = published[1]["customer_age_groups"]
    export_sheets({"ages": sheet}, str(tmp_path))
    (csv_path,) = tmp_path.glob("ages/*.csv")
    expected_rows = [
        f"{line_count},{group}"
        for line_count, group in collect_rows(sort_in_published_order(sheet))
    ]
    assert csv_path.read_text().splitlines() == [
        "no_of_customers,age_groups",
        *expected_rows,
    ]


def test_republishing_overwrites_only_that_report_and_date(published):
    warehouse, _ = published
    sheet = publish_report(warehouse, "employees", day("2024-04-09"))[
        "employee_trans_ratio"
    ]
    rows_before = sheet.read().toArrow()
    files_before = list_data_files(warehouse.root)
    publish_report(warehouse, "employees", day("2024-04-09"))
    changed_files = files_before.items() ^ list_data_files(warehouse.root).items()
    assert {Path(name).parts[:2] for name, _ in changed_files} == {
        ("reports09-04-2024", "employees")
    }
    assert_same_rows(sheet.read(), rows_before)


def test_customer_sheets_share_two_scans_and_count_every_dimension_version(spark):
    customer_rows = [
        (1, "F", "1990"),
        (1, "N", "1990"),
        (2, "F", "1990"),
        (3, None, None),
        (None,) * 3,
    ]
    product_rows = [
        (1, "Tea"),
        (2, "Tea"),
        (2, "Bun"),
        (3, "Tea"),
        (4, None),
        (None, None),
    ]
    date_rows = [
        row_on_day(1, year=2024),
        row_on_day(2, year=2024),
        row_on_day(3, year=2024),
        row_on_day(3, year=2024, weekno=1),
    ]
    date_rows += [row_on_day(4, year=2023), row_on_day(4), {"transactiondate": None}]
    columns = ["customerno", "gender", "birthyear", "productno", "productcategory"]
    rows = [
        dict(zip(columns, customer + product))
        for customer in customer_rows
        for product in product_rows
    ]
    star_schema = StarSchema.from_receipts(
        receipts(spark, *[row | date_row for row in rows for date_row in date_rows])
    )
    tracked_df, get_rows_read = track_rows_read(star_schema.lines)

    sheets = customers.sheets(
        StarSchema(tracked_df, star_schema.dimensions, star_schema.hot_ids)
    )
    results = run_concurrently(spark, lambda name: sheets[name].toArrow(), sheets)

    assert get_rows_read() == 2 * star_schema.lines.count()
    standalone_sheets = {
        "customer_age": customers.lines_by_age(customers.age_totals(star_schema)),
        "prod_trans_gender": customers.purchases_by_gender(star_schema),
        "prod_trans_gender_cat": customers.purchases_by_gender_and_category(
            star_schema
        ),
        "prod_trans_age_g_cat": customers.purchases_by_age_group_and_category(
            star_schema
        ),
    }
    for name, expected_df in standalone_sheets.items():
        assert_same_rows(results[name], expected_df)

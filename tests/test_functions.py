"""Edge-case tests for column expressions."""

import itertools
import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, struct

from tests.support import collect_rows
from tillmart.functions.keys import composite_key
from tillmart.functions.numbers import ratio_to_cents
from tillmart.functions.people import CORRECTED_AGE_GROUPS, age_group, birth_year
from tillmart.functions.times import (
    clock_hour,
    day_part,
    is_month_label,
    month_from_label,
    year_from_label,
)


def check(spark, schema, expression, expected):
    df = spark.createDataFrame([(value,) for value in expected], schema)
    assert dict(collect_rows(df, "*", expression)) == expected


def test_age_group_upper_bounds_are_inclusive(spark):
    published_groups = {
        **{
            -5: "UNDER 20",
            19: "UNDER 20",
            20: "20-30",
            30: "20-30",
            31: "30-40",
            40: "30-40",
        },
        **{
            41: "40-50",
            50: "40-50",
            51: "OVER 60",
            60: "OVER 60",
            61: "OVER 60",
            None: "NO INFO",
        },
    }
    check(spark, "age int", age_group(col("age")), published_groups)
    corrected_groups = published_groups | {51: "50-60", 60: "50-60"}
    check(
        spark, "age int", age_group(col("age"), CORRECTED_AGE_GROUPS), corrected_groups
    )


def test_day_part_requires_two_digit_hour_and_colon(spark):
    expected = {
        **{
            "01:00:00": "night",
            "05:59:59": "night",
            "06:00:00": "morning",
            "11:x": "morning",
        },
        **{
            "12:00:00": "afternoon",
            "15:59:59": "afternoon",
            "16:00:00": "late-afternoon",
        },
        **{"20:59:59": "late-afternoon", "21:00:00": "night", "24:10:00": "night"},
        **dict.fromkeys(["00:10:00", "25:00:00", "7:15:00", "08", "08.00", "", None]),
    }
    check(spark, "time string", day_part("time"), expected)


def test_clock_hour_requires_strict_time_format(spark):
    invalid_times = [
        "24:00:00",
        "7:15:00",
        "08:60:00",
        "08:00",
        "08:00:00\n",
        "٠٨:00:00",
        None,
    ]
    expected = {"00:00:00": 0, "23:59:59": 23, **dict.fromkeys(invalid_times)}
    check(spark, "time string", clock_hour("time"), expected)


def test_birth_years_are_integers_or_null(spark):
    invalid_years = ["NULL", "", "1990.0", "1e3", "19 90", "99999999999", None]
    expected = {"1990": 1990, " 1990 ": 1990, "-5": -5, **dict.fromkeys(invalid_years)}
    check(spark, "birthyear string", birth_year(), expected)


def test_month_labels_split_on_each_space(spark):
    parsed_label = struct(
        month_from_label("text"), year_from_label("text"), is_month_label("text")
    )
    expected = {
        "April 2023": ("April", "2023", True),
        "april 2023": ("april", "2023", False),
        "April  2023": ("April", "", False),
        "April": ("April", None, False),
        " April": ("", "April", False),
        None: (None, None, None),
    }
    check(spark, "text string", parsed_label, expected)


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    numerators = [
        "0",
        "1",
        "2.01",
        "-2.01",
        "0.01",
        "49999999.99",
        "9999999999999999.99",
    ]
    denominators = [1, 2, -2, 3, 8, 10**10, 2**62]
    pairs = [(Decimal(a), b) for a in numerators for b in denominators]
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), 0), (None, 1)], "a decimal(18,2), b long"
    )

    def compute_expected_ratio(a, b):
        if a is None or b == 0:
            return None
        quotient = Fraction(a) / b
        cents = math.floor(abs(quotient) * 100 + Fraction(1, 2))
        return (cents if quotient > 0 else -cents) / 100

    for a, b, result in collect_rows(df, "a", "b", ratio_to_cents(col("a"), col("b"))):
        assert result == compute_expected_ratio(a, b), (a, b)


def test_composite_key_is_unique_for_distinct_rows(spark):
    numbers = [None, 1, -1, 11]
    strings = [None, "", "-", "1", ")(", "1)(1"]
    rows = list(itertools.product(numbers, numbers, strings))
    keys_df = spark.createDataFrame(rows, "a long, b long, c string").select(
        composite_key(*"abc")
    )
    assert len(set(collect_rows(keys_df))) == len(rows)

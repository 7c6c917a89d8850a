"""Time-of-day and month expressions. Source times are local-time strings with no time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    get,
    split,
    substring,
    substring_index,
    trunc,
    when,
)

# Hours in each day part of the sales report. Hour 00 is not in any day part.
DAY_PART_HOURS = {
    "morning": (6, 7, 8, 9, 10, 11),
    "afternoon": (12, 13, 14, 15),
    "late-afternoon": (16, 17, 18, 19, 20),
    "night": (21, 22, 23, 24, 1, 2, 3, 4, 5),
}

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def day_part(time_col: str) -> Column:
    """Return the day part for a time's ``HH:`` prefix, or null if none matches."""
    hour_prefix = substring(time_col, 1, 3)
    return coalesce(
        *[
            when(hour_prefix.isin([f"{hour:02}:" for hour in hours]), part)
            for part, hours in DAY_PART_HOURS.items()
        ]
    )


def clock_hour(time_col: str) -> Column:
    """Return the hour of a strict ``HH:mm:ss`` time (00:00:00 to 23:59:59), or null if invalid."""
    is_valid = col(time_col).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return when(is_valid, substring(time_col, 1, 2).try_cast("int"))


def month_start(date_col: str = "transactiondate") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month").alias("month_start")


def month_label(date_col: str) -> Column:
    """Format a date as the month label used in the targets feed, such as ``April 2023``."""
    return date_format(date_col, "MMMM yyyy")


def is_month_label(label_col: str) -> Column:
    """Check whether a string exactly matches the month label format, such as ``April 2023``."""
    return col(label_col).rlike(rf"\A({'|'.join(MONTH_NAMES)}) [0-9]{{4}}\z")


def month_from_label(label_col: str) -> Column:
    """Return the text before the first space of a month label, without validating it."""
    return substring_index(label_col, " ", 1)


def year_from_label(label_col: str) -> Column:
    """Return the second space-delimited token of a month label, or null if it has no space."""
    return get(split(label_col, " "), 1)

"""Column expressions for customer birth years and age groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Published age groups and their inclusive upper bounds. Ages 51 to 60 have no group and fall
# into the oldest one; CORRECTED_AGE_GROUPS adds the missing group.
PUBLISHED_AGE_GROUPS = {"UNDER 20": 19, "20-30": 30, "30-40": 40, "40-50": 50}
CORRECTED_AGE_GROUPS = PUBLISHED_AGE_GROUPS | {"50-60": 60}
OLDEST_AGE_GROUP = "OVER 60"
UNKNOWN_AGE_GROUP = "NO INFO"


def birth_year() -> Column:
    """Parse ``birthyear`` as an int, allowing surrounding spaces; return null if invalid."""
    raw_year = col("birthyear")
    return when(raw_year.rlike(r"\A *[+-]?[0-9]+ *\z"), raw_year.try_cast("int"))


def age_group(age: Column, groups: Mapping[str, int] = PUBLISHED_AGE_GROUPS) -> Column:
    """Return the label of the first group whose upper bound is at least ``age``."""
    label = when(age.isNull(), UNKNOWN_AGE_GROUP)
    for name, max_age in groups.items():
        label = label.when(age <= max_age, name)
    return label.otherwise(OLDEST_AGE_GROUP)

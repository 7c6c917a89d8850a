"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    months_between,
    translate,
    trim,
    unix_date,
)

from tillmart.functions.missing import is_given, not_null
from tillmart.functions.numbers import sum_or_zero
from tillmart.functions.times import month_start
from tillmart.operators.components import component_roots
from tillmart.operators.joins import lookup_join
from tillmart.operators.tiles import with_quantile_scores
from tillmart.schema import PLACEHOLDER
from tillmart.sources.scratch import materialize
from tillmart.star.facts import sale_lines

CONTACT_COLUMNS = ("customeremail", "loyaltycardnumber")


def rfm_scores(receipts: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per loyalty member, each scored from 1 to 5.

    Scores are exact quintiles over all members, with 5 being the best. Recency is measured from
    the latest purchase date of any member.
    """
    loyalty_df = receipts.filter(is_given("loyaltycardnumber"))
    lines_df = sale_lines(loyalty_df).filter(not_null("customerno", "transactiondate"))
    members_df = lines_df.groupBy("customerno").agg(
        unix_date(F.max("transactiondate")).alias("last_day"),
        count_distinct("transactionno").alias("frequency"),
        sum_or_zero("saleamount").alias("monetary"),
    )
    members_df = materialize(members_df, "members")
    measures = {
        "r_score": col("last_day"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    latest_day = members_df.agg(F.max("last_day")).first()[0] or 0
    return with_quantile_scores(members_df, measures, 5).select(
        "customerno",
        (latest_day - col("last_day")).alias("recency_days"),
        "frequency",
        col("monetary").cast("double"),
        *measures,
    )


def compute_cohort_retention(receipts: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customerno"))
    months_since = months_between("month_start", "cohort_month").cast("int")
    # All cohort members are active in the first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        receipts.filter(not_null("customerno", "transactiondate"))
        .select("customerno", month_start())
        .distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def resolve_identities(receipts: DataFrame) -> DataFrame:
    """Map each customer number to the same person's lowest customer number and account count.

    Accounts belong to one person if they are transitively linked by shared emails or loyalty cards.
    """
    identified_df = receipts.filter(not_null("customerno"))
    accounts_df = materialize(
        identified_df.select("customerno", *CONTACT_COLUMNS).distinct(), "accounts"
    )
    roots_df = component_roots(_build_contact_edges(accounts_df)).toDF(
        "customerno", "person_no"
    )
    identities_df = (
        accounts_df.select("customerno").distinct().join(roots_df, "customerno", "left")
    )
    identities_df = identities_df.withColumn(
        "person_no", coalesce("person_no", "customerno")
    )
    account_counts_df = roots_df.groupBy("person_no").agg(
        (count("*") + 1).alias("accounts")
    )
    joined_df = lookup_join(
        identities_df, account_counts_df, ["person_no"], key_source=roots_df
    )
    return joined_df.select("customerno", "person_no", "accounts").fillna(
        {"accounts": 1}
    )


def _build_contact_edges(accounts: DataFrame) -> DataFrame:
    """Link accounts to the lowest customer number per shared email or card, avoiding all pairs."""
    normalized = translate(
        trim("contact"), string.ascii_uppercase, string.ascii_lowercase
    )
    contacts_df = (
        accounts.unpivot("customerno", list(CONTACT_COLUMNS), "kind", "contact")
        .withColumn("contact", normalized)
        .filter(~col("contact").isin("", PLACEHOLDER.lower()))
    )
    shared_df = (
        contacts_df.groupBy("kind", "contact")
        .agg(F.min("customerno").alias("first"), F.max("customerno").alias("last"))
        .filter(col("first") < col("last"))
    )
    return lookup_join(contacts_df, shared_df, ["kind", "contact"], "inner").select(
        "customerno", "first"
    )

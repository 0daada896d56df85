"""Conformed dimensions: accounts, customers (current and history), dates,
locations and products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import expressions as E
from ledgerlake.operators.temporal import deduplicate_records, latest_per_key, validity_intervals
from ledgerlake.sources.incremental import upsert
from ledgerlake.sources.store import staged

ACCOUNT_ATTRS = [
    "account_key", "account_id", "customer_key", "product_key", "account_type", "account_status",
    "initial_deposit", "minimum_balance", "balance", "credit_limit", "opened_date", "closed_date",
]
CUSTOMER_ATTRS = [
    "customer_key", "customer_id", "first_name", "last_name", "email", "phone_number", "address",
    "city", "state", "country", "postal_code", "customer_segment", "customer_since_date",
    "total_accounts", "active_accounts", "total_transaction_volume", "last_transaction_date",
    "is_active",
]
PRODUCT_MEASURES = [
    "product_categories_used", "product_subcategories_used", "first_product_date",
    "latest_product_date", "active_products_count",
]
DIM_CUSTOMER_COLUMNS = CUSTOMER_ATTRS + PRODUCT_MEASURES + [
    "created_at", "updated_at", "valid_from", "valid_to", "is_current", "dw_updated_at",
]


def dim_account(accounts: DataFrame, products: DataFrame, now: dt.datetime) -> DataFrame:
    """Latest version of each account with its product terms, balance segment and funds.

    A product key stored twice repeats the account row (left join).
    """
    latest = deduplicate_records(accounts, "account_key")
    prod = products.select(
        "product_key", "product_name", "product_category", "product_subcategory",
        "interest_rate", "monthly_fee",
    )
    joined = latest.join(prod, "product_key", "left")
    return joined.select(
        *ACCOUNT_ATTRS,
        "product_name", "product_category", "product_subcategory", "interest_rate",
        "monthly_fee",
        E.balance_segment("balance").alias("balance_segment"),
        E.available_funds("product_category", "balance", "credit_limit", "minimum_balance")
        .cast("decimal(19,2)").alias("available_funds"),
        "created_at", "updated_at",
        F.lit(now).cast("timestamp").alias("dw_updated_at"),
    )


def _with_product_measures(customers: DataFrame, product_metrics: DataFrame) -> DataFrame:
    return customers.join(product_metrics.select("customer_key", *PRODUCT_MEASURES),
                          "customer_key", "left")


def dim_customer(customers: DataFrame, product_metrics: DataFrame, now: dt.datetime) -> DataFrame:
    """One current row per customer: its latest version plus product-adoption measures.

    Validity starts at the kept version's ingestion time and is always open,
    so earlier versions are not kept (see ``dim_customer_history`` for that).
    """
    latest = deduplicate_records(customers, "customer_key")
    out = _with_product_measures(latest, product_metrics)
    return out.select(
        *CUSTOMER_ATTRS, *PRODUCT_MEASURES, "created_at", "updated_at",
        F.col("ingestion_timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(now).cast("timestamp").alias("dw_updated_at"),
    )


def dim_customer_history(
    customers: DataFrame, product_metrics: DataFrame, now: dt.datetime
) -> DataFrame:
    """Type-2 customer dimension: one version per delivery batch, adjoining intervals.

    Per (customer, ingestion time) the version with the greatest
    ``updated_at`` is kept; it is valid from its ingestion time to the next
    version's, and the last one is current.
    """
    versions = latest_per_key(
        customers, ["customer_key", "ingestion_timestamp"],
        [F.col("updated_at").desc_nulls_last()],
    )
    versions = validity_intervals(versions, "customer_key", "ingestion_timestamp")
    out = _with_product_measures(versions, product_metrics)
    return out.select(
        *CUSTOMER_ATTRS, *PRODUCT_MEASURES, "created_at", "updated_at", "valid_from",
        "valid_to", "is_current", F.lit(now).cast("timestamp").alias("dw_updated_at"),
    )


def dim_customer_incremental(target: DataFrame | None, rebuilt: DataFrame) -> DataFrame:
    """Merge newly ingested customer rows into a stored customer dimension.

    ``rebuilt`` is ``dim_customer`` over the current tables. Rows whose
    ``valid_from`` is after the target's greatest (1900-01-01 when empty) are
    merged on (customer_key, valid_from) without deletes; stored rows keep
    their old attributes.
    """
    floor = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
    if target is not None:
        high = target.agg(F.max("valid_from")).first()[0]
        floor = high if high is not None else floor
    increment = rebuilt.filter(F.col("valid_from") > F.lit(floor))
    if target is None:
        return increment
    return upsert(target, staged(increment, "new_customers"), ["customer_key", "valid_from"])


def dim_date(dates: DataFrame) -> DataFrame:
    """Calendar rows with season, quarter label, month name and year-month label."""
    return dates.select(
        "*",
        E.season("month").alias("season"),
        F.concat(F.lit("Q"), F.col("quarter").cast("string"), F.lit(" "),
                 F.col("year").cast("string")).alias("quarter_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.date_format("full_date", "yyyy-MM").alias("year_month"),
    )


def dim_location(locations: DataFrame) -> DataFrame:
    """Locations with a Domestic/International label and a display name."""
    return locations.select(
        "*",
        E.location_type("country_code").alias("location_type"),
        F.concat(F.col("city"), F.lit(", "), F.col("state"), F.lit(", "), F.col("country")).alias(
            "full_location_name"
        ),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Products with interest-rate and fee tiers."""
    return products.select(
        "*",
        E.interest_rate_tier("interest_rate").alias("interest_rate_tier"),
        E.fee_tier("monthly_fee").alias("fee_tier"),
    )

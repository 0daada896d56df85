"""Declared schemas of the six raw banking extracts.

Every field is nullable so that the data-quality checks can see bad rows.
Money is DECIMAL(18,2) so that sums do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_AUDIT = [
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("ingestion_timestamp", T.TimestampType()),
]

CUSTOMERS = _schema(
    [
        ("customer_key", T.LongType()),
        ("customer_id", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone_number", T.StringType()),
        ("address", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("country", T.StringType()),
        ("postal_code", T.StringType()),
        ("customer_segment", T.StringType()),
        ("customer_since_date", T.DateType()),
        ("total_accounts", T.LongType()),
        ("active_accounts", T.LongType()),
        ("total_transaction_volume", MONEY),
        ("last_transaction_date", T.DateType()),
        ("is_active", T.BooleanType()),
    ]
    + _AUDIT
)

ACCOUNTS = _schema(
    [
        ("account_key", T.LongType()),
        ("account_id", T.StringType()),
        ("customer_key", T.LongType()),
        ("product_key", T.LongType()),
        ("account_type", T.StringType()),
        ("account_status", T.StringType()),
        ("initial_deposit", MONEY),
        ("minimum_balance", MONEY),
        ("balance", MONEY),
        ("credit_limit", MONEY),
        ("opened_date", T.DateType()),
        ("closed_date", T.DateType()),
    ]
    + _AUDIT
)

TRANSACTIONS = _schema(
    [
        ("transaction_id", T.StringType()),
        ("account_key", T.LongType()),
        ("customer_key", T.LongType()),
        ("product_key", T.LongType()),
        ("location_key", T.LongType()),
        ("date_key", T.LongType()),
        ("transaction_type", T.StringType()),
        ("transaction_amount", MONEY),
        ("fee_amount", MONEY),
        ("transaction_status", T.StringType()),
    ]
    + _AUDIT
)

PRODUCTS = _schema(
    [
        ("product_key", T.LongType()),
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("product_category", T.StringType()),
        ("product_subcategory", T.StringType()),
        ("interest_rate", T.DoubleType()),
        ("monthly_fee", MONEY),
        ("is_active", T.BooleanType()),
    ]
    + _AUDIT
)

LOCATIONS = _schema(
    [
        ("location_key", T.LongType()),
        ("location_id", T.StringType()),
        ("location_name", T.StringType()),
        ("address", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("region", T.StringType()),
        ("country", T.StringType()),
        ("country_name", T.StringType()),
        ("country_code", T.StringType()),
        ("currency_code", T.StringType()),
        ("postal_code", T.StringType()),
        ("timezone", T.StringType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
    ]
    + _AUDIT
)

DATES = _schema(
    [
        ("date_key", T.LongType()),
        ("full_date", T.DateType()),
        ("year", T.IntegerType()),
        ("quarter", T.IntegerType()),
        ("month", T.IntegerType()),
        ("day", T.IntegerType()),
        ("day_of_week", T.IntegerType()),
        ("is_weekend", T.BooleanType()),
        ("is_holiday", T.BooleanType()),
        ("fiscal_year", T.IntegerType()),
    ]
    + _AUDIT
)

# Table name -> (schema, merge key). The key is the column each bronze load merges on.
SOURCES: dict[str, tuple[T.StructType, str]] = {
    "customers": (CUSTOMERS, "customer_key"),
    "accounts": (ACCOUNTS, "account_key"),
    "transactions": (TRANSACTIONS, "transaction_id"),
    "products": (PRODUCTS, "product_key"),
    "locations": (LOCATIONS, "location_key"),
    "dates": (DATES, "date_key"),
}

"""Metrics, facts and reports on a few rows made up for the tests, with results worked
out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import facts as G
from ledgerlake.operators import metrics as M
from ledgerlake.operators import quality as Q
from ledgerlake.operators import reports as R
from ledgerlake.sources.schemas import SOURCES

AS_OF = dt.date(2025, 12, 31)
NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def _value(value):
    if isinstance(value, Decimal):
        return float(value)
    return round(value, 6) if isinstance(value, float) else value


def _rows(df, columns=None):
    """Rows as tuples with plain numbers, in the order of the result."""
    return [tuple(map(_value, row)) for row in (df if columns is None else df.select(*columns)).collect()]


def _sorted(df, columns=None):
    return sorted(_rows(df, columns), key=lambda row: [(v is not None, v) for v in row])


@pytest.fixture(scope="module")
def table(spark):
    """Build rows of an extract; columns that are not named stay null."""
    def build(name, columns, *rows):
        schema = SOURCES[name][0]
        given = [dict(zip(columns.split(), row)) for row in rows]
        money = {f.name for f in schema if f.dataType.typeName() == "decimal"}
        values = [
            tuple(Decimal(str(row[c])) if c in money and row.get(c) is not None else row.get(c) for c in schema.names)
            for row in given]
        return spark.createDataFrame(values, schema)

    return build


@pytest.fixture(scope="module")
def dates(table):
    return table("dates", "date_key full_date", (105, dt.date(2025, 1, 5)), (120, dt.date(2025, 1, 20)), (201, FEB))


@pytest.fixture(scope="module")
def transactions(table):
    return table(
        "transactions", "transaction_id account_key customer_key date_key transaction_type transaction_amount fee_amount",
        ("t1", 1, 1, 105, "Deposit", 100, 1), ("t2", 1, 1, 105, "Withdrawal", 30, 0.5),
        ("t3", 1, 1, 120, "Transfer", 10, None), ("t4", 1, 1, 201, "Deposit", 360, 2),
        ("t5", 2, 1, 201, "Deposit", 40, 1), ("t6", 2, 1, 999, "Payment", 5, 0),
        ("t7", None, None, 105, "Deposit", 7, 0))


def test_account_metrics(table, transactions, dates):
    accounts = table("accounts", "account_key", (1,), (2,), (3,))
    assert _sorted(M.account_metrics(accounts, transactions, dates)) == [
        (1, JAN, 3, 80, 1.5, 40, None, None),
        (1, FEB, 1, 360, 2, 360, 80, 350),
        (2, None, 1, 0, 0, 0, None, None),
        (2, FEB, 1, 40, 1, 40, 0, None),
        (3, None, 0, 0, None, 0, None, None)]


def test_account_metrics_count_repeated_accounts(table, transactions, dates):
    twice = table("accounts", "account_key", (1,), (1,))
    got = _sorted(M.account_metrics(twice, transactions, dates), ["month", "monthly_transactions", "net_monthly_change"])
    assert got == [(JAN, 3, 160), (FEB, 1, 720)]


def test_customer_metrics(table, transactions, dates):
    customers = table("customers", "customer_key", (1,), (2,))
    assert _sorted(M.customer_metrics(customers, transactions, dates)) == [
        (1, None, 1, 5, 5, None, None),
        (1, JAN, 3, 140, 70, 5, 2700),
        (1, FEB, 2, 400, 400, 140, 185.71),
        (2, None, 0, None, None, None, None)]


DEPOSITS = (1, 166.666667, 1.333333)
OWN_RANKS = [
    (1, 1, "Deposit", JAN, 1, 100, 100, 1, *DEPOSITS, 1, "Normal"),
    (1, 1, "Deposit", FEB, 1, 360, 360, 2, *DEPOSITS, 1, "High"),
    (1, 1, "Transfer", JAN, 1, 10, 10, None, 1, 10, None, 3, "Normal"),
    (1, 1, "Withdrawal", JAN, 1, 30, 30, 0.5, 1, 30, 0.5, 2, "Normal"),
    (1, 2, "Deposit", FEB, 1, 40, 40, 1, *DEPOSITS, 2, "Low")]


def test_transaction_metrics(transactions, dates):
    assert _sorted(M.transaction_metrics(transactions, dates, match_account=True)) == OWN_RANKS
    # Both accounts with deposits in February also take the rank of the other.
    crossed = [(*OWN_RANKS[1][:-2], 2, "High"), (*OWN_RANKS[4][:-2], 1, "Low")]
    assert set(_rows(M.transaction_metrics(transactions, dates))) == {*OWN_RANKS, *crossed}
    assert M.transaction_metrics(transactions, dates).count() == 7


def test_customer_scorecard(spark, table, transactions, dates):
    customers = table(
        "customers", "customer_key customer_segment total_accounts active_accounts", (1, "Retail", 2, 1))
    products = spark.createDataFrame(
        [(1, 3, 4, 5)], "customer_key long, product_categories_used long, product_subcategories_used long, "
        "active_products_count long")
    card = G.fact_customer_metrics(
        M.customer_metrics(customers, transactions, dates), products, customers,
        M.transaction_summary(transactions, dates), NOW)
    same = (3, 4, 5, "Retail", 2, 1)
    assert _sorted(card.drop("dw_updated_at")) == [
        (1, None, 1, 5, 5, None, *same, None, None, None, "Low", "Declining"),
        (1, JAN, 3, 140, 70, 2700, *same, 1.5, 3, 1, "Low", "High Growth"),
        # The fees of both accounts count twice, as their transaction metrics appear twice.
        (1, FEB, 2, 400, 400, 185.71, *same, 6, 1, 2, "Low", "High Growth")]


def test_daily_balances(spark, table, transactions, dates):
    columns = "account_key account_type account_status balance minimum_balance credit_limit opened_date closed_date"
    accounts = table(
        "accounts", columns,
        (1, "Credit", "Active", 50, 60, 100, dt.date(2025, 1, 5), None),
        (2, "Savings", "Closed", 5, 0, None, dt.date(2025, 1, 10), dt.date(2025, 1, 20)),
        (2, "Savings", "Closed", 9, 0, None, dt.date(2025, 1, 10), dt.date(2025, 1, 20)))
    risk = spark.createDataFrame(
        [(1, 1, 50.5, 4)], "account_key long, below_minimum_balance_flag int, credit_utilization_pct double, "
        "rapid_transaction_count long")
    days = G.fact_account_balances(accounts, dates, transactions, risk, dt.date(2025, 1, 31), NOW)
    first = ("Credit", "Active", 60, 100, 1, 50.5, 4)
    month = (50, 50, 50, 3, 1.5, 2, "No Change", "Medium Risk")
    assert _sorted(days.drop("dw_updated_at")) == [
        (1, 105, dt.date(2025, 1, 5), *first, 2, 70, 1.5, 50, 50, *month),
        (1, 120, dt.date(2025, 1, 20), *first, 1, 0, None, 50, 50, *month),
        (2, 120, dt.date(2025, 1, 20), "Savings", "Closed", 0, None, None, None, None, 0, 0, None, 5, 9,
         9, 9, 9, 0, None, 0, "Increase", "Healthy")]


def test_daily_balances_of_overlapping_account_rows(spark, table):
    columns = "account_key account_type account_status balance minimum_balance credit_limit opened_date closed_date"
    accounts = table(
        "accounts", columns,
        (1, "Savings", "Active", 10, 0, None, dt.date(2025, 1, 1), dt.date(2025, 1, 3)),
        (1, "Savings", "Active", 40, 0, None, dt.date(2025, 1, 3), None))
    dates = table("dates", "date_key full_date", *[(d, dt.date(2025, 1, d)) for d in range(1, 5)])
    transactions = table(
        "transactions", "transaction_id account_key date_key transaction_type transaction_amount fee_amount",
        ("a", 1, 3, "Deposit", 7, 1), ("b", 1, 4, "Withdrawal", 2, None))
    risk = spark.createDataFrame(
        [(1, 1, 5.0, 0)], "account_key long, below_minimum_balance_flag int, credit_utilization_pct double, "
        "rapid_transaction_count long")
    days = G.fact_account_balances(accounts, dates, transactions, risk, dt.date(2025, 1, 4), NOW)
    # Both account rows are open on 3 January, so its transaction counts twice.
    assert _sorted(days.select(
        "date_key", "daily_transaction_count", "net_daily_change", "daily_fees", "opening_balance", "closing_balance",
        "avg_monthly_balance", "min_monthly_balance", "max_monthly_balance", "monthly_transaction_count",
        "monthly_fees", "days_below_minimum")) == [
        (1, 0, 0, None, 10, 10, 25, 10, 40, 3, 2, 4), (2, 0, 0, None, 10, 10, 25, 10, 40, 3, 2, 4),
        (3, 2, 14, 2, 10, 40, 25, 10, 40, 3, 2, 4), (4, 1, -2, None, 40, 40, 25, 10, 40, 3, 2, 4)]


def test_customer_lifetime_value(table):
    customers = table(
        "customers", "customer_key customer_segment customer_since_date",
        (1, "A", dt.date(2025, 10, 15)), (2, "A", dt.date(2025, 12, 1)), (3, "C", JAN), (4, "B", None))
    fact = table(
        "transactions", "customer_key transaction_type transaction_amount fee_amount",
        (1, "Deposit", 100, 1), (1, "Fee", 10, 2), (1, "Withdrawal", 999, 9), (2, "Deposit", 50, 0),
        (4, "Deposit", 8, 1), (3, "deposit", 5, 5))
    # Customer 2 joined in the reporting month, so only customer 1 has a value per month.
    assert _rows(R.customer_lifetime_value(customers, fact, AS_OF)) == [
        ("A", 1, 80, 1.5, 56.5), ("B", None, 8, 1, None)]


def test_product_profitability(table):
    products = table("products", "product_key product_name product_category", (2, "Loan", "Credit"), (1, "Gold", "Card"))
    accounts = table("accounts", "account_key product_key balance", (1, 1, 10), (2, 1, 50))
    fact = table(
        "transactions", "account_key product_key transaction_amount fee_amount",
        (1, 2, 10, 1), (1, 2, 20, 2), (1, None, 30, None), (None, 1, 99, 9))
    assert _rows(R.product_profitability(products, accounts, fact)) == [
        ("Gold", "Card", 2, 60, 3, 20, 1.5, 5), ("Loan", "Credit", 0, None, None, None, None, None)]


def test_reconcile_balances(spark, table):
    accounts = spark.createDataFrame(
        [(1, "Active", 100, 50), (2, "Active", 100, None), (3, "Closed", 9, 0), (4, "Active", 9, 0),
         (5, "Active", None, 0), (6, "Active", 1, 0), (6, "Active", 24, 0)],
        "account_key long, account_status string, b int, d int").selectExpr(
        "account_key", "account_status", "cast(b as decimal(18,2)) balance", "cast(d as decimal(18,2)) initial_deposit")
    fact = table(
        "transactions", "account_key transaction_type transaction_amount transaction_status",
        (1, "Deposit", 48, "Completed"), (1, "Payment", 1, "Completed"), (1, "Deposit", 500, "Pending"),
        (2, "Withdrawal", 10, "Completed"), (2, "Fee", 3, "Completed"), (3, "Deposit", 1000, "Completed"),
        (4, "Deposit", 700, "Failed"), (5, "Deposit", 10, "Completed"), (6, "Deposit", 12, "Completed"))
    # Account 1 is off by exactly 1.00. Account 6 has two rows, so its deposit counts twice.
    assert _sorted(Q.reconcile_balances(accounts, fact)) == [(2, 100, -10, 110), (6, 1, 24, 23)]

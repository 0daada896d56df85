"""Monthly account statements, kept by month and restated from the earliest change on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import month_start
from ledgerlake.operators.facts import MONEY_SUM, latest_account_terms
from ledgerlake.sources.months import MonthlyTable
from ledgerlake.sources.store import staged

# What a month's statement is made of, apart from the balance carried into it.
MOVEMENT_COLUMNS = ["account_key", "month", "initial_deposit", "money_in", "money_out"]
STATEMENT_SCHEMA = (
    f"account_key long, month date, initial_deposit {MONEY_SUM}, opening_balance {MONEY_SUM}, "
    f"money_in {MONEY_SUM}, money_out {MONEY_SUM}, closing_balance {MONEY_SUM}")


def monthly_movements(dim_account: DataFrame, dates: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Money paid in and out per account and month, for months with an open calendar day.

    Transactions of every status count if their day lies in the account's open span, which
    ends on ``as_of`` unless the account was closed. Missing amounts and deposits are 0.
    They are summed per account and day before they meet the accounts, so an account with
    a large share of all transactions adds one row a day there.
    """
    accounts = latest_account_terms(dim_account).where("opened_date IS NOT NULL").select(
        "account_key", F.coalesce("initial_deposit", F.lit(0)).cast(MONEY_SUM).alias("initial_deposit"),
        "opened_date", F.coalesce("closed_date", F.lit(as_of)).alias("last_date"))
    calendar = dates.where("full_date IS NOT NULL").select("date_key", "full_date").distinct()
    months = calendar.groupBy(month_start("full_date").alias("month")).agg(F.collect_set("full_date").alias("days"))
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    first = F.greatest(month_start("opened_date"), span.select("first").scalar())
    last = F.least(month_start("last_date"), span.select("last").scalar())
    open_months = accounts.where(first <= last).withColumn(
        "month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).join(months, "month").where(
        F.exists("days", lambda day: day.between(F.col("opened_date"), F.col("last_date"))))

    def total(*types: str):
        amount = F.when(F.col("transaction_type").isin(*types), F.col("transaction_amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)

    daily = transactions.where("account_key IS NOT NULL").join(
        calendar, "date_key").groupBy("account_key", "full_date").agg(
        total("Deposit", "Transfer In").alias("money_in"), total("Withdrawal", "Transfer Out").alias("money_out"))
    moved = daily.join(accounts, "account_key").where(
        F.col("full_date").between(F.col("opened_date"), F.col("last_date"))).groupBy(
        "account_key", month_start("full_date").alias("month")).agg(
        F.sum("money_in").alias("money_in"), F.sum("money_out").alias("money_out"))
    return open_months.join(moved, ["account_key", "month"], "left").select(
        "account_key", "month", "initial_deposit",
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("money_in", "money_out")])


def statements(movements: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Statements with running balances, one per row of ``movements``.

    An account starts from its closing balance in ``before``, the statements of the
    preceding month, or from its initial deposit if it has none there.
    """
    start = F.col("initial_deposit")
    if before is not None:
        movements = movements.join(
            before.select("account_key", F.col("closing_balance").alias("carried")), "account_key", "left")
        start = F.coalesce("carried", start)
    change = F.col("money_in") - F.col("money_out")
    by_month = Window.partitionBy("account_key").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = movements.withColumn("closing_balance", (start + F.sum(change).over(by_month)).cast(MONEY_SUM))
    return rows.select(
        "account_key", "month", "initial_deposit",
        (F.col("closing_balance") - change).cast(MONEY_SUM).alias("opening_balance"),
        "money_in", "money_out", "closing_balance")


def changed_months(stored: DataFrame, movements: DataFrame) -> DataFrame:
    """The months in which stored statements and current movements differ.

    Months are compared by their number of rows and the sums of two hashes of these, so
    single rows are not exchanged. None of the columns is ever null.
    """
    def hashed(rows: DataFrame, side: int) -> DataFrame:
        hashes = F.xxhash64(*MOVEMENT_COLUMNS), F.xxhash64(F.lit(1), *MOVEMENT_COLUMNS)
        return rows.select("month", F.lit(side).alias("rows"), *[
            (h.cast("decimal(20,0)") * side).alias(name) for name, h in zip("ab", hashes)])

    sums = hashed(stored, 1).unionByName(hashed(movements, -1)).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("rows", "a", "b")])
    return sums.where("rows <> 0 OR a <> 0 OR b <> 0").select("month")


def update_statements(table: MonthlyTable, movements: DataFrame) -> DataFrame:
    """Bring the stored statements in line with ``movements`` and return them.

    Months before the earliest change keep their files; of those only the last one is
    read for its closing balances. It is enough, as an account is open without a break:
    if it has statements on both sides of the change, it has one in that month too.
    """
    stored = table.read()
    if stored is None:
        return table.replace(statements(movements))
    movements = staged(movements, "monthly_movements")
    first = changed_months(stored, movements).agg(F.min("month")).first()[0]
    if first is None:
        return stored
    months = table.folders()
    earlier = [month for month in months if month < first]
    before = table.read([max(earlier)]) if earlier else None
    return table.replace(
        statements(movements.where(F.col("month") >= F.lit(first)), before), [m for m in months if m >= first])


def with_issued_balances(current: DataFrame, issued: DataFrame) -> DataFrame:
    """Current statements beside the closing balances issued earlier, and whether they differ."""
    closed = issued.select("account_key", "month", F.col("closing_balance").alias("issued_closing_balance"))
    return current.join(closed, ["account_key", "month"], "left").select(
        "account_key", "month", "opening_balance", "money_in", "money_out", "closing_balance", "issued_closing_balance",
        F.coalesce(F.col("issued_closing_balance") != F.col("closing_balance"), F.lit(False)).alias("restated"))

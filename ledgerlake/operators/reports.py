"""Reports and activity profiles over the dimensions and facts.

Each report aggregates transactions to the entity grain first (customer,
account) and only then joins the entity tables, so the hot settlement
account or customer is reduced by map-side partial aggregation instead of
landing whole in one join task. Where the row-level join would have repeated
a transaction (repeated entity rows), the pre-aggregated values are combined
so that every repeat still counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import expressions as E
from ledgerlake.operators.temporal import last_version_join, latest_per_key

MONEY_SUM = "decimal(38,2)"


def customer_lifetime_value(
    dim_customer: DataFrame, fact_transactions: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per segment: mean tenure, revenue, fees and value per month of tenure,
    over Deposit and Fee transactions. Customers without such transactions drop out."""
    per_customer = (
        fact_transactions.filter(F.col("transaction_type").isin("Deposit", "Fee"))
        .filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.sum("transaction_amount").alias("_rev"),
            F.sum("fee_amount").alias("_fees"),
        )
    )
    cust = dim_customer.select(
        "customer_key", "customer_segment",
        E.tenure_months("customer_since_date", F.lit(as_of)).alias("tenure_months"),
    )
    revenue = (
        cust.join(per_customer, "customer_key", "inner")
        .groupBy("customer_key", "customer_segment", "tenure_months")
        .agg(
            F.sum("_rev").cast(MONEY_SUM).alias("total_revenue"),
            F.sum("_fees").cast(MONEY_SUM).alias("total_fees"),
        )
    )
    per_month = F.when(
        F.col("tenure_months") != 0,
        (F.col("total_revenue") + F.col("total_fees")).cast("double") / F.col("tenure_months"),
    )
    return (
        revenue.groupBy("customer_segment")
        .agg(
            F.avg(F.col("tenure_months").cast("double")).alias("avg_tenure_months"),
            F.avg(F.col("total_revenue").cast("double")).alias("avg_total_revenue"),
            F.avg(F.col("total_fees").cast("double")).alias("avg_total_fees"),
            F.avg(per_month).alias("avg_monthly_value"),
        )
        .orderBy(F.col("avg_monthly_value").desc_nulls_last())
    )


def product_profitability(
    dim_product: DataFrame, dim_account: DataFrame, fact_transactions: DataFrame
) -> DataFrame:
    """Per product: accounts, volume, fees, mean balance, fees per account and fee
    percentage, ranked by fees per account.

    Transactions are reached through the account's product. The mean balance
    weighs each account by its number of transactions (at least once), as the
    row-level join does.
    """
    per_account = (
        fact_transactions.filter(F.col("account_key").isNotNull())
        .groupBy("account_key")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("transaction_amount").alias("_vol"),
            F.sum("fee_amount").alias("_fees"),
        )
    )
    acc = dim_account.select("account_key", "product_key", "balance").join(
        per_account, "account_key", "left"
    )
    weight = F.greatest(F.coalesce(F.col("_n"), F.lit(0)), F.lit(1))
    acc = acc.select(
        "account_key", "product_key", "_vol", "_fees",
        (F.col("balance") * weight).alias("_bal_w"),
        F.when(F.col("balance").isNotNull(), weight).alias("_w"),
    )
    prod = dim_product.select("product_key", "product_name", "product_category")
    grouped = (
        prod.join(acc, "product_key", "left")
        .groupBy("product_key", "product_name", "product_category")
        .agg(
            F.count_distinct("account_key").alias("total_accounts"),
            F.sum("_vol").cast(MONEY_SUM).alias("total_volume"),
            F.sum("_fees").cast(MONEY_SUM).alias("total_fees"),
            (F.sum("_bal_w").cast("double") / F.sum("_w")).alias("avg_balance"),
        )
    )
    return grouped.select(
        "product_name", "product_category", F.col("total_accounts").cast("long"),
        "total_volume", "total_fees", "avg_balance",
        F.when(F.col("total_accounts") != 0,
               F.col("total_fees").cast("double") / F.col("total_accounts")).alias(
            "revenue_per_account"
        ),
        F.when(F.col("total_volume") != 0,
               F.col("total_fees").cast("double") / F.col("total_volume").cast("double") * 100.0
               ).alias("fee_percentage"),
    ).orderBy(F.col("revenue_per_account").desc_nulls_last())


def risk_analysis(
    dim_account: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, risk: DataFrame
) -> DataFrame:
    """Per customer segment and product category: accounts, mean utilisation, accounts
    below minimum, mean rapid transactions and high-risk accounts."""
    joined = (
        dim_account.select("account_key", "customer_key", "product_key")
        .join(dim_customer.select("customer_key", "customer_segment"), "customer_key", "inner")
        .join(dim_product.select("product_key", "product_category"), "product_key", "inner")
        .join(risk, "account_key", "inner")
    )
    return (
        joined.groupBy("customer_segment", "product_category")
        .agg(
            F.count(F.lit(1)).alias("total_accounts"),
            F.avg("credit_utilization_pct").alias("avg_credit_utilization"),
            F.sum("below_minimum_balance_flag").cast("long").alias("accounts_below_minimum"),
            F.avg(F.col("rapid_transaction_count").cast("double")).alias(
                "avg_rapid_transactions"
            ),
            F.count_if(F.col("credit_utilization_pct") > 80).alias("high_risk_accounts"),
        )
        .orderBy(F.col("high_risk_accounts").desc())
    )


def daily_transaction_summary(transactions: DataFrame) -> DataFrame:
    """Per business day and type: rows, amounts, fees and distinct accounts."""
    return transactions.groupBy("date_key", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").cast(MONEY_SUM).alias("total_amount"),
        F.sum("fee_amount").cast(MONEY_SUM).alias("total_fees"),
        F.count_distinct("account_key").alias("accounts"),
    )


def monthly_segment_volume(fact_transactions: DataFrame) -> DataFrame:
    """Per calendar year, month and customer segment: transactions, net amount, fees,
    distinct customers."""
    return fact_transactions.groupBy("year", "month", "customer_segment").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"),
        F.sum("fee_amount").cast(MONEY_SUM).alias("total_fees"),
        F.count_distinct("customer_key").alias("customers"),
    )


def product_adoption_by_month(dim_account: DataFrame) -> DataFrame:
    """Per product category and opening month: accounts opened and distinct customers."""
    return dim_account.groupBy(
        "product_category", E.month_start("opened_date").alias("opened_month")
    ).agg(
        F.count_distinct("account_key").alias("accounts_opened"),
        F.count_distinct("customer_key").alias("customers"),
    )


def high_value_transactions(fact_transactions: DataFrame) -> DataFrame:
    """Transactions of High Value customers above 5,000, for review."""
    return fact_transactions.filter(F.col("is_high_value_transaction") == 1).select(
        "transaction_id", "account_key", "customer_key", "created_at", "transaction_type",
        "transaction_amount", "transaction_location_type",
    )


def negative_balance_accounts(dim_account: DataFrame) -> DataFrame:
    """Active accounts whose current balance is negative."""
    return dim_account.filter(
        (F.col("account_status") == "Active") & (F.col("balance") < 0)
    ).select(
        "account_key", "customer_key", "account_type", "balance", "balance_segment",
        "available_funds",
    )


def hourly_activity_profile(fact_transactions: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday) and UTC hour: transactions, amounts, business-hours label."""
    return fact_transactions.groupBy("transaction_day_of_week", "transaction_hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").cast(MONEY_SUM).alias("total_amount"),
        F.avg(F.col("transaction_amount").cast("double")).alias("avg_amount"),
    ).withColumn(
        "transaction_time_category", E.hour_time_category("transaction_hour")
    )


def ingestion_lag_profile(raw_transactions: DataFrame) -> DataFrame:
    """How many delivered rows arrive how many calendar days (UTC) after their event."""
    lag = F.datediff(F.to_date("ingestion_timestamp"), F.to_date("created_at"))
    return raw_transactions.groupBy(lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        F.count_if(F.col("updated_at") > F.col("created_at")).alias("settled_versions"),
    )


def approx_monthly_active_customers(
    transactions: DataFrame, dates: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct customers and accounts with transactions per month.

    HyperLogLog++ sketches are merged map-side, so no distinct key set is
    shuffled; ``rsd`` is the relative standard deviation of each estimate.
    """
    cal = dates.select("date_key", "full_date").filter(F.col("full_date").isNotNull())
    tx = transactions.select("date_key", "customer_key", "account_key").join(cal.distinct(), "date_key")
    return tx.groupBy(E.month_start("full_date").alias("month")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("active_customers"),
        F.approx_count_distinct("account_key", rsd).cast("double").alias("active_accounts"),
    )


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per transaction type.

    Each estimate is an amount of the group whose rank is within n / ``accuracy``
    of the exact rank.
    """
    q = F.percentile_approx(
        F.col("transaction_amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return transactions.groupBy("transaction_type").agg(
        F.count("transaction_amount").alias("n"), q.alias("_q")
    ).select(
        "transaction_type", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def dormant_accounts(
    dim_account: DataFrame, transactions: DataFrame, dates: DataFrame, as_of: dt.date,
    idle_days: int = 90,
) -> DataFrame:
    """Active accounts without any transaction in the ``idle_days`` days up to ``as_of``.

    The last business day of each account is found by one aggregation over the
    transactions (per account, map-side combined), then joined to the accounts.
    Output: account_key, customer_key, account_type, balance, last_transaction_date
    (NULL if the account never transacted) and days_idle (NULL likewise).
    """
    cal = dates.select("date_key", "full_date").filter(F.col("full_date").isNotNull()).distinct()
    tx = transactions.filter(F.col("account_key").isNotNull()).select("account_key", "date_key")
    tx = tx.join(cal, "date_key").filter(F.col("full_date") <= F.lit(as_of))
    last = tx.groupBy("account_key").agg(F.max("full_date").alias("last_transaction_date"))
    active = dim_account.filter(F.col("account_status") == "Active").select(
        "account_key", "customer_key", "account_type", "balance").distinct()
    out = active.join(last, "account_key", "left").withColumn(
        "days_idle", F.datediff(F.lit(as_of), F.col("last_transaction_date")))
    return out.filter(
        F.col("last_transaction_date").isNull() | (F.col("days_idle") > idle_days)
    ).select("account_key", "customer_key", "account_type", "balance",
             "last_transaction_date", "days_idle")


def segment_migrations(customer_history: DataFrame) -> DataFrame:
    """Customers moving between segments across their delivered versions.

    For each version after a customer's first, the previous version's segment is
    taken with ``lag`` (per customer, ordered by ``valid_from``); one row per
    (from_segment, to_segment) pair with a change, with the number of moves and of
    distinct customers. Segment text is compared exactly; NULL counts as a segment.
    """
    w = Window.partitionBy("customer_key").orderBy("valid_from")
    moves = customer_history.select(
        "customer_key",
        F.lag("customer_segment").over(w).alias("from_segment"),
        F.col("customer_segment").alias("to_segment"),
        F.row_number().over(w).alias("_n"),
    ).filter((F.col("_n") > 1) & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_key").alias("customers"))


def customer_cohort_retention(transactions: DataFrame, dates: DataFrame) -> DataFrame:
    """Of the customers who began in a month, how many transact in each later one.

    A customer's cohort is the month of their first transaction by business day.
    Months up to the last one with any transaction appear, also those in which nobody
    of the cohort was active. Transactions without a customer or calendar day are left out.
    """
    calendar = dates.where("full_date IS NOT NULL").select("date_key", E.month_start("full_date").alias("month")).distinct()
    # At most one row per customer and month from here on.
    months = transactions.where("customer_key IS NOT NULL").select("customer_key", "date_key").join(
        calendar, "date_key").select("customer_key", "month").distinct()
    first = F.min("month").over(Window.partitionBy("customer_key"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    # One row per pair of months, whatever the number of customers.
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    last = active.agg(F.max("month")).scalar()
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))))
    count = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        count.alias("active_customers"), (count / F.col("cohort_size") * 100).alias("retention_pct"))


def uncovered_withdrawals(deliveries: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Completed withdrawals above the funds of the account as last reported before them.

    ``deliveries`` are all versions of transactions, of which the last one counts, and
    ``accounts`` all versions of accounts. A credit account has what its balance leaves of
    its limit, any other what it holds above its minimum. If several account rows are
    equally recent, the least funds known count.
    """
    latest = latest_per_key(
        deliveries.select("transaction_id", "account_key", "created_at", "transaction_amount", "transaction_type",
                          "transaction_status", "updated_at", "ingestion_timestamp"),
        ["transaction_id"], [F.col("ingestion_timestamp").desc(), F.col("updated_at").desc()])
    withdrawals = latest.where(
        (F.col("transaction_status") == "Completed") & F.col("transaction_type").isin("Withdrawal", "Transfer Out", "Debit")
    ).select("transaction_id", "account_key", "created_at", "transaction_amount")
    credit = products.where("product_category = 'Credit'").select("product_key", F.lit(True).alias("credit")).distinct()
    funds = F.when(F.col("credit"), F.col("credit_limit") - F.col("balance")).otherwise(
        F.col("balance") - F.col("minimum_balance"))
    # A product may have rows of several categories, so each account row keeps both readings.
    other = products.where("product_category <> 'Credit' OR product_category IS NULL").select("product_key").distinct()
    kinds = credit.unionByName(other.withColumn("credit", F.lit(False)))
    reported = accounts.join(kinds, "product_key", "left").select(
        "account_key", "updated_at", "ingestion_timestamp", funds.alias("available_funds"))
    newest = reported.groupBy("account_key", "updated_at", "ingestion_timestamp").agg(
        F.min("available_funds").alias("available_funds")).groupBy("account_key", "updated_at").agg(
        F.max_by("available_funds", "ingestion_timestamp").alias("available_funds"))
    known = last_version_join(withdrawals, newest, "account_key", "created_at", "updated_at", ["available_funds"])
    return known.where("transaction_amount > available_funds").withColumn(
        "shortfall", (F.col("transaction_amount") - F.col("available_funds")).cast("decimal(20,2)"))

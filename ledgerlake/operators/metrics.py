"""Behaviour and risk metrics per account, customer and month.

Transactions are the large, skewed side (one settlement account holds about a
tenth of them). The joins below therefore aggregate transactions to the
grain they are needed at (entity and day, entity and month) before meeting
the entity tables, and multiply by the entity's row count where a repeated
entity row would have repeated the join. Results equal joining row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import expressions as E
from ledgerlake.operators.temporal import period_growth, rapid_counts

MONEY_SUM = "decimal(38,2)"


def _calendar(dates: DataFrame) -> DataFrame:
    return dates.select("date_key", "full_date")


def _daily_then_monthly(
    entities: DataFrame, transactions: DataFrame, dates: DataFrame, key: str,
    day_value: F.Column, fee: bool, idle_value: F.Column,
) -> DataFrame:
    """Per entity and month: sums of per-day distinct counts, values and fees.

    ``entities`` left-join transactions on ``key``, then the calendar. Per
    (entity, full_date): distinct transaction ids, sum of ``day_value`` and of
    fees; an entity without transactions gets one NULL day with count 0 and
    ``idle_value`` (what its NULL-typed joined row contributes).
    """
    tx = transactions.filter(F.col(key).isNotNull()).select(
        key, "date_key", "transaction_id", day_value.alias("_v"), F.col("fee_amount").alias("_f")
    )
    tx = tx.join(_calendar(dates), "date_key", "left")
    aggs = [
        F.count_distinct("transaction_id").alias("_n"),
        F.sum("_v").alias("_v"),
    ]
    if fee:
        aggs.append(F.sum("_f").alias("_f"))
    per_day = tx.groupBy(key, "full_date").agg(*aggs)

    copies = entities.groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    days = copies.join(per_day.withColumn("_seen", F.lit(True)), key, "left")
    days = days.withColumn("_n", F.coalesce("_n", F.lit(0)).cast("long")).withColumn(
        "_v",
        F.when(F.col("_seen"), (F.col("_v") * F.col("_m")).cast(MONEY_SUM)).otherwise(
            idle_value.cast(MONEY_SUM)
        ),
    )
    if fee:
        days = days.withColumn("_f", (F.col("_f") * F.col("_m")).cast(MONEY_SUM))
    days = days.withColumn("month", E.month_start("full_date"))
    monthly = [
        F.sum("_n").cast("long").alias("_n"),
        F.sum("_v").cast(MONEY_SUM).alias("_v"),
        F.avg(F.col("_v").cast("double")).alias("_avg"),
    ]
    if fee:
        monthly.append(F.sum("_f").cast(MONEY_SUM).alias("_f"))
    return days.groupBy(key, "month").agg(*monthly)


def account_metrics(accounts: DataFrame, transactions: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly activity per account: count, signed net change, fees, mean daily change, growth."""
    signed = E.signed_amount("transaction_type", "transaction_amount", "account_metrics")
    m = _daily_then_monthly(
        accounts, transactions, dates, "account_key", signed, fee=True, idle_value=F.lit(0)
    )
    m = m.select(
        "account_key", "month",
        F.col("_n").alias("monthly_transactions"),
        F.col("_v").alias("net_monthly_change"),
        F.col("_f").alias("monthly_fees"),
        F.col("_avg").alias("avg_daily_change"),
    )
    return period_growth(
        m, "account_key", "month", "net_monthly_change", "prev_month_change",
        "month_over_month_growth",
    )


def customer_metrics(customers: DataFrame, transactions: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly activity per customer: count, unsigned volume, mean daily volume, growth."""
    m = _daily_then_monthly(
        customers, transactions, dates, "customer_key", F.col("transaction_amount"), fee=False,
        idle_value=F.lit(None),
    )
    m = m.select(
        "customer_key", "month",
        F.col("_n").alias("monthly_transactions"),
        F.col("_v").alias("monthly_volume"),
        F.col("_avg").alias("avg_daily_volume"),
    )
    return period_growth(
        m, "customer_key", "month", "monthly_volume", "prev_month_volume",
        "month_over_month_growth",
    )


def account_risk_metrics(
    accounts: DataFrame, transactions: DataFrame, minutes: int = 5, split_by: str = "hour"
) -> DataFrame:
    """Per account row: below-minimum flag, capped credit utilisation, rapid transaction count."""
    rapid = rapid_counts(transactions, minutes, split_by)
    base = accounts.select(
        "account_key",
        E.below_minimum_balance_flag("balance", "minimum_balance").alias(
            "below_minimum_balance_flag"
        ),
        E.credit_utilization("account_type", "balance", "credit_limit").alias(
            "credit_utilization_pct"
        ),
    )
    return base.join(rapid, "account_key", "left").select(
        "account_key",
        F.col("below_minimum_balance_flag").cast("int"),
        "credit_utilization_pct",
        F.coalesce("rapid_transaction_count", F.lit(0)).cast("long").alias(
            "rapid_transaction_count"
        ),
    )


def customer_product_metrics(
    customers: DataFrame, accounts: DataFrame, products: DataFrame
) -> DataFrame:
    """Per customer: distinct categories and subcategories, first and latest opening,
    distinct products on Active accounts. Customers without accounts get zeros.

    The distinct sets are bounded by the product catalogue, so they are
    collected per customer instead of expanding rows once per distinct count.
    """
    prod = products.select(
        "product_key", "product_category", "product_subcategory", F.lit(True).alias("_matched")
    )
    acc = accounts.filter(F.col("customer_key").isNotNull()).select(
        "customer_key", "product_key", "opened_date", "account_status"
    )
    acc = acc.join(prod, "product_key", "left")
    active = F.when(
        (F.col("account_status") == "Active") & F.col("_matched"), F.col("product_key")
    )
    per_customer = acc.groupBy("customer_key").agg(
        F.size(F.collect_set("product_category")).alias("product_categories_used"),
        F.size(F.collect_set("product_subcategory")).alias("product_subcategories_used"),
        F.min("opened_date").alias("first_product_date"),
        F.max("opened_date").alias("latest_product_date"),
        F.size(F.collect_set(active)).alias("active_products_count"),
    )
    keys = customers.select("customer_key").distinct()
    out = keys.join(per_customer, "customer_key", "left")
    return out.select(
        "customer_key",
        F.coalesce("product_categories_used", F.lit(0)).cast("long").alias(
            "product_categories_used"
        ),
        F.coalesce("product_subcategories_used", F.lit(0)).cast("long").alias(
            "product_subcategories_used"
        ),
        "first_product_date",
        "latest_product_date",
        F.coalesce("active_products_count", F.lit(0)).cast("long").alias("active_products_count"),
    )


def _transaction_groups(transactions: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly totals per customer, account and type; transactions without a customer are left out."""
    tx = transactions.filter(F.col("customer_key").isNotNull()).select(
        "customer_key", "account_key", "transaction_type", "date_key", "transaction_amount",
        "fee_amount",
    )
    tx = tx.join(_calendar(dates), "date_key", "left")
    return tx.groupBy(
        "customer_key", "account_key", "transaction_type",
        E.month_start("full_date").alias("transaction_month"),
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast(MONEY_SUM).alias("total_amount"),
        F.avg(F.col("transaction_amount").cast("double")).alias("avg_amount"),
        F.sum("fee_amount").cast(MONEY_SUM).alias("total_fees"),
    )


_TM_COLUMNS = [
    "customer_key", "account_key", "transaction_type", "transaction_month", "transaction_count",
    "total_amount", "avg_amount", "total_fees", "avg_monthly_transactions", "avg_monthly_amount",
    "avg_monthly_fees", "transaction_rank", "volume_category",
]


def transaction_metrics(
    transactions: DataFrame, dates: DataFrame, match_account: bool = False
) -> DataFrame:
    """Monthly totals per customer, account and type with the customer's norm and rank.

    Groups are ranked within (customer, month) by total amount, largest first,
    ties by account then type. By default each group takes the rank of every
    group of its customer, month and type, so n accounts sharing them give
    n x n rows; ``match_account=True`` gives each group its own rank once.
    Pairs are formed between aggregated groups, never between transactions.
    """
    groups = _transaction_groups(transactions, dates)
    norms = groups.groupBy("customer_key", "transaction_type").agg(
        F.avg(F.col("transaction_count").cast("double")).alias("avg_monthly_transactions"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_monthly_amount"),
        F.avg(F.col("total_fees").cast("double")).alias("avg_monthly_fees"),
    )
    w = Window.partitionBy("customer_key", "transaction_month").orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("account_key").asc_nulls_first(),
        F.col("transaction_type").asc_nulls_first(),
    )
    ranked = groups.withColumn("transaction_rank", F.row_number().over(w).cast("int"))
    if match_account:
        out = ranked.filter(
            F.col("customer_key").isNotNull() & F.col("account_key").isNotNull()
            & F.col("transaction_type").isNotNull() & F.col("transaction_month").isNotNull()
        ).join(norms, ["customer_key", "transaction_type"], "inner")
    else:
        ranks = ranked.select(
            "customer_key", "transaction_month", "transaction_type", "transaction_rank"
        )
        out = groups.join(norms, ["customer_key", "transaction_type"], "inner").join(
            ranks, ["customer_key", "transaction_month", "transaction_type"], "inner"
        )
    out = out.withColumn(
        "volume_category", E.volume_category("total_amount", "avg_monthly_amount")
    )
    return out.select(*_TM_COLUMNS)


def transaction_summary(transactions: DataFrame, dates: DataFrame) -> DataFrame:
    """Per customer and month: fees, distinct transaction types and distinct accounts.

    Fees are those of the ``transaction_metrics`` rows, where each of n accounts with the
    same type in a month appears n times. They are multiplied here, without the pairs.
    """
    groups = _transaction_groups(transactions, dates).filter(
        F.col("transaction_type").isNotNull() & F.col("transaction_month").isNotNull())
    same = Window.partitionBy("customer_key", "transaction_month", "transaction_type")
    return groups.withColumn("_n", F.count(F.lit(1)).over(same)).groupBy("customer_key", "transaction_month").agg(
        F.sum((F.col("total_fees") * F.col("_n")).cast(MONEY_SUM)).cast(MONEY_SUM).alias("monthly_fees"),
        F.count_distinct("transaction_type").alias("unique_transaction_types"),
        F.count_distinct("account_key").alias("active_accounts_with_transactions"))

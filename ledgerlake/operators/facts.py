"""Fact tables: transactions with their context, daily account balances,
running balances and the monthly customer scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import expressions as E
from ledgerlake.operators.temporal import account_day_spine, point_in_time_join

MONEY_SUM = "decimal(38,2)"

FACT_TRANSACTION_COLUMNS = [
    "transaction_sk", "transaction_id", "account_key", "customer_key", "product_key",
    "location_key", "date_key", "transaction_type", "transaction_amount", "fee_amount",
    "transaction_status", "created_at", "account_type", "account_status", "account_balance",
    "product_category", "product_subcategory", "interest_rate", "monthly_fee",
    "customer_segment", "country", "region", "year", "quarter", "month", "is_weekend",
    "is_holiday", "net_amount", "transaction_time_category", "transaction_size_category",
    "is_negative_balance", "is_high_value_transaction", "transaction_location_type",
    "transaction_hour", "transaction_day_of_week", "fee_percentage", "dw_updated_at",
]


def fact_transactions(
    transactions: DataFrame, dim_account: DataFrame, dim_product: DataFrame,
    dim_customer: DataFrame, dim_location: DataFrame, dim_date: DataFrame, now: dt.datetime,
    current_only: bool = True,
) -> DataFrame:
    """Each transaction with account, product, customer-segment, location and calendar
    attributes, plus derived amount, time, size and risk labels.

    Products, locations and the calendar are small fixed lookups, which Spark
    broadcasts by their size. Accounts and customers grow with the data
    and are joined by shuffle, both at once; the hot settlement account on the
    transaction side is split by adaptive skew-join handling. The customer segment is the
    one of the dimension version valid at ``created_at`` (and, by default,
    current).
    """
    tx = transactions.select(
        "transaction_id", "account_key", "customer_key", "product_key", "location_key",
        "date_key", "transaction_type", "transaction_amount", "fee_amount",
        "transaction_status", "created_at",
    )
    acc = dim_account.select(
        "account_key", "account_type", "account_status",
        F.col("balance").alias("account_balance"),
    )
    prod = dim_product.select(
        "product_key", "product_category", "product_subcategory", "interest_rate", "monthly_fee"
    )
    loc = dim_location.select("location_key", "country", "region")
    cal = dim_date.select("date_key", "year", "quarter", "month", "is_weekend", "is_holiday")

    out = point_in_time_join(
        tx, dim_customer, "customer_key", "created_at", ["customer_segment"],
        current_only=current_only, beside=acc, beside_key="account_key",
    ).drop("_pit_from")
    out = out.join(prod, "product_key", "left")
    out = out.join(loc, "location_key", "left")
    out = out.join(cal, "date_key", "left")
    out = out.select(
        "*",
        E.surrogate_key("transaction_id", "date_key").alias("transaction_sk"),
        E.signed_amount("transaction_type", "transaction_amount", "net_amount")
        .cast("decimal(18,2)").alias("net_amount"),
        E.transaction_time_category("created_at").alias("transaction_time_category"),
        E.transaction_size_category("transaction_amount").alias("transaction_size_category"),
        E.is_negative_balance("account_balance").alias("is_negative_balance"),
        E.is_high_value_transaction("customer_segment", "transaction_amount").alias(
            "is_high_value_transaction"
        ),
        E.location_type("country").alias("transaction_location_type"),
        F.hour("created_at").alias("transaction_hour"),
        F.dayofweek("created_at").alias("transaction_day_of_week"),
        E.fee_percentage("fee_amount", "transaction_amount").alias("fee_percentage"),
        F.lit(now).cast("timestamp").alias("dw_updated_at"),
    )
    return out.select(*FACT_TRANSACTION_COLUMNS)


def fact_transactions_as_of(transactions: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Each transaction with the customer segment valid at its event time.

    An event exactly at a version boundary takes the later version; events
    before the first version or without a customer get NULLs.
    """
    tx = transactions.select("transaction_id", "customer_key", "created_at")
    joined = point_in_time_join(
        tx, customer_history, "customer_key", "created_at", ["customer_segment"],
        current_only=False,
    )
    return joined.select(
        "transaction_id", "customer_key", "created_at", "customer_segment",
        F.col("_pit_from").alias("version_valid_from"),
    )


def _daily_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions summed per (account_key, date_key), with their row counts."""
    signed = E.signed_amount("transaction_type", "transaction_amount", "daily_balance")
    return (
        transactions.filter(F.col("account_key").isNotNull() & F.col("date_key").isNotNull())
        .groupBy("account_key", "date_key")
        .agg(
            F.count("transaction_id").alias("_ids"),
            F.count(F.lit(1)).alias("_rows"),
            F.sum(signed).alias("_net"),
            F.sum("fee_amount").alias("_fees"),
        )
    )


def _open_spans(accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Spans of days (first_day, last_day) in which an account is open on the same terms.

    Account rows with one key may differ in their open span. They are cut where any of them
    starts or ends, so the spans of an account never overlap; ``_rows`` counts the account
    rows of a span and ``_spans`` the account's spans.
    """
    terms = [
        F.max("account_type").alias("account_type"),
        F.max("account_status").alias("account_status"),
        F.max("minimum_balance").alias("minimum_balance"),
        F.max("credit_limit").alias("credit_limit"),
        F.min("balance").alias("opening_balance"),
        F.max("balance").alias("closing_balance"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    rows = accounts.select(
        "account_key", "account_type", "account_status", "minimum_balance", "credit_limit", "balance",
        F.col("opened_date").alias("_from"), F.coalesce("closed_date", F.lit(as_of)).alias("_to"),
    ).filter(F.col("account_key").isNotNull() & (F.col("_from") <= F.col("_to")))
    by_account = Window.partitionBy("account_key")
    cuts = rows.select(
        "account_key", F.explode(F.array("_from", F.date_add("_to", 1))).alias("first_day")).distinct()
    spans = cuts.withColumn(
        "last_day", F.date_sub(F.lead("first_day").over(by_account.orderBy("first_day")), 1))
    held = spans.join(rows, "account_key").filter(
        (F.col("_from") <= F.col("first_day")) & (F.col("last_day") <= F.col("_to")))
    return held.groupBy("account_key", "first_day", "last_day").agg(*terms).withColumn(
        "_spans", F.count(F.lit(1)).over(by_account))


def _open_months(spans: DataFrame, months: DataFrame) -> DataFrame:
    """Each span once per calendar month in which it has days: ``_days`` and their number ``_open``."""
    limits = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    first = F.greatest(E.month_start("first_day"), limits.select("lo").scalar())
    last = F.least(E.month_start("last_day"), limits.select("hi").scalar())
    by_month = spans.filter(first <= last).withColumn(
        "month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).join(F.broadcast(months), "month")
    whole = (F.col("first_day") <= F.col("month")) & (F.last_day("month") <= F.col("last_day"))
    within = F.filter("_days", lambda day: day["full_date"].between(F.col("first_day"), F.col("last_day")))
    return by_month.withColumn("_days", F.when(whole, F.col("_days")).otherwise(within)).withColumn(
        "_open", F.size("_days")).filter(F.col("_open") > 0)


def fact_account_balances(
    accounts: DataFrame, dates: DataFrame, transactions: DataFrame, risk: DataFrame,
    as_of: dt.date, now: dt.datetime,
) -> DataFrame:
    """One row per account and calendar day open, with activity, balances, monthly
    statistics, trend and credit-risk band.

    Day rows outnumber all inputs by far, so they are generated last and are never sorted
    or exchanged. Before that an account has one row per span of equal terms, with its
    transactions summed per day and month beside it, and then one row per month, which has
    the monthly statistics. Sums are scaled by the number of rows that a join of single
    rows would produce, so repeated rows count as they would there.
    """
    cal = dates.filter(F.col("full_date").isNotNull()).groupBy("date_key", "full_date").agg(
        F.count(F.lit(1)).alias("_cal"))
    # One row per calendar month, whatever the number of accounts.
    months = cal.groupBy(E.month_start("full_date").alias("month")).agg(
        F.sort_array(F.collect_list(F.struct("full_date", "date_key", "_cal"))).alias("_days"))
    risk_acc = risk.groupBy("account_key").agg(
        F.max("below_minimum_balance_flag").alias("below_minimum_balance_flag"),
        F.max("credit_utilization_pct").alias("credit_utilization_pct"),
        F.max("rapid_transaction_count").alias("rapid_transaction_count"),
        F.count(F.lit(1)).alias("_risk"),
    )
    spans = _open_spans(accounts, as_of).join(risk_acc, "account_key", "left").withColumn(
        "_times", F.col("_rows") * F.coalesce("_risk", F.lit(1))).drop("_rows", "_risk")

    times = F.col("_times") * F.col("_cal")
    moved = _daily_transactions(transactions).join(F.broadcast(cal), "date_key").join(
        spans.select("account_key", "first_day", "last_day", "_times"), "account_key"
    ).filter(F.col("full_date").between(F.col("first_day"), F.col("last_day")))
    moved = moved.groupBy("account_key", E.month_start("full_date").alias("month")).agg(
        F.sum(F.col("_ids") * times).alias("transactions"),
        F.sum((F.col("_fees") * times).cast(MONEY_SUM)).alias("fees"),
        F.map_from_entries(F.collect_set(F.struct("date_key", F.struct("_ids", "_net", "_fees")))).alias("days"),
    ).groupBy("account_key").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("transactions", "fees", "days")))).alias("_moved"))

    # Only an account whose terms change has several rows in a month.
    closing = F.col("closing_balance").cast("double")
    mixed = _open_months(spans.filter(F.col("_spans") > 1), months).groupBy("account_key", "month").agg(F.struct(
        (F.sum(closing * F.col("_open")) / F.sum(F.when(closing.isNotNull(), F.col("_open")))).alias("average"),
        F.min("closing_balance").alias("least"), F.max("closing_balance").alias("most"),
        F.sum("_open").alias("open")).alias("_month")
    ).groupBy("account_key").agg(F.map_from_entries(F.collect_list(F.struct("month", "_month"))).alias("_mixed"))

    # Accounts are few next to their days. Dealing them out anew, to a fixed number of tasks,
    # keeps adaptive execution from generating all days in a few.
    parts = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = spans.join(moved, "account_key", "left").join(mixed, "account_key", "left").repartition(
        parts, "account_key", "first_day")
    by_month = _open_months(spans, months).withColumns({
        "_moved": F.try_element_at("_moved", F.col("month")), "_mixed": F.try_element_at("_mixed", F.col("month"))})
    by_month = by_month.withColumns({
        "avg_monthly_balance": F.when(F.col("_mixed").isNull(), closing).otherwise(F.col("_mixed.average")),
        "min_monthly_balance": F.coalesce("_mixed.least", "closing_balance"),
        "max_monthly_balance": F.coalesce("_mixed.most", "closing_balance"),
        "_open": F.coalesce("_mixed.open", "_open")})
    days = by_month.withColumn("_day", F.explode("_days")).withColumn(
        "_sums", F.try_element_at("_moved.days", F.col("_day.date_key")))
    mult = F.col("_times") * F.col("_day._cal")
    idle = F.col("_sums").isNull()
    return days.select(
        "account_key", "_day.date_key", "_day.full_date", "account_type", "account_status",
        "minimum_balance", "credit_limit", "below_minimum_balance_flag",
        "credit_utilization_pct", "rapid_transaction_count",
        F.when(idle, F.lit(0)).otherwise(F.col("_sums._ids") * mult).cast("long").alias("daily_transaction_count"),
        F.when(idle, F.lit(0).cast(MONEY_SUM)).otherwise((F.col("_sums._net") * mult).cast(MONEY_SUM))
        .alias("net_daily_change"),
        F.when(~idle, (F.col("_sums._fees") * mult).cast(MONEY_SUM)).alias("daily_fees"),
        "opening_balance", "closing_balance",
        "avg_monthly_balance", "min_monthly_balance", "max_monthly_balance",
        F.coalesce("_moved.transactions", F.lit(0)).cast("long").alias("monthly_transaction_count"),
        F.col("_moved.fees").cast(MONEY_SUM).alias("monthly_fees"),
        F.when(F.col("below_minimum_balance_flag") == 1, F.col("_open")).otherwise(0)
        .cast("long").alias("days_below_minimum"),
        E.daily_balance_trend("opening_balance", "closing_balance").alias("daily_balance_trend"),
        E.credit_risk_category("credit_utilization_pct").alias("credit_risk_category"),
        F.lit(now).cast("timestamp").alias("dw_updated_at"),
    )


def account_running_balances(
    dim_account: DataFrame, dates: DataFrame, transactions: DataFrame, as_of: dt.date
) -> DataFrame:
    """Daily running balance per account: initial deposit plus signed changes to date.

    One row per distinct account and distinct calendar day of its open span.
    Changes use the daily-balance sign convention, count every status, and
    ignore transactions outside the span. The running sum is taken over the days on which
    an account's balance changes; the days up to the next change are generated last and
    are never sorted or exchanged.
    """
    acc = latest_account_terms(dim_account).select(
        "account_key", F.coalesce("initial_deposit", F.lit(0)).cast(MONEY_SUM).alias("initial_deposit"),
        "opened_date", F.coalesce("closed_date", F.lit(as_of)).alias("last_day"),
    ).filter(F.col("opened_date") <= F.col("last_day"))
    cal = dates.select("full_date").filter(F.col("full_date").isNotNull()).distinct()

    day_of_key = dates.select("date_key", "full_date").filter(
        F.col("full_date").isNotNull()
    ).distinct()
    signed = F.coalesce(
        E.signed_amount("transaction_type", "transaction_amount", "daily_balance"),
        F.lit(0).cast("decimal(18,2)"),
    )
    tx = transactions.filter(F.col("account_key").isNotNull()).select(
        "account_key", "date_key", signed.alias("_chg")
    )
    tx = tx.join(day_of_key, "date_key", "inner")
    daily = tx.groupBy("account_key", "full_date").agg(F.sum("_chg").cast(MONEY_SUM).alias("_chg"))

    # The opening day starts every account's balance, with or without a transaction.
    opened = acc.select("*", F.col("opened_date").alias("_from"), F.lit(0).cast(MONEY_SUM).alias("_chg"))
    changed = acc.join(daily, "account_key").filter(
        F.col("full_date").between(F.col("opened_date"), F.col("last_day"))
    ).withColumnRenamed("full_date", "_from").select(opened.columns)
    changes = opened.unionByName(changed).groupBy("account_key", "initial_deposit", "last_day", "_from").agg(
        F.sum("_chg").cast(MONEY_SUM).alias("_chg"))
    w = Window.partitionBy("account_key").orderBy("_from")
    closing = F.col("initial_deposit") + F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steady = changes.select(
        "account_key", "_from", F.coalesce(F.date_sub(F.lead("_from").over(w), 1), "last_day").alias("_to"),
        "_chg", closing.cast(MONEY_SUM).alias("closing_balance"),
    ).withColumn("_before", (F.col("closing_balance") - F.col("_chg")).cast(MONEY_SUM))

    days = account_day_spine(steady, cal, as_of, start="_from", end="_to")
    changes_today = F.col("full_date") == F.col("_from")
    return days.select(
        "account_key", "full_date",
        F.when(changes_today, F.col("_chg")).otherwise(F.lit(0).cast(MONEY_SUM)).alias("net_daily_change"),
        F.when(changes_today, F.col("_before")).otherwise(F.col("closing_balance")).alias("opening_balance"),
        "closing_balance",
    )


def latest_account_terms(dim_account: DataFrame) -> DataFrame:
    """One row per account key with its opening terms (the dimension may repeat keys)."""
    return dim_account.groupBy("account_key").agg(
        F.first("initial_deposit", ignorenulls=True).alias("initial_deposit"),
        F.first("opened_date", ignorenulls=True).alias("opened_date"),
        F.first("closed_date").alias("closed_date"),
    )


def fact_customer_metrics(
    customer_metrics: DataFrame, product_metrics: DataFrame, customers: DataFrame,
    transaction_summary: DataFrame, now: dt.datetime,
) -> DataFrame:
    """Monthly customer scorecard: activity, growth, breadth, segment, fees, volume tier
    and growth status."""
    summary = transaction_summary.withColumnRenamed("transaction_month", "metric_date")
    cm = customer_metrics.select(
        "customer_key", F.col("month").alias("metric_date"), "monthly_transactions",
        "monthly_volume", "avg_daily_volume", "month_over_month_growth",
    )
    pm = product_metrics.select(
        "customer_key", "product_categories_used", "product_subcategories_used",
        "active_products_count",
    )
    cust = customers.select("customer_key", "customer_segment", "total_accounts",
                            "active_accounts")
    out = cm.join(pm, "customer_key", "left").join(cust, "customer_key", "left")
    out = out.join(summary, ["customer_key", "metric_date"], "left")
    return out.select(
        "customer_key", "metric_date", "monthly_transactions", "monthly_volume",
        "avg_daily_volume", "month_over_month_growth", "product_categories_used",
        "product_subcategories_used", "active_products_count", "customer_segment",
        "total_accounts", "active_accounts", "monthly_fees",
        F.col("unique_transaction_types").cast("long"),
        F.col("active_accounts_with_transactions").cast("long"),
        E.volume_tier("monthly_volume").alias("volume_tier"),
        E.growth_status("month_over_month_growth").alias("growth_status"),
        F.lit(now).cast("timestamp").alias("dw_updated_at"),
    )


def missed_by_event_time_increment(deliveries: DataFrame) -> DataFrame:
    """Deliveries that an event-time increment (rows created after the stored
    maximum ``created_at``) would never load.

    Per delivery batch the greatest ``created_at`` is computed; a running
    maximum over earlier batches (one row per batch, a small table) gives each
    batch the stored maximum it would see, which is joined back by batch.
    """
    per_batch = deliveries.groupBy("ingestion_timestamp").agg(
        F.max("created_at").alias("_batch_max")
    )
    w = Window.orderBy("ingestion_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select(
        "ingestion_timestamp", F.max("_batch_max").over(w).alias("prior_max_created_at")
    )
    rows = deliveries.join(prior, "ingestion_timestamp", "inner")
    missed = rows.filter(
        F.col("prior_max_created_at").isNotNull()
        & (F.col("created_at") <= F.col("prior_max_created_at"))
    )
    lag = F.floor(
        (F.unix_micros("prior_max_created_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000)
    )
    return missed.select(
        "transaction_id", "created_at", "updated_at", "ingestion_timestamp",
        "prior_max_created_at", lag.cast("long").alias("lag_hours"),
    )

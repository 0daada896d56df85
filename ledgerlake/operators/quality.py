"""Data-quality checks: violation listings, graded check reports and freshness.

A check either lists its violating rows or reduces them to a failure count
that is graded pass / warn / error against limits. Row-level and value-level
checks of one table are evaluated in a single scan: each row emits one small
record per check it touches, and one aggregation counts them all. Foreign-key
checks reduce the child column to its distinct values (with row counts)
before the anti join, so a hot key is pre-aggregated map-side.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared domains of the raw categorical columns.
PRODUCT_CATEGORIES = ("Savings", "Checking", "Investment", "Loan", "Credit")
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer", "Payment")
ACCOUNT_TYPES = ("Savings", "Checking", "Credit", "Investment")
ACCOUNT_STATUSES = ("Active", "Inactive", "Closed")
BALANCE_SEGMENTS = ("High Balance", "Medium Balance", "Low Balance", "Negative Balance")
VOLUME_CATEGORIES = ("High", "Normal", "Low")

# Default grading: warn above 0 failures, error above 100.
WARN_IF = 0
ERROR_IF = 100


@dataclass(frozen=True)
class Check:
    """One declared check on ``table.column``.

    kind: ``not_null``, ``unique``, ``accepted_values``, ``expression``,
    ``relationships`` or ``relationships_where``. ``predicate`` is the SQL
    condition every row must meet (``expression``); ``where`` filters the
    checked rows first; ``parent_where`` filters the parent side.
    """

    table: str
    column: str
    kind: str
    values: tuple = ()
    predicate: str | None = None
    parent: str | None = None
    parent_column: str | None = None
    where: str | None = None
    parent_where: str | None = None
    severity: str = "error"
    warn_if: int = WARN_IF
    error_if: int = ERROR_IF

    @property
    def check_name(self) -> str:
        return self.kind


def grade(failures: Column, severity: str = "error", warn_if: int = WARN_IF,
          error_if: int = ERROR_IF) -> Column:
    """``error`` above ``error_if`` (error severity only), ``warn`` above ``warn_if``, else ``pass``."""
    status = F.when(failures > warn_if, "warn").otherwise("pass")
    if severity == "error":
        status = F.when(failures > error_if, "error").otherwise(status)
    return status


def graded_count(violations: DataFrame, name: str, warn_if: int = WARN_IF,
                 error_if: int = ERROR_IF, severity: str = "error") -> DataFrame:
    """One row ``(check_name, failures, status)`` for a violation listing."""
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), "failures",
        grade(F.col("failures"), severity, warn_if, error_if).alias("status"),
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _null_struct(idx: int) -> Column:
    return F.struct(F.lit(idx).alias("i"), F.lit(None).cast("string").alias("v"))


def _value_struct(idx: int, value: Column) -> Column:
    return F.struct(F.lit(idx).alias("i"), _as_text(value).alias("v"))


def _parent_marker(idx: int) -> int:
    return -1 - idx


def _check_records(table: str, indexed: list[tuple[int, Check]]) -> list[Column]:
    """The small records each row of ``table`` emits, one per check it touches."""
    records = []
    for idx, chk in indexed:
        if chk.table == table:
            col = F.col(chk.column)
            scope = F.expr(chk.where) if chk.where else F.lit(True)
            if chk.kind == "not_null":
                records.append(F.when(scope & col.isNull(), _null_struct(idx)))
            elif chk.kind == "expression":
                records.append(F.when(scope & ~F.expr(chk.predicate), _null_struct(idx)))
            elif chk.kind in ("unique", "relationships", "relationships_where"):
                records.append(F.when(scope & col.isNotNull(), _value_struct(idx, col)))
            elif chk.kind == "accepted_values":
                records.append(F.when(scope & col.isNotNull() & ~col.isin(*chk.values),
                                      _value_struct(idx, col)))
            else:
                raise ValueError(f"unknown check kind: {chk.kind}")
        if chk.kind in ("relationships", "relationships_where") and chk.parent == table:
            pcol = F.col(chk.parent_column or chk.column)
            pscope = F.expr(chk.parent_where) if chk.parent_where else F.lit(True)
            records.append(F.when(pscope & pcol.isNotNull(),
                                  _value_struct(_parent_marker(idx), pcol)))
    return records


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate declared checks; one graded row per check.

    Output: ``table_name, column_name, check_name, failures, status``.
    Failures are rows for not-null, expression and relationship checks and
    distinct offending values for unique and accepted-values checks.

    Each table is scanned once: its rows emit ``(check, value)`` records (the
    offending value, or the key for unique and foreign-key checks, or the
    parent key set), and a single aggregation counts records per check and
    value. A foreign-key value fails if the same aggregation has no parent key for it.
    """
    indexed = list(enumerate(checks))
    emitted = []
    for name, df in tables.items():
        records = _check_records(name, indexed)
        if records:
            emitted.append(
                df.select(F.explode(F.array(*records)).alias("r"))
                .filter(F.col("r").isNotNull())
                .select(F.col("r.i").alias("_idx"), F.col("r.v").alias("_v"))
            )
    # A parent's values meet those of the check's child column under the check's own number.
    parent = F.col("_idx") < 0
    check = F.when(parent, -1 - F.col("_idx")).otherwise(F.col("_idx")).alias("_idx")
    per_value = _union_all(emitted).groupBy(check, "_v").agg(
        F.count_if(~parent).alias("_n"), F.max(parent).alias("_has_parent"))

    def of_kind(*kinds):
        return F.col("_idx").isin(*[i for i, c in indexed if c.kind in kinds])

    failures = (
        F.when(of_kind("unique"), (F.col("_n") > 1).cast("long"))
        .when(of_kind("accepted_values"), 1)
        .when(F.col("_has_parent"), 0)
        .otherwise(F.col("_n"))
    )
    counts = per_value.groupBy("_idx").agg(F.sum(failures).cast("long").alias("failures"))
    meta_schema = T.StructType([
        T.StructField("_idx", T.IntegerType()), T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()), T.StructField("check_name", T.StringType()),
        T.StructField("_sev", T.StringType()), T.StructField("_warn", T.LongType()),
        T.StructField("_err", T.LongType()),
    ])
    meta = spark.createDataFrame(
        [(i, c.table, c.column, c.check_name, c.severity, c.warn_if, c.error_if)
         for i, c in indexed],
        meta_schema,
    )
    joined = meta.join(counts, "_idx", "left").withColumn(
        "failures", F.coalesce("failures", F.lit(0)).cast("long")
    )
    status = (
        F.when((F.col("_sev") == "error") & (F.col("failures") > F.col("_err")), "error")
        .when(F.col("failures") > F.col("_warn"), "warn")
        .otherwise("pass")
    )
    return joined.select(
        "table_name", "column_name", "check_name", "failures", status.alias("status"), "_idx"
    ).orderBy("_idx").drop("_idx")


# Declared checks of the raw tables --------------------------------------------

SOURCE_CHECKS: list[Check] = [
    Check("customers", "customer_key", "not_null"),
    Check("customers", "customer_id", "not_null"),
    Check("customers", "email", "not_null"),
    Check("customers", "customer_key", "unique"),
    Check("customers", "customer_id", "unique"),
    Check("accounts", "account_key", "not_null"),
    Check("accounts", "customer_key", "not_null"),
    Check("accounts", "account_key", "unique"),
    Check("accounts", "customer_key", "relationships", parent="customers",
          parent_column="customer_key"),
    Check("transactions", "transaction_id", "not_null"),
    Check("transactions", "account_key", "not_null"),
    Check("transactions", "transaction_id", "unique"),
    Check("transactions", "account_key", "relationships", parent="accounts",
          parent_column="account_key"),
    Check("transactions", "transaction_amount", "expression",
          predicate="transaction_amount >= 0"),
    Check("products", "product_key", "not_null"),
    Check("products", "product_category", "not_null"),
    Check("products", "product_key", "unique"),
    Check("products", "product_category", "accepted_values", values=PRODUCT_CATEGORIES),
    Check("locations", "location_key", "not_null"),
    Check("locations", "country_code", "not_null"),
    Check("locations", "location_key", "unique"),
    Check("dates", "date_key", "not_null"),
    Check("dates", "date_key", "unique"),
]


def source_quality_report(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """The 23 declared checks of the raw tables, graded."""
    return run_checks(spark, raw, SOURCE_CHECKS)


# Violation listings -------------------------------------------------------------

NOT_NULL_COLUMNS = {
    "customers": ["customer_key", "customer_id", "email"],
    "accounts": ["account_key", "customer_key"],
    "transactions": ["transaction_id", "account_key"],
    "products": ["product_key", "product_category"],
    "locations": ["location_key", "country_code"],
    "dates": ["date_key"],
}
UNIQUE_COLUMNS = {
    "customers": ["customer_key", "customer_id"],
    "accounts": ["account_key"],
    "transactions": ["transaction_id"],
    "products": ["product_key"],
    "locations": ["location_key"],
    "dates": ["date_key"],
}
ACCEPTED_VALUES = [
    ("products", "product_category", PRODUCT_CATEGORIES),
    ("transactions", "transaction_type", TRANSACTION_TYPES),
    ("accounts", "account_type", ACCOUNT_TYPES),
    ("accounts", "account_status", ACCOUNT_STATUSES),
]
RELATIONSHIPS = [
    ("accounts", "customer_key", "customers", "customer_key"),
    ("transactions", "account_key", "accounts", "account_key"),
    ("transactions", "customer_key", "customers", "customer_key"),
    ("accounts", "product_key", "products", "product_key"),
]


def not_null_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row and checked column where the column is NULL, keyed by the row's
    first column as text (NULL when that is the checked column). One scan per table."""
    parts = []
    for table, cols in NOT_NULL_COLUMNS.items():
        df = raw[table]
        first = df.columns[0]
        hits = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        parts.append(
            df.select(F.explode(hits).alias("column_name"), _as_text(F.col(first)).alias("row_key"))
            .filter(F.col("column_name").isNotNull())
            .select(F.lit(table).alias("table_name"), "column_name", "row_key")
        )
    return _union_all(parts)


def unique_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Each non-NULL value repeated in a column declared unique, with its row count."""
    parts = []
    for table, cols in UNIQUE_COLUMNS.items():
        df = raw[table]
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), _as_text(F.col(c)).alias("v"))
                          for c in cols])
        parts.append(
            df.select(F.explode(pairs).alias("p"))
            .filter(F.col("p.v").isNotNull())
            .groupBy(F.col("p.c").alias("column_name"), F.col("p.v").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences")
        )
    return _union_all(parts)


def accepted_values_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Each non-NULL value outside its declared domain, with its row count."""
    parts = []
    for table, col, values in ACCEPTED_VALUES:
        parts.append(
            raw[table].filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    "value", "occurrences")
        )
    return _union_all(parts)


def relationship_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Each non-NULL foreign-key value with no parent row, with its child row count."""
    parts = []
    for child, col, parent, pcol in RELATIONSHIPS:
        values = raw[child].filter(F.col(col).isNotNull()).groupBy(
            F.col(col).alias("orphan_value")
        ).agg(F.count(F.lit(1)).alias("rows"))
        keys = raw[parent].select(F.col(pcol).alias("orphan_value"))
        parts.append(
            values.join(keys, "orphan_value", "left_anti").select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                F.col("orphan_value").cast("long"), "rows",
            )
        )
    return _union_all(parts)


def current_customer_relationship_violations(
    fact_transactions: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Fact rows whose non-NULL customer has no current row in the customer dimension."""
    current = dim_customer.filter(F.col("is_current")).select("customer_key")
    return fact_transactions.filter(F.col("customer_key").isNotNull()).select(
        "transaction_id", "customer_key"
    ).join(current, "customer_key", "left_anti").select("transaction_id", "customer_key")


def balance_expression_violations(fact_account_balances: DataFrame) -> DataFrame:
    """Daily balance rows with a negative opening or closing balance."""
    return fact_account_balances.filter(
        (F.col("opening_balance") < 0) | (F.col("closing_balance") < 0)
    ).select("account_key", "full_date", "opening_balance", "closing_balance")


def assert_positive_amounts(fact_transactions: DataFrame) -> DataFrame:
    """Fact transactions with a negative amount (zero passes)."""
    return fact_transactions.filter(F.col("transaction_amount") < 0).select(
        "transaction_id", "transaction_amount"
    )


def check_positive_amounts(transactions: DataFrame) -> DataFrame:
    """Transactions whose amount is zero or negative (the stricter check)."""
    return transactions.filter(F.col("transaction_amount") <= 0)


def check_credit_utilization(risk: DataFrame) -> DataFrame:
    """Accounts whose non-NULL utilisation lies outside 0 to 100 percent."""
    u = F.col("credit_utilization_pct")
    return risk.filter(u.isNotNull() & ~u.between(0, 100)).select(
        "account_key", "credit_utilization_pct"
    )


def assert_valid_dates(
    dim_date: DataFrame, low: dt.date = dt.date(2020, 1, 1), high: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Calendar rows dated before ``low`` or after ``high`` (NULL dates pass)."""
    d = F.col("full_date")
    return dim_date.filter((d < F.lit(low)) | (d > F.lit(high))).select("date_key", "full_date")


def reconcile_balances(
    dim_account: DataFrame, fact_transactions: DataFrame, tolerance: float = 1.00,
    statuses: tuple[str, ...] | None = ("Active",),
) -> DataFrame:
    """Active accounts whose balance differs by more than ``tolerance`` from the initial
    deposit plus signed Completed transactions.

    Completed transactions are summed per account first; every dimension row of
    the account repeats that sum, as joining row by row would. Accounts without
    Completed transactions are not checked.
    """
    from ledgerlake.functions.expressions import signed_amount

    signed = signed_amount("transaction_type", "transaction_amount", "reconciliation")
    per_account = (
        fact_transactions.filter(F.col("transaction_status") == "Completed")
        .groupBy("account_key")
        .agg(F.sum(signed).alias("_sum"))
    )
    terms = dim_account.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("initial_deposit").alias("_deposit")
    )
    calc = per_account.join(terms, "account_key", "inner").select(
        "account_key",
        (F.col("_sum") * F.col("_copies") + F.coalesce(F.col("_deposit"), F.lit(0)))
        .cast("decimal(38,2)").alias("calculated_balance"),
    )
    checked = dim_account if statuses is None else dim_account.filter(
        F.col("account_status").isin(*statuses))
    active = checked.select("account_key", F.col("balance").alias("reported_balance"))
    out = active.join(calc, "account_key", "inner").withColumn(
        "balance_difference",
        F.abs(F.col("reported_balance") - F.col("calculated_balance")).cast("decimal(38,2)"),
    )
    return out.filter(F.col("balance_difference") > tolerance).select(
        "account_key", "reported_balance", "calculated_balance", "balance_difference"
    )


def compare_row_counts(
    a: DataFrame, b: DataFrame, group_by: str, threshold_percent: float = 5.0,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Groups whose row counts in ``a`` and ``b`` differ by more than the threshold.

    The difference is relative to the greater count. Groups present on one side
    only are reported only with ``missing_as_zero``; NULL groups never match.
    """
    ca = a.groupBy(group_by).agg(F.count(F.lit(1)).alias("row_count_a"))
    cb = b.groupBy(group_by).agg(F.count(F.lit(1)).alias("row_count_b"))
    how = "full" if missing_as_zero else "inner"
    joined = ca.join(cb, group_by, how)
    if missing_as_zero:
        joined = joined.filter(F.col(group_by).isNotNull()).fillna(
            0, ["row_count_a", "row_count_b"]
        )
    diff = F.abs(F.col("row_count_a") - F.col("row_count_b"))
    pct = diff.cast("double") / F.greatest("row_count_a", "row_count_b").cast("double") * 100.0
    return joined.select(
        group_by, "row_count_a", "row_count_b", diff.cast("long").alias("difference"),
        pct.alias("difference_percent"),
    ).filter(F.col("difference_percent") > threshold_percent)


def source_freshness(
    raw: dict[str, DataFrame], now: dt.datetime, warn_after_hours: float = 12,
    error_after_hours: float = 24, loaded_at: str = "ingestion_timestamp",
) -> DataFrame:
    """Per raw table: latest load time, its age in hours and pass / warn / error."""
    parts = []
    for name, df in raw.items():
        parts.append(df.agg(F.max(loaded_at).alias("max_loaded_at")).select(
            F.lit(f"src_{name}").alias("table_name"), "max_loaded_at"))
    out = _union_all(parts)
    age = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("max_loaded_at")) / 3.6e9
    out = out.withColumn("age_hours", age.cast("double"))
    status = (
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_after_hours), "error")
        .when(F.col("age_hours") > warn_after_hours, "warn")
        .otherwise("pass")
    )
    return out.select("table_name", "max_loaded_at", "age_hours", status.alias("status"))


def repeat_delivery_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct keys, exact duplicate rows and keys delivered twice or more.

    One chain of aggregations per table: whole rows, then keys, then the table.
    """
    parts = []
    for name, df in raw.items():
        key = df.columns[0]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole.groupBy(key).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
        )
        has_key = F.col(key).isNotNull()
        total = F.coalesce(F.sum("_rows"), F.lit(0))
        parts.append(
            per_key.agg(
                total.cast("long").alias("total_rows"),
                F.count_if(has_key).alias("distinct_keys"),
                (total - F.coalesce(F.sum("_distinct_rows"), F.lit(0))).cast("long").alias(
                    "exact_repeats"
                ),
                F.count_if(has_key & (F.col("_rows") > 1)).alias("repeated_keys"),
            ).select(F.lit(f"src_{name}").alias("table_name"), "total_rows", "distinct_keys",
                     "exact_repeats", "repeated_keys")
        )
    return _union_all(parts)


QUARANTINE_RULES = ("null_id", "null_account", "orphan_account", "negative_amount")


def quarantine_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw transactions with the names of the source checks they fail, comma-joined in
    rule order (NULL ``reasons`` for clean rows).

    The parent key set is reduced to distinct values before the join.
    """
    parents = accounts.select("account_key").distinct().withColumn("_parent", F.lit(True))
    flagged = transactions.join(parents, "account_key", "left")
    rules = [
        F.when(F.col("transaction_id").isNull(), F.lit("null_id")),
        F.when(F.col("account_key").isNull(), F.lit("null_account")),
        F.when(F.col("account_key").isNotNull() & F.col("_parent").isNull(),
               F.lit("orphan_account")),
        F.when(F.col("transaction_amount") < 0, F.lit("negative_amount")),
    ]
    reasons = F.concat_ws(",", *rules)
    return flagged.select(
        *transactions.columns, F.when(reasons != "", reasons).alias("reasons")
    )


# Declared checks of the built tables ------------------------------------------

_NN = "not_null"


def _not_null(table: str, *cols: str) -> list[Check]:
    return [Check(table, c, _NN) for c in cols]


SILVER_CHECKS: list[Check] = [
    *_not_null("int_account_metrics", "account_key", "month"),
    Check("int_account_metrics", "account_key", "relationships", parent="accounts"),
    *_not_null("int_account_risk_metrics", "account_key"),
    Check("int_account_risk_metrics", "account_key", "relationships", parent="accounts"),
    Check("int_account_risk_metrics", "credit_utilization_pct", "expression",
          predicate="credit_utilization_pct IS NULL OR credit_utilization_pct <= 100",
          severity="warn"),
    *_not_null("int_customer_metrics", "customer_key"),
    Check("int_customer_metrics", "customer_key", "relationships", parent="customers"),
    *_not_null("int_customer_product_metrics", "customer_key", "first_product_date",
               "latest_product_date"),
    Check("int_customer_product_metrics", "customer_key", "relationships", parent="customers"),
    *_not_null("int_transaction_metrics", "customer_key", "account_key"),
    Check("int_transaction_metrics", "customer_key", "relationships", parent="customers"),
    Check("int_transaction_metrics", "account_key", "relationships", parent="accounts"),
    Check("int_transaction_metrics", "transaction_type", "accepted_values",
          values=TRANSACTION_TYPES, severity="warn"),
    Check("int_transaction_metrics", "volume_category", "accepted_values",
          values=VOLUME_CATEGORIES),
]

GOLD_CHECKS: list[Check] = [
    *_not_null("dim_account", "account_key", "account_id", "customer_key", "product_key",
               "initial_deposit", "minimum_balance", "balance", "credit_limit", "opened_date",
               "available_funds", "created_at", "updated_at", "dw_updated_at"),
    Check("dim_account", "account_key", "unique"),
    Check("dim_account", "account_key", "relationships", parent="accounts"),
    Check("dim_account", "customer_key", "relationships", parent="dim_customer"),
    Check("dim_account", "product_key", "relationships", parent="dim_product"),
    Check("dim_account", "account_type", "accepted_values", values=ACCOUNT_TYPES),
    Check("dim_account", "account_status", "accepted_values", values=ACCOUNT_STATUSES),
    Check("dim_account", "balance_segment", "accepted_values", values=BALANCE_SEGMENTS),
    Check("dim_account", "balance", "expression", predicate="balance >= 0"),
    *_not_null("dim_product", "product_key", "product_id", "product_name", "product_category"),
    Check("dim_product", "product_key", "unique"),
    *_not_null("dim_location", "location_key", "location_id", "location_name"),
    Check("dim_location", "location_key", "unique"),
    *_not_null("dim_date", "date_key", "full_date"),
    Check("dim_date", "date_key", "unique"),
    *_not_null("dim_customer", "customer_key", "customer_id", "first_name", "last_name", "email",
               "customer_since_date", "total_accounts", "active_accounts", "created_at",
               "updated_at", "valid_from", "dw_updated_at"),
    Check("dim_customer", "customer_key", "unique", where="is_current"),
    Check("dim_customer", "is_active", "expression", predicate="is_active IN (TRUE, FALSE)"),
    Check("dim_customer", "is_current", "expression", predicate="is_current IN (TRUE, FALSE)"),
    *_not_null("fact_transactions", "transaction_sk", "customer_key", "transaction_amount"),
    Check("fact_transactions", "transaction_sk", "unique"),
    Check("fact_transactions", "customer_key", "relationships", parent="dim_customer"),
    Check("fact_transactions", "customer_key", "relationships_where", parent="dim_customer",
          parent_where="is_current"),
    Check("fact_transactions", "transaction_amount", "expression",
          predicate="transaction_amount >= 0"),
    *_not_null("fact_account_balances", "closing_balance", "opening_balance"),
    Check("fact_account_balances", "closing_balance", "expression",
          predicate="closing_balance >= 0"),
    Check("fact_account_balances", "opening_balance", "expression",
          predicate="opening_balance >= 0"),
]

DECLARED_CHECKS = SOURCE_CHECKS + SILVER_CHECKS + GOLD_CHECKS


def assertion_report(dim_account: DataFrame, dim_date: DataFrame,
                     fact_transactions: DataFrame) -> DataFrame:
    """The three hand-written assertions, graded with their own limits."""
    parts = [
        graded_count(assert_positive_amounts(fact_transactions), "assert_positive_amounts")
        .select(F.lit("fact_transactions").alias("table_name"),
                F.lit("transaction_amount").alias("column_name"), "*"),
        graded_count(reconcile_balances(dim_account, fact_transactions), "reconcile_balances",
                     warn_if=100, error_if=500)
        .select(F.lit("dim_account").alias("table_name"), F.lit("balance").alias("column_name"),
                "*"),
        graded_count(assert_valid_dates(dim_date), "assert_valid_dates", warn_if=100,
                     error_if=500)
        .select(F.lit("dim_date").alias("table_name"), F.lit("full_date").alias("column_name"),
                "*"),
    ]
    return _union_all(parts)


def quality_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared check over source, silver and gold tables, plus the assertions:
    ``table_name, column_name, check_name, failures, status``."""
    declared = run_checks(spark, tables, DECLARED_CHECKS)
    return declared.unionByName(
        assertion_report(tables["dim_account"], tables["dim_date"], tables["fact_transactions"])
    )


# Checks configured by name only, built by their purpose ------------------------

# Allowed range of a transaction amount.
MIN_TRANSACTION_AMOUNT = 0
MAX_TRANSACTION_AMOUNT = 1_000_000_000


def transaction_limits(transactions: DataFrame, min_amount: float = MIN_TRANSACTION_AMOUNT,
                       max_amount: float = MAX_TRANSACTION_AMOUNT) -> DataFrame:
    """Transactions whose amount lies outside the allowed range; both limits are allowed."""
    amount = F.col("transaction_amount")
    return transactions.select(
        "transaction_id", "account_key", "transaction_type", "transaction_amount",
        F.when(amount < min_amount, "below_minimum").when(amount > max_amount, "above_maximum").alias("violation"),
    ).filter(F.col("violation").isNotNull())


FULL_RELATIONSHIPS = [
    ("fact_transactions", "account_key", "dim_account"),
    ("fact_transactions", "customer_key", "dim_customer"),
    ("fact_transactions", "product_key", "dim_product"),
    ("fact_transactions", "location_key", "dim_location"),
    ("fact_transactions", "date_key", "dim_date"),
    ("fact_account_balances", "account_key", "dim_account"),
    ("fact_account_balances", "date_key", "dim_date"),
    ("dim_account", "customer_key", "dim_customer"),
    ("dim_account", "product_key", "dim_product"),
]


def referential_integrity_full(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every foreign key of the facts and the account dimension against its dimension,
    with orphan row counts; a single orphan is an error."""
    checks = [Check(t, c, "relationships", parent=p, parent_column=c)
              for t, c, p in FULL_RELATIONSHIPS]
    counted = run_checks(spark, tables, checks)
    return counted.withColumn("status", grade(F.col("failures"), warn_if=0, error_if=0))


def balance_reconciliation_full(
    dim_account: DataFrame, fact_transactions: DataFrame, tolerance: float = 1.00
) -> DataFrame:
    """``reconcile_balances`` over accounts of every status, not only Active ones."""
    return reconcile_balances(dim_account, fact_transactions, tolerance, statuses=None)


def consistent_balances(
    dim_account: DataFrame, running_balances: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Accounts whose dimension balance differs from their running balance, initial deposit
    plus signed transactions, on the last day they were open."""
    last = running_balances.groupBy("account_key").agg(
        F.max_by("closing_balance", "full_date").alias("last_running_balance"),
        F.max("full_date").alias("last_day"),
    )
    dims = dim_account.select("account_key", F.col("balance").alias("dimension_balance")).distinct()
    out = dims.join(last, "account_key", "inner").withColumn(
        "difference", F.abs(F.col("dimension_balance") - F.col("last_running_balance"))
    )
    return out.filter(F.col("difference") > tolerance).select(
        "account_key", "last_day", "dimension_balance", "last_running_balance", "difference"
    )


def customer_metric_consistency(
    customers: DataFrame, dim_account: DataFrame, fact_transactions: DataFrame
) -> DataFrame:
    """Customers whose delivered figures disagree with the warehouse's own: account
    counts, active account counts and total transaction volume. One row per customer
    and disagreeing metric."""
    accounts = dim_account.groupBy("customer_key").agg(
        F.count_distinct("account_key").alias("total_accounts"),
        F.count_distinct(F.when(F.col("account_status") == "Active", F.col("account_key")))
        .alias("active_accounts"),
    )
    volume = fact_transactions.filter(F.col("customer_key").isNotNull()).groupBy(
        "customer_key").agg(F.sum("transaction_amount").alias("total_transaction_volume"))
    computed = accounts.join(volume, "customer_key", "full")
    reported = customers.select("customer_key", "total_accounts", "active_accounts",
                                "total_transaction_volume").distinct()
    joined = reported.alias("r").join(computed.alias("c"), "customer_key", "left")
    metrics = ["total_accounts", "active_accounts", "total_transaction_volume"]
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"r.{m}").cast("decimal(38,2)").alias("reported"),
                 F.coalesce(F.col(f"c.{m}"), F.lit(0)).cast("decimal(38,2)").alias("computed"))
        for m in metrics
    ])
    return joined.select("customer_key", F.explode(pairs).alias("p")).select(
        "customer_key", "p.metric", "p.reported", "p.computed"
    ).filter(~F.col("reported").eqNullSafe(F.col("computed")))


def metric_variance(
    customer_metrics: DataFrame, fact_transactions: DataFrame, dates: DataFrame,
    threshold_percent: float = 5.0,
) -> DataFrame:
    """Months whose transaction volume in the customer metrics differs from the
    transaction fact's by more than ``threshold_percent`` of the larger one."""
    from ledgerlake.functions.expressions import month_start

    a = customer_metrics.filter(F.col("month").isNotNull()).groupBy("month").agg(
        F.sum("monthly_volume").alias("metrics_volume"))
    cal = dates.select("date_key", "full_date").filter(F.col("full_date").isNotNull()).distinct()
    b = fact_transactions.join(cal, "date_key", "inner").groupBy(
        month_start("full_date").alias("month")).agg(
        F.sum("transaction_amount").alias("fact_volume"))
    out = a.join(b, "month", "full").fillna(0, ["metrics_volume", "fact_volume"])
    diff = F.abs(F.col("metrics_volume") - F.col("fact_volume"))
    top = F.greatest(F.abs(F.col("metrics_volume")), F.abs(F.col("fact_volume")))
    pct = F.when(top != 0, diff.cast("double") / top.cast("double") * 100.0)
    return out.select("month", "metrics_volume", "fact_volume",
                      pct.alias("variance_percent")).filter(
        F.col("variance_percent") > threshold_percent)


# Single checks returning their violating rows -----------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, where: str | None = None) -> DataFrame:
    """One row per non-NULL value of ``column`` occurring more than once, with its count."""
    rows = df.filter(F.expr(where)) if where else df
    return rows.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: tuple) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact text), with its count."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values)).groupBy(
        column).agg(F.count(F.lit(1)).alias("occurrences"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with an equal ``field``."""
    keys = parent.select(F.col(field or column).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                              from_condition: str | None, to_condition: str | None) -> DataFrame:
    """``check_relationships`` with a filter on each side (e.g. current parent rows only)."""
    c = child.filter(F.expr(from_condition)) if from_condition else child
    p = parent.filter(F.expr(to_condition)) if to_condition else parent
    return check_relationships(c, column, p, field)


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where the SQL ``predicate`` is false (a NULL result is not a violation)."""
    return df.filter(~F.expr(predicate))

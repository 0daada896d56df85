"""The layered build: raw extracts -> bronze -> silver -> gold, with every layer
memoised for one run.

A ``Warehouse`` is one run over one raw location. Its tables have a fixed place for
each location, so a run goes on from what earlier ones stored: the growing bronze
tables are loaded incrementally, and a published table replaces the one before.
With ``store_layers`` silver and gold tables are published too; without it (a single
job) the layers between are plain DataFrames that compute the same rows, and only the
job's own result is stored. ``DailyWarehouse`` also extends two gold tables instead of
building them anew.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import dimensions as D
from ledgerlake.operators import facts as G
from ledgerlake.operators import metrics as M
from ledgerlake.operators.backfill import extend_months
from ledgerlake.sources.incremental import bronze_state, load_incremental, newer_rows, upsert
from ledgerlake.sources.months import MonthlyTable
from ledgerlake.sources.raw import read_source
from ledgerlake.sources.schemas import SOURCES
from ledgerlake.sources.store import VersionedTable, new_run_path, publish, source_home, staged

UTC = dt.timezone.utc

# Raw tables that grow with the business (the others are fixed reference data).
GROWING_TABLES = ("transactions", "accounts", "customers")

# Columns that rise by one day from row to row, in the table with by far the most rows.
STEPWISE = {"gold/fact_account_balances": ("date_key", "full_date")}


@dataclass(frozen=True)
class Clock:
    """The business date a run reports as of, and its load time stamp."""

    as_of: dt.date = dt.date(2025, 12, 31)
    now: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC)


# Runs are pinned to the close of the 2025 business year, so reruns reproduce.
YEAR_END_2025 = Clock()


@dataclass
class Warehouse:
    """One run of the layered build over the raw tables at ``source_dir``.

    ``ingested_before`` limits every raw table to rows delivered before that
    instant, which rebuilds the warehouse as an earlier daily run left it, in a
    folder of its own.
    """

    spark: SparkSession
    source_dir: str
    store_dir: str | None = None
    clock: Clock = YEAR_END_2025
    ingested_before: dt.datetime | None = None
    store_layers: bool = False
    _memo: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.store_dir is None and self.ingested_before is None:
            self.store_dir = source_home(self.spark, self.source_dir)
        elif self.store_dir is None:
            self.store_dir = new_run_path(self.spark, "warehouse")

    def _once(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # raw and bronze ---------------------------------------------------------

    def raw(self, table: str) -> DataFrame:
        df = read_source(self.spark, self.source_dir, table)
        if self.ingested_before is not None:
            df = df.filter(F.col("ingestion_timestamp") < F.lit(self.ingested_before))
        return df

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in SOURCES}

    def load_bronze(self, table: str) -> DataFrame:
        """The stored bronze table, brought up to date with the raw deliveries."""
        _, key = SOURCES[table]
        return self._once(
            f"bronze.stored.{table}",
            lambda: load_incremental(
                self.spark, self.raw(table), f"{self.store_dir}/bronze/{table}", key
            ),
        )

    def bronze(self, table: str) -> DataFrame:
        """The bronze table.

        Tables that grow with the data are stored and only merge what is pending.
        So are the small fixed ones in a run that stores its layers; otherwise
        their rows are computed from the raw deliveries in one pass.
        """
        if self.store_layers or table in GROWING_TABLES:
            return self.load_bronze(table)
        _, key = SOURCES[table]
        return self._once(f"bronze.view.{table}", lambda: bronze_state(self.raw(table), key))

    # silver -----------------------------------------------------------------

    def account_metrics(self) -> DataFrame:
        return M.account_metrics(
            self.bronze("accounts"), self.bronze("transactions"), self.bronze("dates")
        )

    def customer_metrics(self) -> DataFrame:
        return M.customer_metrics(
            self.bronze("customers"), self.bronze("transactions"), self.bronze("dates")
        )

    def account_risk_metrics(self) -> DataFrame:
        return self._once(
            "silver.risk",
            lambda: self.layer(
                "silver/account_risk_metrics",
                M.account_risk_metrics(self.bronze("accounts"), self.bronze("transactions")),
            ),
        )

    def customer_product_metrics(self) -> DataFrame:
        return self._once(
            "silver.product_metrics",
            lambda: self.layer(
                "silver/customer_product_metrics",
                M.customer_product_metrics(
                    self.bronze("customers"), self.bronze("accounts"), self.bronze("products")
                ),
            ),
        )

    def transaction_metrics(self, match_account: bool = False) -> DataFrame:
        return M.transaction_metrics(
            self.bronze("transactions"), self.bronze("dates"), match_account=match_account
        )

    # gold -------------------------------------------------------------------

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the run's table ``name`` and return the stored rows."""
        return publish(self.spark, df, f"{self.store_dir}/{name}", STEPWISE.get(name, ()))

    def layer(self, name: str, df: DataFrame) -> DataFrame:
        """An intermediate table: published when the run stores its layers."""
        return self.stored(name, df) if self.store_layers else df

    def dim_account(self) -> DataFrame:
        return self._once("gold.dim_account", lambda: self.layer(
            "gold/dim_account",
            D.dim_account(self.bronze("accounts"), self.bronze("products"), self.clock.now)))

    def current_customers(self) -> DataFrame:
        """One row per customer as of now, which transactions are joined with."""
        return self.dim_customer()

    def build_dim_customer(self) -> DataFrame:
        return D.dim_customer(
            self.bronze("customers"), self.customer_product_metrics(), self.clock.now)

    def dim_customer(self) -> DataFrame:
        return self._once("gold.dim_customer", lambda: self.layer(
            "gold/dim_customer", self.build_dim_customer()))

    def dim_customer_history(self) -> DataFrame:
        return self._once("gold.dim_customer_history", lambda: self.layer(
            "gold/dim_customer_history",
            D.dim_customer_history(self.raw("customers"), self.customer_product_metrics(),
                                   self.clock.now)))

    def dim_date(self) -> DataFrame:
        return self._once("gold.dim_date", lambda: self.layer(
            "gold/dim_date", D.dim_date(self.bronze("dates"))))

    def dim_location(self) -> DataFrame:
        return self._once("gold.dim_location", lambda: self.layer(
            "gold/dim_location", D.dim_location(self.bronze("locations"))))

    def dim_product(self) -> DataFrame:
        return self._once("gold.dim_product", lambda: self.layer(
            "gold/dim_product", D.dim_product(self.bronze("products"))))

    def build_fact(self, transactions: DataFrame) -> DataFrame:
        return G.fact_transactions(
            transactions, self.dim_account(), self.dim_product(), self.current_customers(),
            self.dim_location(), self.dim_date(), self.clock.now,
        )

    def fact_transactions(self) -> DataFrame:
        return self._once("gold.fact_transactions", lambda: self.layer(
            "gold/fact_transactions", self.build_fact(self.bronze("transactions"))))

    def fact_account_balances(self) -> DataFrame:
        return self._once("gold.fact_account_balances", lambda: self.layer(
            "gold/fact_account_balances",
            G.fact_account_balances(
                self.bronze("accounts"), self.bronze("dates"), self.bronze("transactions"),
                self.account_risk_metrics(), self.clock.as_of, self.clock.now)))

    def fact_customer_metrics(self) -> DataFrame:
        return self._once("gold.fact_customer_metrics", lambda: self.layer(
            "gold/fact_customer_metrics",
            G.fact_customer_metrics(
                self.customer_metrics(), self.customer_product_metrics(),
                self.bronze("customers"),
                M.transaction_summary(self.bronze("transactions"), self.bronze("dates")),
                self.clock.now)))


@dataclass
class DailyWarehouse(Warehouse):
    """The daily run: every layer is stored, and the customer dimension and the
    transaction fact keep their rows and gain those that are new.

    Both lie apart from the tables of single jobs. Their old rows keep the attributes
    they were stored with; ``full_refresh`` builds them anew.
    """

    store_layers: bool = True
    full_refresh: bool = False

    def current_customers(self) -> DataFrame:
        """One row per customer as of now, which new transactions are joined with."""
        return self._once("gold.current_customers", self.build_dim_customer)

    def dim_customer(self) -> DataFrame:
        return self._once("daily.dim_customer", self._extended_dim_customer)

    def _extended_dim_customer(self) -> DataFrame:
        table = VersionedTable(self.spark, f"{self.store_dir}/daily/dim_customer")
        stored = None if self.full_refresh else table.read()
        if stored is None:
            return table.commit(self.current_customers())
        increment = newer_rows(self.current_customers(), stored, "valid_from")
        if increment.isEmpty():
            return stored
        return table.commit(upsert(stored, staged(increment, "new_customers"), ["customer_key", "valid_from"]))

    def fact_transactions(self) -> DataFrame:
        return self._once("daily.fact_transactions", self._extended_fact)

    def _extended_fact(self) -> DataFrame:
        transactions = self.bronze("transactions")
        schema = self.build_fact(transactions).schema
        fact = MonthlyTable(self.spark, f"{self.store_dir}/daily/fact_transactions", schema, gathered=False)
        if self.full_refresh:
            return fact.replace(self.build_fact(transactions))
        return extend_months(fact, transactions, self.build_fact)

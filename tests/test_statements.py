"""Stored statements are restated from the earliest changed month; exact medians by rank."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

from pyspark.sql import types as T

from ledgerlake.operators.settlement import exact_medians
from ledgerlake.operators.statements import STATEMENT_SCHEMA, changed_months, monthly_movements, update_statements

DAY = dt.date
ACCOUNTS = "account_key long, initial_deposit decimal(18,2), opened_date date, closed_date date"
TRANSACTIONS = "account_key long, date_key long, transaction_type string, transaction_amount decimal(18,2)"


def test_months_are_compared_without_exchanging_their_statements(spark, capsys):
    columns = "account_key long, month date, initial_deposit decimal(38,2), money_in decimal(38,2), money_out decimal(38,2)"
    rows = [(n, DAY(2025, month, 1), Decimal(n), Decimal(5), Decimal(month)) for n in range(9) for month in (1, 2, 3, 4)]
    # February swaps two values between accounts, March repeats a row, April lacks one.
    other = [(n, m, d, i + (m.month == 2) * ((n == 1) - (n == 2)), o) for n, m, d, i, o in rows if (n, m.month) != (3, 4)]
    changed = changed_months(
        spark.createDataFrame(rows, columns), spark.createDataFrame([*other, rows[2]], columns))
    assert {r.month.month for r in changed.collect()} == {2, 3, 4}
    changed.explain("formatted")
    exchanged = [part.split("\n")[1] for part in capsys.readouterr().out.split(") Exchange")[1:] if "Input" in part[:9]]
    assert exchanged and not any("account_key" in columns or "money_in" in columns for columns in exchanged)


def test_exact_medians_equal_sorted_ones(spark):
    pick = random.Random(7)
    groups = {"ties": [5] * 40 + [9] * 40, "one": [-3], None: [pick.randrange(-2**34, 2**44) for _ in range(501)],
              "near": [2**33 + pick.randrange(3) for _ in range(200)], "two": [-(2**40), 2**40 + 1]}
    rows = [(key, value, 1) for key, values in groups.items() for value in values]
    counts = spark.createDataFrame(rows, "k string, v long, n long")
    got = {r.k: r.median for r in exact_medians(counts, ["k"], "v", "n").collect()}
    assert got == {key: float(statistics.median(values)) for key, values in groups.items()}
    assert exact_medians(counts.limit(0), ["k"], "v", "n").count() == 0

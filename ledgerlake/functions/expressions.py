"""Column-level business rules: signed amounts, ratios and labels.

Every function maps Columns to a Column and stays a built-in Spark expression,
so it runs inside whole-stage code generation. Text is compared exactly (no
trimming or recasing), and a classification whose input is NULL falls through
to its last ("else") label, as a SQL CASE does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Placeholder hashed in place of a NULL part of a surrogate key.
NULL_KEY_PART = "__null__"

# Transaction types that add to or subtract from an amount under each of the
# four sign conventions used across the models. Types in neither list count 0,
# except under "net_amount", where every type but Withdrawal counts positive.
SIGN_CONVENTIONS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "account_metrics": (("Deposit", "Transfer"), ("Withdrawal",)),
    "daily_balance": (("Deposit", "Transfer In"), ("Withdrawal", "Transfer Out")),
    "net_amount": ((), ("Withdrawal",)),
    "reconciliation": (
        ("Deposit", "Transfer In", "Credit", "Payment"),
        ("Withdrawal", "Transfer Out", "Debit"),
    ),
}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Percent change ``(current - previous) / |previous| * 100``, 2 places, as DOUBLE.

    Rounds half away from zero, computed exactly in integer cents so that no
    binary-float tie decides the last digit. NULL when previous is NULL or 0.
    """
    cur, prev = _col(current), _col(previous)
    cents = T.DecimalType(38, 0)
    d = ((cur - prev) * 100).cast(cents)
    p = F.abs(prev * 100).cast(cents)
    num = F.abs(d) * 20000 + p
    den = p * 2
    hundredths = ((num - num % den) / den).cast(cents)
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        F.signum(d) * hundredths.cast("double") / 100.0
    )


def signed_amount(type_col: ColumnOrName, amount: ColumnOrName, convention: str) -> Column:
    """Sign an unsigned amount by its transaction type under a named convention."""
    t, a = _col(type_col), _col(amount)
    positive, negative = SIGN_CONVENTIONS[convention]
    if convention == "net_amount":
        return F.when(t.isin(*negative), -a).otherwise(a)
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    return F.when(t.isin(*positive), a).when(t.isin(*negative), -a).otherwise(zero)


def surrogate_key(*cols: ColumnOrName) -> Column:
    """32 lower-case hex digits: MD5 of the parts as text joined by ``-``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def credit_utilization(
    account_type: ColumnOrName, balance: ColumnOrName, credit_limit: ColumnOrName
) -> Column:
    """Balance as a percent of the limit, capped at 100, for Credit accounts with a positive limit.

    NULL for other accounts and when the balance is NULL (LEAST would skip the
    NULL and report 100). Negative balances give negative utilisation.
    """
    t, b, lim = _col(account_type), _col(balance), _col(credit_limit)
    ratio = b.cast("double") / lim.cast("double") * 100.0
    return F.when(
        (t == "Credit") & (lim > 0) & b.isNotNull(), F.least(ratio, F.lit(100.0))
    )


def available_funds(
    category: ColumnOrName, balance: ColumnOrName, credit_limit: ColumnOrName,
    minimum_balance: ColumnOrName,
) -> Column:
    """Headroom: ``limit - balance`` for Credit products, else ``balance - minimum``."""
    c, b = _col(category), _col(balance)
    return F.when(c == "Credit", _col(credit_limit) - b).otherwise(b - _col(minimum_balance))


def fee_percentage(fee: ColumnOrName, amount: ColumnOrName) -> Column:
    """Fee as a percent of the amount; a NULL fee is 0; NULL when the amount is 0 or NULL."""
    a = _col(amount)
    fee_d = F.coalesce(_col(fee), F.lit(0)).cast("double")
    return F.when(a != 0, fee_d / a.cast("double") * 100.0)


def tenure_months(since: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Calendar-month boundaries crossed from ``since`` to ``as_of``."""
    s, a = _col(since), _col(as_of)
    return (F.year(a) - F.year(s)) * 12 + (F.month(a) - F.month(s))


def whole_minutes_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Elapsed whole minutes (seconds / 60, rounded down) between two instants."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(60_000_000)).cast("long")


def great_circle_km(latitude: ColumnOrName, longitude: ColumnOrName,
                    other_latitude: ColumnOrName, other_longitude: ColumnOrName) -> Column:
    """Distance of two places given in degrees, on a sphere of radius 6371 km."""
    lat, lon, lat2, lon2 = (F.radians(_col(c)) for c in (latitude, longitude, other_latitude, other_longitude))
    haversine = F.pow(F.sin((lat2 - lat) / 2), 2) + F.cos(lat) * F.cos(lat2) * F.pow(F.sin((lon2 - lon) / 2), 2)
    return 2 * 6371 * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def month_start(date: ColumnOrName) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(_col(date), "month")


# Classification rules ---------------------------------------------------------


def balance_segment(balance: ColumnOrName) -> Column:
    b = _col(balance)
    return (
        F.when(b >= 1_000_000, "High Balance")
        .when(b >= 100_000, "Medium Balance")
        .when(b >= 0, "Low Balance")
        .otherwise("Negative Balance")
    )


def interest_rate_tier(rate: ColumnOrName) -> Column:
    r = _col(rate)
    return F.when(r > 10, "High").when(r > 5, "Medium").otherwise("Low")


def fee_tier(monthly_fee: ColumnOrName) -> Column:
    f = _col(monthly_fee)
    return (
        F.when(f == 0, "Free").when(f < 10, "Basic").when(f < 25, "Standard").otherwise("Premium")
    )


def season(month: ColumnOrName) -> Column:
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def location_type(country: ColumnOrName) -> Column:
    return F.when(_col(country) == "US", "Domestic").otherwise("International")


def transaction_time_category(ts: ColumnOrName) -> Column:
    """Business hours are 09:00 to 17:59:59 UTC on any day of the week."""
    return F.when(F.hour(_col(ts)).between(9, 17), "Business Hours").otherwise(
        "Non-Business Hours"
    )


def hour_time_category(hour: ColumnOrName) -> Column:
    return F.when(_col(hour).between(9, 17), "Business Hours").otherwise("Non-Business Hours")


def transaction_size_category(amount: ColumnOrName) -> Column:
    a = _col(amount)
    return F.when(a > 10_000, "High").when(a > 1_000, "Medium").otherwise("Low")


def is_negative_balance(balance: ColumnOrName) -> Column:
    return F.when(_col(balance) < 0, 1).otherwise(0)


def is_high_value_transaction(segment: ColumnOrName, amount: ColumnOrName) -> Column:
    return F.when((_col(segment) == "High Value") & (_col(amount) > 5_000), 1).otherwise(0)


def below_minimum_balance_flag(balance: ColumnOrName, minimum: ColumnOrName) -> Column:
    return F.when(_col(balance) < _col(minimum), 1).otherwise(0)


def volume_category(total: ColumnOrName, average: ColumnOrName) -> Column:
    t, a = _col(total), _col(average)
    return F.when(t > a * 2, "High").when(t < a * 0.5, "Low").otherwise("Normal")


def daily_balance_trend(opening: ColumnOrName, closing: ColumnOrName) -> Column:
    o, c = _col(opening), _col(closing)
    return F.when(c < o, "Decrease").when(c > o, "Increase").otherwise("No Change")


def credit_risk_category(utilization: ColumnOrName) -> Column:
    u = _col(utilization)
    return (
        F.when(u > 80, "High Risk")
        .when(u > 50, "Medium Risk")
        .when(u > 30, "Low Risk")
        .otherwise("Healthy")
    )


def volume_tier(monthly_volume: ColumnOrName) -> Column:
    v = _col(monthly_volume)
    return F.when(v > 100_000, "High").when(v > 10_000, "Medium").otherwise("Low")


def growth_status(growth: ColumnOrName, high_threshold: float = 0.2) -> Column:
    """Growth is a percentage; ``high_threshold`` is in the same unit (0.2 means 0.2%)."""
    g = _col(growth)
    return (
        F.when(g > high_threshold, "High Growth")
        .when(g > 0, "Growing")
        .when(g == 0, "Stable")
        .otherwise("Declining")
    )

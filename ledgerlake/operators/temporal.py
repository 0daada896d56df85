"""Ordered and time-based operators: latest row per key, validity intervals,
gaps between consecutive events, period-over-period growth, as-of joins and
the account-day calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import great_circle_km, growth_rate, whole_minutes_between


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (e.g. latest ``updated_at``).

    ``row_number() == 1`` is planned as a per-partition group limit before the
    shuffle, so a key with many versions does not ship them all. Remaining ties
    are broken by the row's content (columns in order, ascending, NULL last),
    which makes the choice repeatable.
    """
    tie = [F.col(c).asc_nulls_last() for c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*order_by, *tie)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def deduplicate_records(
    df: DataFrame, key: str | list[str], order_by: str = "updated_at",
    tie_breaker: str | None = "ingestion_timestamp",
) -> DataFrame:
    """Latest row per key by ``order_by`` (NULL lowest), ties by ``tie_breaker``."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(order_by).desc_nulls_last()]
    if tie_breaker:
        order.append(F.col(tie_breaker).desc_nulls_last())
    return latest_per_key(df, keys, order)


def validity_intervals(
    df: DataFrame, key: str, ts: str, valid_from: str = "valid_from",
    valid_to: str = "valid_to", is_current: str = "is_current",
) -> DataFrame:
    """Adjoining half-open intervals per key: from this ``ts`` to the next one."""
    w = Window.partitionBy(key).orderBy(F.col(ts).asc())
    return (
        df.withColumn(valid_from, F.col(ts))
        .withColumn(valid_to, F.lead(ts).over(w))
        .withColumn(is_current, F.col(valid_to).isNull())
    )


def period_growth(
    df: DataFrame, key: str, period: str, value: str, prev_col: str, growth_col: str,
) -> DataFrame:
    """Previous observed period's value per key (NULL period first) and the growth on it."""
    w = Window.partitionBy(key).orderBy(F.col(period).asc_nulls_first())
    return df.withColumn(prev_col, F.lag(value).over(w)).withColumn(
        growth_col, growth_rate(F.col(value), F.col(prev_col))
    )


def with_previous(
    events: DataFrame, key: str, order: list[str], value: Column, name: str, split_by: str = "hour",
) -> DataFrame:
    """Add ``name``: ``value`` of the event that precedes this one within its key.

    Events of one key are ordered by the columns ``order``, the first of which is a
    time; ``value`` must sort as they do (a struct of them and what else to carry). One
    key may hold a large share of all rows (a settlement account), so the ordering is
    not done in one window per key: events are windowed per (key, ``split_by`` bucket
    of the time), and the first event of each bucket takes the last value of the key's
    previous non-empty bucket, found on the small per-bucket table. The result equals a
    single ordered pass per key. The first event of a key gets NULL; rows with a NULL
    key are ignored.
    """
    base = events.filter(F.col(key).isNotNull()).withColumn("_bucket", F.date_trunc(split_by, F.col(order[0])))
    within = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ordered = base.withColumn("_within", F.lag(value).over(within))
    last = base.groupBy(key, "_bucket").agg(F.max(value).alias("_last"))
    before = last.select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_before"))
    return ordered.join(before, [key, "_bucket"], "left").withColumn(
        name, F.coalesce("_within", "_before")).drop("_bucket", "_within", "_before")


def event_gaps(
    events: DataFrame, key: str = "account_key", ts: str = "created_at",
    tie: str = "transaction_id", split_by: str = "hour",
) -> DataFrame:
    """Each event after the first of its key, with the previous event's time and the gap.

    Events of one key are ordered by ``ts`` then ``tie`` (see ``with_previous``). Output:
    the input columns plus ``previous_<ts>`` and ``gap_minutes``.
    """
    previous = f"previous_{ts}"
    gaps = with_previous(events, key, [ts, tie], F.col(ts), previous, split_by).select(*events.columns, previous)
    return gaps.filter(F.col(previous).isNotNull()).withColumn(
        "gap_minutes", whole_minutes_between(F.col(previous), F.col(ts))
    )


def rapid_events(
    transactions: DataFrame, minutes: int = 5, split_by: str = "hour"
) -> DataFrame:
    """Transactions made under ``minutes`` whole minutes after their account's previous one.

    The first transaction of an account never counts; equal timestamps count.
    """
    cols = ["transaction_id", "account_key", "created_at"]
    gaps = event_gaps(transactions.select(*cols), split_by=split_by)
    return gaps.filter(F.col("gap_minutes") < minutes).select(
        *cols, "previous_created_at", "gap_minutes"
    )


def rapid_counts(transactions: DataFrame, minutes: int = 5, split_by: str = "hour") -> DataFrame:
    """``(account_key, rapid_transaction_count)`` for accounts with at least one rapid event."""
    return (
        rapid_events(transactions, minutes, split_by)
        .groupBy("account_key")
        .agg(F.count(F.lit(1)).alias("rapid_transaction_count"))
    )


def point_in_time_join(
    facts: DataFrame, dim: DataFrame, key: str, ts: str, dim_cols: list[str],
    current_only: bool = True, valid_from: str = "valid_from", valid_to: str = "valid_to",
    is_current: str = "is_current", beside: DataFrame | None = None, beside_key: str | None = None,
) -> DataFrame:
    """Left-join each fact to the dimension version of its key valid at ``ts``.

    A version matches when ``valid_from <= ts`` and ``ts < valid_to`` (or the
    version is open); with ``current_only`` it must also be the current one.
    Unmatched facts keep NULLs. Versions are few per key, so this is an
    equi-join on the key with a residual range condition; a hot key on the
    fact side is split by adaptive skew-join handling.

    ``beside`` is a second dimension to left-join on its ``beside_key``. Both dimensions
    then meet the distinct pairs of keys first, which are few next to the facts, and the
    facts are exchanged once instead of once per dimension.
    """
    if beside is not None:
        at = F.col(ts)
        versions = (dim.filter(is_current) if current_only else dim).groupBy(key).agg(F.collect_list(F.struct(
            F.col(valid_from).alias("_pit_from"), F.col(valid_to).alias("_pit_to"), *dim_cols)).alias("_versions"))
        pairs = facts.select(key, beside_key).distinct().join(beside, beside_key, "left").join(
            versions, key, "left").withColumnsRenamed({key: "_key", beside_key: "_beside"})
        # Pairs with a missing key match as well: the other one may have its attributes.
        joined = facts.join(
            pairs, F.col(key).eqNullSafe(F.col("_key")) & F.col(beside_key).eqNullSafe(F.col("_beside")), "left")
        valid = F.filter("_versions", lambda v: (v["_pit_from"] <= at) & (v["_pit_to"].isNull() | (at < v["_pit_to"])))
        return joined.withColumn("_version", F.explode_outer(valid)).select(
            *facts.columns, *[c for c in beside.columns if c != beside_key], "_version._pit_from",
            *[f"_version.{c}" for c in dim_cols])
    d = dim.select(
        F.col(key).alias("_pit_key"), F.col(valid_from).alias("_pit_from"),
        F.col(valid_to).alias("_pit_to"), F.col(is_current).alias("_pit_current"),
        *[F.col(c) for c in dim_cols],
    )
    cond = (
        (facts[key] == d["_pit_key"])
        & (d["_pit_from"] <= facts[ts])
        & (d["_pit_to"].isNull() | (facts[ts] < d["_pit_to"]))
    )
    if current_only:
        cond = cond & d["_pit_current"]
    return facts.join(d, cond, "left").drop("_pit_key", "_pit_to", "_pit_current")


def account_day_spine(
    accounts: DataFrame, dates: DataFrame, as_of: dt.date,
    start: str = "opened_date", end: str = "closed_date", key: str = "account_key",
) -> DataFrame:
    """Each account row paired with each date row whose ``full_date`` lies in its open span.

    The span is ``[start, end]`` inclusive, ``end`` defaulting to ``as_of``.
    Days are generated per account (no cross join), clipped to the calendar's
    first and last day, then matched to the date rows, so only days present in
    the calendar appear and repeated calendar rows repeat the day. An empty span (start after end, or NULL start) gives
    no rows.
    """
    # Accounts are few next to their days: hash them by key before generating
    # days, so the days come out partitioned by account. The explicit count keeps
    # adaptive execution from merging this small shuffle into one partition,
    # which would generate every day in a single task.
    parts = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    accounts = accounts.repartition(parts, key)
    stop = F.coalesce(F.col(end), F.lit(as_of))
    bounds = dates.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    first, last = F.greatest(F.col(start), lo), F.least(stop, hi)
    spine = accounts.filter(F.col(start).isNotNull() & (first <= last)).withColumn(
        "_day", F.explode(F.sequence(first, last))
    )
    # The calendar is small whatever the number of accounts; a sort of all days is not.
    cal = F.broadcast(dates.withColumnRenamed("full_date", "_day"))
    return spine.join(cal, "_day", "inner").withColumnRenamed("_day", "full_date")


def impossible_travel(transactions: DataFrame, locations: DataFrame, km_per_hour: float = 900) -> DataFrame:
    """Transactions too far from their customer's previous one to be reached in the time between.

    ``transactions`` are deliveries, of which the last one per transaction counts.
    Transactions without a customer, or at a place without valid coordinates (the online
    channel), are passed over. Equal times at different places count.
    """
    latest = latest_per_key(
        transactions.select("transaction_id", "customer_key", "location_key", "created_at", "updated_at", "ingestion_timestamp"),
        ["transaction_id"], [F.col("ingestion_timestamp").desc(), F.col("updated_at").desc()])
    places = locations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "location_key", "latitude", "longitude").distinct()
    placed = latest.drop("updated_at", "ingestion_timestamp").join(places, "location_key")
    carried = F.struct("created_at", "transaction_id", "location_key", "latitude", "longitude")
    moves = with_previous(placed, "customer_key", ["created_at", "transaction_id"], carried, "previous")
    moves = moves.withColumn("distance_km", great_circle_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude")).withColumn(
        "elapsed_seconds", (F.unix_micros("created_at") - F.unix_micros("previous.created_at")) / 1e6)
    return moves.where(F.col("distance_km") > km_per_hour * F.col("elapsed_seconds") / 3600).select(
        "transaction_id", "customer_key", "created_at", "location_key",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        F.col("previous.location_key").alias("previous_location_key"), "distance_km", "elapsed_seconds")


def last_version_join(
    events: DataFrame, versions: DataFrame, key: str, time: str, version_time: str, columns: list[str],
    split_by: str = "month",
) -> DataFrame:
    """Add to every event the ``columns`` of its key's last version at or before its time.

    For long histories: events and versions are sorted into one timeline, along which the
    last version is carried, so the work grows with their number and not with the versions
    per key. As in ``with_previous``, timelines are split by time, and a small table with
    one row per key and period says what each period starts with. Versions must differ in
    (``key``, ``version_time``). Events without an earlier version get NULLs, those
    without a key are left out.
    """
    version = F.struct(F.col(version_time).alias("_since"), *columns)
    line = events.withColumns({"_time": F.col(time), "_version": F.lit(None), "_event": F.lit(True)}).unionByName(
        versions.select(key, F.col(version_time).alias("_time"), version.alias("_version"), F.lit(False).alias("_event")),
        allowMissingColumns=True)
    line = line.where(F.col(key).isNotNull()).withColumn("_period", F.date_trunc(split_by, "_time"))
    so_far = Window.partitionBy(key, "_period").orderBy("_time", "_event").rowsBetween(Window.unboundedPreceding, 0)
    carried = line.withColumn("_within", F.last("_version", ignorenulls=True).over(so_far)).where("_event")
    periods = line.groupBy(key, "_period").agg(F.max("_version").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    before = periods.select(key, "_period", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = carried.join(before, [key, "_period"], "left").withColumn("_found", F.coalesce("_within", "_before"))
    return found.select(*events.columns, *[F.col(f"_found.{c}").alias(c) for c in columns])

"""Resolve stored versions and reduce ticks to days.

Stored histories hold every version ever fetched: exact copies, revisions
with a later ``fetched_at`` and late arrivals.  These operators pick one
version per key with ``max_by``/``min_by`` aggregates instead of windows, so
Spark combines partial results on the map side before the shuffle and a hot
asset never lands whole in one task.  Keys are (asset, time) or (asset, day);
where the key is the asset alone (latest tick), each map task has already
reduced its rows to one per asset before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import finite, number, parse_day, utc_day

COIN_VALUES = ("price", "market_cap", "volume")
STOCK_VALUES = ("open", "high", "low", "close", "adj_close")


def latest_version(df: DataFrame, keys, version, columns) -> DataFrame:
    """One row per ``keys``: ``columns`` of the row with the greatest ``version``.

    Rows equal in keys and version must be copies; which copy wins is then
    irrelevant.  The values of the winner are kept even when NULL.
    """
    version = F.col(version) if isinstance(version, str) else version
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), version).alias("_v"))
    return picked.select(*keys, "_v.*")


def clean_values(df: DataFrame, columns) -> DataFrame:
    """Turn NaN and infinities into NULL in ``columns``."""
    return df.withColumns({c: finite(c) for c in columns})


def coin_current(ticks: DataFrame) -> DataFrame:
    """Current coin history: one version per (asset, unix_ms), the latest fetched.

    Columns: asset, unix_ms, price, market_cap, volume, utc, fetched_at.
    """
    current = latest_version(
        ticks, ["asset", "unix_ms"], "fetched_at", [*COIN_VALUES, "utc", "fetched_at"]
    )
    return clean_values(current, COIN_VALUES)


def coin_as_of(ticks: DataFrame, as_of) -> DataFrame:
    """Coin history as known at ``as_of``: versions fetched later are ignored."""
    return coin_current(ticks.where(F.col("fetched_at") <= F.lit(as_of)))


def _tick_order(first: bool):
    """Order of a day's tick versions as one number: time first, then the newest version.

    ``min_by`` with ``first`` picks the day's first tick and, among its
    versions, the latest fetched; ``max_by`` without it picks the last tick.  A
    number, unlike a struct, lets Spark reduce ticks in a hash table instead
    of sorting them all.  Microseconds of any date stay below half the factor.
    """
    fetched = F.coalesce(F.unix_micros("fetched_at"), F.lit(0))
    time = F.col("unix_ms").cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
    return time - fetched if first else time + fetched


def _dated(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("date", utc_day("unix_ms")).where("date IS NOT NULL")


def coin_daily(ticks: DataFrame) -> DataFrame:
    """Daily first ticks of the current history, straight from stored ticks.

    Per asset and UTC day, the tick with the smallest unix_ms, in its latest
    version, values kept even when NULL.  Resolving versions and picking the
    first tick happen in one aggregation, i.e. one shuffle on (asset, date).
    Ticks whose time is in another unit have no day and are left out.

    Columns: asset, date, unix_ms, price, market_cap, volume.
    """
    first = _dated(ticks).withColumn("_order", _tick_order(True)).groupBy("asset", "date").agg(
        F.min("unix_ms").alias("unix_ms"), *[F.min_by(c, "_order").alias(c) for c in COIN_VALUES]
    )
    return clean_values(first, COIN_VALUES)


def coin_day_bounds(ticks: DataFrame) -> DataFrame:
    """First and last tick of each asset and UTC day, current versions.

    Columns: asset, date, first (struct unix_ms, price, market_cap, volume),
    last (same struct).  Values are cleaned of NaN and infinities.
    """
    ordered = _dated(ticks).withColumns({"_up": _tick_order(True), "_down": _tick_order(False)})
    bounds = ordered.groupBy("asset", "date").agg(
        F.min("unix_ms").alias("first_unix_ms"), *[F.min_by(c, "_up").alias(f"first_{c}") for c in COIN_VALUES],
        F.max("unix_ms").alias("last_unix_ms"), *[F.max_by(c, "_down").alias(f"last_{c}") for c in COIN_VALUES],
    )
    ends = [
        F.struct(F.col(f"{end}_unix_ms").alias("unix_ms"), *[finite(f"{end}_{c}").alias(c) for c in COIN_VALUES]).alias(end)
        for end in ("first", "last")
    ]
    return bounds.select("asset", "date", *ends)


def day_versions(ticks: DataFrame) -> DataFrame:
    """What was known, at each time, to be the price of a coin's day (its first tick).

    A tick or revision stored later replaces the price from the date of its
    fetch on.  Columns: asset, date, price, known_from, known_until (the date of
    the next version; NULL for the current one).  Dates are UTC dates, so the
    session zone must be UTC.
    """
    stored = _dated(ticks).withColumns({"_order": _tick_order(True), "known_from": F.to_date("fetched_at")})
    stored = stored.groupBy("asset", "date", "known_from").agg(F.min("_order").alias("_order"), F.min_by("price", "_order").alias("price"))
    by_fetch = Window.partitionBy("asset", "date").orderBy("known_from")
    valid = stored.withColumn("_first", F.min("_order").over(by_fetch)).where("_order = _first")
    return valid.select("asset", "date", finite("price").alias("price"), "known_from", F.lead("known_from").over(by_fetch).alias("known_until"))


def coin_latest_tick(ticks: DataFrame) -> DataFrame:
    """Each asset's tick with the greatest unix_ms, latest version, NULLs kept.

    Columns: asset, unix_ms, price, market_cap, volume, utc.
    """
    order = F.struct(F.col("unix_ms"), F.col("fetched_at"))
    latest = (
        ticks.groupBy("asset")
        .agg(F.max_by(F.struct("unix_ms", *COIN_VALUES, "utc"), order).alias("_t"))
        .select("asset", "_t.*")
    )
    return clean_values(latest, COIN_VALUES)


def stock_current(bars: DataFrame) -> DataFrame:
    """Current stock history: one bar per symbol and valid day, latest fetched.

    Bars whose date text is not a valid ``yyyy-MM-dd`` day are left out.  NaN
    becomes NULL.
    Columns: symbol, date, open, high, low, close, adj_close, volume,
    change_percent, fetched_at.
    """
    dated = bars.withColumn("date", parse_day("date")).where(F.col("date").isNotNull())
    current = latest_version(
        dated,
        ["symbol", "date"],
        "fetched_at",
        [*STOCK_VALUES, "volume", "change_percent", "fetched_at"],
    )
    return current.withColumns({c: number(c) for c in [*STOCK_VALUES, "change_percent"]})


def with_row_index(df: DataFrame, partition, order) -> DataFrame:
    """Zero-based ``row_index`` of each row within ``partition`` by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("row_index", (F.row_number().over(w) - 1).cast("int"))


def unified_daily(coin_daily_prices: DataFrame, stock_history: DataFrame) -> DataFrame:
    """Coin daily prices and stock closes as one long daily table.

    Columns: source ('coin' or 'stock'), asset, date, price.
    """
    coins = coin_daily_prices.select(
        F.lit("coin").alias("source"), "asset", "date", "price"
    )
    stocks = stock_history.select(
        F.lit("stock").alias("source"),
        F.col("symbol").alias("asset"),
        "date",
        F.col("close").alias("price"),
    )
    return coins.unionByName(stocks)


def daily_returns(daily: DataFrame) -> DataFrame:
    """Rate of return of each daily row against the previous row of its series.

    The previous row is the previous date present, whatever the gap.  The
    window runs on daily rows, so a task holds at most one row per day of one
    series, however many ticks that series had.
    Columns: source, asset, date, rate_of_return.
    """
    from tidemark.functions import rate_of_change

    w = Window.partitionBy("source", "asset").orderBy("date")
    with_prev = daily.withColumn("_prev", F.lag("price").over(w))
    return with_prev.select(
        "source",
        "asset",
        "date",
        rate_of_change(F.col("price"), F.col("_prev")).alias("rate_of_return"),
    )

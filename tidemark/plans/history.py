"""History jobs: the current coin and stock histories and their daily views.

Each job takes the session and the folder holding the stored tables and
returns a DataFrame; jobs that maintain a stored table also write it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.operators.series import trailing_rows, values_at
from tidemark.session import run_dir, use_utc
from tidemark.sources import store
from tidemark.tables import read_table

COIN_HISTORY_SCHEMA = (
    "asset string, unix_ms bigint, price double, market_cap double, volume double, "
    "utc string, fetched_at timestamp, year int"
)
COIN_HISTORY_COLUMNS = ["asset", "unix_ms", "price", "market_cap", "volume", "utc", "fetched_at"]
STOCK_HISTORY_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint, change_percent double, fetched_at timestamp, row_index int"
)
STOCK_HISTORY_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "adj_close", "volume",
    "change_percent", "fetched_at", "row_index",
]
DEFAULT_AS_OF = datetime(2023, 1, 1, tzinfo=timezone.utc)


def coin_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coin_ticks")


def current_coin_history(spark: SparkSession, folder: str) -> DataFrame:
    """Current coin history as a DataFrame (no write)."""
    use_utc(spark)
    return H.coin_current(coin_ticks(spark, folder)).select(*COIN_HISTORY_COLUMNS)


def coin_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's first tick of every UTC day, current versions, NULLs kept."""
    use_utc(spark)
    return H.coin_daily(coin_ticks(spark, folder))


def current_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock bars with their zero-based row index (no write)."""
    current = H.stock_current(read_table(spark, folder, "stock_bars"))
    return H.with_row_index(current, ["symbol"], ["date"]).select(*STOCK_HISTORY_COLUMNS)


def coin_history_current(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Resolve stored ticks to one current version per (asset, unix_ms) and store it.

    The result is upserted into a Parquet table partitioned by asset (and
    by the tick's UTC year below it, so later upserts rewrite only the years
    they touch): a key already stored keeps whichever version was fetched
    last.  Returns the stored table.
    """
    use_utc(spark)
    from tidemark.functions import utc_day

    path = store_path or f"{run_dir(spark, 'coin_history')}/history"
    current = current_coin_history(spark, folder).withColumn("year", F.year(utc_day("unix_ms")))
    store.upsert(
        spark, current, path, COIN_HISTORY_SCHEMA, ["asset", "unix_ms"], "fetched_at",
        ["asset", "year"], ["unix_ms"],
    )
    return store.read_partitioned(spark, path, COIN_HISTORY_SCHEMA).select(*COIN_HISTORY_COLUMNS)


def coin_history_as_of(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The coin history as it was known at ``as_of`` (fetches after it ignored)."""
    use_utc(spark)
    return H.coin_as_of(coin_ticks(spark, folder), as_of).select(*COIN_HISTORY_COLUMNS)


def latest_coin_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's latest tick, whole row, NULL values kept."""
    use_utc(spark)
    return H.coin_latest_tick(coin_ticks(spark, folder))


def intraday_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks per coin and UTC day, with priced ticks and first and last tick times.

    Versions are resolved per (asset, day, unix_ms), then counted per day.
    Both steps are plain aggregations, so copies and busy days collapse in
    map-side partial aggregates before each shuffle.
    """
    use_utc(spark)
    from tidemark.functions import finite, utc_day

    ticks = coin_ticks(spark, folder).withColumn("date", utc_day("unix_ms"))
    current = ticks.groupBy("asset", "date", "unix_ms").agg(
        F.max_by(finite("price"), F.col("fetched_at")).alias("price")
    )
    return current.groupBy("asset", "date").agg(
        F.count("*").alias("ticks"),
        F.count("price").alias("priced_ticks"),
        F.min("unix_ms").alias("first_ms"),
        F.max("unix_ms").alias("last_ms"),
    )


def stock_history_current(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Resolve stored bars to one current bar per symbol and day and store it.

    Written partitioned by symbol, sorted by date within each symbol; only
    the symbols present are replaced.  Returns the stored table.
    """
    use_utc(spark)
    path = store_path or f"{run_dir(spark, 'stock_history')}/history"
    store.replace_history(current_stock_history(spark, folder), path, "symbol", ["date"])
    return store.read_partitioned(spark, path, STOCK_HISTORY_SCHEMA).select(*STOCK_HISTORY_COLUMNS)


def unified_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Coin daily prices and stock daily closes in one long table."""
    use_utc(spark)
    stocks = H.stock_current(read_table(spark, folder, "stock_bars"))
    return H.unified_daily(coin_daily_prices(spark, folder), stocks)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate of return of every coin and stock against its previous daily row."""
    return H.daily_returns(unified_daily_prices(spark, folder))


def trailing_daily_prices(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Each coin's last ``n`` daily rows, whether or not the price is NULL."""
    daily = coin_daily_prices(spark, folder).select("asset", "date", "price")
    return trailing_rows(daily, ["asset"], "date", n)


def series_value_at(spark: SparkSession, folder: str, positions=(0, 1, -1, -2)) -> DataFrame:
    """Each coin's daily price at the given positions of its date-ordered series."""
    daily = coin_daily_prices(spark, folder).select("asset", "date", "price")
    return values_at(daily, ["asset"], "date", positions).select("asset", "position", "date", "price")

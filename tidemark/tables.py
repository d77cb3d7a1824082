"""Declared schemas of the stored inputs and a reader for them.

Each input is one Parquet table named after it inside a data folder.  Reading
with a declared schema keeps a changed writer from silently shifting types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "coin_ticks": (
        "asset string, unix_ms bigint, price double, market_cap double, volume double, "
        "utc string, fetched_at timestamp"
    ),
    "stock_bars": (
        "symbol string, date string, open double, high double, low double, close double, "
        "adj_close double, volume bigint, change_percent double, label string, fetched_at timestamp"
    ),
    "coin_payloads": (
        "fetch_id bigint, asset string, requested_at timestamp, http_status int, body string"
    ),
    "stock_payloads": (
        "fetch_id bigint, symbol string, requested_at timestamp, http_status int, body string"
    ),
    "assets": (
        "asset string, asset_class string, feed string, ticker string, name string, "
        "listed_on date, is_active boolean"
    ),
    "universes": "universe string, position int, asset string",
    "alert_rules": (
        "metric string, source string, series string, is_column boolean, mode string, "
        "threshold double, position int, label string, description string"
    ),
    "alert_recipients": "recipient string, active boolean",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored input table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def universe_members(spark: SparkSession, folder: str, universe: str) -> DataFrame:
    """Members of one named universe: ``position, asset``, copies merged."""
    from pyspark.sql import functions as F

    return (
        read_table(spark, folder, "universes")
        .where(F.col("universe") == universe)
        .select("position", "asset")
        .distinct()
    )

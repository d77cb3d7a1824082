"""Row validation: reason codes per row, and one-pass splitting into clean and quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parse_day, utc_text
from tidemark.functions.scalars import INF

EARLIEST_TICK_MS = 1_230_768_000_000  # 2009-01-01 00:00:00 UTC


def _bad_number(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(INF))


def reasons(checks: dict[str, Column]) -> Column:
    """Array of the names of the checks that fail (a check is a Column that is true on failure)."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return F.filter(flagged, lambda r: r.isNotNull())


def coin_tick_checks() -> dict[str, Column]:
    price, cap, vol = F.col("price"), F.col("market_cap"), F.col("volume")
    return {
        "bad_price": price.isNull() | _bad_number(price) | (price <= F.lit(0.0)),
        "bad_market_cap": _bad_number(cap) | (cap < F.lit(0.0)),
        "bad_volume": _bad_number(vol) | (vol < F.lit(0.0)),
        "utc_mismatch": ~F.coalesce(F.col("utc") == utc_text("unix_ms"), F.lit(False)),
        "bad_time": (F.col("unix_ms") * F.lit(1000).cast("decimal(4,0)") > F.unix_micros("fetched_at")) | (F.col("unix_ms") < F.lit(EARLIEST_TICK_MS)),
    }


def stock_bar_checks() -> dict[str, Column]:
    day = parse_day("date")
    low, high, close = F.col("low"), F.col("high"), F.col("close")
    all_present = low.isNotNull() & high.isNotNull() & close.isNotNull()
    return {
        "bad_date": day.isNull(),
        "weekend": F.dayofweek(day).isin(1, 7),
        "bad_close": close.isNull() | F.isnan(close) | (close <= F.lit(0.0)),
        "inconsistent_bar": (all_present & ~((low <= close) & (close <= high))) | (low > high),
    }


def flag_rows(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Add ``reasons`` (failed checks) and ``status`` ('clean' or 'quarantined')."""
    flagged = df.withColumn("reasons", reasons(checks))
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    return flagged.withColumn("status", status)


def reason_counts(flagged: DataFrame, keys) -> DataFrame:
    """One row per distinct failing key and reason with the number of input rows (``copies``)."""
    exploded = flagged.where(F.col("status") == "quarantined").select(
        *keys, F.explode("reasons").alias("reason")
    )
    return exploded.groupBy(*keys, "reason").agg(F.count("*").alias("copies"))

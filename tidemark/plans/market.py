"""Market jobs: price candles of every coin, the daily ranking by market cap, and the market as an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio, utc_day
from tidemark.plans.history import coin_daily_prices, current_coin_history
from tidemark.plans.stablecoins import stablecoins


def coin_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's open, high, low and close price per UTC day, week (from Monday) and month.

    Every tick with a price counts.  Ticks are reduced to days first; weeks
    and months are put together from the days.  Periods without ticks give no row.
    """
    ticks = current_coin_history(spark, folder).withColumn("day", utc_day("unix_ms"))
    days = (
        ticks.where(F.col("price").isNotNull() & F.col("day").isNotNull())
        .groupBy("asset", "day")
        .agg(
            F.min_by("price", "unix_ms").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "unix_ms").alias("close"),
            F.count("*").alias("ticks"),
        )
    )
    starts = {"day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
    periods = F.array(*[F.struct(F.lit(p).alias("period"), start.alias("start_date")) for p, start in starts.items()])
    return (
        days.withColumn("_in", F.explode(periods))
        .groupBy("asset", "_in.period", "_in.start_date")
        .agg(
            F.min_by("open", "day").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "day").alias("close"),
            F.sum("ticks").alias("ticks"),
        )
    )


def market_cap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's coins ranked by market cap, with each coin's share of that day's total.

    Equal caps are ranked by asset id.  A coin without a cap on a day is absent
    then.  A window holds one row per coin.
    """
    capped = coin_daily_prices(spark, folder).where(F.col("market_cap").isNotNull() & F.col("date").isNotNull())
    by_date = Window.partitionBy("date")
    largest_first = by_date.orderBy(F.col("market_cap").desc(), "asset")
    return capped.select(
        "date",
        "asset",
        "market_cap",
        F.row_number().over(largest_first).alias("rank"),
        ratio("market_cap", F.sum("market_cap").over(by_date)).alias("share"),
    )


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """The whole coin market without stablecoins as one index, weighted by market cap, 100 on its first day.

    A day's return is the mean of its coins' returns against their previous rows,
    each weighted by the market cap of that row.  A day without any leaves the
    index as it was.  Days are few, so the running product is one small window.
    """
    stable = stablecoins(spark, folder)
    priced = coin_daily_prices(spark, folder).where("price > 0 AND market_cap > 0").join(stable, "asset", "left_anti")
    coin = Window.partitionBy("asset").orderBy("date")
    rows = priced.select("date", "price", F.lag("price").over(coin).alias("before"), F.lag("market_cap").over(coin).alias("weight"))
    weighted = {"market_return": (F.col("price") - F.col("before")) / F.col("before"), "growth": F.col("price") / F.col("before")}
    days = rows.groupBy("date").agg(
        F.count("before").alias("coins"), *(ratio(F.sum(x * F.col("weight")), F.sum("weight")).alias(name) for name, x in weighted.items())
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = F.exp(F.coalesce(F.sum(F.ln("growth")).over(so_far), F.lit(0.0)))
    return days.select("date", "coins", "market_return", (F.lit(100.0) * grown).alias("index_value"))

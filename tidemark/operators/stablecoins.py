"""Stablecoin metrics: implied supply, its change, peg deviation and basket totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import rate_of_change, ratio

METRIC_COLUMNS = ("price", "market_cap", "volume", "supply", "supply_change", "volume_change")


def tick_metrics(day_bounds: DataFrame) -> DataFrame:
    """Daily metrics with changes measured against the previous *tick*.

    ``day_bounds`` holds each asset's first and last tick per day
    (``operators.history.coin_day_bounds``).  The tick before a day's first
    tick is the last tick of the previous day that has ticks, so the change
    of the kept (first) tick is first-tick value against the previous day's
    last-tick value.  The window therefore runs on daily rows only, while the
    result equals lagging over every tick and then keeping each day's first.

    Columns: asset, date, unix_ms, price, market_cap, volume, supply,
    supply_change, volume_change.
    """
    w = Window.partitionBy("asset").orderBy("date")
    first_supply = ratio(F.col("first.market_cap"), F.col("first.price"))
    last_supply = ratio(F.col("last.market_cap"), F.col("last.price"))
    return day_bounds.select(
        "asset",
        "date",
        F.col("first.unix_ms").alias("unix_ms"),
        F.col("first.price").alias("price"),
        F.col("first.market_cap").alias("market_cap"),
        F.col("first.volume").alias("volume"),
        first_supply.alias("supply"),
        rate_of_change(first_supply, F.lag(last_supply).over(w)).alias("supply_change"),
        rate_of_change(F.col("first.volume"), F.lag(F.col("last.volume")).over(w)).alias(
            "volume_change"
        ),
    )


def basket_ratio(metrics: DataFrame, anchor: str, basket: DataFrame) -> DataFrame:
    """Anchor market cap over the basket's total market cap on each anchor date.

    The total is NULL unless every basket member has a non-NULL market cap
    that day.  ``basket`` has one column ``asset``.
    Columns: date, total_stablecoin_mc, ssr.
    """
    size = basket.agg(F.count("*")).scalar()
    members = metrics.join(basket, "asset", "left_semi")
    totals = members.groupBy("date").agg(
        F.count("market_cap").alias("_present"), F.sum("market_cap").alias("_sum")
    )
    anchor_days = metrics.where(F.col("asset") == F.lit(anchor)).select(
        "date", F.col("market_cap").alias("_anchor_mc")
    )
    joined = anchor_days.join(totals, "date", "left")
    total = F.when(F.col("_present") == size, F.col("_sum"))
    return joined.select(
        "date",
        total.alias("total_stablecoin_mc"),
        ratio(F.col("_anchor_mc"), total).alias("ssr"),
    )


def present_basket_ratio(metrics: DataFrame, anchor: str, basket: DataFrame) -> DataFrame:
    """Anchor market cap over the sum of the basket members present on each anchor date.

    Unlike ``basket_ratio`` a missing member does not void the day; the
    number of members that contributed is reported instead.
    Columns: date, present_members, total_present_mc, ssr_present.
    """
    members = metrics.join(basket, "asset", "left_semi")
    totals = members.groupBy("date").agg(
        F.count("market_cap").alias("present_members"), F.sum("market_cap").alias("total_present_mc")
    )
    anchor_days = metrics.where(F.col("asset") == F.lit(anchor)).select(
        "date", F.col("market_cap").alias("_anchor_mc")
    )
    joined = anchor_days.join(totals, "date", "left")
    return joined.select(
        "date",
        F.coalesce(F.col("present_members"), F.lit(0).cast("bigint")).alias("present_members"),
        "total_present_mc",
        ratio(F.col("_anchor_mc"), F.col("total_present_mc")).alias("ssr_present"),
    )


def total_cap(metrics: DataFrame) -> DataFrame:
    """Sum of non-NULL market caps per date and the number of coins it covers."""
    return metrics.groupBy("date").agg(
        F.sum("market_cap").alias("total_mc"), F.count("market_cap").alias("coins")
    )


def peg_deviation(daily: DataFrame, band: float) -> DataFrame:
    """How often and how far each coin's daily price left 1.0 by more than ``band``."""
    dev = F.abs(F.col("price") - F.lit(1.0))
    scored = daily.withColumn("_dev", dev)
    return scored.groupBy("asset").agg(
        F.count("price").alias("days"),
        F.count_if(F.col("_dev") > F.lit(band)).alias("days_off_peg"),
        F.max("_dev").alias("max_abs_deviation"),
        F.min_by("date", F.when(F.col("_dev").isNotNull(), F.struct(-F.col("_dev"), F.col("date")))).alias(
            "worst_date"
        ),
    )

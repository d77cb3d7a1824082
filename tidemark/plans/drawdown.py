"""Drawdown jobs: the drawdown page, highs, underwater curves and breaches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import drawdown as D
from tidemark.operators.calendar import align_to_anchor
from tidemark.operators.history import day_versions
from tidemark.plans.common import materialize, universe_list
from tidemark.plans.history import coin_daily_prices, coin_ticks
from tidemark.session import run_dir, use_utc
from tidemark.sources.sinks import publish_bundle

DEFAULT_ANCHOR = "aurelix"


def drawdown_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Current price, all-time high and rounded drawdown of every coin (no write)."""
    return D.current_drawdown(coin_daily_prices(spark, folder)).select(
        "asset", "current_price", "ath_price", "percent_drawdown"
    )


def drawdown_page(summary: DataFrame, assets: list[str]) -> DataFrame:
    """The drawdown page: metric rows, one column per asset, unnamed index column."""
    page = D.metrics_by_asset(summary, assets)
    return page.withColumnRenamed("metric", "")


def ath_drawdown(
    spark: SparkSession, folder: str, out: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Publish the drawdown bundle and return its long table.

    The long table (one row per coin) is stored once; the page (metrics as
    rows, the 'major' universe's coins as columns in universe order) is
    built from the stored rows, and the refresh stamp is written last.
    """
    root = out or run_dir(spark, "drawdown")
    summary = materialize(drawdown_summary(spark, folder), f"{root}/ath_drawdown")
    assets = universe_list(spark, folder, "major")
    publish_bundle(spark, {"page": drawdown_page(summary, assets)}, root, as_of)
    return summary


def all_time_highs(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's highest daily price and the first day it was reached."""
    return D.all_time_highs(coin_daily_prices(spark, folder))


def drawdown_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every coin's daily running high and drawdown from it (the underwater curve)."""
    daily = coin_daily_prices(spark, folder).select("asset", "date", "price")
    return D.drawdown_curve(daily).select("asset", "date", "price", "running_high", "drawdown")


def drawdown_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """Every past refresh of each coin's drawdown, from the data stored by then, beside today's figure.

    Shows how far late and revised ticks misled.  The ticks are reduced once to
    the versions of each day's price, which are stored and serve all steps.
    """
    use_utc(spark)
    ticks = coin_ticks(spark, folder)
    versions = materialize(day_versions(ticks), f"{run_dir(spark, 'drawdown_as_published')}/day_versions")
    refreshes = ticks.select("asset", F.to_date("fetched_at").alias("refresh_date")).distinct()
    return D.drawdown_as_known(versions, refreshes)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's worst peak-to-trough fall with its peak and trough dates."""
    daily = coin_daily_prices(spark, folder).select("asset", "date", "price")
    return D.max_drawdowns(D.drawdown_curve(daily, with_peak=True))


def drawdown_breaches(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Coins whose rounded current drawdown is strictly above ``threshold``."""
    summary = drawdown_summary(spark, folder)
    return summary.where(F.col("percent_drawdown") > F.lit(threshold)).select(
        "asset", "percent_drawdown"
    )


def price_comparison(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Every coin's raw daily price on the anchor coin's calendar (long form)."""
    daily = coin_daily_prices(spark, folder)
    return align_to_anchor(daily, anchor, ["price"]).select("date", "asset", "price")


def comparison_wide(comparison: DataFrame, assets: list[str]) -> DataFrame:
    """Wide comparison page: one row per anchor date, one price column per asset."""
    wide = comparison.groupBy("date").pivot("asset", assets).agg(F.first("price"))
    return wide.orderBy("date")


def comparison_page(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """The comparison page as published: anchor dates by the 'major' coins, raw prices.

    The pivot's column list is the configured universe (driver-side
    configuration); a member without rows gets a column of NULLs.
    """
    assets = universe_list(spark, folder, "major")
    return comparison_wide(price_comparison(spark, folder, anchor), assets)

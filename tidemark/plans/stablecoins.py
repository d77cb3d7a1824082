"""Stablecoin jobs: metrics, summary, aligned panel, supply ratio, totals, peg and pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import stablecoins as S
from tidemark.operators.calendar import align_to_anchor
from tidemark.operators.history import coin_daily, coin_day_bounds
from tidemark.operators.series import last_row
from tidemark.plans.common import materialize, universe_list
from tidemark.session import run_dir, use_utc
from tidemark.sources.sinks import publish_bundle
from tidemark.tables import read_table, universe_members

DEFAULT_ANCHOR = "aurelix"
PAGE_UNIVERSE = "stable_page"
BASKET_UNIVERSE = "ssr_basket"
# Page column suffix of each metric, in page order.
PAGE_SUFFIXES = {
    "price": "price",
    "market_cap": "mc",
    "volume": "vol",
    "supply": "supply",
    "supply_change": "supply-24h-change",
    "volume_change": "vol-24h-change",
}
# Keyword views of the full-history page: each keeps the columns whose name contains it.
PAGE_VIEWS = ("mc", "price", "vol", "supply")


def stablecoins(spark: SparkSession, folder: str) -> DataFrame:
    """Assets classed as stablecoins (one column ``asset``)."""
    return (
        read_table(spark, folder, "assets")
        .where(F.col("asset_class") == F.lit("stablecoin"))
        .select("asset")
        .distinct()
    )


def stablecoin_metrics(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Daily first-tick metrics of the anchor and every stablecoin.

    Supply is market cap over price; supply and volume changes compare each
    tick with the previous tick, then each day keeps its first tick.
    """
    use_utc(spark)
    coins = stablecoins(spark, folder).unionByName(
        spark.range(1).select(F.lit(anchor).alias("asset"))
    ).distinct()
    ticks = read_table(spark, folder, "coin_ticks").join(coins, "asset", "left_semi")
    return S.tick_metrics(coin_day_bounds(ticks))


def stablecoin_summary_table(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Each coin's latest metrics row (its own latest date), NULLs kept."""
    metrics = stablecoin_metrics(spark, folder, anchor)
    return last_row(metrics, ["asset"], "date", list(S.METRIC_COLUMNS))


def summary_page(summary: DataFrame, assets: list[str]) -> DataFrame:
    """The summary page in universe order, with the dashboard's column names."""
    order = F.array_position(F.array(*[F.lit(a) for a in assets]), F.col("asset"))
    listed = summary.where(F.col("asset").isin(assets))
    return listed.orderBy(order).select(
        F.col("asset").alias("coin"),
        F.col("price"),
        F.col("market_cap").alias("mc"),
        F.col("volume").alias("vol"),
        F.col("date"),
        F.col("supply"),
        F.col("supply_change").alias("supply-24h-change"),
        F.col("volume_change").alias("vol-24h-change"),
    )


def stablecoin_summary(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR, out: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish the summary page (stable_page order) and stamp; return the summary rows."""
    root = out or run_dir(spark, "stablecoin_summary")
    summary = materialize(stablecoin_summary_table(spark, folder, anchor), f"{root}/stablecoin_summary")
    assets = universe_list(spark, folder, PAGE_UNIVERSE)
    publish_bundle(spark, {"summary": summary_page(summary, assets)}, root, as_of)
    return summary.select("asset", "date", *S.METRIC_COLUMNS)


def stablecoin_history_panel(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Every coin's daily metrics on the anchor's calendar (long form)."""
    metrics = stablecoin_metrics(spark, folder, anchor)
    aligned = align_to_anchor(metrics, anchor, list(S.METRIC_COLUMNS))
    return aligned.select("date", "asset", *S.METRIC_COLUMNS)


def stablecoin_supply_ratio(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Anchor market cap over the basket's total stablecoin market cap per anchor date."""
    metrics = stablecoin_metrics(spark, folder, anchor)
    known = read_table(spark, folder, "assets").select("asset")
    basket = universe_members(spark, folder, BASKET_UNIVERSE).select("asset").distinct()
    basket = basket.join(known, "asset", "left_semi")
    return S.basket_ratio(metrics, anchor, basket)


def stablecoin_supply_ratio_present(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Supply ratio over the basket members present each anchor date, with their count."""
    metrics = stablecoin_metrics(spark, folder, anchor)
    known = read_table(spark, folder, "assets").select("asset")
    basket = universe_members(spark, folder, BASKET_UNIVERSE).select("asset").distinct()
    return S.present_basket_ratio(metrics, anchor, basket.join(known, "asset", "left_semi"))


def stablecoin_total_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Total stablecoin market cap per date and how many coins it covers."""
    metrics = stablecoin_metrics(spark, folder)
    only = metrics.join(stablecoins(spark, folder), "asset", "left_semi")
    return S.total_cap(only)


def stablecoin_peg_deviation(spark: SparkSession, folder: str, band: float = 0.02) -> DataFrame:
    """How often and how far each stablecoin's daily price left its one-dollar peg."""
    use_utc(spark)
    ticks = read_table(spark, folder, "coin_ticks").join(stablecoins(spark, folder), "asset", "left_semi")
    return S.peg_deviation(coin_daily(ticks), band)


def history_page(panel: DataFrame, assets: list[str]) -> DataFrame:
    """Wide full-history page: date, then ``<asset>-<metric>`` columns in universe order."""
    aggs = [F.first(m).alias(m) for m in S.METRIC_COLUMNS]
    wide = panel.groupBy("date").pivot("asset", assets).agg(*aggs)
    return wide.orderBy("date").toDF("date", *(f"{a}-{PAGE_SUFFIXES[m]}" for a in assets for m in S.METRIC_COLUMNS))


def keyword_view(page: DataFrame, keyword: str) -> DataFrame:
    """Columns whose name contains ``keyword``, then ``date`` last."""
    kept = [k for k, c in enumerate(page.columns) if keyword in c and c != "date"]
    places = page.toDF(*(f"c{k}" for k in range(len(page.columns))))  # ids can differ in case only
    date = page.columns.index("date")
    return places.select(*(f"c{k}" for k in [*kept, date])).toDF(*(page.columns[k] for k in kept), "date")


def stablecoin_pages(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR, out: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish the stablecoin bundle and return its manifest (page, path).

    Pages: the wide full-history panel, its cap, price, volume and supply
    views by column-name match, the summary, and the refresh stamp last.
    """
    root = out or run_dir(spark, "stablecoins")
    assets = universe_list(spark, folder, PAGE_UNIVERSE)
    panel = materialize(stablecoin_history_panel(spark, folder, anchor), f"{root}/history_panel")
    summary = materialize(stablecoin_summary_table(spark, folder, anchor), f"{root}/stablecoin_summary")
    wide = history_page(panel, assets)
    pages = {"full_history": wide}
    pages.update({view: keyword_view(wide, view) for view in PAGE_VIEWS})
    pages["summary"] = summary_page(summary, assets)
    return publish_bundle(spark, pages, root, as_of)

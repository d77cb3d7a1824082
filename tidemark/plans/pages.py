"""Published pages read back, as the dashboard sees them, and the alert rules evaluated on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utc_text
from tidemark.operators.drawdown import METRICS
from tidemark.operators.history import coin_day_bounds, stock_current
from tidemark.operators.pairs import LOOKBACKS
from tidemark.operators.stablecoins import METRIC_COLUMNS
from tidemark.plans.anomalies import publish_report
from tidemark.plans.common import materialize, universe_list
from tidemark.plans.correlation import correlation_long, correlation_matrix, member_returns
from tidemark.plans.drawdown import ath_drawdown, drawdown_summary, price_comparison
from tidemark.plans.history import DEFAULT_AS_OF
from tidemark.plans.stablecoins import (
    DEFAULT_ANCHOR, PAGE_SUFFIXES, PAGE_UNIVERSE, PAGE_VIEWS, history_page, keyword_view, stablecoin_history_panel, stablecoin_summary_table,
)
from tidemark.session import run_dir, use_utc
from tidemark.sources.pages import page_cells, read_column_page, read_row_page
from tidemark.sources.sinks import publish_bundle
from tidemark.tables import read_table, universe_members


def drawdown_page(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the drawdown page and return its cells: metrics as lines, the major coins as columns."""
    root = out or run_dir(spark, "drawdown")
    ath_drawdown(spark, folder, out=root)
    return page_cells(spark, f"{root}/page").select(F.col("label").alias("metric"), "line", "header", "position", "value")


def correlation_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish a square page for each lookback and return the cells of all of them."""
    root = out or run_dir(spark, "correlation")
    correlation_matrix(spark, folder, out=root)
    pages = [page_cells(spark, f"{root}/lookback_{n}").withColumn("lookback", F.lit(n)) for n in LOOKBACKS]
    return _stacked(pages).select("lookback", F.col("label").alias("member"), "line", "header", "position", "value")


def stablecoin_history_page(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR, out: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Publish the wide stablecoin history with its cap, price, volume and supply views, and return all cells."""
    root = out or run_dir(spark, "stablecoin_history")
    panel = materialize(stablecoin_history_panel(spark, folder, anchor), f"{root}/history_panel")
    wide = history_page(panel, universe_list(spark, folder, PAGE_UNIVERSE))
    pages = {"full-time-history": wide} | {f"{view}-time-history": keyword_view(wide, view) for view in PAGE_VIEWS}
    publish_bundle(spark, pages, root, as_of)
    cells = [
        page_cells(spark, f"{root}/{name}", label=0 if name.startswith("full") else -1).withColumn("page", F.lit(name)) for name in pages
    ]
    return _stacked(cells).select("page", F.col("label").cast("date").alias("date"), "header", "position", "value")


def _stacked(pages: list[DataFrame]) -> DataFrame:
    first, *others = pages
    for page in others:
        first = first.unionByName(page)
    return first


def published_page_rules(rules: DataFrame, pages: str, out: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """Evaluate alert rules on pages that were published before; the price history isn't read.

    Below ``pages`` lie ``drawdown`` (metrics as lines), ``stablecoin_summary`` (a
    line for each ``asset``) and ``comparison`` (a line for each ``date``).  Each is
    read once for all its rules.  The report page and its stamp are published.
    """
    spark = rules.sparkSession
    series = [
        read_row_page(spark, f"{pages}/drawdown", "drawdown"),
        read_column_page(spark, f"{pages}/stablecoin_summary", "stablecoin_summary", "asset"),
        read_column_page(spark, f"{pages}/comparison", "comparison", "date"),
    ]
    return publish_report(rules, _stacked(series), out or run_dir(spark, "published_page_rules"), as_of)


def store_known_days(spark: SparkSession, folder: str, out: str, as_of: datetime | None = None) -> None:
    """Store, as input tables below ``out``, what the pages need of the rows fetched by ``as_of`` (default: all).

    That is the first and last tick of each coin's day and the current bars, so
    the pages built from there don't read the raw ticks again.
    """
    ticks, bars = (read_table(spark, folder, name) for name in ("coin_ticks", "stock_bars"))
    if as_of is not None:
        ticks, bars = (table.where(F.col("fetched_at") <= F.lit(as_of)) for table in (ticks, bars))
    ends = coin_day_bounds(ticks).select("asset", F.explode(F.array_distinct(F.array("first", "last"))).alias("t")).select("asset", "t.*")
    tables = {
        "coin_ticks": ends.select("*", utc_text("unix_ms").alias("utc"), F.current_timestamp().alias("fetched_at")),
        "stock_bars": stock_current(bars).withColumn("date", F.col("date").cast("string")),
        "assets": read_table(spark, folder, "assets"),
        "universes": read_table(spark, folder, "universes"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}.parquet")


def page_values(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """The numbers of all dashboard pages in one table: ``page, row_label, header, value``."""
    major, stable = (universe_members(spark, folder, name).select("asset").distinct() for name in ("major", PAGE_UNIVERSE))
    drawdown = drawdown_summary(spark, folder).join(major, "asset", "left_semi").unpivot("asset", list(METRICS), "metric", "value")
    summary = stablecoin_summary_table(spark, folder, anchor).join(stable, "asset", "left_semi")
    panel = stablecoin_history_panel(spark, folder, anchor).join(stable, "asset", "left_semi")
    panel = panel.withColumnsRenamed(PAGE_SUFFIXES).unpivot(["date", "asset"], list(PAGE_SUFFIXES.values()), "suffix", "value")
    comparison = price_comparison(spark, folder, anchor).join(major, "asset", "left_semi")
    correlation = correlation_long(*member_returns(spark, folder))
    day = F.date_format("date", "yyyy-MM-dd")
    cells = [
        (drawdown, F.lit("drawdown"), "metric", "asset", "value"),
        (correlation, F.concat(F.lit("correlation-"), "lookback"), "asset_a", "asset_b", "correlation"),
        (panel, F.lit("stablecoins"), day, F.concat_ws("-", "asset", "suffix"), "value"),
        (summary.unpivot("asset", list(METRIC_COLUMNS), "metric", "value"), F.lit("stablecoin_summary"), "asset", "metric", "value"),
        (comparison, F.lit("comparison"), day, "asset", "price"),
    ]
    columns = ("page", "row_label", "header", "value")
    return _stacked([table.select(*parts).toDF(*columns) for table, *parts in cells])


def page_changes(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, anchor: str = DEFAULT_ANCHOR, tolerance: float = 1e-9
) -> DataFrame:
    """Dashboard cells that differ between the pages as of ``as_of`` and today's, to review a refresh.

    A cell changed if only one side has a number or the numbers are more than
    ``tolerance`` apart.  Nothing is published.
    """
    use_utc(spark)
    root = run_dir(spark, "page_changes")
    sides = []
    for name, other, moment in (("old_value", "new_value", as_of), ("new_value", "old_value", None)):
        store_known_days(spark, folder, f"{root}/{name}", moment)
        cells = page_values(spark, f"{root}/{name}", anchor).withColumnRenamed("value", name)
        sides.append(cells.withColumn(other, F.lit(None).cast("double")))
    met = _stacked(sides).groupBy("page", "row_label", "header").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    one_sided = F.col("old_value").isNull() != F.col("new_value").isNull()
    return met.where(one_sided | (F.abs(F.col("old_value") - F.col("new_value")) > F.lit(tolerance)))

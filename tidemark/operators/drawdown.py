"""Drawdown from the all-time high, current and through time.

All inputs are daily first-tick rows (``asset, date, price``).  Per-asset
aggregates use ``max``/``max_by``/``min_by`` with map-side combining; the
running-high curve is a cumulative window over daily rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio, round_half_even

METRICS = ("current_price", "ath_price", "percent_drawdown")

#: Time is split into blocks of 1, 2, 4, ... days, up to two to this power.
TOP_LEVEL = 12


def _earliest_at_max(value: str, date: str = "date"):
    """Ordering for ``min_by``: greatest ``value`` first, then earliest date; NULLs ignored."""
    return F.when(F.col(value).isNotNull(), F.struct(-F.col(value), F.col(date)))


def current_drawdown(daily: DataFrame) -> DataFrame:
    """Current price, all-time high and rounded fractional drawdown per asset.

    current_price is the latest daily row's price even if NULL; ath_price is
    the greatest non-NULL daily price; percent_drawdown is
    ``1 - current/ath`` rounded to 3 places, halves to even.
    """
    summary = daily.groupBy("asset").agg(
        F.max_by("price", "date").alias("current_price"),
        F.max("price").alias("ath_price"),
    )
    return summary.withColumn("percent_drawdown", _percent_drawdown())


def _percent_drawdown():
    return round_half_even(F.lit(1.0) - ratio("current_price", "ath_price"), 3)


def _replaced_highs(versions: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Per refresh, the highest price known then that another one has replaced since.

    Each version's time is cut into few aligned blocks, and each refresh looks
    up the one block of every size that holds its date.  So the work grows with
    versions and refreshes, not with their product.
    """
    day = "datediff({}, DATE'1970-01-01')"
    spans = versions.where("known_until IS NOT NULL AND price IS NOT NULL").select(
        "asset", "price", F.expr(day.format("known_from")).alias("lo"), F.expr(day.format("known_until")).alias("hi"),
        F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("level"),
    )
    inner = spans.select(
        "asset", "price", "level", F.expr("shiftright(lo + shiftleft(1, level) - 1, level)").alias("a"), F.expr("shiftright(hi, level)").alias("b")
    ).where("a < b")
    blocks = F.expr(
        f"CASE WHEN level = {TOP_LEVEL} THEN sequence(a, b - 1) "
        "ELSE array_compact(array(if(a % 2 != 0, a, NULL), if(b % 2 != 0, b - 1, NULL))) END"
    )
    highs = inner.select("asset", "level", F.explode(blocks).alias("block"), "price").groupBy("asset", "level", "block")
    asked = refreshes.select("asset", "refresh_date", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("level"))
    asked = asked.withColumn("block", F.expr(f"shiftright({day.format('refresh_date')}, level)"))
    met = asked.join(highs.agg(F.max("price").alias("price")), ["asset", "level", "block"])
    return met.groupBy("asset", "refresh_date").agg(F.max("price").alias("replaced_high"))


def drawdown_as_known(versions: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Each coin's drawdown as it stood at every refresh, beside today's figure for the same day.

    ``versions`` come from ``history.day_versions``; ``refreshes`` has distinct
    ``asset, refresh_date`` and holds the date of every fetch.  Columns: asset,
    refresh_date, last_day, current_price, ath_price, percent_drawdown,
    revised_drawdown.  A refresh before the first dated tick has NULLs.
    """
    current = F.col("known_until").isNull()
    news = versions.groupBy("asset", F.col("known_from").alias("refresh_date")).agg(
        F.max("date").alias("_day"), F.max(F.when(current, F.col("price"))).alias("_high")
    )
    upto = Window.partitionBy("asset").orderBy("refresh_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = refreshes.join(news, ["asset", "refresh_date"], "left").select(
        "asset", "refresh_date", F.max("_day").over(upto).alias("last_day"), F.max("_high").over(upto).alias("lasting_high")
    )
    state = state.join(_replaced_highs(versions, refreshes), ["asset", "refresh_date"], "left")
    then = versions.select(F.col("asset").alias("_asset"), "date", F.col("price").alias("current_price"), "known_from", "known_until")
    known = (F.col("known_from") <= F.col("refresh_date")) & (current | (F.col("refresh_date") < F.col("known_until")))
    priced = state.join(then, (F.col("asset") == F.col("_asset")) & (F.col("last_day") == F.col("date")) & known, "left")
    priced = priced.withColumn("ath_price", F.greatest("lasting_high", "replaced_high"))
    today = drawdown_curve(versions.where(current).select("asset", "date", "price")).select(
        "asset", F.col("date").alias("last_day"), round_half_even("drawdown", 3).alias("revised_drawdown")
    )
    told = priced.select("asset", "refresh_date", "last_day", "current_price", "ath_price", _percent_drawdown().alias("percent_drawdown"))
    return told.join(today, ["asset", "last_day"], "left").select(*told.columns, "revised_drawdown")


def all_time_highs(daily: DataFrame) -> DataFrame:
    """Greatest non-NULL daily price per asset and the first day it was reached."""
    return daily.groupBy("asset").agg(
        F.max("price").alias("ath_price"),
        F.min_by("date", _earliest_at_max("price")).alias("ath_date"),
    )


def drawdown_curve(daily: DataFrame, with_peak: bool = False) -> DataFrame:
    """Running high and unrounded drawdown on every daily row.

    With ``with_peak`` the earliest date at which the running high was set
    is added as ``peak_date``, computed in the same window pass.
    """
    upto = Window.partitionBy("asset").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = daily.withColumn("running_high", F.max("price").over(upto))
    if with_peak:
        curve = curve.withColumn("peak_date", F.min_by("date", _earliest_at_max("price")).over(upto))
    return curve.withColumn(
        "drawdown", F.lit(1.0) - ratio("price", "running_high")
    )


def max_drawdowns(curve: DataFrame) -> DataFrame:
    """Worst drawdown per asset, its first trough date and the peak before it.

    ``curve`` must come from ``drawdown_curve(..., with_peak=True)``.
    """
    worst = curve.groupBy("asset").agg(
        F.min_by(
            F.struct(F.col("drawdown").alias("max_drawdown"), "peak_date", F.col("date").alias("trough_date")),
            _earliest_at_max("drawdown"),
        ).alias("_w")
    )
    return worst.select(
        "asset",
        F.col("_w.max_drawdown").alias("max_drawdown"),
        F.col("_w.peak_date").alias("peak_date"),
        F.col("_w.trough_date").alias("trough_date"),
    )


def drawdown_crossings(curve: DataFrame, threshold: float) -> DataFrame:
    """Days whose drawdown rises above ``threshold`` from at or below it (or NULL)."""
    w = Window.partitionBy("asset").orderBy("date")
    prev = F.lag("drawdown").over(w)
    above = F.col("drawdown") > F.lit(threshold)
    crossed = curve.withColumn("_prev_ok", F.coalesce(prev <= F.lit(threshold), F.lit(True)))
    return crossed.where(above & F.col("_prev_ok")).select("asset", "date", "drawdown")


def metrics_by_asset(summary: DataFrame, assets: list[str], metrics=METRICS) -> DataFrame:
    """Page layout: one row per metric, one column per asset in the given order."""
    long = summary.unpivot("asset", list(metrics), "metric", "value")
    order = {m: i for i, m in enumerate(metrics)}
    rank = F.lit(None).cast("int")
    for m, i in order.items():
        rank = F.when(F.col("metric") == m, F.lit(i)).otherwise(rank)
    wide = long.groupBy("metric").pivot("asset", assets).agg(F.first("value"))
    return wide.withColumn("_r", rank).orderBy("_r").drop("_r")

"""Anomaly jobs: page series, rule evaluation, rule bindings and the alert outbox.

The rules read three published pages: the drawdown page (metrics by major
coin), the stablecoin summary (one row per coin of the page universe) and
the comparison page (one row per anchor date, one column per major coin).
Each page is computed once per run and turned into long series rows that
all rules share.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import breach_fixed, round_half_even
from tidemark.operators import rules as R
from tidemark.operators.calendar import align_to_anchor
from tidemark.operators.drawdown import METRICS, drawdown_curve
from tidemark.operators.history import coin_daily
from tidemark.operators.stablecoins import METRIC_COLUMNS
from tidemark.plans.common import materialize, universe_list
from tidemark.plans.drawdown import DEFAULT_ANCHOR, drawdown_summary
from tidemark.plans.history import coin_daily_prices
from tidemark.plans.stablecoins import stablecoin_summary_table
from tidemark.session import run_dir, use_utc
from tidemark.sources.sinks import publish_bundle
from tidemark.tables import read_table

# Fixed texts of the alert message.
ALERT_SENDER = "alerts@dashboard.invalid"
ALERT_SUBJECT = "Anomaly Status Summary"
ALERT_INTRO = "The following anomalies have been identified: "
ALERT_FOOTER = "See the dashboard for details."
ALERT_TAGLINE = "Happy hunting!"


def _indexed_members(spark: SparkSession, folder: str, universe: str) -> DataFrame:
    """Universe members with their zero-based index in position order.

    A universe is a short configured list (driver-side configuration, like
    a page's column list).  A member listed twice counts at its first position.
    """
    members = universe_list(spark, folder, universe)
    return spark.createDataFrame([(asset, i) for i, asset in enumerate(members)], "asset string, position int")


def _columns_as_series(table: DataFrame, members: DataFrame, source: str, columns) -> DataFrame:
    """Series per column of a one-row-per-asset table, entries in member order."""
    rows = members.join(table, "asset", "left")
    cells = F.array(
        *[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return rows.select(
        F.lit(source).alias("source"), "position", F.col("asset").alias("label"),
        F.explode(cells).alias("_c"),
    ).select("source", "_c.series", "position", "label", "_c.value")


def page_series(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """All rule-addressable series of the drawdown, stablecoin summary and comparison pages."""
    major = _indexed_members(spark, folder, "major")
    stable = _indexed_members(spark, folder, "stable_page")
    drawdown = _columns_as_series(drawdown_summary(spark, folder), major, "drawdown", METRICS)
    summary = _columns_as_series(
        stablecoin_summary_table(spark, folder, anchor), stable, "stablecoin_summary", METRIC_COLUMNS
    )
    keys = major.select("asset").distinct()
    aligned = align_to_anchor(coin_daily_prices(spark, folder), anchor, ["price"], keys=keys)
    by_date = Window.partitionBy("asset").orderBy("date")
    comparison = aligned.select(
        F.lit("comparison").alias("source"),
        F.col("asset").alias("series"),
        (F.row_number().over(by_date) - 1).cast("int").alias("position"),
        F.date_format("date", "yyyy-MM-dd").alias("label"),
        F.col("price").alias("value"),
    )
    return drawdown.unionByName(summary).unionByName(comparison)


def rule_report(spark: SparkSession, folder: str, series: DataFrame) -> DataFrame:
    """Rules bound to ``series`` with their entry and deviation (internal)."""
    rules = read_table(spark, folder, "alert_rules")
    return R.bind_rules(rules, series)


def anomaly_report(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR, out: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Evaluate every rule on the pages; publish the report page and its stamp.

    The page series are stored once and shared by every rule.  Returns
    ``metric, threshold, current_level, description, is_anomaly``.
    """
    root = out or run_dir(spark, "anomalies")
    return publish_report(read_table(spark, folder, "alert_rules"), page_series(spark, folder, anchor), root, as_of)


def publish_report(rules: DataFrame, series: DataFrame, root: str, as_of: datetime | None = None) -> DataFrame:
    """Evaluate ``rules`` on page series, store the report, and publish its page and stamp below ``root``."""
    series = materialize(series, f"{root}/page_series")
    report = materialize(R.evaluate(R.bind_rules(rules, series)), f"{root}/anomaly_report")
    page = report.select(
        F.col("metric").alias("Metric"),
        F.col("threshold").alias("Threshold"),
        F.col("current_level").alias("Current Level"),
        F.col("description").alias("Description"),
        F.col("is_anomaly").alias("Is Anomaly"),
    )
    publish_bundle(series.sparkSession, {"report": page}, root, as_of)
    return report


def firing_runs(levels: DataFrame, rules: DataFrame) -> DataFrame:
    """Unbroken runs of an asset's daily rows whose ``level`` is above a rule's threshold.

    ``rules`` has ``metric, asset, threshold``.  Rows that fire are told apart by
    how many rows before them did not, so all runs of all rules take one pass.  A
    missing level or threshold doesn't fire.
    """
    days = levels.join(F.broadcast(rules), "asset")  # one row for each configured rule
    rule = Window.partitionBy("metric")
    so_far = rule.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("fires", breach_fixed("level", "threshold"))
    days = days.withColumns({"run": F.count_if(~F.col("fires")).over(so_far), "latest": F.max("date").over(rule)})
    return days.where("fires").groupBy("metric", "asset", "run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("days"),
        F.max("level").alias("peak_level"),
        (F.max("date") == F.first("latest")).alias("ongoing"),
    ).drop("run")


def rule_firing_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each fixed drawdown rule would have fired, over the whole price history.

    A rule's coin is the one that it picks on the drawdown page.
    """
    use_utc(spark)
    members = _indexed_members(spark, folder, "major")
    page = members.select(
        F.lit("drawdown").alias("source"), F.lit("percent_drawdown").alias("series"), "position",
        F.col("asset").alias("label"), F.lit(None).cast("double").alias("value"),
    )
    rules = read_table(spark, folder, "alert_rules").where("mode = 'fixed'")
    bound = R.bind_rules(rules, page).where("selected_label IS NOT NULL").select("metric", F.col("selected_label").alias("asset"), "threshold")
    ticks = read_table(spark, folder, "coin_ticks").join(F.broadcast(bound.select("asset").distinct()), "asset", "left_semi")
    curve = drawdown_curve(coin_daily(ticks).select("asset", "date", "price"))
    return firing_runs(curve.select("asset", "date", round_half_even("drawdown", 3).alias("level")), bound)


def rule_bindings(spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Which rules find their page, series and entry (broken rules surface here)."""
    bound = rule_report(spark, folder, page_series(spark, folder, anchor))
    return bound.select("metric", "bound", "entries", "selected_label")


def alert_outbox(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR, out: str | None = None
) -> DataFrame:
    """Compose one alert per active recipient when any rule fires and store them.

    Messages go to an outbox table; delivering them is outside this job.
    """
    root = out or run_dir(spark, "alerts")
    report = anomaly_report(spark, folder, anchor, out=f"{root}/report")
    recipients = read_table(spark, folder, "alert_recipients")
    messages = R.compose_alerts(
        report, recipients, ALERT_SENDER, ALERT_SUBJECT, ALERT_INTRO, ALERT_FOOTER, ALERT_TAGLINE
    )
    return materialize(messages, f"{root}/outbox")


def read_page_series(spark: SparkSession, page_path: str, source: str = "drawdown") -> DataFrame:
    """A published metrics-as-rows page read back as series rows."""
    from tidemark.sources.pages import read_row_page

    return read_row_page(spark, page_path, source)

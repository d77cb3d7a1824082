"""Data-quality jobs: quarantines, history profiles, gaps, freshness and coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_day, utc_day
from tidemark.operators import quality as Q
from tidemark.operators.calendar import day_gaps
from tidemark.session import run_dir, use_utc
from tidemark.tables import read_table

LATE_AFTER_MS = 48 * 3600 * 1000
DEFAULT_FRESHNESS_DATE = date(2025, 1, 1)
STALE_AFTER_DAYS = 3


def _split_and_count(flagged: DataFrame, root: str, keys) -> DataFrame:
    """Write flagged rows once, partitioned by status; count the quarantined reasons.

    The clean table is ``root/status=clean``; the quarantined rows with
    their reasons are ``root/status=quarantined``.  Returns the reason
    counts read from the quarantined partition.
    """
    # static: a run without quarantined rows must also replace those of the last run
    writer = flagged.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("status").parquet(root)
    stored = flagged.sparkSession.read.parquet(root)
    return Q.reason_counts(stored.where(F.col("status") == "quarantined"), keys)


def coin_tick_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate every stored coin tick; quarantine failing rows with their reasons.

    Returns one row per distinct (asset, unix_ms, fetched_at, reason) with
    the number of input rows carrying it.
    """
    use_utc(spark)
    root = out or run_dir(spark, "coin_tick_quarantine")
    flagged = Q.flag_rows(read_table(spark, folder, "coin_ticks"), Q.coin_tick_checks())
    return _split_and_count(flagged, root, ["asset", "unix_ms", "fetched_at"]).select(
        "asset", "unix_ms", "fetched_at", "reason", "copies"
    )


def stock_bar_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate every stored stock bar; quarantine failing rows with their reasons."""
    root = out or run_dir(spark, "stock_bar_quarantine")
    flagged = Q.flag_rows(read_table(spark, folder, "stock_bars"), Q.stock_bar_checks())
    return _split_and_count(flagged, root, ["symbol", "date", "fetched_at"]).select(
        "symbol", "date", "fetched_at", "reason", "copies"
    )


def history_quality_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each coin's stored history: repeats, revisions, lateness, gaps in values.

    Three plain aggregation levels: per version, per tick, per asset.  Each
    combines on the map side first, so a large group of exact copies or a
    hot asset is reduced before it is shuffled.
    """
    ticks = read_table(spark, folder, "coin_ticks")
    late = F.unix_micros(F.col("fetched_at")) > (F.col("unix_ms") + F.lit(LATE_AFTER_MS)) * F.lit(1000)
    versions = ticks.groupBy("asset", "unix_ms", "fetched_at").agg(
        F.count("*").alias("copies"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("price").isNull() | F.isnan("price")).alias("null_price"),
        F.count_if(F.col("volume") == F.lit(0.0)).alias("zero_volume"),
    )
    per_tick = versions.groupBy("asset", "unix_ms").agg(
        F.count("*").alias("versions"),
        F.sum("copies").alias("rows"),
        F.sum("late").alias("late"),
        F.sum("null_price").alias("null_price"),
        F.sum("zero_volume").alias("zero_volume"),
    ).withColumn("day", utc_day("unix_ms"))
    return per_tick.groupBy("asset").agg(
        F.sum("rows").alias("raw_rows"),
        F.count("*").alias("ticks"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        F.count_if(F.col("versions") > 1).alias("revised_ticks"),
        F.sum("late").alias("late_rows"),
        F.sum("null_price").alias("null_price"),
        F.sum("zero_volume").alias("zero_volume"),
        F.countDistinct("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of calendar days without any tick between each coin's first and last day."""
    days = (
        read_table(spark, folder, "coin_ticks")
        .select("asset", utc_day("unix_ms").alias("date"))
        .distinct()
    )
    return day_gaps(days)


def _coin_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coin_ticks").groupBy("asset").agg(
        F.count("*").alias("rows"),
        F.min(utc_day("unix_ms")).alias("first_day"),
        F.max(utc_day("unix_ms")).alias("last_day"),
    )


def _stock_days(spark: SparkSession, folder: str) -> DataFrame:
    bars = read_table(spark, folder, "stock_bars").withColumn("day", parse_day("date"))
    return bars.groupBy(F.col("symbol").alias("asset")).agg(
        F.count("*").alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def _stored_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and first and last day stored per (feed, asset)."""
    coins = _coin_days(spark, folder).withColumn("feed", F.lit("coin_api"))
    stocks = _stock_days(spark, folder).withColumn("feed", F.lit("stock_api"))
    return coins.unionByName(stocks)


def data_freshness(spark: SparkSession, folder: str, as_of: date = DEFAULT_FRESHNESS_DATE) -> DataFrame:
    """How old each active asset's newest stored day is, and whether its feed is stale."""
    use_utc(spark)
    active = read_table(spark, folder, "assets").where(F.col("is_active")).select("asset", "feed")
    extent = _stored_extent(spark, folder).select("asset", "feed", "last_day")
    joined = active.join(extent, ["asset", "feed"], "left")
    age = F.datediff(F.lit(as_of), F.col("last_day"))
    return joined.select(
        "asset", "feed", "last_day", age.cast("int").alias("age_days"),
        F.coalesce(age > F.lit(STALE_AFTER_DAYS), F.lit(True)).alias("stale"),
    )


def universe_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured universe member checked against the asset list and stored rows."""
    use_utc(spark)
    members = read_table(spark, folder, "universes").distinct()
    assets = read_table(spark, folder, "assets").select("asset", "feed")
    extent = _stored_extent(spark, folder)
    joined = members.join(assets, "asset", "left").join(extent, ["asset", "feed"], "left")
    return joined.select(
        "universe", "position", "asset",
        F.col("feed").isNotNull().alias("known"),
        F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        "first_day", "last_day",
    )

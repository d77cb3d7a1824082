"""Correlation jobs: the correlation pages, anchor correlation and beta, top pairs, clusters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import pairs as P
from tidemark.operators.graph import connected_components
from tidemark.plans.common import materialize, universe_list
from tidemark.plans.history import daily_returns
from tidemark.session import run_dir
from tidemark.sources.sinks import publish_bundle
from tidemark.tables import read_table, universe_members

DEFAULT_ANCHOR = "aurelix"
MATRIX_UNIVERSE = "correlation"


def _observed(returns: DataFrame) -> DataFrame:
    return returns.where(F.col("rate_of_return").isNotNull())


def member_returns(spark: SparkSession, folder: str, universe: str = MATRIX_UNIVERSE):
    """Returns of a universe's members and the member list.

    A member takes its coin returns if it appears in the coin history, else
    its stock returns; each keeps its own calendar.  Returns
    ``(returns(asset, date, x), members(universe, position, asset))``.
    """
    returns = daily_returns(spark, folder)
    members = universe_members(spark, folder, universe).withColumn("universe", F.lit(universe))
    coins = read_table(spark, folder, "coin_ticks").select("asset").distinct()
    sourced = members.join(
        coins.withColumn("_coin", F.lit(True)), "asset", "left"
    ).select(
        "asset", F.when(F.col("_coin"), F.lit("coin")).otherwise(F.lit("stock")).alias("source")
    ).distinct()
    picked = _observed(returns).join(sourced, ["source", "asset"], "left_semi")
    return picked.select("asset", "date", F.col("rate_of_return").alias("x")), members


def _member_pairs(members: DataFrame, distinct_only: bool) -> DataFrame:
    """Ordered pairs of members (a != b), or unordered a < b, of one universe.

    A universe is a short configured list, so its members are gathered into
    one array (a scalar subquery) that each member row explodes: no join.
    """
    everyone = members.agg(F.collect_set("asset")).scalar()
    a = members.select(F.col("asset").alias("asset_a")).distinct()
    pairs = a.select("asset_a", F.explode(everyone).alias("asset_b"))
    cond = F.col("asset_a") < F.col("asset_b") if distinct_only else F.col("asset_a") != F.col("asset_b")
    return pairs.where(cond)


def correlation_long(returns: DataFrame, members: DataFrame, lookbacks=P.LOOKBACKS) -> DataFrame:
    """Correlation of every ordered member pair and lookback, diagonal included."""
    left = returns.withColumnRenamed("asset", "asset_a")
    right = returns.withColumnRenamed("asset", "asset_b").withColumnRenamed("x", "y")
    paired = P.pair_join(left, right, ["asset_a"], ["asset_b"], ordered=True)
    moments = P.latest_window_moments(paired, ["asset_a", "asset_b"], lookbacks)
    stats = moments.select(
        "asset_a", "asset_b", "lookback",
        P.pearson(F.col("cov"), F.col("var_x"), F.col("var_y")).alias("correlation"),
        "observations",
    )
    stats = P.mirror(stats, "asset_a", "asset_b")
    wanted = _member_pairs(members, distinct_only=False).withColumn(
        "lookback", F.explode(F.array(*[F.lit(int(l)) for l in lookbacks]))
    )
    off_diagonal = wanted.join(stats, ["asset_a", "asset_b", "lookback"], "left").select(
        "lookback", "asset_a", "asset_b", "correlation",
        F.coalesce(F.col("observations"), F.lit(0).cast("bigint")).alias("observations"),
    )
    diagonal = members.select(
        F.explode(F.array(*[F.lit(int(l)) for l in lookbacks])).alias("lookback"),
        F.col("asset").alias("asset_a"),
        F.col("asset").alias("asset_b"),
        F.lit(1.0).alias("correlation"),
        F.lit(None).cast("bigint").alias("observations"),
    ).distinct()
    return off_diagonal.unionByName(diagonal)


def correlation_page(long: DataFrame, lookback: int, assets: list[str]) -> DataFrame:
    """Square page of one lookback in member order, unnamed index column."""
    order = F.array_position(F.array(*[F.lit(a) for a in assets]), F.col("asset_a"))
    wide = (
        long.where(F.col("lookback") == F.lit(lookback))
        .groupBy("asset_a")
        .pivot("asset_b", assets)
        .agg(F.first("correlation"))
    )
    return wide.orderBy(order).withColumnRenamed("asset_a", "")


def correlation_matrix(
    spark: SparkSession, folder: str, out: str | None = None, as_of: datetime | None = None,
    lookbacks=P.LOOKBACKS,
) -> DataFrame:
    """Correlation of daily returns for every ordered pair of the correlation universe.

    Publishes one square page per lookback and then the refresh stamp;
    returns the long table (lookback, asset_a, asset_b, correlation,
    observations).
    """
    root = out or run_dir(spark, "correlation")
    returns, members = member_returns(spark, folder)
    long = materialize(
        correlation_long(returns, members, lookbacks), f"{root}/correlation_matrix"
    )
    assets = universe_list(spark, folder, MATRIX_UNIVERSE)
    pages = {f"lookback_{l}": correlation_page(long, l, assets) for l in lookbacks}
    publish_bundle(spark, pages, root, as_of)
    return long


def pair_shared_days(spark: SparkSession, folder: str) -> DataFrame:
    """Shared return days of every unordered member pair (a < b) and their span."""
    returns, members = member_returns(spark, folder)
    left = returns.withColumnRenamed("asset", "asset_a")
    right = returns.withColumnRenamed("asset", "asset_b").withColumnRenamed("x", "y")
    paired = P.pair_join(left, right, ["asset_a"], ["asset_b"], ordered=True)
    spans = paired.groupBy("asset_a", "asset_b").agg(
        F.count("*").alias("shared_days"),
        F.min("date").alias("first_shared"),
        F.max("date").alias("last_shared"),
    )
    wanted = _member_pairs(members, distinct_only=True)
    return wanted.join(spans, ["asset_a", "asset_b"], "left").select(
        "asset_a", "asset_b",
        F.coalesce(F.col("shared_days"), F.lit(0).cast("bigint")).alias("shared_days"),
        "first_shared", "last_shared",
    )


def _against_anchor(spark: SparkSession, folder: str, anchor: str, lookbacks):
    """Moments of every (source, asset) against the anchor coin, all lookbacks."""
    returns = daily_returns(spark, folder)
    is_anchor = (F.col("source") == F.lit("coin")) & (F.col("asset") == F.lit(anchor))
    others = returns.where(~is_anchor)
    anchor_returns = _observed(returns).where(is_anchor).select("date", F.col("rate_of_return").alias("x"))
    series = _observed(others).select("source", "asset", "date", F.col("rate_of_return").alias("y"))
    paired = anchor_returns.join(series, "date")
    moments = P.latest_window_moments(paired, ["source", "asset"], lookbacks)
    assets = others.select("source", "asset").distinct().withColumn(
        "lookback", F.explode(F.array(*[F.lit(int(l)) for l in lookbacks]))
    )
    return assets.join(moments, ["source", "asset", "lookback"], "left")


def correlation_vs_anchor(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR, lookbacks=(30, 90, 365)
) -> DataFrame:
    """Correlation of every coin and stock with the anchor coin over its latest shared days."""
    m = _against_anchor(spark, folder, anchor, lookbacks)
    return m.select(
        "source", "asset", "lookback",
        P.pearson(F.col("cov"), F.col("var_x"), F.col("var_y")).alias("correlation"),
        F.coalesce(F.col("observations"), F.lit(0).cast("bigint")).alias("observations"),
    )


def anchor_beta(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR, lookbacks=(90, 365)
) -> DataFrame:
    """Beta of every coin and stock to the anchor coin over its latest shared days."""
    m = _against_anchor(spark, folder, anchor, lookbacks)
    return m.select(
        "source", "asset", "lookback",
        P.beta(F.col("cov"), F.col("var_x")).alias("beta"),
        F.coalesce(F.col("observations"), F.lit(0).cast("bigint")).alias("observations"),
    )


def rolling_anchor_correlation(
    spark: SparkSession, folder: str, anchor: str = DEFAULT_ANCHOR, window: int = 30
) -> DataFrame:
    """Each coin's correlation with the anchor over the trailing shared return days."""
    coins = _observed(daily_returns(spark, folder)).where(F.col("source") == F.lit("coin"))
    anchor_returns = coins.where(F.col("asset") == F.lit(anchor)).select(
        "date", F.col("rate_of_return").alias("x")
    )
    others = coins.where(F.col("asset") != F.lit(anchor)).select(
        "asset", "date", F.col("rate_of_return").alias("y")
    )
    paired = anchor_returns.join(others, "date")
    return P.rolling_pearson(paired, ["asset"], window)


def coin_pair_correlations(
    spark: SparkSession, folder: str, lookback: int = 90, min_observations: int = 1, min_correlation: float | None = None
):
    """Correlation and observations of the unordered coin pairs (a < b) at one lookback.

    Pairs below the two limits are left out.  Also returns the coins that have
    at least one non-NULL return.  The returns are stored once for both.
    """
    coins = _observed(daily_returns(spark, folder)).where(F.col("source") == F.lit("coin"))
    returns = materialize(
        coins.select("source", "asset", "date", F.col("rate_of_return").alias("x")), run_dir(spark, "coin_returns")
    )
    moments = P.market_pair_moments(
        returns, lookback, least_observations=min_observations, least_correlation=min_correlation
    )
    stats = moments.select(
        "asset_a", "asset_b",
        P.pearson(F.col("cov"), F.col("var_x"), F.col("var_y")).alias("correlation"),
        "observations",
    )
    if min_correlation is not None:
        stats = stats.where(F.col("correlation") >= F.lit(min_correlation))
    return stats, returns.select("asset").distinct()


def top_correlated_pairs(
    spark: SparkSession, folder: str, lookback: int = 90, min_observations: int = 30, top: int = 5
) -> DataFrame:
    """For every coin, the partners with the highest correlation (ties: partner id)."""
    from pyspark.sql import Window

    stats, _ = coin_pair_correlations(spark, folder, lookback, min_observations)
    candidates = P.mirror(stats.where(F.col("correlation").isNotNull()), "asset_a", "asset_b")
    w = Window.partitionBy("asset_a").orderBy(F.col("correlation").desc(), F.col("asset_b").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(top))
    return ranked.select(
        F.col("asset_a").alias("asset"),
        F.col("rank").cast("int").alias("rank"),
        F.col("asset_b").alias("partner"),
        "correlation",
        "observations",
    )


def correlated_asset_groups(
    spark: SparkSession, folder: str, lookback: int = 90, min_correlation: float = 0.8,
    min_observations: int = 30,
) -> DataFrame:
    """Clusters of coins linked by strong return correlation (connected components)."""
    stats, coins = coin_pair_correlations(spark, folder, lookback, min_observations, min_correlation)
    edges = stats.select(F.col("asset_a").alias("src"), F.col("asset_b").alias("dst"))
    labels = connected_components(coins.select(F.col("asset").alias("id")), edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("asset"), F.col("component").alias("group_id"), "group_size"
    )

"""Jobs that look over stored histories: copies under a wrong name, and what a refresh would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_day
from tidemark.operators.history import COIN_VALUES, coin_current, stock_current
from tidemark.plans.ingest import latest_classified
from tidemark.session import shared_dir, use_utc
from tidemark.sources import payloads as P
from tidemark.tables import read_table

#: Assets compared with each other in one step.
BLOCK = 500


def shared_points(points: DataFrame, parts: list[str], block: int = BLOCK) -> DataFrame:
    """How many points two assets have in common: ``asset, matched_asset, shared_points``, both ways round.

    ``points`` has one row per ``asset`` and point; ``parts`` are the columns that
    make up a point.  Points held by the same assets are counted first, so a whole
    history under two names is one pair to count, not one for each day.  Points
    that very many assets hold are compared block by block in separate tasks.
    """
    holders = points.groupBy(*parts).agg(F.sort_array(F.collect_list("asset")).alias("assets")).where(F.size("assets") > 1)
    groups = holders.groupBy("assets").agg(F.count("*").alias("n"))
    last = F.floor((F.size("assets") - 1) / block).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice("assets", k * block + 1, block))
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = groups.select("n", blocks.alias("blocks")).select("n", "blocks", F.explode("blocks").alias("one"))
    both = both.select("n", "one", F.explode("blocks").alias("other")).repartition(tasks)
    pairs = both.select("n", "other", F.explode("one").alias("asset")).select("n", "asset", F.explode("other").alias("matched_asset"))
    return pairs.where("asset != matched_asset").groupBy("asset", "matched_asset").agg(F.sum("n").alias("shared_points"))


def closest_histories(history: DataFrame, parts: list[str]) -> DataFrame:
    """For each asset the other one with the most points in common (ties: the smaller id)."""
    whole = history.dropna(subset=parts).select("asset", *parts)
    counts = history.groupBy("asset").agg(F.count_if(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in parts))).alias("points"))
    order = F.struct(-F.col("shared_points"), F.col("matched_asset"))
    best = shared_points(whole, parts).groupBy("asset").agg(F.min_by(F.struct("matched_asset", "shared_points"), order).alias("best"))
    return counts.join(best, "asset", "left").select(
        "asset", "points", "best.matched_asset", F.coalesce("best.shared_points", F.lit(0)).alias("shared_points")
    )


def copied_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored histories that are really another asset's, saved under the wrong name.

    Every coin and stock with its number of complete points and the asset that
    shares the most of them.  A full copy shares them all.
    """
    coins = coin_current(read_table(spark, folder, "coin_ticks"))
    stocks = stock_current(read_table(spark, folder, "stock_bars")).withColumnRenamed("symbol", "asset")
    found = closest_histories(coins, ["unix_ms", *COIN_VALUES]).withColumn("source", F.lit("coin"))
    found = found.unionByName(closest_histories(stocks, ["date", "open", "high", "low", "close", "volume"]).withColumn("source", F.lit("stock")))
    return found.select("source", "asset", "points", "matched_asset", "shared_points")


def history_difference(stored: DataFrame, fetched: DataFrame, assets: DataFrame, point: str, values: list[str]) -> DataFrame:
    """Per asset, the points on each side, and how many a replacement would add, change and lose.

    Both sides have one row per ``asset`` and ``point``; they meet in one
    aggregation.  Two missing values are equal.
    """
    sides = [
        side.join(assets, "asset", "left_semi").select("asset", point, F.struct(*values).alias(name), F.lit(None).alias(other))
        for side, name, other in ((stored, "old", "new"), (fetched, "new", "old"))
    ]
    met = sides[0].unionByName(sides[1]).groupBy("asset", point).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    counts = {"stored": old, "fetched": new, "added": new & ~old, "changed": old & new & ~F.col("old").eqNullSafe(F.col("new")), "lost": old & ~new}
    found = met.groupBy("asset").agg(*(F.count_if(x).alias(name) for name, x in counts.items()))
    return assets.join(found, "asset", "left").select("asset", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))


def refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What the latest payloads would add to, change in and remove from the stored histories.

    One row for every coin and symbol whose latest payload is good.  Nothing is stored.
    """
    use_utc(spark)
    shared_dir(spark)
    good = latest_classified(read_table(spark, folder, "coin_payloads"), "asset", "coin").where("_good")
    rows = P.coin_rows(P.coin_points(good, checked=True))
    coins = history_difference(coin_current(read_table(spark, folder, "coin_ticks")), rows, good.select("asset"), "unix_ms", list(COIN_VALUES))

    good = latest_classified(read_table(spark, folder, "stock_payloads"), "symbol", "stock").where("_good")
    records = P.stock_records(good, checked=True).withColumn("date", parse_day("date")).where("date IS NOT NULL")
    first = records.groupBy(F.col("symbol").alias("asset"), "date").agg(F.min_by("close", "seq").alias("close"))
    bars = stock_current(read_table(spark, folder, "stock_bars")).withColumnRenamed("symbol", "asset")
    stocks = history_difference(bars, first, good.select(F.col("symbol").alias("asset")), "date", ["close"])
    found = coins.withColumn("source", F.lit("coin")).unionByName(stocks.withColumn("source", F.lit("stock")))
    return found.select("source", "asset", "stored", "fetched", "added", "changed", "lost")

"""Return analytics: trailing volatility, two-sigma flags and tail quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import breach_sigma
from tidemark.plans.history import daily_returns

VOLATILITY_LOOKBACKS = (7, 30, 90, 365)
QUANTILES = {"q01": 0.01, "q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}


def return_volatility(spark: SparkSession, folder: str, lookbacks=VOLATILITY_LOOKBACKS) -> DataFrame:
    """Mean and sample deviation of each series' latest L observed returns.

    Observed returns are ranked newest first within each series (missing
    ones after them); a literal bound on the rank trims every series to its
    latest max(L) rows before the per-lookback aggregates, which reuse the
    rank's partitioning, so the whole job shuffles once by series.
    Series without any observed return get rows with observations 0.
    """
    lookbacks = sorted(set(int(l) for l in lookbacks))
    returns = daily_returns(spark, folder)
    observed = F.col("rate_of_return").isNotNull()
    # Observed returns rank first, newest first; missing ones rank after them.
    w = Window.partitionBy("source", "asset").orderBy(observed.desc(), F.col("date").desc())
    ranked = returns.withColumn("_rn", F.row_number().over(w)).where(
        F.col("_rn") <= F.lit(lookbacks[-1])
    )
    aggs = []
    for lb in lookbacks:
        r = F.when(observed & (F.col("_rn") <= F.lit(lb)), F.col("rate_of_return"))
        aggs.append(
            F.struct(
                F.lit(lb).alias("lookback"),
                F.count(r).alias("observations"),
                F.avg(r).alias("mean_return"),
                F.stddev_samp(r).alias("sigma"),
            ).alias(f"_l{lb}")
        )
    stats = ranked.groupBy("source", "asset").agg(*aggs)
    exploded = stats.select(
        "source", "asset", F.explode(F.array(*[F.col(f"_l{lb}") for lb in lookbacks])).alias("_s")
    )
    return exploded.select("source", "asset", "_s.*")


def sigma_anomalies(spark: SparkSession, folder: str, k: float = 2.0) -> DataFrame:
    """Series whose latest daily return is beyond ``k`` sample deviations of all its returns.

    The deviation is not centred on the mean: the test is |latest| > k * sigma.
    """
    returns = daily_returns(spark, folder)
    stats = returns.groupBy("source", "asset").agg(
        F.max_by(F.struct("date", "rate_of_return"), F.col("date")).alias("_last"),
        F.stddev_samp("rate_of_return").alias("sigma"),
    )
    return stats.select(
        "source",
        "asset",
        F.col("_last.date").alias("latest_date"),
        F.col("_last.rate_of_return").alias("latest_return"),
        "sigma",
        breach_sigma(F.col("_last.rate_of_return"), F.lit(k) * F.col("sigma")).alias("is_anomaly"),
    )


def return_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1, 5, 50, 95 and 99 percent quantiles of each series' returns.

    ``percentile_approx`` keeps a mergeable quantile sketch per series, so
    the work is combined on the map side and no series is ever sorted
    whole; with accuracy 10,000 the rank error is at most n / 10,000.
    """
    returns = daily_returns(spark, folder).where(F.col("rate_of_return").isNotNull())
    probs = list(QUANTILES.values())
    stats = returns.groupBy("source", "asset").agg(
        F.count("*").alias("n"),
        F.percentile_approx("rate_of_return", probs, accuracy).alias("_q"),
    )
    return stats.select(
        "source", "asset", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILES)]
    )

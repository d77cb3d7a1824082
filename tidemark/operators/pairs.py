"""Pearson correlation and beta over the latest shared return days of series pairs.

Inputs are long return tables ``(key, date, x)`` with non-NULL returns.  A
pair's window is the latest L dates on which both series have a return, so
windows are found after the join, never by trimming each series first.

Plan shape, for N series over D days:

* the pair join is keyed by date and emits only ``a < b``; a date holds one
  row per series, so its join group is bounded by the number of series, not
  by the tick volume;
* one ``row_number`` over (pair, date descending) with a literal bound lets
  Catalyst cut each pair to its latest max(L) rows (``WindowGroupLimit``);
* every lookback is one set of conditional aggregates in the same
  ``groupBy`` on the same pair key, so ranking and aggregation share one
  shuffle.  ``covar_pop`` and ``var_pop`` are Spark's numerically stable
  central-moment aggregates.

That suits a configured universe.  For every pair of a whole market,
``market_pair_moments`` compares matrices of days and series and never makes rows of
pair and date.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOOKBACKS = (7, 30, 90, 365)

#: Days of a series that are compared first.
FIRST_DAYS = 128

#: Series in one of the groups that meet in a task, at most.
GROUP_SERIES = 2000

#: Pairs that a task hands on at a time.
ROWS_AT_ONCE = 1 << 16


def pair_join(left: DataFrame, right: DataFrame, left_keys, right_keys, ordered: bool) -> DataFrame:
    """Join two return tables on date: columns ``*left_keys, *right_keys, date, x, y``.

    ``left`` carries ``x`` and ``right`` carries ``y``.  With ``ordered`` the
    two sides are the same key space and only pairs with left key < right
    key are kept, each unordered pair once.
    """
    l = left.select(*[F.col(k).alias(k) for k in left_keys], "date", F.col("x"))
    r = right.select(*[F.col(k).alias(k) for k in right_keys], "date", F.col("y"))
    joined = l.join(r, "date")
    if ordered:
        lk = F.struct(*[F.col(k) for k in left_keys])
        rk = F.struct(*[F.col(k) for k in right_keys])
        joined = joined.where(lk < rk)
    return joined


def latest_window_moments(paired: DataFrame, pair_keys, lookbacks=LOOKBACKS) -> DataFrame:
    """Moments of each pair over its latest L shared dates, one row per pair and L.

    Columns: ``*pair_keys, lookback, observations, cov, var_x, var_y``
    (population moments; NULL when there are no rows).
    """
    lookbacks = sorted(set(int(l) for l in lookbacks))
    w = Window.partitionBy(*pair_keys).orderBy(F.col("date").desc())
    ranked = paired.withColumn("_rn", F.row_number().over(w)).where(
        F.col("_rn") <= F.lit(lookbacks[-1])
    )
    aggs = []
    for lb in lookbacks:
        inside = F.col("_rn") <= F.lit(lb)
        x, y = F.when(inside, F.col("x")), F.when(inside, F.col("y"))
        aggs += [
            F.count(x).alias(f"_n{lb}"),
            F.covar_pop(x, y).alias(f"_c{lb}"),
            F.var_pop(x).alias(f"_vx{lb}"),
            F.var_pop(y).alias(f"_vy{lb}"),
        ]
    stats = ranked.groupBy(*pair_keys).agg(*aggs)
    per_lookback = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(lb).alias("lookback"),
                    F.col(f"_n{lb}").alias("observations"),
                    F.col(f"_c{lb}").alias("cov"),
                    F.col(f"_vx{lb}").alias("var_x"),
                    F.col(f"_vy{lb}").alias("var_y"),
                )
                for lb in lookbacks
            ]
        )
    ).alias("_m")
    return stats.select(*pair_keys, per_lookback).select(*pair_keys, "_m.*")


def return_series(returns: DataFrame) -> DataFrame:
    """Each series in one row: ``asset``, its ``days``, newest first, and their returns ``x``."""
    day = F.datediff("date", F.lit("1970-01-01").cast("date")).alias("day")
    points = F.sort_array(F.collect_list(F.struct(day, "x")), asc=False).alias("r")
    listed = returns.where("x IS NOT NULL").groupBy("source", "asset").agg(points)
    return listed.select("asset", F.col("r.day").alias("days"), F.col("r.x").alias("x"))


def _window_moments(x: np.ndarray, there: np.ndarray, one: int, others: np.ndarray, lookback: int, days: int):
    """Moments of series ``one`` with each of ``others`` over their latest shared days.

    ``x`` and ``there`` have a row for each day, newest first, and a column for
    each series.  Yields ``others, observations, cov, var_one, var_other`` of
    the pairs whose window lies in the newest days of ``one``, then goes on with
    twice as many days for the rest.
    """
    own = np.flatnonzero(there[:, one])
    while len(others):
        at = own[:days]
        both = there[at][:, others]
        seen = np.cumsum(both, axis=0, dtype=np.int32)
        done = (seen[-1] >= lookback) | (days >= len(own))
        now, window = others[done], both[:, done] & (seen[:, done] <= lookback)
        n, newest = window.sum(axis=0), window.argmax(axis=0)
        # Differences from a value of the window itself: exact for constant returns, and never far from the mean.
        ours, theirs = x[at, one], x[at][:, now]
        ours = np.where(window, ours[:, None] - ours[newest], 0.0)
        theirs = np.where(window, theirs - theirs[newest, np.arange(len(now))], 0.0)
        size = np.maximum(n, 1)
        mean_one, mean_other = ours.sum(axis=0) / size, theirs.sum(axis=0) / size
        cov, var_one, var_other = (
            np.einsum("ij,ij->j", a, b) / size - m for a, b, m in (
                (ours, theirs, mean_one * mean_other), (ours, ours, mean_one**2), (theirs, theirs, mean_other**2))
        )
        yield now, n, cov, np.maximum(var_one, 0.0), np.maximum(var_other, 0.0)
        others, days = others[~done], 2 * days


def market_pair_moments(
    returns: DataFrame, lookback: int, days: int = FIRST_DAYS, least_observations: int = 1, least_correlation: float | None = None
) -> DataFrame:
    """Moments of every pair of series over its latest ``lookback`` shared dates.

    ``returns`` has ``source, asset, date, x``, with assets unique.  Series are
    dealt into groups, and every two groups meet in one task as matrices of
    days and series.  A pair compares its newest ``days`` first and goes on to
    older ones only while it is short of ``lookback`` shared dates, so its work
    follows the window and not the length of the history.  A group has at most
    about ``GROUP_SERIES`` series, which bounds a task's memory, and each series
    is sent once for every group.

    Columns: ``asset_a, asset_b`` (a < b), ``observations, cov, var_x, var_y``.
    Pairs with fewer shared dates than ``least_observations`` have no row, nor
    have those clearly below ``least_correlation``; pairs within rounding of it
    stay, for the caller to judge.
    """
    spark = returns.sparkSession
    n_series = returns.select("asset").distinct().count()
    enough = min(math.ceil(4 * math.sqrt(spark.sparkContext.defaultParallelism)), math.ceil(n_series / 32))
    width = max(2, enough, math.ceil(n_series / GROUP_SERIES))
    least = max(int(least_observations), 1)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("asset").combine_chunks()
        names, group = table["asset"].combine_chunks(), table["group"].to_numpy()
        listed = table["days"].combine_chunks()
        dates, place = np.unique(-listed.flatten().to_numpy(), return_inverse=True)
        series = np.repeat(np.arange(len(names)), listed.value_lengths().to_numpy())
        x, there = np.zeros((len(dates), len(names))), np.zeros((len(dates), len(names)), bool)
        x[place, series], there[place, series] = table["x"].combine_chunks().flatten().to_numpy(), True
        low, high = table["row"][0].as_py(), table["col"][0].as_py()
        found, rows = [], 0
        for one in np.flatnonzero(group == low):
            others = np.arange(one + 1, len(names)) if low == high else np.flatnonzero(group == high)
            for other, n, cov, var_one, var_other in _window_moments(x, there, one, others, lookback, days):
                keep = n >= least
                if least_correlation is not None:
                    keep &= ~(cov < (least_correlation - 1e-9) * np.sqrt(var_one * var_other))
                first = one < other
                columns = (
                    np.minimum(one, other), np.maximum(one, other), n, cov,
                    np.where(first, var_one, var_other), np.where(first, var_other, var_one),
                )
                found.append([c[keep] for c in columns])
                rows += int(keep.sum())
            if rows >= ROWS_AT_ONCE:
                yield pairs(names, found)
                found, rows = [], 0
        if rows:
            yield pairs(names, found)

    def pairs(names: pa.Array, found: list[list[np.ndarray]]) -> pa.RecordBatch:
        a, b, *moments = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), *map(pa.array, moments)], columns_out)

    columns_out = ["asset_a", "asset_b", "observations", "cov", "var_x", "var_y"]
    group, other = F.pmod(F.xxhash64("asset"), F.lit(width)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    dealt = return_series(returns).select("asset", "days", "x", group.alias("group"), other.alias("other"))
    tiles = dealt.select("asset", "days", "x", "group", F.least("group", "other").alias("row"), F.greatest("group", "other").alias("col"))
    return tiles.repartition(width * (width + 1) // 2, "row", "col").groupBy("row", "col").applyInArrow(
        meet, "asset_a string, asset_b string, observations long, cov double, var_x double, var_y double"
    )


def clamp_unit(c: Column) -> Column:
    """Keep a coefficient inside [-1, 1] against last-bit rounding; NULL stays NULL."""
    return F.when(c.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def pearson(cov: Column, var_x: Column, var_y: Column) -> Column:
    """cov / sqrt(var_x * var_y); NULL when the denominator is 0 or NULL."""
    return clamp_unit(F.try_divide(cov, F.sqrt(var_x * var_y)))


def beta(cov: Column, var_x: Column) -> Column:
    """cov / var_x: the slope of y on x; NULL when var_x is 0 or NULL."""
    return F.try_divide(cov, var_x)


def rolling_pearson(paired: DataFrame, pair_keys, window: int) -> DataFrame:
    """Correlation over the trailing ``window`` shared dates ending at each date.

    Columns: ``*pair_keys, date, correlation, observations``.
    """
    w = (
        Window.partitionBy(*pair_keys)
        .orderBy("date")
        .rowsBetween(-(int(window) - 1), Window.currentRow)
    )
    return paired.select(
        *pair_keys,
        "date",
        pearson(
            F.covar_pop("x", "y").over(w), F.var_pop("x").over(w), F.var_pop("y").over(w)
        ).alias("correlation"),
        F.count("x").over(w).cast("int").alias("observations"),
    )


def mirror(stats: DataFrame, a: str, b: str) -> DataFrame:
    """Add the (b, a) row for every (a, b) row of a symmetric statistic."""
    both = F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")), F.struct(F.col(b).alias("a"), F.col(a).alias("b")))
    return stats.withColumn("_pair", F.explode(both)).withColumns({a: F.col("_pair.a"), b: F.col("_pair.b")}).drop("_pair")

"""Calendar work: aligning series on an anchor's days and finding gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def anchor_calendar(daily: DataFrame, anchor: str, key: str = "asset"):
    """The anchor's dates as one sorted array Column (a scalar subquery).

    The array holds at most one element per calendar day of the anchor's
    history (about 365 a year), whatever the number of ticks or assets, so it
    is safe to evaluate once and ship to every task.
    """
    days = daily.where(F.col(key) == F.lit(anchor)).select("date").distinct()
    return days.agg(F.sort_array(F.collect_list("date")).alias("days")).scalar()


def align_to_anchor(
    daily: DataFrame, anchor: str, columns, key: str = "asset", keys: DataFrame | None = None
) -> DataFrame:
    """Every series of ``daily`` on the anchor's dates, NULL where it has no row.

    One row per anchor date and series key; dates the anchor lacks are
    absent and an anchor without rows gives no rows.  ``keys`` (one column
    ``key``) names the series to align; by default every series of
    ``daily``.  The grid is made by exploding the anchor calendar per
    series, then left-joined on (key, date), so both the grid and the join
    are spread over all tasks.
    """
    calendar = anchor_calendar(daily, anchor, key)
    series = keys if keys is not None else daily.select(key).distinct()
    # Spread the (few) keys over the shuffle partitions so the grid of
    # keys x anchor days is generated by many tasks, not one.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = series.repartition(tasks, key).select(key, F.explode(calendar).alias("date"))
    values = daily.select(key, "date", *columns)
    return grid.join(values, [key, "date"], "left")


def day_gaps(days: DataFrame, key: str = "asset") -> DataFrame:
    """Maximal runs of missing calendar days between each key's present days.

    ``days`` has one row per key and present date.  Columns: key, gap_start,
    gap_end, missing_days.
    """
    w = Window.partitionBy(key).orderBy("date")
    stepped = days.withColumn("_prev", F.lag("date").over(w))
    gaps = stepped.where(F.datediff("date", "_prev") > 1)
    return gaps.select(
        key,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("int").alias("missing_days"),
    )

"""Positional picks on ordered series: last row, nth row, trailing rows.

Windows here always run on reduced (daily or per-payload) rows, never on raw
ticks, so a window partition holds at most one row per day of one series.
Literal row limits let Catalyst plan a ``WindowGroupLimit`` that trims each
partition before the full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_row(df: DataFrame, keys, order: str, columns) -> DataFrame:
    """Whole row with the greatest ``order`` per ``keys``, NULL values kept."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(order, *columns), F.col(order)).alias("_r"))
        .select(*keys, "_r.*")
    )


def trailing_rows(df: DataFrame, keys, order: str, n: int, name: str = "rows_from_end") -> DataFrame:
    """The ``n`` rows with the greatest ``order`` per ``keys``; ``name`` is 1 for the last."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= F.lit(n)).withColumn(name, F.col(name).cast("int"))


def values_at(df: DataFrame, keys, order: str, positions) -> DataFrame:
    """Rows at zero-based ``positions`` of each ordered series; negatives count from the end.

    Positions beyond a series give no row.  Adds an int column ``position``
    holding the requested position.
    """
    forward = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    whole = Window.partitionBy(*keys)
    ranked = df.withColumn("_fwd", F.row_number().over(forward) - 1).withColumn(
        "_bwd", F.col("_fwd") - F.count(F.lit(1)).over(whole)
    )
    distinct = list(dict.fromkeys(int(p) for p in positions))
    wanted = F.array(*[F.lit(p) for p in distinct])
    matched = ranked.withColumn(
        "position",
        F.explode(
            F.filter(wanted, lambda p: (p == F.col("_fwd")) | (p == F.col("_bwd")))
        ),
    )
    return matched.drop("_fwd", "_bwd").withColumn("position", F.col("position").cast("int"))

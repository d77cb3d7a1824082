"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.tables import universe_members


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` and return the stored rows.

    Used where a job both publishes a result and hands it on, so the plan
    runs once and later steps read the stored table.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def universe_list(spark: SparkSession, folder: str, universe: str) -> list[str]:
    """A configured universe's members in position order (driver-side configuration).

    Universes are short, fixed lists; they serve as pivot column lists.
    """
    rows = universe_members(spark, folder, universe).orderBy("position", "asset").collect()
    seen: list[str] = []
    for row in rows:
        if row.asset not in seen:
            seen.append(row.asset)
    return seen

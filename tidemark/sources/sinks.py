"""Publishing dashboard pages and refresh stamps.

A page is a small presentation table (metrics by asset, one row per date,
a square matrix) written as one header-bearing CSV.  A bundle is a named set
of pages written together; its one-row ``last_updated`` stamp is written
last, so a reader that sees the stamp knows every page of the bundle is
complete.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import path_exists

STAMP_COLUMN = "last_updated"


def publish_page(page: DataFrame, path: str, index_label: str | None = None) -> None:
    """Write a page as one CSV file with a header, replacing the previous one.

    Pages are bounded by design (a few metrics by a configured universe, or
    one row per day), so a single output file is what a dashboard reads.
    ``index_label`` renames the first column, e.g. to the empty header of an
    unnamed index column.
    """
    if index_label is not None:
        page = page.withColumnRenamed(page.columns[0], index_label)
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    if len({c.lower() for c in page.columns}) < len(page.columns):  # Spark writes no such header
        places = [f"c{k}" for k in range(len(page.columns))]
        header = page.sparkSession.createDataFrame([tuple(page.columns)], ", ".join(f"{c} string" for c in places))
        page = header.unionByName(page.toDF(*places).select(*(F.col(c).cast("string") for c in places)))
        exact["header"] = False
    page.coalesce(1).write.mode("overwrite").options(**exact).csv(path)


def stamp(spark: SparkSession, as_of: datetime | None = None) -> DataFrame:
    """One-row refresh stamp; ``as_of`` fixes it for repeatable runs."""
    value = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return spark.range(1).select(value.alias(STAMP_COLUMN))


def _write_stamp(row: DataFrame, path: str) -> None:
    row.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def publish_bundle(
    spark: SparkSession, pages: dict[str, DataFrame], root: str, as_of: datetime | None = None
) -> DataFrame:
    """Publish each page under ``root/<name>``, then the stamp under ``root/last_updated``.

    The stamp of an earlier refresh is emptied first, so a refresh that stops
    halfway leaves no stamp beside its pages.  Returns a manifest: one row per
    written table with its path.
    """
    written = []
    stamp_path = f"{root}/{STAMP_COLUMN}"
    if path_exists(spark, stamp_path):
        _write_stamp(stamp(spark, as_of).limit(0), stamp_path)
    for name, page in pages.items():
        path = f"{root}/{name}"
        publish_page(page, path)
        written.append((name, path))
    _write_stamp(stamp(spark, as_of), stamp_path)
    written.append((STAMP_COLUMN, stamp_path))
    return spark.createDataFrame(written, "page string, path string")

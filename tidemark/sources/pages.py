"""Reading published pages back.

A page is one CSV file whose header can hold any asset id.  Spark alters header
names that are equal but for their case, so the header is read as a line of its
own and the cells are bound by their place.  Lines and columns keep their order:
an entry's position is that of its line or column on the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL = {"multiLine": True, "inferSchema": False}


def read_page(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The exact header of a page, and its lines: ``line`` (from 0) and the texts ``c0, c1, ...``; empty cells are NULL."""
    top = spark.read.options(header=False, **CELL).csv(path).first()
    names = [x or "" for x in top] if top else []
    kinds = ", ".join(f"c{k} string" for k in range(len(names))) or "c0 string"
    lines = spark.read.schema(kinds).options(header=True, **CELL).csv(path)
    return names, lines.withColumn("line", F.monotonically_increasing_id().cast("int"))  # a page is one file, read by one task


def page_cells(spark: SparkSession, path: str, label: int = 0) -> DataFrame:
    """A page's numbers, one row each: ``line, label, position, header, value``.

    ``label`` is the place of the column that names the lines (negative from the
    end); positions count the others.
    """
    names, lines = read_page(spark, path)
    label %= max(len(names), 1)
    others = [k for k in range(len(names)) if k != label]
    cells = [
        F.struct(F.lit(n).alias("position"), F.lit(names[k]).alias("header"), F.col(f"c{k}").try_cast("double").alias("value"))
        for n, k in enumerate(others)
    ]
    kind = "array<struct<position: int, header: string, value: double>>"
    rows = lines.select("line", F.col(f"c{label}").alias("label"), F.explode(F.array(*cells).cast(kind)).alias("cell"))
    return rows.select("line", "label", "cell.*")


def read_row_page(spark: SparkSession, path: str, source: str) -> DataFrame:
    """A page with series as lines: ``source, series, position, label, value``."""
    return page_cells(spark, path).select(
        F.lit(source).alias("source"), F.col("label").alias("series"), "position", F.col("header").alias("label"), "value"
    )


def read_column_page(
    spark: SparkSession, path: str, source: str, label_column: str, order_column: str | None = None
) -> DataFrame:
    """A page with series as columns and entries as lines: ``source, series, position, label, value``.

    ``label_column`` labels the entries.  They are numbered from zero in the order
    of the page, or in that of the numbers in ``order_column``, which is no series
    then (ties: by label).  An empty name stands for the first, unnamed column.
    """
    names, _ = read_page(spark, path)
    cells = page_cells(spark, path, names.index(label_column))
    position = F.col("line")
    if order_column is not None:
        order = cells.where(F.col("header") == order_column).select("line", F.col("value").alias("_order"), "label")
        order = order.select("line", (F.row_number().over(Window.orderBy("_order", "label")) - 1).alias("_place"))  # a page's lines
        cells, position = cells.where(F.col("header") != order_column).join(order, "line"), F.col("_place")
    return cells.select(
        F.lit(source).alias("source"), F.col("header").alias("series"), position.cast("int").alias("position"), "label", "value"
    )

"""The stored document tables, and the identity of their rows.

Ids can repeat or be missing, so rows are told apart by a key of id and text.
Rows that agree in both share a key; every decision about one holds for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = "_row_key"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_key(id_column: str = "doc_id", text_column: str = "text"):
    """64 bits of id and text; a missing text counts as an empty one."""
    return F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``kept``, one row for each key."""
    key = free_name(docs, ROW_KEY)
    keyed = docs.withColumn(key, row_key())
    return keyed.join(kept.select(F.col(ROW_KEY).alias(key)), key, "left_semi").dropDuplicates([key]).drop(key)


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``dropped``."""
    key = free_name(docs, ROW_KEY)
    keyed = docs.withColumn(key, row_key())
    return keyed.join(dropped.select(F.col(ROW_KEY).alias(key)), key, "left_anti").drop(key)

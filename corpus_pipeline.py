"""Clean a corpus for training, stage by stage, and encode what is left.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps
with their columns as they were, whatever their names; the last one adds token ids.
Missing and empty texts are equal: one of them stays, as clean as any other.  ``run`` stores
the result of every stage as Parquet and reads it again for the next one, so a
lost executor costs one stage at most.  Labels and benchmark items come from
``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import encode_documents, read_vocabulary
from tidemark.llm.contamination import without_leaks
from tidemark.llm.corpus import free_name, read_corpus
from tidemark.llm.exact_copies import without_copies
from tidemark.llm.near_copies import without_near_copies
from tidemark.llm.toxicity import without_toxic
from tidemark.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; one without text isn't toxic unless the labels say so."""
    return without_toxic(docs, read_corpus(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts, the one with the largest id; all missing and empty ones are a group."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near copies, the one with the smallest id; texts without words have none."""
    return without_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items; those without text hold none."""
    return without_leaks(docs, read_corpus(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, none without text, and whether they decode to its text again.

    The columns ``token_ids`` and ``intact`` take the place of ``text``, and of any with their names.
    """
    decoded = free_name(docs, "decoded")
    coded = encode_documents(docs, read_vocabulary(), decoded_column=decoded)
    intact = F.col(decoded) == F.coalesce("text", F.lit(""))
    return coded.withColumn("intact", intact).drop(decoded, "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("byte pairs", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the encoded documents."""
    docs, out = read_corpus(spark, folder), run_dir(spark, "corpus")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{out}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

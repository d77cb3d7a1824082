"""Exact copies, found by sorting the texts themselves.

Sampled splitters deal the rows to ranges of normalised text, each range is
sorted (on disk where memory is short), and neighbours are compared in full.
The sort key starts with a short lead and a hash of the text, so most
comparisons end early, and goes on with the id, so a text with very many
copies spreads over several ranges.  A run of copies at the edge of a range
may go on in the next one; those runs, two a range at most, are put together
afterwards.

Texts are equal when they are identical after lower-casing A-Z.  The copy with
the largest id stays (of rows with the same id and text, one).  A missing text
equals an empty one; a missing id is the smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import ROW_KEY, keep_rows, read_corpus, row_key
from tidemark.session import shared_dir

NO_ID = np.iinfo(np.int64).min
FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("keep_id", pa.int64()),
        ("group_size", pa.int64()),
        ("kept", pa.bool_()),
        ("text_sha256", pa.string()),
        (ROW_KEY, pa.int64()),
        ("part", pa.int32()),
        ("edge", pa.bool_()),
    ]
)


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.ascii_lower(pc.fill_null(batch["text"], ""))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch[ROW_KEY], text], ["doc_id", ROW_KEY, "text"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted neighbours; every run of equal texts becomes known when it ends."""
    part = TaskContext.get().partitionId()
    ids, keys, text, first = [], [], None, True

    def told(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, digests: list[str], edge: bool) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(ids)))
        top = np.zeros(len(ids), bool)
        top[starts] = True
        keep = np.repeat(ids[starts], sizes)
        columns = [
            pa.array(ids, mask=ids == NO_ID),
            pa.array(keep, mask=keep == NO_ID),
            pa.array(np.repeat(sizes, sizes)),
            pa.array(top),
            pa.array(digests).take(pa.array(np.repeat(np.arange(len(starts)), sizes))),
            pa.array(keys),
            pa.array(np.full(len(ids), part, np.int32)),
            pa.array(np.full(len(ids), edge)),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=FOUND)

    def digest(text: pa.Scalar) -> str:
        return hashlib.sha256(text.as_buffer()).hexdigest()

    def open_run(edge: bool) -> pa.RecordBatch:
        return told(np.concatenate(ids), np.concatenate(keys), np.zeros(1, np.int64), [digest(text)], edge)

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["text"]
        new_ids = pc.fill_null(batch["doc_id"], NO_ID).to_numpy(zero_copy_only=False)
        new_keys = batch[ROW_KEY].to_numpy(zero_copy_only=False)
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, differs))
        head = starts[1] if len(starts) > 1 else len(texts)
        if text is not None and text == texts[0]:
            ids.append(new_ids[:head])
            keys.append(new_keys[:head])
            starts = starts[1:]
        if not len(starts):
            continue
        if text is not None:
            yield open_run(first)
            first = False
        elif len(starts) > 1:  # the first run of all
            yield told(new_ids[:head], new_keys[:head], np.zeros(1, np.int64), [digest(texts[0])], True)
            first, starts = False, starts[1:]
        last = starts[-1]
        if len(starts) > 1:
            low = starts[0]
            yield told(new_ids[low:last], new_keys[low:last], starts[:-1] - low, [digest(texts[int(i)]) for i in starts[:-1]], False)
        ids, keys, text = [new_ids[last:]], [new_keys[last:]], texts[int(last)]
    if text is not None:
        yield open_run(True)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each document: its group of equal texts and whether it stays.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256`` and the row key.
    """
    shared_dir(docs.sparkSession)
    lowered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias(ROW_KEY), "text").mapInArrow(
        _normalise, f"doc_id long, {ROW_KEY} long, text string"
    )
    lead, mark, newest = F.substring("text", 1, 16), F.xxhash64("text"), F.col("doc_id").desc_nulls_last()
    ordered = (
        lowered.withColumns({"lead": lead, "mark": mark})
        .repartitionByRange("lead", "mark", newest)
        .sortWithinPartitions("lead", "mark", "text", newest)
        .select("doc_id", ROW_KEY, "text")
    )
    kinds = f"doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, {ROW_KEY} long, part int, edge boolean"
    found = ordered.mapInArrow(_runs, kinds).checkpoint()
    edges = (  # two rows for each range at most
        found.where("edge AND kept")
        .groupBy("text_sha256")
        .agg(F.max("keep_id").alias("top"), F.sum("group_size").alias("size"), F.min("part").alias("home"))
    )
    return found.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("keep_id")).otherwise(F.col("top")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce(F.col("part") == F.col("home"), F.lit(True))).alias("kept"),
        "text_sha256",
        ROW_KEY,
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one copy of each text left; columns stay as they are."""
    return keep_rows(docs, exact_copies(docs).where("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all stored documents."""
    return exact_copies(read_corpus(spark, folder)).drop(ROW_KEY)

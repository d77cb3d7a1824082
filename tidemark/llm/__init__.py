"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents (or pages) and a job
function of ``(spark, folder)`` that applies it to the stored table.  Operators
expect the columns they name (``doc_id``, ``text``) and ignore all others.
"""

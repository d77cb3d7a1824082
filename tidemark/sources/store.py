"""Partitioned history tables on shared storage that survive a stop at any moment.

A stored history never changes in place.  Every write puts its partitions (an
asset, or an asset's year) into a new folder beside the older ones.  The last
step is a small record that names, for every partition of the table, the folder
that holds it now; readers go by the newest complete record.  A write that stops
before its record has changed nothing, and running it again gives the table it
would have given.

* ``replace_history`` replaces whole partitions, also by nothing;
* ``upsert`` merges rows into the touched partitions and keeps the row with the
  greatest version of each key;
* ``replace_keys`` merges rows that replace the stored ones with the same keys.

A table has one writer at a time.  Folders that no record names any more are
left to the storage's retention rules, but for those a streaming run made itself.
Rows are range partitioned on (partition columns, time) before writing, so a hot
asset is spread over several write tasks.

``replace_partitions`` writes plain partition folders in place, for exports that
others read as files and that can be made again at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Folder and column name of a write.
WRITE = "write_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _writer(df: DataFrame, partition_cols, sort_cols):
    parts = _as_list(partition_cols)
    order = [*parts, *sort_cols]
    laid_out = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    return laid_out.write.partitionBy(*parts)


def replace_partitions(
    df: DataFrame, path: str, partition_cols, sort_cols, fmt: str = "parquet", **options
) -> None:
    """Write ``df`` as plain files partitioned by ``partition_cols``, replacing only the partitions it has rows for."""
    writer = _writer(df, partition_cols, sort_cols).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.format(fmt).save(path)


def _same(a: DataFrame, b: DataFrame, columns):
    """Equality on ``columns``, missing values included."""
    condition = F.lit(True)
    for c in columns:
        condition &= a[c].eqNullSafe(b[c])
    return condition


def _record(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete record: the partition columns and the folder of each partition."""
    snapshots = _list_snapshots(spark, f"{path}/commits")
    return spark.read.parquet(snapshots[-1][2]) if snapshots else None


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the stored history at ``path`` with a declared schema; none if nothing was committed yet."""
    record = _record(spark, path)
    folders = [r[0] for r in record.select(WRITE).distinct().collect()] if record else []  # writes still in use
    if not folders:
        return spark.createDataFrame([], schema)
    names = [f"{path}/data/{WRITE}={x}" for x in folders]
    rows = spark.read.schema(f"{schema}, {WRITE} string").option("basePath", f"{path}/data").parquet(*names)
    return rows.join(record, _same(rows, record, record.columns), "left_semi").select(*StructType.fromDDL(schema).names)


def replace_history(
    rows: DataFrame, path: str, partition_cols, sort_cols, replaced: DataFrame | None = None, made: list[str] | None = None
) -> None:
    """Commit ``rows`` as the new content of their partitions.

    Partitions in ``replaced`` that have no rows are emptied; all others stay.  A
    run that lists its writes in ``made`` removes those it has superseded itself.
    """
    spark, parts, write = rows.sparkSession, _as_list(partition_cols), uuid.uuid4().hex
    before = _record(spark, path)
    folder = f"{path}/data/{WRITE}={write}"
    _writer(rows, parts, sort_cols).parquet(folder)
    now = spark.read.schema(rows.schema).parquet(folder).select(*parts).distinct().withColumn(WRITE, F.lit(write))
    if before is not None:
        gone = now.select(*parts) if replaced is None else now.select(*parts).unionByName(replaced.select(*parts))
        now = before.join(gone, _same(before, gone, parts), "left_anti").unionByName(now)
    versions = _list_snapshots(spark, f"{path}/commits")
    record = commit_snapshot(now.coalesce(1), f"{path}/commits", versions[-1][0] + 1 if versions else 0)
    if made is not None:
        made.append(write)
        used = {r[0] for r in spark.read.parquet(record).select(WRITE).distinct().collect()}
        for old in [x for x in made if x not in used]:
            made.remove(old)
            remove_own(spark, f"{path}/data/{WRITE}={old}")


def _touched(spark: SparkSession, new_rows: DataFrame, path: str, schema: str, partition_cols) -> DataFrame:
    """The stored rows of the partitions that ``new_rows`` has rows for."""
    stored = read_partitioned(spark, path, schema).select(*new_rows.columns)
    touched = new_rows.select(*_as_list(partition_cols)).distinct()
    return stored.join(touched, _same(stored, touched, touched.columns), "left_semi")


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    schema: str,
    keys,
    version,
    partition_cols,
    sort_cols,
    made: list[str] | None = None,
) -> None:
    """Merge ``new_rows`` into the stored history at ``path``.

    Per ``keys`` the row with the greatest ``version`` (a column name or a
    Column over the table's columns) wins, whether stored or new.  Only the
    partitions that ``new_rows`` touches are read and rewritten.
    """
    from tidemark.operators.history import latest_version

    columns = list(new_rows.columns)
    merged = new_rows
    if _record(spark, path) is not None:
        merged = _touched(spark, new_rows, path, schema, partition_cols).unionByName(new_rows)
    order = F.col(version) if isinstance(version, str) else version
    value_cols = [c for c in columns if c not in keys]
    resolved = latest_version(merged, keys, order, value_cols).select(*columns)
    # Range partitioning samples the rows once more before writing.
    replace_history(resolved.checkpoint(eager=True), path, partition_cols, sort_cols, made=made)


def replace_keys(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    schema: str,
    keys,
    partition_cols,
    sort_cols,
    made: list[str] | None = None,
) -> None:
    """Merge ``new_rows`` so that their keys replace the stored rows with the same keys.

    Used by streaming sinks whose incoming rows are already the latest
    value of each changed key (a stateful aggregate in update mode).
    """
    merged = new_rows
    if _record(spark, path) is not None:
        kept = _touched(spark, new_rows, path, schema, partition_cols).join(new_rows.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(new_rows)
    replace_history(merged.checkpoint(eager=True), path, partition_cols, sort_cols, made=made)


SNAPSHOT_PREFIX = "v="


def _list_snapshots(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX) and fs.exists(done):
            version = int(name[len(SNAPSHOT_PREFIX):].split("-", 1)[0])
            found.append((version, status.getModificationTime(), status.getPath().toString()))
    return sorted(found)


def latest_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed snapshot under ``root`` (empty with ``schema`` if none).

    A snapshot is committed once Spark's writer has written its success
    marker, so a run stopped mid-write is never read.
    """
    snapshots = _list_snapshots(spark, root)
    if not snapshots:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshots[-1][2])


def commit_snapshot(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as snapshot ``version`` into a fresh folder and return its path.

    Nothing is overwritten: a replayed version gets its own folder; the
    newest folder of the highest version wins, and replays of a
    deterministic step are equal.
    """
    path = f"{root}/{SNAPSHOT_PREFIX}{version:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run.

    Only for paths the job made itself (staging folders, superseded
    snapshots); never for paths that came from arguments or settings.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)

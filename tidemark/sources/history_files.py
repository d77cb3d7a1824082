"""Per-asset history files: CSV sets with a header, one per asset or symbol.

Writing uses Hive-style partition folders (``asset=<id>``) with dynamic
partition overwrite, so a run that writes some assets leaves every other
asset's files untouched.

Reading scans many files in one distributed read.  CSV columns bind by
position, so every file's header is checked first: files are listed through
the ``binaryFile`` source without reading their contents, the first line of
each is read inside the tasks, and then each distinct header layout is
scanned once with a schema in that layout's order.  Files whose header does
not name exactly the declared columns are rejected whole, never read by
position.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import replace_partitions

COIN_FILE_COLUMNS = {
    "unix": "bigint",
    "price(usd)": "double",
    "market_cap(usd)": "double",
    "volume(usd)": "double",
    "utc": "string",
}
STOCK_FILE_COLUMNS = {
    "date": "date",
    "close": "double",
    "open": "double",
    "high": "double",
    "low": "double",
    "adj_close": "double",
    "volume": "bigint",
}


def write_coin_history(history: DataFrame, path: str) -> None:
    """Write ``asset, unix_ms, price, market_cap, volume, utc`` as per-asset CSV folders.

    Only the assets present in ``history`` are replaced.
    """
    renamed = history.select(
        "asset",
        F.col("unix_ms").alias("unix"),
        F.col("price").alias("price(usd)"),
        F.col("market_cap").alias("market_cap(usd)"),
        F.col("volume").alias("volume(usd)"),
        "utc",
    )
    replace_partitions(renamed, path, "asset", ["unix"], fmt="csv", header=True)


def read_written_coin_history(spark: SparkSession, path: str) -> DataFrame:
    """Read per-asset CSV folders written by ``write_coin_history``."""
    schema = ", ".join(f"`{c}` {t}" for c, t in COIN_FILE_COLUMNS.items()) + ", asset string"
    stored = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
    return stored.select(
        "asset",
        "unix",
        F.col("`price(usd)`").alias("price"),
        F.col("`market_cap(usd)`").alias("market_cap"),
        F.col("`volume(usd)`").alias("volume"),
        "utc",
    )


def _first_line(path: str) -> str | None:
    """First line of a file on any file system Arrow supports.

    Listed paths are literal (not URI-escaped), so the file system is
    resolved from scheme and authority only and the path is used as is.
    """
    from urllib.parse import urlsplit

    import pyarrow.fs as pafs

    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        fs, inner = pafs.LocalFileSystem(), parts.path
    else:
        fs, _ = pafs.FileSystem.from_uri(f"{parts.scheme}://{parts.netloc}/")
        inner = f"{parts.netloc}{parts.path}" if parts.scheme in ("s3", "s3a", "gs") else parts.path
    with fs.open_input_stream(inner) as stream:
        head = b""
        while b"\n" not in head:
            chunk = stream.read(4096)
            if not chunk:
                break
            head += chunk
    if not head:
        return None
    line = head.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8", errors="replace")
    return line


def file_headers(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``path, header`` of every file matching ``pattern`` in ``folder``.

    The header is the first line parsed as CSV and re-joined with ``\\x1f``
    so names containing commas or quotes stay intact.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )

    def read_headers(batches):
        for batch in batches:
            headers = []
            for p in batch["path"]:
                line = _first_line(p)
                cells = next(csv.reader(io.StringIO(line))) if line else []
                headers.append("\x1f".join(cells))
            yield pd.DataFrame({"path": batch["path"], "header": headers})

    return files.mapInPandas(read_headers, "path string, header string")


def percent_decode(c):
    """Undo percent-encoding only; a literal ``+`` stays ``+`` (unlike form decoding)."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def _read_layouts(spark: SparkSession, layouts: dict[tuple, list[str]], types: dict[str, str]) -> DataFrame | None:
    """Scan each header layout once with a schema in its own column order."""
    frames = []
    for columns, paths in layouts.items():
        schema = ", ".join(f"`{c}` {types[c]}" for c in columns)
        frame = (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .csv(paths)
            .withColumn("_file", F.col("_metadata.file_name"))
        )
        frames.append(frame.select(*[F.col(f"`{c}`") for c in types], "_file"))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_history_files(
    spark: SparkSession, folder: str, prefix: str, types: dict[str, str], key: str,
    any_order: bool,
) -> tuple[DataFrame, DataFrame]:
    """Read ``<prefix><encoded key>.csv`` files; return (rows, rejected files).

    With ``any_order`` a header may list the declared columns in any order;
    otherwise it must list them in the declared order.  The key is the
    percent-decoded file name suffix (Spark reports file names URI-escaped,
    so the name is decoded once to the literal name first).  Only the list of header layouts and
    their file paths reaches the driver, never file contents.
    """
    headers = file_headers(spark, folder, f"{prefix}*.csv")
    wanted = list(types)
    layouts: dict[tuple, list[str]] = {}
    rejected = []
    for row in headers.collect():
        cols = tuple(row.header.split("\x1f")) if row.header else ()
        ok = sorted(cols) == sorted(wanted) if any_order else list(cols) == wanted
        if ok:
            layouts.setdefault(cols, []).append(row.path)
        else:
            rejected.append((row.path, row.header))
    rows = _read_layouts(spark, layouts, types)
    if rows is None:
        rows = spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in types.items()) + ", _file string")
    literal = percent_decode(F.col("_file"))
    name = F.regexp_extract(literal, rf"^{prefix}(.*)\.csv$", 1)
    rows = rows.withColumn(key, percent_decode(name)).drop("_file")
    bad = spark.createDataFrame(rejected, "path string, header string")
    return rows, bad


def read_coin_history_files(spark: SparkSession, folder: str, prefix: str = "coin_history_24h_"):
    """Coin history CSVs to ``asset, unix_ms, price, market_cap, volume, utc``, plus rejected files."""
    rows, bad = read_history_files(spark, folder, prefix, COIN_FILE_COLUMNS, "asset", any_order=False)
    return rows.select(
        "asset",
        F.col("unix").alias("unix_ms"),
        F.col("`price(usd)`").alias("price"),
        F.col("`market_cap(usd)`").alias("market_cap"),
        F.col("`volume(usd)`").alias("volume"),
        "utc",
    ), bad


def read_stock_history_files(spark: SparkSession, folder: str, prefix: str = "stock_history_24h_"):
    """Stock history CSVs whose column order varies, bound by header name; plus rejected files."""
    rows, bad = read_history_files(spark, folder, prefix, STOCK_FILE_COLUMNS, "symbol", any_order=True)
    return rows.select("symbol", *STOCK_FILE_COLUMNS), bad

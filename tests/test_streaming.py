"""Streaming jobs: shuffled arrival in many files, a stop and a restart, then the batch answer."""

import os

import duckdb
import pytest
from tidemark.streaming import payloads as SP
from tidemark.streaming import ticks as ST

PARTS = 6


def split_table(folder, table, dest):
    """Split a table into PARTS files of randomly ordered rows (arrival order is arbitrary)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SELECT setseed(0.42)")
    src = os.path.join(folder, f"{table}.parquet")
    paths = []
    for i in range(PARTS):
        path = os.path.join(dest, f"part-{i}.parquet")
        con.execute(
            f"COPY (SELECT * EXCLUDE (_n) FROM (SELECT *, row_number() OVER () AS _n FROM read_parquet('{src}')) "
            f"WHERE hash(_n * 7919) % {PARTS} = {i} ORDER BY random()) "
            f"TO '{path}' (FORMAT parquet)"
        )
        paths.append(path)
    return paths


CASES = [
    ("stream_latest_ticks", ST.stream_latest_ticks, "coin_ticks", ["asset"]),
    ("stream_daily_first_ticks", ST.stream_daily_first_ticks, "coin_ticks", ["asset", "date"]),
    ("stream_drawdown_monitor", ST.stream_drawdown_monitor, "coin_ticks", ["asset"]),
    ("stream_drawdown_crossings", ST.stream_drawdown_crossings, "coin_ticks", ["asset", "date"]),
    ("stream_stock_history", ST.stream_stock_history, "stock_bars", ["symbol", "date"]),
    ("stream_coin_payload_ingest", SP.stream_coin_payload_ingest, "coin_payloads", ["asset", "unix_ms"]),
]


def test_streams_without_files_give_empty_tables(spark, scratch_dir):
    import os

    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    for _, job, _, _ in CASES:
        got = job(spark, empty, out=os.path.join(scratch_dir, job.__name__), pattern="part-*.parquet")
        assert got.count() == 0

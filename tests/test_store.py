"""Stored histories when a write stops before its record; all rows are made up for the tests."""

import datetime as dt
import os

import pytest

from tidemark.plans.history import coin_history_current
from tidemark.plans.ingest import ingest_coin_payloads
from tidemark.sources import store
from tidemark.streaming.ticks import stream_latest_ticks

ROWS = "asset string, at long, value double, version long"
PAYLOADS = "fetch_id long, asset string, requested_at timestamp, http_status int, body string"
TICKS = "asset string, unix_ms long, price double, market_cap double, volume double, utc string, fetched_at timestamp"


class Stopped(Exception):
    pass


@pytest.fixture()
def stop(monkeypatch):
    """Stop the next write after its data, right before its record."""

    def at_record(df, root, version):
        monkeypatch.undo()
        raise Stopped

    return lambda: monkeypatch.setattr(store, "commit_snapshot", at_record)


def rows(spark, path, schema=ROWS):
    return sorted(map(tuple, store.read_partitioned(spark, path, schema).collect()), key=str)


def test_partitions_are_replaced_emptied_or_kept(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    assert rows(spark, path) == []
    first = [("a", 1, 1.0, 1), ("a", 2, None, 1), ("b", 1, 5.0, 1), ("7", 1, 7.0, 1), (None, 1, 8.0, 1)]
    store.replace_history(spark.createDataFrame(first, ROWS), path, "asset", ["at"])
    assert rows(spark, path) == sorted(first, key=str)
    keys = spark.createDataFrame([("b",), (None,), ("never stored",)], "asset string")
    store.replace_history(spark.createDataFrame([("a", 3, 3.0, 2)], ROWS), path, "asset", ["at"], replaced=keys)
    assert rows(spark, path) == sorted([("7", 1, 7.0, 1), ("a", 3, 3.0, 2)], key=str)
    store.replace_history(spark.createDataFrame([], ROWS), path, "asset", ["at"], replaced=spark.createDataFrame([("a",), ("7",)], "asset string"))
    assert rows(spark, path) == []


def test_a_stopped_upsert_changes_nothing_until_it_is_run_again(spark, scratch_dir, stop):
    path = os.path.join(scratch_dir, "store")

    def merge(new):
        store.upsert(spark, spark.createDataFrame(new, ROWS), path, ROWS, ["asset", "at"], "version", "asset", ["at"])

    before = [("a", 1, 1.0, 1), ("a", 2, 2.0, 1), ("b", 1, 5.0, 1)]
    merge(before)
    stop()
    with pytest.raises(Stopped):
        merge([("a", 2, 9.0, 2)])
    assert rows(spark, path) == before
    merge([("a", 2, 9.0, 2)])
    assert rows(spark, path) == [("a", 1, 1.0, 1), ("a", 2, 9.0, 2), ("b", 1, 5.0, 1)]


def test_a_stopped_ingest_keeps_the_old_history(spark, scratch_dir, stop):
    def folder(n, array):
        body = f'{{"prices": {array}, "market_caps": {array}, "total_volumes": {array}}}'
        made = [(n, asset, dt.datetime(2024, 1, 1 + n), 200, body) for asset in "ab"]
        spark.createDataFrame(made, PAYLOADS).write.parquet(f"{scratch_dir}/{n}/coin_payloads.parquet")
        return f"{scratch_dir}/{n}"

    out = f"{scratch_dir}/out"
    old = rows_of(ingest_coin_payloads(spark, folder(0, "[[1000, 1.5], [2000, 2.5]]"), out=out))
    later = folder(1, "[[3000, 3.5]]")
    stop()
    with pytest.raises(Stopped):
        ingest_coin_payloads(spark, later, out=out)
    kept = store.read_partitioned(spark, f"{out}/history", "asset string, unix_ms long, price double")
    assert rows_of(kept) == old == [("a", 1000, 1.5), ("a", 2000, 2.5), ("b", 1000, 1.5), ("b", 2000, 2.5)]
    assert rows_of(ingest_coin_payloads(spark, later, out=out)) == [("a", 3000, 3.5), ("b", 3000, 3.5)]


def rows_of(history):
    return sorted((r.asset, r.unix_ms, r.price) for r in history.collect())


def test_a_stopped_stream_goes_on_without_loss(spark, scratch_dir, stop):
    """The batch that was stopped is replayed; rows of earlier batches stay."""
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)

    def arrive(n, *made):
        ticks = [(asset, ms, price, None, None, "", dt.datetime(2024, 1, 1)) for asset, ms, price in made]
        spark.createDataFrame(ticks, TICKS).coalesce(1).write.parquet(f"{scratch_dir}/{n}")
        part = next(x for x in os.listdir(f"{scratch_dir}/{n}") if x.endswith(".parquet"))
        os.link(f"{scratch_dir}/{n}/{part}", f"{incoming}/part-{n}.parquet")

    def run():
        return rows_of(stream_latest_ticks(spark, incoming, out=f"{scratch_dir}/job", pattern="part-*.parquet"))

    arrive(1, ("a", 1, 1.0), ("b", 1, 2.0))
    assert run() == [("a", 1, 1.0), ("b", 1, 2.0)]
    arrive(2, ("a", 2, 3.0))
    stop()
    with pytest.raises(Exception, match="Stopped"):
        run()
    assert run() == [("a", 2, 3.0), ("b", 1, 2.0)]


def test_ticks_without_a_year_are_stored(spark, scratch_dir):
    """A time in a wrong unit has no year; merging it again doesn't repeat it."""
    tick = ("a", 10**18, 1.0, 1.0, 1.0, "", dt.datetime(2024, 1, 1))
    spark.createDataFrame([tick], TICKS).write.parquet(f"{scratch_dir}/coin_ticks.parquet")
    for _ in range(2):
        assert rows_of(coin_history_current(spark, scratch_dir, f"{scratch_dir}/store")) == [("a", 10**18, 1.0)]

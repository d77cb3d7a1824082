"""Fetching with retries and refreshing stored histories; answers are made up, no network is used."""

import json

import pytest

from tidemark.plans.ingest import COIN_STORE_SCHEMA, refresh_coin_histories, refresh_stock_histories
from tidemark.sources import store
from tidemark.sources.fetch import call_until_answered, fetch_missing

REQUESTS = "asset string, feed string, url string"


class Unsteady:
    """Fails twice for each URL, then answers; ``gone`` never exists and ``down`` never answers."""

    def __init__(self, value):
        self.value, self.calls = value, {}

    def __call__(self, url):
        self.calls[url] = self.calls.get(url, 0) + 1
        if url == "gone":
            return 404, '{"error": "unknown"}'
        if url == "down" or self.calls[url] < 3:
            return (503, None) if self.calls[url] % 2 else (429, "slow down")
        array = [[1000 * self.value, self.value]]
        return 200, json.dumps({"prices": array, "market_caps": array, "total_volumes": array, "historical": [{"date": "2024-01-02", "close": self.value}]})


def never(url):
    raise AssertionError(f"asked again: {url}")


def test_only_passing_failures_are_tried_again():
    transport = Unsteady(1)
    assert call_until_answered(transport, "a", 5, 0)[0] == 200 and transport.calls["a"] == 3
    assert call_until_answered(transport, "gone", 5, 0)[0] == 404 and transport.calls["gone"] == 1
    assert call_until_answered(transport, "down", 4, 0) == (429, "slow down") and transport.calls["down"] == 4


def test_refresh_replaces_answered_coins_and_goes_on_after_a_stop(spark, scratch_dir, monkeypatch):
    requests = spark.createDataFrame([(x, "coin_api", x) for x in ("a", "b", "gone", "down")], REQUESTS)
    old = [(x, 5, 5.0, 5.0, 5.0, "") for x in ("a", "gone", "other")]
    store.replace_history(spark.createDataFrame(old, COIN_STORE_SCHEMA), f"{scratch_dir}/history", "asset", ["unix_ms"])
    want = [("a", 2000, 2.0, True), ("b", 2000, 2.0, True), ("gone", 5, 5.0, False), ("other", 5, 5.0, False)]

    def stopped(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(store, "commit_snapshot", stopped)
        refresh_coin_histories(requests, Unsteady(2), scratch_dir, run="today", pause=0)
    for _ in range(2):  # answers are stored, so nothing is asked for again
        found = refresh_coin_histories(requests, never, scratch_dir, run="today", pause=0).collect()
        assert sorted((r.asset, r.unix_ms, r.price, r.refreshed) for r in found) == want
    rejected = spark.read.parquet(f"{scratch_dir}/rejected").collect()
    assert sorted((r.asset, r.reason) for r in rejected) == [("down", "http_error"), ("gone", "http_error")]
    refresh_coin_histories(requests, Unsteady(3), scratch_dir, pause=0)
    answers = spark.read.parquet(f"{scratch_dir}/answers").collect()
    assert len({r.fetch_id for r in answers}) == len(answers) == 8


def test_refresh_of_stocks_keeps_all_fields(spark, scratch_dir):
    requests = spark.createDataFrame([("S", "stock_api", "s")], REQUESTS)
    found = refresh_stock_histories(requests, Unsteady(4), scratch_dir, pause=0).first()
    assert (found.symbol, found.row_index, str(found.date), found.close, found.open, found.refreshed) == ("S", 0, "2024-01-02", 4.0, None, True)


def test_waves_cover_every_request(spark, scratch_dir):
    requests = spark.createDataFrame([(str(n), "coin_api", str(n)) for n in range(30)], REQUESTS)
    found = fetch_missing(requests, Unsteady(1), f"{scratch_dir}/answers", tasks=2, wave=7, pause=0).collect()
    assert sorted(int(r.asset) for r in found) == list(range(30))
    assert fetch_missing(requests.limit(0), never, f"{scratch_dir}/none").count() == 0

"""Copied histories, refresh impact and rule history; small inputs are made up for the tests."""

import datetime as dt
import json
from collections import Counter
from itertools import combinations

import pytest

from tests.conftest import data_folder
from tests.oracle import assert_same_rows, duckdb_frame
from tidemark.plans import anomalies, result_sql, review
from tidemark.plans.history import current_coin_history, current_stock_history
from tidemark.plans.ingest import ingest_coin_payloads, ingest_stock_payloads

CASES = [
    ("copied_histories", review.copied_histories, ["source", "asset"]),
    ("rule_firing_history", anomalies.rule_firing_history, ["metric", "start_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, keys, scale):
    folder = data_folder(scale)
    assert_same_rows(job(spark, folder), duckdb_frame(result_sql(name), folder), keys)


@pytest.mark.parametrize("block", [review.BLOCK, 2])
def test_shared_points_equal_all_pairs(spark, block):
    histories = {f"a{n}": {(day, day % (n % 4 + 1)) for day in range(5 + n)} for n in range(9)}
    histories["copy"] = histories["a3"]
    rows = [(asset, *point) for asset, points in histories.items() for point in points]
    found = review.shared_points(spark.createDataFrame(rows, "asset string, day long, price long"), ["day", "price"], block).collect()
    want = {(a, b): len(histories[a] & histories[b]) for x in combinations(histories, 2) for a, b in (x, x[::-1])}
    assert {(r.asset, r.matched_asset): r.shared_points for r in found} == {k: n for k, n in want.items() if n}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_impact_equals_a_comparison_of_both_sides(spark, scale):
    folder = data_folder(scale)
    stored, fetched = {}, {}
    for r in current_coin_history(spark, folder).collect():
        stored.setdefault(("coin", r.asset), {})[r.unix_ms] = (r.price, r.market_cap, r.volume)
    for r in ingest_coin_payloads(spark, folder).collect():
        fetched.setdefault(("coin", r.asset), {})[r.unix_ms] = (r.price, r.market_cap, r.volume)
    for r in current_stock_history(spark, folder).collect():
        stored.setdefault(("stock", r.symbol), {})[r.date] = r.close
    for r in sorted(ingest_stock_payloads(spark, folder).where("date IS NOT NULL").collect(), key=lambda r: r.seq):
        fetched.setdefault(("stock", r.symbol), {}).setdefault(r.date, r.close)
    found = {(r.source, r.asset): tuple(r)[2:] for r in review.refresh_impact(spark, folder).collect()}
    assert set(found) >= set(fetched)
    for key, told in found.items():
        old, new = stored.get(key, {}), fetched.get(key, {})
        both = old.keys() & new.keys()
        assert told == (len(old), len(new), len(new) - len(both), sum(old[x] != new[x] for x in both), len(old) - len(both))


def test_an_empty_answer_loses_everything(spark, scratch_dir):
    body = json.dumps({"prices": [], "market_caps": [], "total_volumes": []})
    when = dt.datetime(2024, 1, 2)
    tables = {
        "coin_payloads": ([(1, "a", when, 200, body), (2, "new", when, 200, body), (3, "bad", when, 500, None)], "fetch_id long, asset string, requested_at timestamp, http_status int, body string"),
        "coin_ticks": ([(x, 1000, 1.0, 1.0, 1.0, "", when) for x in ("a", "bad")], "asset string, unix_ms long, price double, market_cap double, volume double, utc string, fetched_at timestamp"),
        "stock_payloads": ([], "fetch_id long, symbol string, requested_at timestamp, http_status int, body string"),
        "stock_bars": ([], "symbol string, date string, open double, high double, low double, close double, adj_close double, volume long, change_percent double, label string, fetched_at timestamp"),
    }
    for name, (rows, kinds) in tables.items():
        spark.createDataFrame(rows, kinds).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert Counter(map(tuple, review.refresh_impact(spark, scratch_dir).collect())) == Counter([("coin", "a", 1, 0, 0, 0, 1), ("coin", "new", 0, 0, 0, 0, 0)])


def test_runs_end_at_missing_levels_but_not_at_missing_days(spark):
    day = dt.date(2024, 1, 1)
    levels = [(0, 0.9), (1, 0.85), (5, 0.95), (6, None), (7, 0.9), (8, 0.8), (9, 0.81)]
    rows = spark.createDataFrame([("c", day + dt.timedelta(n), x) for n, x in levels], "asset string, date date, level double")
    rules = spark.createDataFrame([("high", "c", 0.8), ("none", "c", None), ("never", "c", 1.0), ("always", "c", -1.0)], "metric string, asset string, threshold double")
    found = sorted((r.metric, (r.start_date - day).days, (r.end_date - day).days, r.days, r.peak_level, r.ongoing) for r in anomalies.firing_runs(rows, rules).collect())
    assert found == [("always", 0, 5, 3, 0.95, False), ("always", 7, 9, 3, 0.9, True), ("high", 0, 5, 3, 0.95, False), ("high", 7, 7, 1, 0.9, False), ("high", 9, 9, 1, 0.81, True)]

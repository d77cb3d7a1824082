"""Sources and sinks: history file round trips, header checks, fetching, stores."""

import os
from urllib.parse import quote


from tidemark.sources import history_files as HF
from tidemark.sources import store
from tidemark.sources.fetch import DirectoryTransport, fetch_payloads


def _write(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_coin_files_bind_by_header_and_reject_mismatches(spark, scratch_dir):
    # Made-up ids: a caret, a space, a percent sign, a non-ASCII letter and a long id.
    ids = ["^idx", "two words", "50%off", "ünï", "x" * 70]
    expected = []
    for i, asset in enumerate(ids):
        lines = ["unix,price(usd),market_cap(usd),volume(usd),utc"]
        for k in range(3):
            ms = 1656633600000 + k * 86400000
            price = "" if (i + k) % 4 == 0 else f"{1.5 + i + k}"
            lines.append(f"{ms},{price},{10.0 * k},{0.0},2022-07-0{1 + k} 00:00:00")
            expected.append((asset, ms, None if price == "" else float(price), 10.0 * k, 0.0, f"2022-07-0{1 + k} 00:00:00"))
        _write(os.path.join(scratch_dir, f"coin_history_24h_{quote(asset, safe='')}.csv"), "\n".join(lines) + "\n")
    # A file with the same columns in another order must be rejected, not read by position.
    _write(os.path.join(scratch_dir, "coin_history_24h_bad.csv"),
           "price(usd),unix,market_cap(usd),volume(usd),utc\n1.0,1656633600000,1.0,1.0,2022-07-01 00:00:00\n")
    rows, rejected = HF.read_coin_history_files(spark, scratch_dir)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == sorted(expected)
    assert [os.path.basename(r.path) for r in rejected.collect()] == ["coin_history_24h_bad.csv"]


def test_stock_files_of_two_layouts(spark, scratch_dir):
    # Made-up symbols and bars, written in the two column orders.
    layouts = [["date", "close", "open", "high", "low", "adj_close", "volume"],
               ["close", "date", "volume", "adj_close", "low", "high", "open"]]
    expected = []
    for i, symbol in enumerate(["^QX", "DQ-Y.NYX", "ABC"]):
        cols = layouts[i % 2]
        values = {"date": "2022-07-01", "close": 10.5 + i, "open": 10.0, "high": 11.0 + i, "low": 9.0,
                  "adj_close": 10.25, "volume": 1000 + i}
        line = ",".join(str(values[c]) for c in cols)
        _write(os.path.join(scratch_dir, f"stock_history_24h_{quote(symbol, safe='')}.csv"),
               ",".join(cols) + "\n" + line + "\n")
        expected.append((symbol, "2022-07-01", 10.5 + i, 10.0, 11.0 + i, 9.0, 10.25, 1000 + i))
    rows, rejected = HF.read_stock_history_files(spark, scratch_dir)
    got = sorted((r.symbol, r.date.isoformat(), r.close, r.open, r.high, r.low, r.adj_close, r.volume)
                 for r in rows.collect())
    assert got == sorted(expected)
    assert rejected.count() == 0


def test_writing_a_subset_replaces_only_those_assets(spark, scratch_dir):
    # Made-up history rows.
    schema = "asset string, unix_ms bigint, price double, market_cap double, volume double, utc string"
    first = spark.createDataFrame(
        [("a", 1, 1.0, None, 1.0, "t1"), ("a", 2, 2.0, 2.0, 2.0, "t2"), ("b", 1, 5.0, 5.0, 5.0, "t1")], schema
    )
    path = os.path.join(scratch_dir, "files")
    HF.write_coin_history(first, path)
    HF.write_coin_history(spark.createDataFrame([("a", 3, 3.0, 3.0, 3.0, "t3")], schema), path)
    got = sorted(tuple(r) for r in HF.read_written_coin_history(spark, path).collect())
    assert got == [("a", 3, 3.0, 3.0, 3.0, "t3"), ("b", 1, 5.0, 5.0, 5.0, "t1")]


def test_upsert_keeps_latest_version_per_key(spark, scratch_dir):
    schema = "asset string, unix_ms bigint, price double, fetched_at long"
    path = os.path.join(scratch_dir, "store")
    store.upsert(spark, spark.createDataFrame([("a", 1, 1.0, 5), ("a", 2, 2.0, 5), ("b", 1, 9.0, 5)], schema),
                 path, schema, ["asset", "unix_ms"], "fetched_at", "asset", ["unix_ms"])
    # A newer version, an older version and a new key arrive.
    store.upsert(spark, spark.createDataFrame([("a", 1, 1.5, 6), ("a", 2, 0.0, 4), ("a", 3, 3.0, 1)], schema),
                 path, schema, ["asset", "unix_ms"], "fetched_at", "asset", ["unix_ms"])
    got = sorted(tuple(r) for r in store.read_partitioned(spark, path, schema).select(
        "asset", "unix_ms", "price", "fetched_at").collect())
    assert got == [("a", 1, 1.5, 6), ("a", 2, 2.0, 5), ("a", 3, 3.0, 1), ("b", 1, 9.0, 5)]


def test_fetch_spreads_requests_and_keeps_every_response(spark, scratch_dir):
    # Made-up URLs and archived bodies; no network is used.
    transport = DirectoryTransport(scratch_dir)
    urls = [f"https://api.test/coins/c{i}" for i in range(20)]
    for i, url in enumerate(urls[:15]):
        _write(transport.path_for(url), '{"prices": [[%d, 1.0]]}' % i)
    requests = spark.createDataFrame([(f"c{i}", "coin_api", u) for i, u in enumerate(urls)], "asset string, feed string, url string")
    got = fetch_payloads(requests, transport, tasks=4).collect()
    assert len(got) == 20
    assert len({r.fetch_id for r in got}) == 20
    assert sorted(r.http_status for r in got) == [200] * 15 + [404] * 5
    ok = {r.asset: r.body for r in got if r.http_status == 200}
    assert ok["c3"] == '{"prices": [[3, 1.0]]}'


def test_column_page_reads_each_column_as_a_series(spark, scratch_dir):
    from tidemark.sources.pages import read_column_page

    # A made-up summary page: row index, coin label, two metric columns.
    _write(os.path.join(scratch_dir, "page.csv"),
           ",coin,price,mc\n1,beta,1.5,\n0,alpha,2.0,20.0\n2,gamma,,30.0\n")
    got = read_column_page(spark, os.path.join(scratch_dir, "page.csv"), "summary", "coin", "")
    rows = sorted((r.series, r.position, r.label, r.value) for r in got.collect())
    assert rows == [
        ("mc", 0, "alpha", 20.0), ("mc", 1, "beta", None), ("mc", 2, "gamma", 30.0),
        ("price", 0, "alpha", 2.0), ("price", 1, "beta", 1.5), ("price", 2, "gamma", None),
    ]


def test_with_sigma_attaches_whole_series_deviation(spark):
    from tidemark.operators.rules import with_sigma

    series = spark.createDataFrame(
        [("p", "s", i, str(i), v) for i, v in enumerate([0.0, 0.0, 0.0, 0.0, 0.0, -6.0])]
        + [("p", "t", 0, "0", 1.0)],
        "source string, series string, position int, label string, value double",
    )
    got = with_sigma(series).collect()
    assert {round(r.sigma, 6) for r in got if r.series == "s"} == {2.44949}
    assert [r.sigma for r in got if r.series == "t"] == [None]


def test_ingest_replaces_good_assets_and_keeps_rejected_ones(spark, scratch_dir):
    import datetime as dt
    import json

    from tidemark.plans.ingest import COIN_STORE_SCHEMA, ingest_coin_payloads

    def body(points):
        arr = [[ms, v] for ms, v in points]
        return json.dumps({"prices": arr, "market_caps": arr, "total_volumes": arr})

    t0 = dt.datetime(2024, 1, 1)
    # Invented payloads: "good" has two requests (the later wins); "bad" ends with an error.
    first = [
        (1, "good", t0, 200, body([(1656633600000, 1.0)])),
        (2, "bad", t0, 200, body([(1656633600000, 5.0)])),
    ]
    folder = os.path.join(scratch_dir, "in1")
    spark.createDataFrame(first, "fetch_id long, asset string, requested_at timestamp, http_status int, body string") \
        .write.parquet(os.path.join(folder, "coin_payloads.parquet"))
    out = os.path.join(scratch_dir, "out")
    ingest_coin_payloads(spark, folder, out=out)
    later = first + [
        (3, "good", t0 + dt.timedelta(days=1), 200, body([(1656720000000, 2.0)])),
        (4, "bad", t0 + dt.timedelta(days=1), 429, '{"error": "rate limited"}'),
    ]
    folder2 = os.path.join(scratch_dir, "in2")
    spark.createDataFrame(later, "fetch_id long, asset string, requested_at timestamp, http_status int, body string") \
        .write.parquet(os.path.join(folder2, "coin_payloads.parquet"))
    for _ in range(2):  # a rerun must give the same store
        got = ingest_coin_payloads(spark, folder2, out=out)
        assert [(r.asset, r.unix_ms, r.price) for r in got.collect()] == [("good", 1656720000000, 2.0)]
        stored = store.read_partitioned(spark, os.path.join(out, "history"), COIN_STORE_SCHEMA)
        assert sorted((r.asset, r.unix_ms, r.price) for r in stored.collect()) == [
            ("bad", 1656633600000, 5.0), ("good", 1656720000000, 2.0)]
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert [(r.asset, r.fetch_id, r.reason) for r in rejected] == [("bad", 4, "http_error")]


def test_upsert_rewrites_only_the_touched_years(spark, scratch_dir):
    import glob

    schema = "asset string, unix_ms bigint, price double, fetched_at long, year int"
    path = os.path.join(scratch_dir, "ticks")
    # Made-up ticks of one asset in two years.
    first = spark.createDataFrame([("a", 1, 1.0, 1, 2021), ("a", 2, 2.0, 1, 2022)], schema)
    store.upsert(spark, first, path, schema, ["asset", "unix_ms"], "fetched_at", ["asset", "year"], ["unix_ms"])

    def files(year):
        return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "data", "*", "asset=a", f"year={year}", "*.parquet"))}

    old, new = files(2021), files(2022)
    assert old and new
    store.upsert(spark, spark.createDataFrame([("a", 2, 3.0, 2, 2022)], schema), path, schema,
                 ["asset", "unix_ms"], "fetched_at", ["asset", "year"], ["unix_ms"])
    assert files(2021) == old and files(2022) != new
    got = sorted(tuple(r) for r in store.read_partitioned(spark, path, schema).select("unix_ms", "price").collect())
    assert got == [(1, 1.0), (2, 3.0)]

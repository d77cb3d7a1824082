"""Payload parsing and ingest jobs against their SQL statements."""

from urllib.parse import quote

import pytest

from tidemark.plans import ingest
from tests.conftest import data_folder

CASES = [
    ("payload_rejections", ingest.payload_rejections, ["feed", "fetch_id"]),
    ("coin_payload_points", ingest.coin_payload_points, ["fetch_id", "field", "ordinal"]),
    ("stock_payload_records", ingest.stock_payload_records, ["fetch_id", "seq"]),
    ("ingest_coin_payloads", ingest.ingest_coin_payloads, ["asset", "unix_ms"]),
    ("ingest_stock_payloads", ingest.ingest_stock_payloads, ["symbol", "seq"]),
    ("coin_payload_upsert", ingest.coin_payload_upsert, ["asset", "unix_ms"]),
    ("stock_payload_upsert", ingest.stock_payload_upsert, ["symbol", "date"]),
    ("assets_without_payload", ingest.assets_without_payload, ["asset"]),
]


def test_fetch_requests_encode_every_reserved_byte(spark):
    folder = data_folder("odd")
    got = {r.asset: (r.feed, r.url) for r in ingest.fetch_requests(spark, folder, "https://c.test", "https://s.test/").collect()}
    assets = spark.read.parquet(f"{folder}/assets.parquet").where("is_active").collect()
    assert set(got) == {a.asset for a in assets}
    for a in assets:
        feed, url = got[a.asset]
        enc = quote(a.asset, safe="")
        if a.feed == "coin_api":
            assert url == f"https://c.test/coins/{enc}/market_chart?vs_currency=usd&days=max&interval=daily"
        else:
            assert url == f"https://s.test/historical-price-full/{enc}"


def test_percent_encoding_matches_rfc3986_unreserved(spark):
    from tidemark.functions import percent_encode

    # Made-up ids covering spaces, symbols and non-ASCII letters.
    ids = ["^QX500", "DQ-Y.NYX", "a b*c~d", "ünï/code+%", "x_y.z-~"]
    df = spark.createDataFrame([(i,) for i in ids], "asset string")
    got = [r.e for r in df.select(percent_encode("asset").alias("e")).collect()]
    assert got == [quote(i, safe="") for i in ids]

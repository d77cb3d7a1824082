"""Stablecoin jobs against their SQL statements."""

import pytest

from tidemark.plans import stablecoins
from tests.conftest import data_folder

CASES = [
    ("stablecoin_metrics", stablecoins.stablecoin_metrics, ["asset", "date"]),
    ("stablecoin_summary", stablecoins.stablecoin_summary, ["asset"]),
    ("stablecoin_history_panel", stablecoins.stablecoin_history_panel, ["date", "asset"]),
    ("stablecoin_supply_ratio", stablecoins.stablecoin_supply_ratio, ["date"]),
    ("stablecoin_total_cap", stablecoins.stablecoin_total_cap, ["date"]),
    ("stablecoin_peg_deviation", stablecoins.stablecoin_peg_deviation, ["asset"]),
]


def test_pages_publish_every_view(spark, scratch_dir):
    manifest = stablecoins.stablecoin_pages(spark, data_folder("sf0.001"), out=scratch_dir)
    pages = [r.page for r in manifest.collect()]
    assert pages == ["full_history", "mc", "price", "vol", "supply", "summary", "last_updated"]
    wide = spark.read.option("header", True).csv(f"{scratch_dir}/full_history")
    assert wide.columns[0] == "date"
    assert "aurelix-supply-24h-change" in wide.columns
    vol = spark.read.option("header", True).csv(f"{scratch_dir}/vol")
    assert vol.columns[-1] == "date" and all("vol" in c for c in vol.columns[:-1])

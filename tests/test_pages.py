"""Pages as published, read back cell by cell; small pages are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tidemark.plans import pages
from tidemark.plans.common import universe_list
from tidemark.plans.correlation import correlation_matrix
from tidemark.plans.drawdown import ath_drawdown
from tidemark.plans.stablecoins import stablecoin_history_panel
from tidemark.sources.pages import page_cells, read_row_page
from tidemark.sources.sinks import publish_page

SUFFIXES = {"price": "price", "market_cap": "mc", "volume": "vol", "supply": "supply", "supply_change": "supply-24h-change", "volume_change": "vol-24h-change"}


def test_headers_come_back_exactly(spark, scratch_dir):
    ids = ["Ab", "ab", " b ", 'q"u,o', "x.y", "`t`", "", "ü"]
    page = spark.createDataFrame([("m", *(float(n) for n in range(7)), None)], ", ".join(f"c{n} {'double' if n else 'string'}" for n in range(9)))
    for names in (ids, [f"{x}{n}" for n, x in enumerate(ids)]):  # with and without names that differ in case only
        publish_page(page.toDF("", *names[:6], *names[6:]), f"{scratch_dir}/{names[0]}")
        found = read_row_page(spark, f"{scratch_dir}/{names[0]}", "s").collect()
        assert [(r.series, r.position, r.label, r.value) for r in found] == [("m", n, x, float(n) if n < 7 else None) for n, x in enumerate(names)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drawdown_page_holds_every_major_coin(spark, scratch_dir, scale):
    folder = data_folder(scale)
    found = {(r.metric, r.line, r.header, r.position): r.value for r in pages.drawdown_page(spark, folder, out=scratch_dir).collect()}
    rows = {r.asset: r for r in ath_drawdown(spark, folder).collect()}
    members = universe_list(spark, folder, "major")
    metrics = ("current_price", "ath_price", "percent_drawdown")
    assert found == {(m, k, a, n): rows[a][m] if a in rows else None for k, m in enumerate(metrics) for n, a in enumerate(members)}
    assert os.path.isdir(f"{scratch_dir}/last_updated")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_correlation_pages_are_square(spark, scale):
    folder = data_folder(scale)
    found = {(r.lookback, r.member, r.line, r.header, r.position): r.value for r in pages.correlation_pages(spark, folder).collect()}
    members = universe_list(spark, folder, "correlation")
    long = {(r.lookback, r.asset_a, r.asset_b): r.correlation for r in correlation_matrix(spark, folder).collect()}
    assert found == {(n, a, i, b, k): long[n, a, b] for n in (7, 30, 90, 365) for i, a in enumerate(members) for k, b in enumerate(members)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stablecoin_history_page_and_its_views(spark, scale):
    folder = data_folder(scale)
    found = {(r.page, r.date, r.header, r.position): r.value for r in pages.stablecoin_history_page(spark, folder).collect()}
    panel = {(r.date, r.asset): r for r in stablecoin_history_panel(spark, folder).collect()}
    columns = [(f"{a}-{suffix}", a, metric) for a in universe_list(spark, folder, "stable_page") for metric, suffix in SUFFIXES.items()]
    views = {"full": columns} | {v: [c for c in columns if v in c[0]] for v in ("mc", "price", "vol", "supply")}
    want = {
        (f"{view}-time-history", date, name, n): panel[date, a][metric] if (date, a) in panel else None
        for view, kept in views.items() for n, (name, a, metric) in enumerate(kept) for date in {d for d, _ in panel}
    }
    assert found == want


def test_labels_may_stand_last(spark, scratch_dir):
    page = spark.createDataFrame([(1.0, "x"), (None, "y")], "a double, name string").coalesce(1)
    publish_page(page, scratch_dir)
    found = page_cells(spark, scratch_dir, label=-1).orderBy("line")
    assert [tuple(r) for r in found.collect()] == [(0, "x", 0, "a", 1.0), (1, "y", 0, "a", None)]
    assert found.where(F.col("value") > 0).count() == 1

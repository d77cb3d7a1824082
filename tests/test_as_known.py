"""Figures as they were known at an earlier moment, beside today's; small inputs are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tests.oracle import assert_same_rows, duckdb_frame
from tidemark.operators.drawdown import drawdown_as_known
from tidemark.operators.stablecoins import METRIC_COLUMNS
from tidemark.plans import drawdown, pages, result_sql
from tidemark.plans.common import universe_list
from tidemark.plans.drawdown import comparison_page
from tidemark.plans.history import DEFAULT_AS_OF
from tidemark.plans.stablecoins import stablecoin_summary_table
from tidemark.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_drawdowns_match_sql(spark, scale):
    folder = data_folder(scale)
    assert_same_rows(drawdown.drawdown_as_published(spark, folder), duckdb_frame(result_sql("drawdown_as_published"), folder), ["asset", "refresh_date"])


def test_replaced_prices_count_exactly_while_they_were_known(spark):
    day = dt.date
    spans = [  # price, known from, replaced on: from one day to several decades
        (50.0, day(1975, 3, 1), day(2021, 7, 9)), (60.0, day(2000, 1, 1), day(2000, 1, 2)),
        (70.0, day(2001, 2, 3), day(2001, 9, 30)), (None, day(1980, 1, 1), day(2030, 1, 1)), (1.0, day(1975, 3, 1), None),
    ]
    versions = [("c", day(1975, 1, 1 + n), price, start, end) for n, (price, start, end) in enumerate(spans)]
    edges = sorted({d for _, start, end in spans for d in (start, end) if d})
    dates = sorted({d + dt.timedelta(n) for d in edges for n in (-1, 0, 1)} | {day(1990, 5, 5)})
    found = drawdown_as_known(
        spark.createDataFrame(versions, "asset string, date date, price double, known_from date, known_until date"),
        spark.createDataFrame([("c", d) for d in dates], "asset string, refresh_date date"),
    ).collect()
    want = {d: max((p for p, start, end in spans if p and start <= d and (end is None or d < end)), default=None) for d in dates}
    assert {r.refresh_date: r.ath_price for r in found} == want


def _published(spark, folder):
    """The numbers of all pages by page, line and column, from the jobs that publish them."""
    cells = {("drawdown", r.metric, r.header): r.value for r in pages.drawdown_page(spark, folder).collect()}
    cells |= {(f"correlation-{r.lookback}", r.member, r.header): r.value for r in pages.correlation_pages(spark, folder).collect()}
    history = pages.stablecoin_history_page(spark, folder).where("page = 'full-time-history'")
    cells |= {("stablecoins", str(r.date), r.header): r.value for r in history.collect()}
    members = universe_list(spark, folder, "stable_page")
    summary = [r for r in stablecoin_summary_table(spark, folder).collect() if r.asset in members]
    cells |= {("stablecoin_summary", r.asset, metric): r[metric] for r in summary for metric in METRIC_COLUMNS}
    comparison = comparison_page(spark, folder)
    return cells | {("comparison", str(r[0]), a): x for r in comparison.collect() for a, x in zip(comparison.columns[1:], r[1:])}


def test_changes_are_those_between_both_sets_of_pages(spark, scratch_dir):
    folder = data_folder("odd")
    for name in ("coin_ticks", "stock_bars", "assets", "universes"):
        table = read_table(spark, folder, name)
        known = table.where(F.col("fetched_at") <= F.lit(DEFAULT_AS_OF)) if "fetched_at" in table.columns else table
        known.write.parquet(f"{scratch_dir}/{name}.parquet")
    old, new = _published(spark, scratch_dir), _published(spark, folder)
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if (a is None) != (b is None) or (a is not None and abs(a - b) > 1e-9):
            want[key] = (a, b)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in pages.page_changes(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, values in want.items():
        for value, expected in zip(found[key], values):
            assert value == expected if expected is None else value == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_nothing_changes_after_the_last_fetch(spark):
    later = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert pages.page_changes(spark, data_folder("sf0.001"), as_of=later).count() == 0

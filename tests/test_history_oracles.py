"""History, daily and drawdown jobs against their SQL statements at sf0.01."""

import pytest

from tidemark.plans import drawdown, history
from tests.conftest import data_folder

CASES = [
    ("coin_history_as_of", history.coin_history_as_of, ["asset", "unix_ms"]),
    ("coin_daily_prices", history.coin_daily_prices, ["asset", "date"]),
    ("latest_coin_ticks", history.latest_coin_ticks, ["asset"]),
    ("intraday_tick_counts", history.intraday_tick_counts, ["asset", "date"]),
    ("unified_daily_prices", history.unified_daily_prices, ["source", "asset", "date"]),
    ("daily_returns", history.daily_returns, ["source", "asset", "date"]),
    ("trailing_daily_prices", history.trailing_daily_prices, ["asset", "date"]),
    ("series_value_at", history.series_value_at, ["asset", "position"]),
    ("all_time_highs", drawdown.all_time_highs, ["asset"]),
    ("drawdown_history", drawdown.drawdown_history, ["asset", "date"]),
    ("max_drawdown", drawdown.max_drawdown, ["asset"]),
    ("drawdown_breaches", drawdown.drawdown_breaches, ["asset"]),
    ("price_comparison", drawdown.price_comparison, ["date", "asset"]),
]


def test_comparison_page_is_the_long_table_pivoted(spark):
    from tidemark.plans.common import universe_list

    folder = data_folder("odd")
    page = drawdown.comparison_page(spark, folder)
    major = universe_list(spark, folder, "major")
    assert page.columns == ["date", *major]
    long = drawdown.price_comparison(spark, folder).where(f"asset in ({','.join(repr(a) for a in major)})")
    expected = {(r.date, r.asset): r.price for r in long.collect()}
    rows = page.collect()
    assert len(rows) == len({d for d, _ in expected})
    assert [r.date for r in rows] == sorted(r.date for r in rows)
    for row in rows:
        for asset in major:
            assert row[asset] == expected.get((row.date, asset))

"""Plan checks: built-in expressions only, no cartesian or nested-loop joins, pruned scans."""

import pytest

from tidemark.plans import correlation, drawdown, history, ingest, quality, returns, stablecoins
from tests.conftest import data_folder

JOBS = [
    history.coin_history_as_of, history.coin_daily_prices, history.latest_coin_ticks,
    history.intraday_tick_counts, history.unified_daily_prices, history.daily_returns,
    history.trailing_daily_prices, history.series_value_at,
    drawdown.all_time_highs, drawdown.drawdown_history, drawdown.max_drawdown,
    drawdown.drawdown_breaches, drawdown.price_comparison,
    correlation.pair_shared_days, correlation.correlation_vs_anchor, correlation.anchor_beta,
    correlation.rolling_anchor_correlation, correlation.top_correlated_pairs,
    returns.return_volatility, returns.sigma_anomalies, returns.return_quantiles_approx,
    stablecoins.stablecoin_metrics, stablecoins.stablecoin_history_panel,
    stablecoins.stablecoin_supply_ratio, stablecoins.stablecoin_total_cap,
    stablecoins.stablecoin_peg_deviation,
    quality.history_quality_by_asset, quality.missing_days, quality.data_freshness,
    quality.universe_coverage,
    ingest.payload_rejections, ingest.coin_payload_points, ingest.stock_payload_records,
    ingest.assets_without_payload, ingest.fetch_requests,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_without_cross_products(spark, job):
    plan = _plan(job(spark, data_folder("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark):
    plan = _plan(quality.missing_days(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<asset:string,unix_ms:bigint>" in plan
    plan = _plan(quality.data_freshness(spark, data_folder("sf0.001")))
    assert "ReadSchema: struct<asset:string,unix_ms:bigint>" in plan
    assert "ReadSchema: struct<symbol:string,date:string>" in plan


def test_as_of_filter_reaches_the_scan(spark):
    plan = _plan(history.coin_history_as_of(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(fetched_at), LessThanOrEqual(fetched_at," in plan


def test_pair_ranking_is_trimmed_before_the_full_sort(spark):
    returns_, members = correlation.member_returns(spark, data_folder("sf0.001"))
    plan = _plan(correlation.correlation_long(returns_, members))
    assert "WindowGroupLimit" in plan


def test_ticks_are_reduced_to_days_without_sorting_them(spark):
    for job in (history.coin_daily_prices, stablecoins.stablecoin_metrics):
        assert "SortAggregate" not in _plan(job(spark, data_folder("sf0.001")))


def test_market_pairs_shuffle_vectors_only(spark):
    plan = _plan(correlation.top_correlated_pairs(spark, data_folder("sf0.001")))
    assert "hashpartitioning(date" not in plan and "hashpartitioning(asset_a#" in plan

"""Command-line runner: ``python -m tidemark <job> <folder> [--show N] [--save PATH]``.

Runs one job on the tables in ``folder`` with the current Spark
configuration (``spark-submit`` settings apply, the web UI stays off) and
prints or stores its result.  ``python -m tidemark --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import (
    anomalies, correlation, drawdown, files, history, ingest, market, pages, quality, returns, review, stablecoins,
)
from tidemark.plans.refresh import dashboard_refresh
from tidemark.streaming import payloads as stream_payloads
from tidemark.streaming import ticks as stream_ticks

JOBS = {
    "coin_history_current": history.coin_history_current,
    "coin_history_as_of": history.coin_history_as_of,
    "coin_daily_prices": history.coin_daily_prices,
    "latest_coin_ticks": history.latest_coin_ticks,
    "intraday_tick_counts": history.intraday_tick_counts,
    "stock_history_current": history.stock_history_current,
    "unified_daily_prices": history.unified_daily_prices,
    "daily_returns": history.daily_returns,
    "coin_candles": market.coin_candles,
    "market_cap_ranking": market.market_cap_ranking,
    "market_index": market.market_index,
    "trailing_daily_prices": history.trailing_daily_prices,
    "series_value_at": history.series_value_at,
    "ath_drawdown": drawdown.ath_drawdown,
    "all_time_highs": drawdown.all_time_highs,
    "drawdown_history": drawdown.drawdown_history,
    "max_drawdown": drawdown.max_drawdown,
    "drawdown_as_published": drawdown.drawdown_as_published,
    "drawdown_breaches": drawdown.drawdown_breaches,
    "price_comparison": drawdown.price_comparison,
    "comparison_page": drawdown.comparison_page,
    "correlation_matrix": correlation.correlation_matrix,
    "pair_shared_days": correlation.pair_shared_days,
    "correlation_vs_anchor": correlation.correlation_vs_anchor,
    "anchor_beta": correlation.anchor_beta,
    "rolling_anchor_correlation": correlation.rolling_anchor_correlation,
    "top_correlated_pairs": correlation.top_correlated_pairs,
    "correlated_asset_groups": correlation.correlated_asset_groups,
    "return_volatility": returns.return_volatility,
    "sigma_anomalies": returns.sigma_anomalies,
    "return_quantiles_approx": returns.return_quantiles_approx,
    "stablecoin_metrics": stablecoins.stablecoin_metrics,
    "stablecoin_summary": stablecoins.stablecoin_summary,
    "stablecoin_history_panel": stablecoins.stablecoin_history_panel,
    "stablecoin_supply_ratio": stablecoins.stablecoin_supply_ratio,
    "stablecoin_supply_ratio_present": stablecoins.stablecoin_supply_ratio_present,
    "stablecoin_total_cap": stablecoins.stablecoin_total_cap,
    "stablecoin_peg_deviation": stablecoins.stablecoin_peg_deviation,
    "stablecoin_pages": stablecoins.stablecoin_pages,
    "rule_bindings": anomalies.rule_bindings,
    "anomaly_report": anomalies.anomaly_report,
    "alert_outbox": anomalies.alert_outbox,
    "rule_firing_history": anomalies.rule_firing_history,
    "drawdown_page": pages.drawdown_page,
    "correlation_pages": pages.correlation_pages,
    "stablecoin_history_page": pages.stablecoin_history_page,
    "page_changes": pages.page_changes,
    "copied_histories": review.copied_histories,
    "refresh_impact": review.refresh_impact,
    "coin_tick_quarantine": quality.coin_tick_quarantine,
    "stock_bar_quarantine": quality.stock_bar_quarantine,
    "history_quality_by_asset": quality.history_quality_by_asset,
    "missing_days": quality.missing_days,
    "data_freshness": quality.data_freshness,
    "universe_coverage": quality.universe_coverage,
    "payload_rejections": ingest.payload_rejections,
    "coin_payload_points": ingest.coin_payload_points,
    "stock_payload_records": ingest.stock_payload_records,
    "ingest_coin_payloads": ingest.ingest_coin_payloads,
    "ingest_stock_payloads": ingest.ingest_stock_payloads,
    "coin_payload_upsert": ingest.coin_payload_upsert,
    "stock_payload_upsert": ingest.stock_payload_upsert,
    "assets_without_payload": ingest.assets_without_payload,
    "fetch_requests": ingest.fetch_requests,
    "write_coin_history_files": files.write_coin_history_files,
    "read_coin_history_files": files.read_coin_history_files,
    "read_stock_history_files": files.read_stock_history_files,
    "stream_latest_ticks": stream_ticks.stream_latest_ticks,
    "stream_daily_first_ticks": stream_ticks.stream_daily_first_ticks,
    "stream_drawdown_monitor": stream_ticks.stream_drawdown_monitor,
    "stream_drawdown_crossings": stream_ticks.stream_drawdown_crossings,
    "stream_stock_history": stream_ticks.stream_stock_history,
    "stream_coin_payload_ingest": stream_payloads.stream_coin_payload_ingest,
    "dashboard_refresh": dashboard_refresh,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder with the input tables (or files, for the file readers)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--save", help="store the result as Parquet at this path")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error("give a known job and a folder (see --list)")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tidemark-{args.job}").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

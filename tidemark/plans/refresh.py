"""The whole dashboard refresh in one run.

Order: ingest the latest payloads into the history stores (bad payloads
quarantined), resolve the current coin history, then publish every page
bundle — drawdown, comparison, correlation, stablecoins — and finally the
anomaly report, which reads the pages' series.  Every bundle writes its
refresh stamp only after all its pages, so a reader that sees a stamp sees a
complete bundle.

The daily tables that several bundles derive from the raw ticks (daily
first ticks, daily returns, stablecoin metrics) are persisted for the run:
Spark's cache manager matches the identical sub-plans of the later jobs to
them, so the tick table is reduced once instead of once per bundle.  A lost
cached block is recomputed from its lineage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import anomalies, correlation, drawdown, history, ingest, stablecoins
from tidemark.plans.common import universe_list
from tidemark.session import run_dir
from tidemark.sources.sinks import publish_bundle


def comparison_bundle(spark: SparkSession, folder: str, root: str, as_of: datetime | None) -> DataFrame:
    """Publish the wide comparison page (anchor calendar by major coin) and its stamp."""
    assets = universe_list(spark, folder, "major")
    long = drawdown.price_comparison(spark, folder)
    page = drawdown.comparison_wide(long, assets)
    return publish_bundle(spark, {"page": page}, root, as_of)


def dashboard_refresh(
    spark: SparkSession, folder: str, out: str | None = None, as_of: datetime | None = None,
    share_daily: bool = True,
) -> DataFrame:
    """Run every step of a refresh and return the manifest ``step, page, path``.

    With ``share_daily`` the daily tables shared by several bundles are
    persisted for the run (see the module notes).
    """
    from pyspark import StorageLevel

    root = out or run_dir(spark, "dashboard")
    manifests = []
    shared = [
        history.coin_daily_prices(spark, folder),
        history.daily_returns(spark, folder),
        stablecoins.stablecoin_metrics(spark, folder),
    ]
    if not share_daily:
        shared = []
    for table in shared:
        table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _publish_all(spark, folder, root, as_of, manifests)
    finally:
        for table in shared:
            table.unpersist()
    manifest = manifests[0]
    for m in manifests[1:]:
        manifest = manifest.unionByName(m)
    return manifest.select("step", "page", "path")


def _publish_all(spark: SparkSession, folder: str, root: str, as_of, manifests: list) -> None:
    """Every refresh step in order; appends each step's manifest rows to ``manifests``."""

    def record(step: str, manifest: DataFrame) -> None:
        manifests.append(manifest.withColumn("step", F.lit(step)))

    ingest.ingest_coin_payloads(spark, folder, out=f"{root}/ingest/coins")
    ingest.ingest_stock_payloads(spark, folder, out=f"{root}/ingest/stocks")
    history.coin_history_current(spark, folder, store_path=f"{root}/history/coins")
    for step, path in [
        ("coin_ingest", f"{root}/ingest/coins/history"),
        ("stock_ingest", f"{root}/ingest/stocks/history"),
        ("coin_history", f"{root}/history/coins"),
    ]:
        record(step, spark.createDataFrame([("history", path)], "page string, path string"))

    drawdown.ath_drawdown(spark, folder, out=f"{root}/drawdown", as_of=as_of)
    record("drawdown", spark.createDataFrame(
        [("page", f"{root}/drawdown/page"), ("last_updated", f"{root}/drawdown/last_updated")],
        "page string, path string"))
    record("comparison", comparison_bundle(spark, folder, f"{root}/comparison", as_of))
    correlation.correlation_matrix(spark, folder, out=f"{root}/correlation", as_of=as_of)
    record("correlation", spark.createDataFrame(
        [(f"lookback_{l}", f"{root}/correlation/lookback_{l}") for l in (7, 30, 90, 365)]
        + [("last_updated", f"{root}/correlation/last_updated")],
        "page string, path string"))
    record("stablecoins", stablecoins.stablecoin_pages(spark, folder, out=f"{root}/stablecoins", as_of=as_of))
    anomalies.anomaly_report(spark, folder, out=f"{root}/anomalies", as_of=as_of)
    record("anomalies", spark.createDataFrame(
        [("report", f"{root}/anomalies/report"), ("last_updated", f"{root}/anomalies/last_updated")],
        "page string, path string"))

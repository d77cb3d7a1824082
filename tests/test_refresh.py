"""The whole refresh: every bundle published, each stamp written after its pages."""

import glob
import os

from tidemark.plans.refresh import dashboard_refresh
from tests.conftest import data_folder


def _newest_data_file(folder):
    files = [f for f in glob.glob(os.path.join(folder, "**", "*"), recursive=True)
             if os.path.isfile(f) and not os.path.basename(f).startswith((".", "_"))]
    return max(os.path.getmtime(f) for f in files)


def test_refresh_publishes_complete_bundles(spark, scratch_dir):
    manifest = dashboard_refresh(spark, data_folder("sf0.001"), out=scratch_dir).collect()
    steps = {r.step for r in manifest}
    assert steps == {"coin_ingest", "stock_ingest", "coin_history", "drawdown", "comparison",
                     "correlation", "stablecoins", "anomalies"}
    for bundle in ["drawdown", "comparison", "correlation", "stablecoins", "anomalies"]:
        root = os.path.join(scratch_dir, bundle)
        stamp = os.path.join(root, "last_updated")
        assert os.path.isdir(stamp)
        pages = [r.path for r in manifest if r.step == bundle and r.page != "last_updated"]
        assert pages
        newest_page = max(_newest_data_file(p) for p in pages)
        assert _newest_data_file(stamp) >= newest_page
    report = spark.read.option("header", True).csv(os.path.join(scratch_dir, "anomalies", "report"))
    assert report.columns[:4] == ["Metric", "Threshold", "Current Level", "Description"]
    drawdown_page = spark.read.option("header", True).csv(os.path.join(scratch_dir, "drawdown", "page"))
    metrics = [r[0] for r in drawdown_page.collect()]
    assert metrics == ["current_price", "ath_price", "percent_drawdown"]

"""Data-quality jobs against their SQL statements."""

import pytest

from tidemark.plans import quality, result_sql
from tests.conftest import data_folder
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("coin_tick_quarantine", quality.coin_tick_quarantine, ["asset", "unix_ms", "fetched_at", "reason"]),
    ("stock_bar_quarantine", quality.stock_bar_quarantine, ["symbol", "date", "fetched_at", "reason"]),
    ("history_quality_by_asset", quality.history_quality_by_asset, ["asset"]),
    ("missing_days", quality.missing_days, ["asset", "gap_start"]),
    ("data_freshness", quality.data_freshness, ["asset"]),
    ("universe_coverage", quality.universe_coverage, ["universe", "position"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, keys, scale):
    folder = data_folder(scale)
    assert_same_rows(job(spark, folder), duckdb_frame(result_sql(name), folder), keys)


def test_quarantine_splits_clean_rows(spark, scratch_dir):
    folder = data_folder("sf0.01")
    counts = quality.coin_tick_quarantine(spark, folder, out=scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    total = spark.read.parquet(f"{folder}/coin_ticks.parquet").count()
    assert stored.count() == total
    clean = stored.where("status = 'clean'")
    assert clean.where("size(reasons) > 0").count() == 0
    assert counts.count() > 0

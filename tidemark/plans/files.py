"""History file jobs: write per-asset CSV sets and scan them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.history import current_coin_history
from tidemark.session import run_dir
from tidemark.sources import history_files as HF


def write_coin_history_files(
    spark: SparkSession, folder: str, out: str | None = None, assets: list[str] | None = None
) -> DataFrame:
    """Store the current coin history as header-bearing CSV sets, one folder per asset.

    With ``assets`` only those assets are written (and replaced); all other
    assets' files stay as they were.  Returns the written files read back.
    """
    path = out or f"{run_dir(spark, 'coin_files')}/history"
    history = current_coin_history(spark, folder)
    if assets is not None:
        history = history.where(history.asset.isin(assets))
    HF.write_coin_history(history, path)
    return HF.read_written_coin_history(spark, path)


def read_coin_history_files(spark: SparkSession, files_folder: str) -> DataFrame:
    """Scan per-asset coin history CSVs into one long table (rejected files dropped)."""
    rows, _ = HF.read_coin_history_files(spark, files_folder)
    return rows


def read_stock_history_files(spark: SparkSession, files_folder: str) -> DataFrame:
    """Scan per-symbol stock history CSVs of varying column order, bound by header name."""
    rows, _ = HF.read_stock_history_files(spark, files_folder)
    return rows

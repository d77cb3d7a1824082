"""Streaming ingest of coin payloads with quarantine and upsert.

The stored history is its own state: every micro-batch parses its payloads,
resolves each (asset, unix_ms) to its latest request within the batch and
merges into the store keeping the latest request overall, ordered by
(requested_at, fetch_id).  That merge is commutative and idempotent, so
arrival order, batch boundaries and replays after a restart all give the
same table; an older payload arriving late never overrides a newer one.
Bad payloads are merged into a quarantine table keyed by fetch_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.ingest import COIN_UPSERT_SCHEMA, coin_upsert_rows, request_version
from tidemark.session import run_dir, use_utc
from tidemark.sources import payloads as P
from tidemark.sources import store
from tidemark.streaming.ticks import Staged, run_until_caught_up, table_stream

QUARANTINE_SCHEMA = "asset string, fetch_id bigint, http_status int, reason string"


def stream_coin_payload_ingest(
    spark: SparkSession, folder: str, out: str | None = None, pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest coin payloads as they arrive; returns the stored history."""
    use_utc(spark)
    root = out or run_dir(spark, "stream_coin_payloads")
    payloads = table_stream(spark, folder, "coin_payloads", pattern, max_files_per_trigger)
    history, quarantine = f"{root}/history", f"{root}/quarantine"

    made, made_rejected = [], []

    def sink(batch: DataFrame, batch_id: int) -> None:
        with Staged(batch, root, batch_id) as staged:
            good = P.is_good(F.col("http_status"), F.col("body"), "coin")
            reason = P.bad_reason(F.col("http_status"), F.col("body"))
            rejected = staged.where(~good).select("asset", "fetch_id", "http_status", reason.alias("reason"))
            store.replace_keys(spark, rejected, quarantine, QUARANTINE_SCHEMA, ["fetch_id"], "asset", ["fetch_id"],
                               made=made_rejected)
            rows = coin_upsert_rows(staged)
            store.upsert(spark, rows, history, COIN_UPSERT_SCHEMA, ["asset", "unix_ms"], request_version(),
                         "asset", ["unix_ms"], made=made)

    run_until_caught_up(payloads, sink, f"{root}/checkpoint", mode="append")
    return store.read_partitioned(spark, history, COIN_UPSERT_SCHEMA).select(
        "asset", "unix_ms", "price", "market_cap", "volume", "fetch_id"
    )

"""Ingest jobs: from raw API payloads to stored coin and stock histories."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import parse_day, percent_encode, utc_text
from tidemark.session import run_dir, use_utc
from tidemark.sources import payloads as P
from tidemark.sources import store
from tidemark.sources.fetch import Transport, fetch_missing
from tidemark.tables import read_table

COIN_STORE_SCHEMA = (
    "asset string, unix_ms bigint, price double, market_cap double, volume double, utc string"
)
STOCK_STORE_SCHEMA = (
    "symbol string, seq int, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint, change_percent double, label string, row_index int"
)
COIN_UPSERT_SCHEMA = (
    "asset string, unix_ms bigint, price double, market_cap double, volume double, "
    "fetch_id bigint, requested_at timestamp"
)
STOCK_UPSERT_SCHEMA = "symbol string, date date, close double, fetch_id bigint, requested_at timestamp"


def request_version():
    """Ordering of requests: later requested_at first, then greater fetch_id."""
    return F.struct(F.col("requested_at"), F.col("fetch_id"))


def _coin_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coin_payloads")


def _stock_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_payloads")


def payload_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Every coin or stock payload that cannot be ingested, with its first failing reason."""
    coin = _coin_payloads(spark, folder).select(
        F.lit("coin").alias("feed"), "fetch_id", "asset", "http_status",
        P.rejection_reason(F.col("http_status"), F.col("body"), "coin").alias("reason"),
    )
    stock = _stock_payloads(spark, folder).select(
        F.lit("stock").alias("feed"), "fetch_id", F.col("symbol").alias("asset"), "http_status",
        P.rejection_reason(F.col("http_status"), F.col("body"), "stock").alias("reason"),
    )
    return coin.unionByName(stock).where(F.col("reason").isNotNull())


def coin_payload_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every parseable coin payload array, with its field and position."""
    return P.coin_points(_coin_payloads(spark, folder)).drop("requested_at")


def stock_payload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every historical record of every parseable stock payload, with the provider's fields."""
    return P.stock_records(_stock_payloads(spark, folder)).drop("requested_at")


def latest_classified(payloads: DataFrame, key: str, feed: str) -> DataFrame:
    """Each key's latest request with ``_good`` and its rejection ``reason``.

    Checkpointed once, so the quarantine, the parse and the list of ingested
    keys all read the same classified rows instead of rescanning payloads.
    """
    latest = P.latest_request(payloads, key)
    status, body = F.col("http_status"), F.col("body")
    classified = latest.withColumn("_good", P.is_good(status, body, feed))
    return classified.withColumn("reason", F.when(~F.col("_good"), P.bad_reason(status, body))).checkpoint(eager=True)


def _quarantine(rejected: DataFrame, key: str, path: str) -> None:
    rejected.select(key, "fetch_id", "http_status", "reason").write.mode("overwrite").parquet(path)


def store_coin_payloads(payloads: DataFrame, root: str) -> DataFrame:
    """Replace the history below ``root`` of every coin whose latest payload is good; returns those coins.

    The others are quarantined under ``rejected`` and keep what they have.
    """
    use_utc(payloads.sparkSession)
    latest = latest_classified(payloads, "asset", "coin")
    good = F.col("_good")
    _quarantine(latest.where(~good), "asset", f"{root}/rejected")
    rows = P.coin_rows(P.coin_points(latest.where(good), checked=True))
    history = rows.select(
        "asset", "unix_ms", "price", "market_cap", "volume", utc_text("unix_ms").alias("utc")
    )
    ingested = latest.where(good).select("asset")
    store.replace_history(history, f"{root}/history", "asset", ["unix_ms"], replaced=ingested)
    return ingested


def store_stock_payloads(payloads: DataFrame, root: str) -> DataFrame:
    """As ``store_coin_payloads`` for stocks, in date order with the provider's other fields."""
    latest = latest_classified(payloads, "symbol", "stock")
    good = F.col("_good")
    _quarantine(latest.where(~good), "symbol", f"{root}/rejected")
    records = P.stock_records(latest.where(good), checked=True).withColumn("date", parse_day("date"))
    w = Window.partitionBy("symbol").orderBy(F.col("date").asc_nulls_last(), F.col("seq"))
    ordered = records.withColumn("row_index", (F.row_number().over(w) - 1).cast("int"))
    ingested = latest.where(good).select("symbol")
    store.replace_history(ordered.drop("fetch_id", "requested_at"), f"{root}/history", "symbol", ["row_index"], replaced=ingested)
    return ingested


def ingest_coin_payloads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Turn each coin's latest payload into stored history rows.

    Only each asset's latest request counts.  A bad latest payload is
    quarantined with its reason and the asset's stored history is left as
    it was; a good one replaces that asset's partition, even by nothing.  Rerunning gives the
    same store.  Returns the ingested assets' stored rows.
    """
    root = out or run_dir(spark, "coin_ingest")
    ingested = store_coin_payloads(_coin_payloads(spark, folder), root)
    stored = store.read_partitioned(spark, f"{root}/history", COIN_STORE_SCHEMA)
    return stored.join(ingested, "asset", "left_semi").select(
        "asset", "unix_ms", "price", "market_cap", "volume", "utc"
    )


def ingest_stock_payloads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Turn each symbol's latest payload into stored rows in date order.

    ``row_index`` ranks a symbol's rows by date (NULL dates last), then by
    position in the payload.  Other provider fields are stored alongside.
    Returns ``symbol, seq, date, close, row_index`` of the ingested symbols.
    """
    root = out or run_dir(spark, "stock_ingest")
    ingested = store_stock_payloads(_stock_payloads(spark, folder), root)
    stored = store.read_partitioned(spark, f"{root}/history", STOCK_STORE_SCHEMA)
    return stored.join(ingested, "symbol", "left_semi").select("symbol", "seq", "date", "close", "row_index")


def coin_upsert_rows(payloads: DataFrame) -> DataFrame:
    """Rows of every good coin payload, resolved per (asset, unix_ms) to the latest request.

    A payload carries an asset's whole history, so its store is partitioned
    by asset only: every upsert touches all of the asset's years anyway.
    """
    good = payloads.where(P.is_good(F.col("http_status"), F.col("body"), "coin"))
    rows = P.coin_rows(P.coin_points(good, checked=True))
    from tidemark.operators.history import latest_version

    return latest_version(
        rows, ["asset", "unix_ms"], request_version(),
        ["price", "market_cap", "volume", "fetch_id", "requested_at"],
    )


def coin_payload_upsert(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge all good coin payloads into the stored history as an upsert on (asset, unix_ms).

    Each tick takes its values from the latest request that carried it;
    bad payloads never remove or change rows.  Returns the stored table.
    """
    path = store_path or f"{run_dir(spark, 'coin_upsert')}/history"
    merged = coin_upsert_rows(_coin_payloads(spark, folder))
    store.upsert(spark, merged, path, COIN_UPSERT_SCHEMA, ["asset", "unix_ms"], request_version(),
                 "asset", ["unix_ms"])
    return store.read_partitioned(spark, path, COIN_UPSERT_SCHEMA).select(
        "asset", "unix_ms", "price", "market_cap", "volume", "fetch_id"
    )


def stock_upsert_rows(payloads: DataFrame) -> DataFrame:
    """Records of every good stock payload, one per (symbol, date), latest request winning.

    Within one payload the first record of a date counts; records whose
    date does not parse are dropped.
    """
    good = payloads.where(P.is_good(F.col("http_status"), F.col("body"), "stock"))
    records = P.stock_records(good, checked=True).withColumn("date", parse_day("date")).where(F.col("date").isNotNull())
    version = F.struct(F.col("requested_at"), F.col("fetch_id"), -F.col("seq"))
    picked = records.groupBy("symbol", "date").agg(
        F.max_by(F.struct("close", "fetch_id", "requested_at"), version).alias("_r")
    )
    return picked.select("symbol", "date", "_r.*")


def stock_payload_upsert(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge all good stock payloads into the stored history as an upsert on (symbol, date)."""
    path = store_path or f"{run_dir(spark, 'stock_upsert')}/history"
    merged = stock_upsert_rows(_stock_payloads(spark, folder))
    store.upsert(spark, merged, path, STOCK_UPSERT_SCHEMA, ["symbol", "date"], request_version(),
                 "symbol", ["date"])
    return store.read_partitioned(spark, path, STOCK_UPSERT_SCHEMA).select(
        "symbol", "date", "close", "fetch_id"
    )


def refresh_coin_histories(
    requests: DataFrame, transport: Transport, root: str, run: str | None = None, **fetching
) -> DataFrame:
    """Fetch the history of every requested coin and replace the stored ones below ``root``.

    ``requests`` has ``asset, feed, url``.  Raw answers are stored under
    ``answers`` before anything is parsed; a refresh that stopped goes on from
    them when it is called with the same ``run`` again.  Coins whose request
    failed keep their history.  Returns the whole store, with ``refreshed`` for
    rows that came with this run.  ``fetching`` goes to ``fetch_missing``.
    """
    spark = requests.sparkSession
    answers = fetch_missing(requests, transport, f"{root}/answers/run={run or uuid.uuid4().hex}", **fetching)
    ingested = store_coin_payloads(answers, root)
    stored = store.read_partitioned(spark, f"{root}/history", COIN_STORE_SCHEMA)
    return _with_refreshed(stored, ingested, "asset")


def refresh_stock_histories(
    requests: DataFrame, transport: Transport, root: str, run: str | None = None, **fetching
) -> DataFrame:
    """As ``refresh_coin_histories`` for stock symbols; histories are in date order."""
    spark = requests.sparkSession
    answers = fetch_missing(requests, transport, f"{root}/answers/run={run or uuid.uuid4().hex}", **fetching)
    ingested = store_stock_payloads(answers.withColumnRenamed("asset", "symbol"), root)
    stored = store.read_partitioned(spark, f"{root}/history", STOCK_STORE_SCHEMA)
    return _with_refreshed(stored, ingested, "symbol")


def _with_refreshed(stored: DataFrame, ingested: DataFrame, key: str) -> DataFrame:
    """``stored`` with a flag for the rows of ``ingested`` keys, of which there is one row each."""
    flagged = stored.join(ingested.withColumn("refreshed", F.lit(True)), key, "left")
    return flagged.withColumn("refreshed", F.coalesce("refreshed", F.lit(False)))


def assets_without_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Active assets whose feed returned no usable payload, with request count and last status."""
    coin = _coin_payloads(spark, folder).select(
        F.lit("coin_api").alias("feed"), "asset", "fetch_id", "requested_at", "http_status",
        P.is_good(F.col("http_status"), F.col("body"), "coin").alias("good"),
    )
    stock = _stock_payloads(spark, folder).select(
        F.lit("stock_api").alias("feed"), F.col("symbol").alias("asset"), "fetch_id", "requested_at",
        "http_status", P.is_good(F.col("http_status"), F.col("body"), "stock").alias("good"),
    )
    per_asset = coin.unionByName(stock).groupBy("feed", "asset").agg(
        F.count("*").alias("requests"),
        F.max_by("http_status", request_version()).alias("last_status"),
        F.max(F.col("good").cast("int")).alias("_any_good"),
    )
    active = read_table(spark, folder, "assets").where(F.col("is_active")).select("asset", "feed")
    joined = active.join(per_asset, ["feed", "asset"], "left")
    return joined.where(F.coalesce(F.col("_any_good"), F.lit(0)) == 0).select(
        "asset", "feed",
        F.coalesce(F.col("requests"), F.lit(0).cast("bigint")).alias("requests"),
        "last_status",
    )


def fetch_requests(
    spark: SparkSession, folder: str, coin_base: str = "https://coins.example.invalid/api/v3",
    stock_base: str = "https://stocks.example.invalid/api/v3",
) -> DataFrame:
    """One history request URL per active asset for its feed; no key or secret is included."""
    active = read_table(spark, folder, "assets").where(F.col("is_active"))
    enc = percent_encode(F.col("asset"))
    url = F.when(
        F.col("feed") == "coin_api",
        F.concat(F.lit(coin_base.rstrip("/") + "/coins/"), enc,
                 F.lit("/market_chart?vs_currency=usd&days=max&interval=daily")),
    ).when(
        F.col("feed") == "stock_api",
        F.concat(F.lit(stock_base.rstrip("/") + "/historical-price-full/"), enc),
    )
    return active.select("asset", "feed", url.alias("url"))

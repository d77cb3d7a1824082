"""Streaming jobs that keep the dashboard's stored tables current as rows arrive.

Each job reads a stored table as a file stream (new files are new rows, in
any order), keeps per-key state with a stateful aggregation, and upserts the
keys that changed in every micro-batch into a stored table through
``foreachBatch``.  Progress and aggregation state live in the query's
checkpoint folder; the stored tables are merged idempotently, so a batch
replayed after a stop writes the same rows again and never duplicates them.  A
merge takes effect with its last step (see ``tidemark.sources.store``), so a stop
loses nothing, and each run removes the versions that it has superseded itself.

No watermark is set: late rows and revisions must count however late they
arrive, so state is kept per key (asset, asset and day, symbol and day),
which is the size of the output table itself, not of the input stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import finite, number, parse_day, utc_day
from tidemark.operators import drawdown as D
from tidemark.operators.history import COIN_VALUES, STOCK_VALUES
from tidemark.session import run_dir, use_utc
from tidemark.sources import store
from tidemark.tables import SCHEMAS, read_table

LATEST_SCHEMA = "asset string, unix_ms bigint, price double, market_cap double, volume double, utc string"
DAILY_SCHEMA = "asset string, date date, unix_ms bigint, price double, market_cap double, volume double"
MONITOR_SCHEMA = (
    "asset string, current_price double, ath_price double, percent_drawdown double, breached boolean"
)
CROSSING_SCHEMA = "asset string, date date, drawdown double"
STOCK_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint, change_percent double, fetched_at timestamp"
)


def table_stream(
    spark: SparkSession, folder: str, table: str, pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream every Parquet file of ``table`` in ``folder``, be the table one file or a folder of many.

    ``pattern`` picks files of ``folder`` by name instead.  A missing table is an error.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    read_table(spark, folder, table)  # raises if there is none
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")  # a plain path must be a folder


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class Staged:
    """A micro-batch written once to its own staging folder.

    Later steps (merges, checkpoints, several reads) plan over plain files
    instead of re-planning the stateful streaming batch.  Each attempt gets
    a fresh folder, so a replayed batch never overwrites one; the folder is
    removed by the same run once the batch's merges are done.
    """

    def __init__(self, batch: DataFrame, root: str, batch_id: int):
        import uuid

        self.path = f"{root}/staging/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(self.path)
        self.spark = batch.sparkSession
        self.rows = self.spark.read.parquet(self.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc) -> None:
        if exc[0] is None:
            store.remove_own(self.spark, self.path)


def _first_tick_order():
    return F.struct(F.col("unix_ms"), -F.unix_micros(F.col("fetched_at")))


def daily_first_tick_stream(ticks: DataFrame) -> DataFrame:
    """Stateful per (asset, UTC day): the day's first tick in its latest version."""
    return (
        ticks.withColumn("date", utc_day("unix_ms")).where("date IS NOT NULL")
        .groupBy("asset", "date")
        .agg(F.min_by(F.struct("unix_ms", *COIN_VALUES), _first_tick_order()).alias("_t"))
        .select("asset", "date", "_t.unix_ms", *[finite(F.col(f"_t.{c}")).alias(c) for c in COIN_VALUES])
    )


def _roots(spark: SparkSession, out: str | None, name: str) -> str:
    return out or run_dir(spark, name)


def stream_latest_ticks(
    spark: SparkSession, folder: str, out: str | None = None, pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each coin's latest tick (latest version of its greatest unix_ms) as ticks stream in."""
    use_utc(spark)
    root = _roots(spark, out, "stream_latest_ticks")
    ticks = table_stream(spark, folder, "coin_ticks", pattern, max_files_per_trigger)
    latest = ticks.groupBy("asset").agg(
        F.max_by(F.struct("unix_ms", *COIN_VALUES, "utc"), F.struct("unix_ms", "fetched_at")).alias("_t")
    ).select("asset", "_t.unix_ms", *[finite(F.col(f"_t.{c}")).alias(c) for c in COIN_VALUES], "_t.utc")
    path = f"{root}/latest"
    made: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        with Staged(batch, root, batch_id) as rows:
            store.replace_keys(spark, rows, path, LATEST_SCHEMA, ["asset"], "asset", ["unix_ms"], made=made)

    run_until_caught_up(latest, sink, f"{root}/checkpoint")
    return store.read_partitioned(spark, path, LATEST_SCHEMA).select(
        "asset", "unix_ms", "price", "market_cap", "volume", "utc"
    )


def stream_daily_first_ticks(
    spark: SparkSession, folder: str, out: str | None = None, pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the daily first-tick table incrementally; changed days are upserted."""
    use_utc(spark)
    root = _roots(spark, out, "stream_daily_first_ticks")
    ticks = table_stream(spark, folder, "coin_ticks", pattern, max_files_per_trigger)
    path = f"{root}/daily"
    made: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        with Staged(batch, root, batch_id) as rows:
            store.replace_keys(spark, rows, path, DAILY_SCHEMA, ["asset", "date"], "asset", ["date"], made=made)

    run_until_caught_up(daily_first_tick_stream(ticks), sink, f"{root}/checkpoint")
    return store.read_partitioned(spark, path, DAILY_SCHEMA).select(
        "asset", "date", "unix_ms", "price", "market_cap", "volume"
    )


def _touched_daily(spark: SparkSession, batch: DataFrame, path: str, made: list[str]) -> tuple[DataFrame, DataFrame]:
    """Upsert the changed days, then return (touched assets, their whole stored daily rows)."""
    store.replace_keys(spark, batch, path, DAILY_SCHEMA, ["asset", "date"], "asset", ["date"], made=made)
    touched = batch.select("asset").distinct()
    daily = store.read_partitioned(spark, path, DAILY_SCHEMA).join(touched, "asset", "left_semi")
    return touched, daily


def stream_drawdown_monitor(
    spark: SparkSession, folder: str, out: str | None = None, threshold: float = 0.8,
    pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep every coin's current price, all-time high and drawdown live, flagging breaches.

    Each batch upserts the changed days, then recomputes the summary of
    only the assets it touched from their stored daily rows: a late row can
    lower a past day's price, so the high is recomputed rather than kept as
    a running maximum.
    """
    use_utc(spark)
    root = _roots(spark, out, "stream_drawdown_monitor")
    ticks = table_stream(spark, folder, "coin_ticks", pattern, max_files_per_trigger)
    daily_path, monitor_path = f"{root}/daily", f"{root}/monitor"
    made: list[str] = []
    made_daily: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        with Staged(batch, root, batch_id) as rows:
            _, daily = _touched_daily(spark, rows, daily_path, made_daily)
            summary = D.current_drawdown(daily.select("asset", "date", "price"))
            summary = summary.withColumn(
                "breached", F.coalesce(F.col("percent_drawdown") > F.lit(threshold), F.lit(False))
            ).select("asset", "current_price", "ath_price", "percent_drawdown", "breached")
            store.replace_keys(spark, summary, monitor_path, MONITOR_SCHEMA, ["asset"], "asset", [], made=made)

    run_until_caught_up(daily_first_tick_stream(ticks), sink, f"{root}/checkpoint")
    return store.read_partitioned(spark, monitor_path, MONITOR_SCHEMA).select(
        "asset", "current_price", "ath_price", "percent_drawdown", "breached"
    )


def stream_drawdown_crossings(
    spark: SparkSession, folder: str, out: str | None = None, threshold: float = 0.8,
    pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alert events each time a coin's drawdown from its running high crosses above the threshold.

    The event table is kept as immutable snapshots: each batch recomputes the
    events of the assets it touched (late rows can move or cancel an event)
    and commits a new snapshot with the other assets' events carried over.
    """
    use_utc(spark)
    root = _roots(spark, out, "stream_drawdown_crossings")
    ticks = table_stream(spark, folder, "coin_ticks", pattern, max_files_per_trigger)
    daily_path, events_root = f"{root}/daily", f"{root}/events"

    made: list[str] = []
    made_daily: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        with Staged(batch, root, batch_id) as rows:
            touched, daily = _touched_daily(spark, rows, daily_path, made_daily)
            curve = D.drawdown_curve(daily.select("asset", "date", "price"))
            fresh = D.drawdown_crossings(curve, threshold)
            previous = store.latest_snapshot(spark, events_root, CROSSING_SCHEMA)
            kept = previous.join(touched, "asset", "left_anti")
            made.append(store.commit_snapshot(kept.unionByName(fresh), events_root, batch_id))
        # Snapshots this run superseded are its own to remove.
        while len(made) > 1:
            store.remove_own(spark, made.pop(0))

    run_until_caught_up(daily_first_tick_stream(ticks), sink, f"{root}/checkpoint")
    return store.latest_snapshot(spark, events_root, CROSSING_SCHEMA)


def stream_stock_history(
    spark: SparkSession, folder: str, out: str | None = None, pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the current stock history (latest fetched bar per symbol and day) incrementally."""
    use_utc(spark)
    root = _roots(spark, out, "stream_stock_history")
    bars = table_stream(spark, folder, "stock_bars", pattern, max_files_per_trigger)
    dated = bars.withColumn("date", parse_day("date")).where(F.col("date").isNotNull())
    values = [*STOCK_VALUES, "volume", "change_percent", "fetched_at"]
    current = dated.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*values), F.col("fetched_at")).alias("_b")
    ).select(
        "symbol", "date",
        *[number(F.col(f"_b.{c}")).alias(c) for c in STOCK_VALUES],
        F.col("_b.volume").alias("volume"),
        number(F.col("_b.change_percent")).alias("change_percent"),
        F.col("_b.fetched_at").alias("fetched_at"),
    )
    path = f"{root}/history"
    made: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        with Staged(batch, root, batch_id) as rows:
            store.replace_keys(spark, rows, path, STOCK_SCHEMA, ["symbol", "date"], "symbol", ["date"], made=made)

    run_until_caught_up(current, sink, f"{root}/checkpoint")
    return store.read_partitioned(spark, path, STOCK_SCHEMA).select(
        "symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "change_percent", "fetched_at"
    )

"""Tables of several files, repeated runs and times in a wrong unit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tidemark.functions import utc_day, utc_text
from tidemark.operators import history, quality
from tidemark.plans.ingest import ingest_coin_payloads
from tidemark.plans.quality import coin_tick_quarantine
from tidemark.sources import payloads
from tidemark.sources.sinks import publish_bundle
from tidemark.streaming.ticks import stream_latest_ticks, stream_stock_history
from tidemark.tables import read_table


def test_streams_read_every_file_of_a_table(spark, scratch_dir):
    for table, job in (("coin_ticks", stream_latest_ticks), ("stock_bars", stream_stock_history)):
        read_table(spark, data_folder("sf0.001"), table).repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
        assert job(spark, scratch_dir).count() == job(spark, data_folder("sf0.001")).count() > 0


def test_stream_of_a_missing_table_fails(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_latest_ticks(spark, scratch_dir)


def test_times_outside_the_calendar_have_no_day(spark):
    rows = spark.createDataFrame([(0,), (1_700_000_000_000_000_000,)], "ms long").select(utc_day("ms"), utc_text("ms")).collect()
    assert [tuple(r) for r in rows] == [(dt.date(1970, 1, 1), "1970-01-01 00:00:00"), (None, None)]


def test_damaged_payloads(spark):
    # made-up bodies, damaged on purpose
    array = "[[1000, 1.5], [2000, \"1.5\"], [1e30, 2], [3000], 7]"
    good = f'{{"prices": {array}, "market_caps": [], "total_volumes": []}}'
    bodies = [good, good + " tail", good.replace('"', "'"), good[:-1], None, "[1]", '{"error": "x"}']
    rows = spark.createDataFrame(
        [(n, "a", dt.datetime(2024, 1, 1), 200, b) for n, b in enumerate(bodies)],
        "fetch_id long, asset string, requested_at timestamp, http_status int, body string",
    )
    reason = payloads.rejection_reason(F.col("http_status"), F.col("body"), "coin")
    found = [r[0] for r in rows.orderBy("fetch_id").select(reason).collect()]
    assert found == [None, "unparseable", "unparseable", "unparseable", "unparseable", "missing_data", "error_body"]
    points = payloads.coin_points(rows).orderBy("ordinal").select("fetch_id", "unix_ms", "value").collect()
    assert [tuple(p) for p in points] == [(0, 1000, 1.5), (0, 2000, None), (0, None, 2.0), (0, None, None), (0, None, None)]
    bar = '{"historical": [{"date": "2024-01-02", "close": 1.5, "volume": 1e30}]}'
    bars = payloads.stock_records(rows.limit(1).withColumns({"body": F.lit(bar), "symbol": F.lit("s")})).collect()
    assert [(r.date, r.close, r.volume) for r in bars] == [("2024-01-02", 1.5, None)]


def test_good_payloads_may_hold_an_error_key(spark):
    # made-up bodies
    arrays = '"prices": [], "market_caps": [], "total_volumes": []'
    bodies = [f'{{{arrays}, "error": "x"}}', f'{{"error": null, {arrays}}}', '{"prices": [], "error": null}', "{}", f'{{{arrays}}}{{}}', '{"prices": 1}']
    rows = spark.createDataFrame(list(enumerate(bodies)), "n long, body string")
    reason = payloads.rejection_reason(F.lit(200), F.col("body"), "coin")
    found = [r[0] for r in rows.orderBy("n").select(reason).collect()]
    assert found == [None, None, "error_body", "missing_data", "unparseable", "missing_data"]


def test_ticks_in_another_unit(spark):
    """A time in nanoseconds is bad, doesn't stop the checks, and its price is no high."""
    kinds = "asset string, unix_ms long, price double, market_cap double, volume double, utc string, fetched_at timestamp"
    when = dt.datetime(2024, 1, 2)
    ticks = spark.createDataFrame([("a", 1_704_067_200_000, 1.0, 1.0, 1.0, "2024-01-01 00:00:00", when), ("a", 1_704_067_200_000_000_000, 9.0, 1.0, 1.0, "", when)], kinds)
    found = {r.price: r.reasons for r in quality.flag_rows(ticks, quality.coin_tick_checks()).collect()}
    assert found == {1.0: [], 9.0: ["utc_mismatch", "bad_time"]}
    assert [r.price for r in history.coin_daily(ticks).collect()] == [1.0]


def test_infinite_stock_prices_stay(spark):
    bars = read_table(spark, data_folder("sf0.001"), "stock_bars").limit(1)
    row = history.stock_current(bars.withColumns({"open": F.lit(float("inf")), "close": F.lit(float("nan"))})).first()
    assert row.open == float("inf") and row.close is None


def test_an_empty_latest_payload_empties_the_history(spark, scratch_dir):
    # made-up payloads: a point first, then none
    kinds = "fetch_id long, asset string, requested_at timestamp, http_status int, body string"
    for n, array in enumerate(["[[1000, 1.5]]", "[]"]):
        body = f'{{"prices": {array}, "market_caps": {array}, "total_volumes": {array}}}'
        row = (n, "a", dt.datetime(2024, 1, 1 + n), 200, body)
        spark.createDataFrame([row], kinds).write.parquet(f"{scratch_dir}/{n}/coin_payloads.parquet")
        assert ingest_coin_payloads(spark, f"{scratch_dir}/{n}", out=f"{scratch_dir}/out").count() == 1 - n


def test_a_stopped_refresh_leaves_no_stamp(spark, scratch_dir):
    page = spark.range(3)
    broken = page.select(F.raise_error(F.lit("stopped")).cast("string").alias("x"))
    publish_bundle(spark, {"page": page}, scratch_dir)
    stamp = f"{scratch_dir}/last_updated"
    assert spark.read.csv(stamp, header=True).count() == 1
    with pytest.raises(Exception, match="stopped"):
        publish_bundle(spark, {"page": page, "other": broken}, scratch_dir)
    assert spark.read.schema("last_updated string").csv(stamp, header=True).count() == 0


def test_clean_rerun_clears_the_quarantine(spark, scratch_dir):
    ticks = read_table(spark, data_folder("sf0.001"), "coin_ticks").where("price > 0 AND market_cap > 0 AND volume > 0").limit(5)
    late = F.lit(dt.datetime(1990, 1, 1))
    ticks.withColumn("fetched_at", late).write.parquet(f"{scratch_dir}/bad/coin_ticks.parquet")
    ticks.limit(0).write.parquet(f"{scratch_dir}/good/coin_ticks.parquet")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert coin_tick_quarantine(spark, f"{scratch_dir}/bad", f"{scratch_dir}/out").count() > 0
        spark.catalog.clearCache()
        ticks.write.parquet(f"{scratch_dir}/fine/coin_ticks.parquet")
        assert coin_tick_quarantine(spark, f"{scratch_dir}/fine", f"{scratch_dir}/out").count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")

"""Candles and market cap ranking against their SQL statements, and a hand-worked candle."""

import datetime as dt

import pytest

from tests.conftest import data_folder
from tests.oracle import assert_same_rows, duckdb_frame
from tidemark.plans import market, result_sql

CASES = [
    ("coin_candles", market.coin_candles, ["asset", "period", "start_date"]),
    ("market_cap_ranking", market.market_cap_ranking, ["date", "asset"]),
    ("market_index", market.market_index, ["date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, keys, scale):
    folder = data_folder(scale)
    assert_same_rows(job(spark, folder), duckdb_frame(result_sql(name), folder), keys)


def test_candles_of_a_week_across_two_months(spark, tmp_path):
    # Invented ticks: Thursday 30 June 2022 twice, Friday 1 July once, and one without a price.
    fetched, thursday, day = dt.datetime(2022, 8, 1), 1656547200000, 86_400_000
    rows = [("c", thursday, 5.0), ("c", thursday + 1000, 9.0), ("c", thursday + day, 2.0), ("c", thursday + 2 * day, None)]
    schema = "asset string, unix_ms bigint, price double, market_cap double, volume double, utc string, fetched_at timestamp"
    spark.createDataFrame([(*r, 1.0, 1.0, "", fetched) for r in rows], schema).write.parquet(f"{tmp_path}/coin_ticks.parquet")
    got = {(r.period, r.start_date): tuple(r)[3:] for r in market.coin_candles(spark, str(tmp_path)).collect()}
    assert got == {
        ("day", dt.date(2022, 6, 30)): (5.0, 9.0, 5.0, 9.0, 2),
        ("day", dt.date(2022, 7, 1)): (2.0, 2.0, 2.0, 2.0, 1),
        ("week", dt.date(2022, 6, 27)): (5.0, 9.0, 2.0, 2.0, 3),
        ("month", dt.date(2022, 6, 1)): (5.0, 9.0, 5.0, 9.0, 2),
        ("month", dt.date(2022, 7, 1)): (2.0, 2.0, 2.0, 2.0, 1),
    }
